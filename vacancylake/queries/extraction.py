"""Queries that extract structured fields from posting text using a language model or rules.

Where accepted, ``limit`` truncates each description to that many characters. Pass None to use the full text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.jobs import extract
from vacancylake.plans import dashboard, extraction
from vacancylake.plans.postings import get_pending_postings
from vacancylake.queries import inputs
from vacancylake.queries.inputs import READ_PREFIX_LENGTH
from vacancylake.schemas import EXTRACTED_FIELDS
from vacancylake.session import make_temp_path
from vacancylake.sources.language_model import RecordedModelClient
from vacancylake.sources.warehouse import Warehouse, read_table


def unprocessed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of postings that have a description but no extraction yet."""
    pending_postings = get_pending_postings(
        *inputs.read_postings_and_extractions(spark, data_dir)
    )
    return pending_postings.select(
        "id", "title", "company", "description", "salary_raw"
    )


def build_prompts(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Build a prompt for each pending posting and write them as JSON Lines for batch submission."""
    output_dir = make_temp_path(spark, "prompts")
    return extract.write_prompts(
        *inputs.read_postings_and_extractions(spark, data_dir), output_dir, limit
    ).drop("url")


def extract_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending postings using recorded model replies and return the new extractions."""
    extractor = extract.ModelExtractor(
        RecordedModelClient(read_table(spark, data_dir, "model_replies"))
    )
    return _run_backlog_extraction(spark, data_dir, extractor).select(
        "raw_job_id", *EXTRACTED_FIELDS, "processed_at"
    )


def extract_backlog_by_rules(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Process all pending postings using the rule-based extractor and return the new extractions."""
    extractor = extract.RuleExtractor(inputs.vocabulary(spark, data_dir), limit)
    return _run_backlog_extraction(spark, data_dir, extractor).select(
        "raw_job_id", *EXTRACTED_FIELDS
    )


def reply_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid model replies with the failure reason and whether the posting also has a valid reply."""
    replies = read_table(spark, data_dir, "model_replies")
    quarantined = extract.quarantine_replies(Warehouse.empty_trial(spark), replies)
    return quarantined.select(
        "reply_id", "url", "replied_at", "failure", "reason", "recovered"
    )


def extraction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extractions by visa mention and contract type."""
    return dashboard.extraction_summary(inputs.extractions(spark, data_dir))


def skills_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview line for each extraction, showing its first three skills."""
    return dashboard.skills_preview(inputs.extractions(spark, data_dir))


def extract_skills(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Extract the vocabulary skills mentioned in each posting's text."""
    posting_texts = extraction.with_lowercase_text(
        inputs.postings(spark, data_dir), limit
    )
    return (
        inputs.vocabulary(spark, data_dir)
        .find_in_text(posting_texts, "skills")
        .select("id", "skills")
    )


def extract_salary(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Extract each posting's salary range from its salary field, falling back to its description."""
    return _extract_rule_fields(
        spark, data_dir, limit, "salary_min", "salary_max", "salary_source"
    )


def extract_seniority(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Extract each posting's seniority from its title, falling back to its description."""
    return _extract_rule_fields(spark, data_dir, limit, "seniority", "found_in")


def extract_work_mode(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Classify each posting as hybrid, remote or on site."""
    return _extract_rule_fields(spark, data_dir, limit, "work_mode")


def extract_experience(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Extract the years of experience required by each posting."""
    return _extract_rule_fields(spark, data_dir, limit, "experience_years")


def extract_visa_mention(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Flag whether each posting's description mentions visa sponsorship, including refusals."""
    return _extract_rule_fields(spark, data_dir, limit, "sponsors_visa")


def extract_contract_type(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Classify each posting as permanent, temporary or contract."""
    return _extract_rule_fields(spark, data_dir, limit, "contract_type")


def visa_flag_audit(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Return postings that refuse or only mention sponsorship, alongside their sponsorship flags."""
    return extraction.visa_flag_audit(
        *inputs.read_postings_and_extractions(spark, data_dir), limit
    )


def skill_extraction_audit(
    spark: SparkSession, data_dir: str, limit: int | None = READ_PREFIX_LENGTH
) -> DataFrame:
    """Measure per-skill agreement between vocabulary matching and the language model."""
    vocabulary = inputs.vocabulary(spark, data_dir)
    return extraction.skill_extraction_audit(
        *inputs.read_postings_and_extractions(spark, data_dir), vocabulary, limit
    )


def field_extraction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field agreement between rule-based extraction and the language model."""
    return extraction.field_extraction_audit(
        *inputs.read_postings_and_extractions(spark, data_dir)
    )


def extraction_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings that were extracted more than once with conflicting results."""
    return extraction.extraction_conflicts(inputs.extractions(spark, data_dir))


def _extract_rule_fields(
    spark: SparkSession, data_dir: str, limit: int | None, *fields: str
) -> DataFrame:
    return extraction.extract_with_rules(
        inputs.postings(spark, data_dir), limit
    ).select("id", *fields)


def _run_backlog_extraction(
    spark: SparkSession, data_dir: str, extractor: extract.Extractor
) -> DataFrame:
    warehouse = Warehouse.trial(spark, data_dir, ["raw_jobs", "processed_jobs"])
    return extract.extract_backlog(warehouse, extractor).rows
