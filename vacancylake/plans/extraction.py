"""Rule-based field extraction and validation of LLM output against the posting text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.functions import rules
from vacancylake.functions.once import select_non_null
from vacancylake.functions.replies import (
    posting_block,
    build_prompt,
    rejection_reason,
    reply_fields,
)
from vacancylake.functions.rules import (
    truncate_description,
    fold_case,
    first_matching_category,
)
from vacancylake.functions.text import normalize_name, normalize_skills
from vacancylake.operators.staging import repartition_if_small
from vacancylake.plans.postings import aggregate_per_posting, with_latest_extraction
from vacancylake.plans.vocabulary import Vocabulary
from vacancylake.schemas import EXTRACTED_FIELDS, UNKNOWN


def with_lowercase_text(
    postings: DataFrame, reading_limit: int | None = None
) -> DataFrame:
    """Add ``folded_title``, ``folded_description`` and their newline-separated concatenation, ``folded_text``."""
    return (
        repartition_if_small(postings)
        .withColumn("folded_title", fold_case("title"))
        .withColumn(
            "folded_description", fold_case(truncate_description(reading_limit))
        )
        .withColumn(
            "folded_text", F.concat_ws("\n", "folded_title", "folded_description")
        )
    )


def extract_with_rules(
    postings: DataFrame, reading_limit: int | None = None
) -> DataFrame:
    """Extract every field that needs no vocabulary. Spark prunes any that are not selected downstream.

    ``salary_source`` and ``found_in`` record the source of the salary and the seniority, respectively.
    """
    text = F.col("folded_text")
    description = F.col("folded_description")
    df = _with_seniority(
        _with_salary(with_lowercase_text(postings, reading_limit), reading_limit)
    )
    return df.withColumns(
        {
            "work_mode": first_matching_category(text, rules.WORK_MODE_WORDS),
            "experience_years": rules.experience_years(
                truncate_description(reading_limit)
            ),
            "sponsors_visa": rules.mentions_visa(description),
            "contract_type": first_matching_category(text, rules.CONTRACT_TYPE_WORDS),
        }
    )


def _with_salary(df: DataFrame, reading_limit: int | None) -> DataFrame:
    """Parse salary bounds from ``salary_raw``, falling back to the description only if both are missing."""
    field_min, field_max = rules.parse_salary_bounds(F.col("salary_raw"))
    text_min, text_max = rules.parse_range_bounds(F.col("_range"))
    has_field_salary = F.coalesce("_min", "_max").isNotNull()
    has_salary = F.coalesce("salary_min", "salary_max").isNotNull()
    return (
        df.withColumns({"_min": field_min, "_max": field_max})
        .withColumn(
            "_range",
            F.when(
                ~has_field_salary,
                rules.first_pay_range(truncate_description(reading_limit)),
            ),
        )
        .withColumns(
            {
                "salary_min": F.coalesce("_min", text_min),
                "salary_max": F.coalesce("_max", text_max),
            }
        )
        .withColumn(
            "salary_source", F.when(has_field_salary, "field").when(has_salary, "text")
        )
        .drop("_min", "_max", "_range")
    )


def _with_seniority(df: DataFrame) -> DataFrame:
    """Extract seniority from the title, falling back to the description."""
    title_seniority = first_matching_category(
        F.col("folded_title"), rules.SENIORITY_WORDS
    )
    description_seniority = first_matching_category(
        F.col("folded_description"), rules.SENIORITY_WORDS
    )
    source = F.when(F.col("_titled").isNotNull(), "title").when(
        F.col("seniority").isNotNull(), "description"
    )
    return (
        df.withColumn("_titled", title_seniority)
        .withColumn("seniority", F.coalesce("_titled", description_seniority))
        .withColumn("found_in", source)
        .drop("_titled")
    )


def build_prompts(postings: DataFrame, reading_limit: int | None = None) -> DataFrame:
    """Return ``raw_job_id``, ``url``, ``posting_block`` and the full ``prompt`` for each posting.

    Replies are joined to postings on URL, so a missing URL is replaced with a synthetic key.
    """
    url = F.coalesce("url", F.format_string("posting:%d", "id")).alias("url")
    blocks = postings.select(
        F.col("id").alias("raw_job_id"),
        url,
        posting_block(reading_limit).alias("posting_block"),
    )
    return blocks.withColumn("prompt", build_prompt("posting_block"))


def validate_replies(replies: DataFrame) -> DataFrame:
    """Add parsed ``fields`` to valid replies and a rejection ``reason`` to invalid ones."""
    text = F.col("reply_text")
    return (
        repartition_if_small(replies)
        .withColumn("fields", reply_fields(text))
        .withColumn("reason", F.when(F.col("fields").isNull(), rejection_reason(text)))
    )


def visa_flag_audit(
    postings: DataFrame, extractions: DataFrame, reading_limit: int | None = None
) -> DataFrame:
    """Return postings that mention sponsorship, with the text's stance and the model and register flags."""
    stance = rules.visa_stance(F.col("folded_description"))
    model_flags = aggregate_per_posting(
        extractions, (F.count_if("sponsors_visa") > 0).alias("model_flag")
    )
    return (
        with_lowercase_text(postings, reading_limit)
        .select("id", "on_sponsor_register", select_non_null(stance).alias("stance"))
        .join(model_flags, "id", "left")
        .select("id", "stance", "model_flag", "on_sponsor_register")
    )


def skill_extraction_audit(
    postings: DataFrame,
    extractions: DataFrame,
    vocabulary: Vocabulary,
    reading_limit: int | None = None,
) -> DataFrame:
    """Count the postings where each vocabulary skill is in the model output only, the text only, or both."""
    text_skills = vocabulary.find_in_text(
        with_lowercase_text(postings, reading_limit), "in_text"
    )
    extracted = with_latest_extraction(
        text_skills.select("id", "in_text"), extractions, "skills"
    )
    in_model = F.array_contains("in_model", F.col("skill"))
    in_text = F.array_contains("in_text", F.col("skill"))
    conditions = {
        "in_both": in_model & in_text,
        "model_only": ~in_text,
        "text_only": ~in_model,
    }
    counts = (
        vocabulary.translate(extracted, "skills", "in_model")
        .withColumn("skill", F.explode_outer(F.array_union("in_model", "in_text")))
        .groupBy("skill")
        .agg(
            F.count("*").alias("named"),
            *(F.count_if(cond).alias(name) for name, cond in conditions.items()),
        )
    )
    return (
        vocabulary.skills()
        .join(counts, "skill", "left")
        .select(
            "skill",
            *(F.zeroifnull(name).alias(name) for name in conditions),
            (F.col("in_both") / F.col("named")).alias("agreement"),
        )
    )


def field_extraction_audit(
    postings: DataFrame, extractions: DataFrame, reading_limit: int | None = None
) -> DataFrame:
    """For each scalar field, count how often the rules and the model agree, differ, or only one has a value.

    This shows which fields do not need a model call. Rules have no per-token cost, so they default to the full text.
    """
    fields = [name for name in EXTRACTED_FIELDS if name != "skills"]
    values = F.array(
        *(
            F.nullif(normalize_name(F.col(name).cast("string")), F.lit(UNKNOWN))
            for name in fields
        )
    )
    rule_extractions = extract_with_rules(postings, reading_limit).select(
        "id", values.alias("by_rules")
    )
    rule_value = F.col("by_rules")[F.col("place")]
    model_value = F.col("by_model")
    return (
        with_latest_extraction(rule_extractions, extractions, *fields)
        .select("by_rules", F.posexplode(values).alias("place", "by_model"))
        .groupBy(F.lit(fields)[F.col("place")].alias("field"))
        .agg(
            F.count_if(rule_value == model_value).alias("agreed"),
            F.count_if(rule_value != model_value).alias("differed"),
            F.count_if(rule_value.isNull() & model_value.isNotNull()).alias(
                "model_only"
            ),
            F.count_if(model_value.isNull() & rule_value.isNotNull()).alias(
                "rules_only"
            ),
        )
    )


def extraction_conflicts(extractions: DataFrame) -> DataFrame:
    """Return postings with conflicting extractions and the ``fields`` that differ.

    Skills are compared as sets, and null differs from any non-null value. Fields are compared by
    hash, so only a few numbers per posting are shuffled.
    """
    normalized = extractions.withColumn(
        "skills", F.sort_array(normalize_skills("skills"))
    )
    conflicts = [
        F.when(F.min(F.xxhash64(name)) != F.max(F.xxhash64(name)), name)
        for name in EXTRACTED_FIELDS
    ]
    return (
        normalized.filter(F.col("raw_job_id").isNotNull())
        .groupBy("raw_job_id")
        .agg(
            F.count("*").alias("extractions"),
            F.array_compact(F.array(*conflicts)).alias("fields"),
        )
        .filter((F.col("extractions") > 1) & (F.array_size("fields") > 0))
    )
