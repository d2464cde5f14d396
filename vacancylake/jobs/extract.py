"""Extract fields from the backlog of unprocessed postings, using a language model or rules."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake import schemas
from vacancylake.functions.text import exceeds_length
from vacancylake.jobs.outcome import JobResult
from vacancylake.jobs.setup import add_missing_columns
from vacancylake.operators.joins import lookup, anti_join
from vacancylake.operators.ranking import first_per_key, with_new_ids
from vacancylake.operators.staging import materialize, materialize_with_metrics
from vacancylake.plans.extraction import (
    validate_replies,
    build_prompts,
    extract_with_rules,
)
from vacancylake.plans.postings import get_pending_postings
from vacancylake.plans.vocabulary import Vocabulary
from vacancylake.session import get_shuffle_partitions
from vacancylake.sources.language_model import ModelClient
from vacancylake.sources.table import Table, WriteResult
from vacancylake.sources.warehouse import Warehouse

BACKLOG_SCHEMA = "id bigint, url string, title string, company string, salary_raw string, description string"


@dataclass(frozen=True)
class ExtractionResult:
    """``fields`` holds ``raw_job_id``, the extracted fields and ``processed_at``, with at most one row per posting.

    ``rejected`` holds the replies that failed validation, if any. ``shortened`` counts the
    descriptions that were truncated to the extractor's ``reading_limit``.
    """

    fields: DataFrame
    rejected: DataFrame | None = None
    shortened: int = 0


class Extractor(Protocol):
    """Interface for extracting structured fields from posting text."""

    def extract(self, postings: DataFrame) -> ExtractionResult:
        """Extract fields from as many postings as possible."""


@dataclass(frozen=True)
class ModelExtractor:
    """Extract fields with a language model, using the earliest valid reply for each posting."""

    client: ModelClient
    reading_limit: int | None = None

    def extract(self, postings: DataFrame) -> ExtractionResult:
        prompts = build_prompts(postings, self.reading_limit)
        replies = materialize_with_metrics(
            validate_replies(self.client.replies_to(prompts)),
            rejected=F.count("reason"),
        )
        valid_replies = replies.rows.filter(F.col("reason").isNull()).select(
            "url", "replied_at", "reply_id", "fields"
        )
        fields = (
            first_per_key(valid_replies, ["url"], ["replied_at", "reply_id"])
            .join(prompts, "url")
            .select("raw_job_id", "fields.*", F.col("replied_at").alias("processed_at"))
        )
        rejected = replies.rows.filter(F.col("reason").isNotNull()).drop("fields")
        truncated_count = _count_truncated(postings, self.reading_limit)
        return ExtractionResult(
            fields, rejected if replies.metrics["rejected"] else None, truncated_count
        )


@dataclass(frozen=True)
class RuleExtractor:
    """Extract fields with rules. Needs no network access and returns a row for every posting."""

    vocabulary: Vocabulary
    reading_limit: int | None = None

    def extract(self, postings: DataFrame) -> ExtractionResult:
        # Repartition to avoid skew: the backlog is mostly in the newest files, which map to only a few tasks.
        repartitioned = postings.repartition(
            get_shuffle_partitions(postings.sparkSession), "id"
        )
        extracted = self.vocabulary.find_in_text(
            extract_with_rules(repartitioned, self.reading_limit), "skills"
        )
        fields = extracted.select(
            F.col("id").alias("raw_job_id"),
            *schemas.EXTRACTED_FIELDS,
            F.localtimestamp().alias("processed_at"),
        )
        truncated_count = _count_truncated(postings, self.reading_limit)
        return ExtractionResult(
            fields.fillna(schemas.UNKNOWN, list(schemas.CATEGORIES)),
            shortened=truncated_count,
        )


def _count_truncated(postings: DataFrame, reading_limit: int | None) -> int:
    return (
        0
        if reading_limit is None
        else postings.filter(exceeds_length("description", reading_limit)).count()
    )


def extract_backlog(warehouse: Warehouse, extractor: Extractor) -> JobResult:
    """Append an extraction for each pending posting that the extractor can process.

    The rest count as failed and stay pending for the next run. Rejected replies are quarantined
    first, because a posting's replies are never reprocessed once it has an extraction.
    """
    add_missing_columns(warehouse, "processed_jobs")
    existing = warehouse.processed_jobs.read()
    pending = refresh_backlog(warehouse)
    extraction = extractor.extract(pending.rows)
    if extraction.rejected is not None:
        reply_quarantine(warehouse).insert_new(extraction.rejected)
    write_result = warehouse.processed_jobs.append(
        with_new_ids(extraction.fields, existing)
    )
    failed_count = pending.count - write_result.count
    return JobResult(
        "extract",
        write_result.rows,
        pending.count,
        write_result.count,
        failed_count,
        extraction.shortened,
    ).reported()


def refresh_backlog(warehouse: Warehouse) -> WriteResult:
    """Overwrite the backlog table with the postings pending extraction.

    Descriptions make up most of the warehouse, so only the previous backlog and postings written since are
    scanned. No job deletes a posting's last extraction, so no other posting can be pending.
    """
    backlog = warehouse.table("backlog", BACKLOG_SCHEMA)
    postings = warehouse.raw_jobs
    current_version = postings.version
    incoming = postings.written_since(backlog.notes.get("postings_version", 0)).select(
        *backlog.columns
    )
    candidates = anti_join(backlog.read(), incoming, ["id"]).unionByName(incoming)
    return backlog.replace(
        get_pending_postings(candidates, warehouse.processed_jobs.read()),
        postings_version=current_version,
    )


def reply_quarantine(warehouse: Warehouse) -> Table:
    """Return the quarantine table of invalid model replies, with their original text and rejection reason."""
    return warehouse.table(
        "reply_quarantine", f"{schemas.MODEL_REPLIES}, reason string", key=["reply_id"]
    )


def quarantine_replies(warehouse: Warehouse, replies: DataFrame) -> DataFrame:
    """Quarantine invalid replies and return all quarantined rows with a ``recovered`` flag.

    ``recovered`` is true if the same posting also has a valid reply in ``replies``.
    """
    validated = materialize(validate_replies(replies).drop("fields"))
    quarantine = reply_quarantine(warehouse)
    quarantine.insert_new(validated.filter(F.col("reason").isNotNull()))
    recovered_urls = (
        validated.filter(F.col("reason").isNull())
        .select("url", F.lit(True).alias("recovered"))
        .distinct()
    )
    return lookup(
        quarantine.read(), recovered_urls, ["url"], ["reply_id"], "left"
    ).fillna({"recovered": False})


def write_prompts(
    postings: DataFrame,
    extractions: DataFrame,
    output_dir: str,
    reading_limit: int | None = None,
) -> DataFrame:
    """Write one prompt per pending posting to a new directory as JSON Lines, and read them back."""
    prompts = build_prompts(get_pending_postings(postings, extractions), reading_limit)
    prompts.write.json(output_dir)
    return prompts.sparkSession.read.schema(prompts.schema).json(output_dir)
