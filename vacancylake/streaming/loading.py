"""Run the batch loads incrementally on search responses that landed since the last run.

URLs must stay unique indefinitely, which a watermark cannot guarantee. Deduplicating against the stored
postings instead also makes loading a replayed or redelivered response idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from vacancylake.jobs.daily import daily_run
from vacancylake.jobs.extract import Extractor
from vacancylake.jobs.ingest import ingest_postings
from vacancylake.jobs.model_refresh import refresh_daily_models
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.responses import POSTING_URL_PREFIX
from vacancylake.sources.warehouse import Warehouse
from vacancylake.streaming.drain import process_available_batches


def stream_ingest_postings(
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint_dir: str,
    url_prefix: str = POSTING_URL_PREFIX,
    storage_limit: int | None = None,
) -> None:
    """Append the postings in newly landed responses."""
    process_available_batches(
        landing.stream("search_responses"),
        checkpoint_dir,
        lambda responses, _: ingest_postings(
            landing, warehouse, responses, url_prefix, storage_limit
        ),
    )


def stream_daily_run(
    landing: LandingZone,
    warehouse: Warehouse,
    checkpoint_dir: str,
    extractor: Extractor | None = None,
    url_prefix: str = POSTING_URL_PREFIX,
    storage_limit: int | None = None,
) -> None:
    """Run all four daily pipeline stages on newly landed responses. No stage runs if there are none.

    Analytic tables are updated incrementally for each batch and rebuilt only when existing rows have changed.
    """

    def process_batch(responses: DataFrame, _batch_id: int) -> None:
        daily_run(
            landing,
            warehouse,
            extractor,
            responses,
            url_prefix,
            storage_limit,
            refresh_daily_models,
        )

    process_available_batches(
        landing.stream("search_responses"), checkpoint_dir, process_batch
    )
