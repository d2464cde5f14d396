"""Export warehouse rows to the landing directory that the streams use as a file source."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake import schemas
from vacancylake.operators.joins import fetch_by_id, prefilter_for_join
from vacancylake.operators.ranking import last_per_key
from vacancylake.operators.staging import materialize_with_metrics
from vacancylake.plans.postings import has_description
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.warehouse import Warehouse

# An updated posting is emitted again with a higher ``revision`` and its previous values in ``replaces``.
# ``state`` is a hash of the attributes the streams use. All three columns are null for plain posting files.
FEED_POSTINGS_SCHEMA = f"""{schemas.RAW_JOBS},
    revision bigint, state bigint, replaces struct<scraped_at timestamp_ntz, on_sponsor_register boolean>
"""


class ChangeFeed(LandingZone):
    """A landing zone containing a warehouse's extractions and the revision history of its postings."""

    def schema(self, name: str) -> str:
        return FEED_POSTINGS_SCHEMA if name == "raw_jobs" else super().schema(name)

    def catch_up(self, warehouse: Warehouse) -> None:
        """Append new and updated rows to the feed.

        Only files written since the last call are scanned. Their rows are compared with those already in
        the feed, so retrying an interrupted call does not emit duplicates.
        """
        self.create()
        progress = Warehouse(self.spark, self.folder).progress("feed")
        for name in ("raw_jobs", "processed_jobs"):
            table = warehouse.base_table(name)
            synced_version = progress.notes.get(name, 0)
            version = table.version
            if version != synced_version:
                source_df = table.written_since(synced_version)
                feed_df = fetch_by_id(self.read(name), source_df)
                self.add(
                    name,
                    (
                        _get_changed_rows(source_df, feed_df, version)
                        if name == "raw_jobs"
                        else _get_new_rows(source_df, feed_df)
                    ),
                )
                progress.note(**{name: version})


def _get_new_rows(source_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    return source_df.join(feed_df, "id", "left_anti")


def _get_changed_rows(
    source_df: DataFrame, feed_df: DataFrame, revision: int
) -> DataFrame:
    retraction_cols = ["scraped_at", "on_sponsor_register"]
    state_hash = F.xxhash64(
        F.struct("url", "title", "company", *retraction_cols, has_description()).cast(
            "string"
        )
    )
    prior_revisions = feed_df.select(
        "id",
        "revision",
        F.col("state").alias("fed_state"),
        F.struct(*retraction_cols).alias("replaces"),
    )
    changes = materialize_with_metrics(
        source_df.select("id", state_hash.alias("state"))
        .join(last_per_key(prior_revisions, ["id"], ["revision"]), "id", "left")
        .filter(~F.col("state").eqNullSafe(F.col("fed_state")))
        .select(
            "id", F.lit(revision).cast("bigint").alias("revision"), "state", "replaces"
        )
    )
    return prefilter_for_join(source_df, changes, ["id"]).join(
        changes.join_side(), "id"
    )


def split_into_batches(
    df: DataFrame, time_col: str, num_batches: int
) -> list[DataFrame]:
    """Split a DataFrame into ``num_batches`` consecutive time ranges with roughly equal row counts.

    Landing them one at a time backfills a stream in batches of a manageable size. Rows with equal
    timestamps stay in the same batch, preserving event-time order across batches.
    """
    seconds = F.timestamp_diff(
        "SECOND", F.lit("2000-01-01").cast("timestamp_ntz"), F.col(time_col)
    )
    quantiles = [i / num_batches for i in range(num_batches)]
    lower_bounds = (
        df.agg(F.percentile_approx(seconds, quantiles)).first()[0] or [0] * num_batches
    )
    return [
        df.filter((seconds >= start) & (seconds < end))
        for start, end in pairwise([-(2**62), *lower_bounds[1:], 2**62])
    ]
