"""Queries on the sponsor register, its history and postings from registered employers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.jobs import sponsors as sponsor_jobs
from vacancylake.jobs.register_history import update_register_history
from vacancylake.plans import sponsors
from vacancylake.queries import inputs
from vacancylake.sources.landing import LandingZone
from vacancylake.sources.register import Snapshot, list_snapshots
from vacancylake.sources.warehouse import Warehouse, read_table


def refresh_sponsor_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the register with the latest successful download and return its rows."""
    warehouse = Warehouse.trial(spark, data_dir, ["sponsor_register"])
    return sponsor_jobs.refresh_register(LandingZone(spark, data_dir), warehouse).rows


def sync_sponsor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match postings to the reloaded register and return each flag and whether it was newly set."""
    warehouse = Warehouse.trial(spark, data_dir, ["raw_jobs", "sponsor_register"])
    _, flagged = sponsor_jobs.sync_sponsor_flags(
        LandingZone(spark, data_dir), warehouse
    )
    newly_flagged = flagged.rows.select("id", F.lit(True).alias("newly_flagged"))
    postings = warehouse.raw_jobs.read().select("id", "company", "on_sponsor_register")
    return postings.join(newly_flagged, "id", "left").fillna({"newly_flagged": False})


def register_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings by whether their employer is on the stored register."""
    return sponsors.register_summary(*_read_postings_and_register(spark, data_dir))


def posting_sponsor_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visa routes and licence ratings of each posting's employer."""
    return sponsors.posting_sponsor_routes(
        *_read_postings_and_register(spark, data_dir)
    )


def visa_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jobs at Skilled Worker sponsors that pay enough for a visa and do not refuse one."""
    postings, register = _read_postings_and_register(spark, data_dir)
    return sponsors.visa_shortlist(
        postings, inputs.extractions(spark, data_dir), register
    )


def sponsor_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched employers to register entries that differ by a legal suffix or a typo."""
    return sponsors.sponsor_near_matches(*_read_postings_and_register(spark, data_dir))


def register_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organisations added, removed or with licence changes between consecutive snapshots."""
    return sponsors.register_changes(*_read_records_and_snapshots(spark, data_dir))


def register_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each organisation was on the register."""
    return update_register_history(
        LandingZone(spark, data_dir), Warehouse.empty_trial(spark)
    )


def sponsor_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each posting's employer was licensed at load time and whether it still is."""
    return sponsors.sponsor_status_as_of(
        inputs.postings(spark, data_dir), *_read_records_and_snapshots(spark, data_dir)
    )


def _read_postings_and_register(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.postings(spark, data_dir), read_table(
        spark, data_dir, "sponsor_register"
    )


def _read_records_and_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[Snapshot]]:
    landing = LandingZone(spark, data_dir)
    return landing.read("register_records"), list_snapshots(
        landing.read("register_downloads")
    )
