import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tests.results import collect_unordered, collect_by_key, collect_ordered
from tests.rows import extraction, make_table_df, write_landing_files, posting
from vacancylake import files
from vacancylake.jobs.setup import add_missing_columns, init_warehouse
from vacancylake.session import get_checkpoint_root, create_literal_df
from vacancylake.sources.table import SchemaMismatchError, Table
from vacancylake.sources.warehouse import Warehouse, read_table

SCHEMA = "name string, amount bigint"


def make_amounts_df(spark, amounts_by_name):
    return create_literal_df(spark, amounts_by_name.items(), SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, key=["name"])


def test_read_has_snapshot_isolation(spark, table):
    table.append(make_amounts_df(spark, {"a": 1}))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("amount", F.col("amount") + 1))
    assert (collect_ordered(snapshot_df), collect_ordered(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_failed_write_commits_no_rows_or_metadata(spark, table):
    table.append(make_amounts_df(spark, {"a": 1}), step=1)
    failing_df = (
        spark.range(8)
        .filter(F.assert_true(F.col("id") < 7).isNull())
        .selectExpr("'b' AS name", "id AS amount")
    )
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df, step=2)
    assert (collect_ordered(table.read()), table.notes) == ([("a", 1)], {"step": 1})


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(
        SchemaMismatchError, match="amount is int, expected bigint; extra is int"
    ):
        table.append(spark.sql("SELECT 'a' AS name, 1 AS amount, 2 AS extra"))


def test_insert_new_adds_each_key_once(either_spark, tmp_path):
    table = Table(either_spark, str(tmp_path), SCHEMA, key=["name"])
    table.insert_new(make_amounts_df(either_spark, {"a": 1, None: 2}))
    incoming_df = make_amounts_df(either_spark, {"a": 9, None: 9, "b": 3})
    assert table.insert_new(incoming_df.union(incoming_df)).count == 1
    assert collect_by_key(table.read(), "name", "amount") == {"a": 1, None: 2, "b": 3}


def test_updates_rewrite_only_affected_files_and_reads_stay_scan_only(
    either_spark, tmp_path, capsys
):
    table = Table(either_spark, str(tmp_path / "100% a+b"), SCHEMA, key=["name"])
    table.append(
        either_spark.range(300, numPartitions=3).selectExpr(
            "concat('row ', id) AS name", "id AS amount"
        )
    )
    expected = {f"row {i}": i for i in range(300)}
    initial_files = set(table.read().inputFiles())

    for updates in ({"row 1": -1, None: 5}, {"row 1": -2, None: 6, "new": 7}, {}):
        table.upsert(make_amounts_df(either_spark, updates))
        expected |= updates
    assert len(initial_files & set(table.read().inputFiles())) == 2
    assert table.written_since(1).count() == 102 and not table.has_only_grown_since(1)

    table.remove(make_amounts_df(either_spark, {"row 250": expected.pop("row 250")}))
    assert collect_by_key(table.read(), "name", "amount") == expected
    assert len(initial_files & set(table.read().inputFiles())) == 1
    table.read().explain()
    assert not re.search("Exchange|Join|Union", capsys.readouterr().out)


def test_latest_version_is_found_without_directory_listing(table, monkeypatch):
    monkeypatch.delattr(files, "names_in")
    for version in range(1, 20):
        table.note(step=version)
        assert (table.version, table.notes) == (version, {"step": version})


def test_merge_aggregates_rows_by_key(either_spark, tmp_path):
    table = Table(either_spark, str(tmp_path), SCHEMA, key=["name"])
    table.merge(
        make_amounts_df(either_spark, {"a": 1, "b": 2, None: 3}),
        {"amount": F.sum("amount")},
    )
    incoming_df = make_amounts_df(either_spark, {"b": 10, "c": 20, None: 30})
    table.merge(incoming_df.union(incoming_df), {"amount": F.sum("amount")})
    assert collect_by_key(table.read(), "name", "amount") == {
        "a": 1,
        "b": 22,
        "c": 40,
        None: 63,
    }


def test_compaction_preserves_rows_and_reports_unused_folders(spark, table):
    table.append(make_amounts_df(spark, {"a": 1}))
    table.append(make_amounts_df(spark, {"b": 2}))
    table.compact()
    assert collect_by_key(table.read(), "name", "amount") == {"a": 1, "b": 2}
    assert len(table.read().inputFiles()) == 1
    assert [files.exists(spark, folder) for folder in table.unused_folders()] == [
        True,
        True,
    ]


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    path = str(tmp_path / "version.json")
    files.publish(spark, path, [b"fir", b"st"])
    with pytest.raises(FileExistsError):
        files.publish(spark, path, [b"second"])
    assert files.read_bytes(spark, path) == b"first"


def test_add_column_applies_default_to_existing_rows(spark, table):
    table.append(make_amounts_df(spark, {"old": 1}))
    assert table.add_column("flag", BooleanType(), "false")
    table.append(
        create_literal_df(
            spark, [("set", 2, True), ("unset", 3, None)], f"{SCHEMA}, flag boolean"
        )
    )
    assert not table.add_column("flag", BooleanType(), "true")
    assert collect_by_key(table.read(), "name", "flag") == {
        "old": False,
        "set": True,
        "unset": None,
    }
    assert collect_ordered(table.read().filter(~F.col("flag")), "name") == ["old"]


def test_legacy_extraction_schema_migration_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    legacy_df = make_table_df(spark, "processed_jobs", [extraction(1, 1)]).drop(
        "sponsors_visa", "contract_type"
    )
    warehouse.table("processed_jobs").replace(legacy_df)
    assert add_missing_columns(warehouse, "processed_jobs") == [
        "sponsors_visa",
        "contract_type",
    ]
    assert add_missing_columns(warehouse, "processed_jobs") == []
    assert collect_ordered(
        warehouse.processed_jobs.read(), "sponsors_visa", "contract_type"
    ) == [(False, None)]


def test_repeated_init_preserves_existing_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for posting_id in (1, 2):
        source = write_landing_files(
            tmp_path / f"source-{posting_id}",
            raw_jobs=[posting(posting_id)],
            processed_jobs=[],
            sponsor_register=[],
        )
        init_warehouse(warehouse, source)
    assert collect_ordered(warehouse.raw_jobs.read(), "id") == [1]
    assert Path(warehouse.folder, "analytics").is_dir()


def test_init_rejects_schema_mismatch_before_writing(spark, tmp_path):
    source = write_landing_files(
        tmp_path / "source", raw_jobs=[posting(1)], processed_jobs=[]
    )
    spark.range(1).write.parquet(f"{source}/sponsor_register.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(SchemaMismatchError, match="organisation is absent"):
        init_warehouse(warehouse, source)
    assert not warehouse.raw_jobs.exists()


def test_queries_and_trial_runs_see_updates_without_modifying_warehouse(
    spark, warehouse
):
    warehouse.raw_jobs.append(
        make_table_df(spark, "raw_jobs", map(posting, range(3_000)))
    )
    warehouse.raw_jobs.upsert(
        make_table_df(spark, "raw_jobs", [posting(1, title="Changed")])
    )
    trial_warehouse = Warehouse.trial(spark, warehouse.folder)
    trial_warehouse.raw_jobs.append(
        make_table_df(spark, "raw_jobs", [posting(-1, title="Added")])
    )

    expected_titles = Counter({"Data Engineer": 2_999, "Changed": 1})
    assert (
        collect_unordered(read_table(spark, warehouse.folder, "raw_jobs"), "title")
        == expected_titles
    )
    assert collect_unordered(
        trial_warehouse.raw_jobs.read(), "title"
    ) == expected_titles + Counter(["Added"])


def test_checkpoint_root_uses_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert str(tmp_path) in get_checkpoint_root(session)
