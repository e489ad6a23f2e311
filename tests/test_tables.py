from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from clickpath import schemas
from clickpath.sources import tables
from clickpath.sources.scratch import (
    RollingStage,
    get_shared_folder,
    stage,
    temporary_stages,
)
from clickpath.sources.tables import DuplicateKeyError, Table
from tests.compare import assert_same_rows
from tests.made_up import event, frame

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
FRIDAY = date(2025, 3, 7)
SCHEMA = {"id": "string", "day": "date", "value": "int"}
INITIAL_ROWS = [("a", MONDAY, 1), ("b", MONDAY, 2), ("c", TUESDAY, 3), (None, None, 4)]


@pytest.fixture
def rows(spark):
    return lambda *values: frame(
        spark, [dict(zip(SCHEMA, row)) for row in values], SCHEMA
    )


@pytest.fixture
def reopen(spark, out):
    return lambda: Table(spark, out, ["day"], ["id"])


@pytest.fixture
def table(reopen, rows):
    return reopen().overwrite(rows(*INITIAL_ROWS), step=1)


def test_table_round_trips_rows_and_metadata(table, reopen):
    assert_same_rows(reopen().read().collect(), INITIAL_ROWS)
    assert reopen().read().columns == list(SCHEMA)
    assert reopen().notes == {"step": 1}


def test_upsert_moves_rows_and_preserves_unaffected_partitions(table, rows):
    monday_folders = [
        folder for folder in table.folders if folder.endswith(str(MONDAY))
    ]
    table.upsert(rows(("c", FRIDAY, 30), (None, FRIDAY, 40), ("d", FRIDAY, 5)))
    upserted_rows = [("c", FRIDAY, 30), (None, FRIDAY, 40), ("d", FRIDAY, 5)]
    assert_same_rows(table.read().collect(), INITIAL_ROWS[:2] + upserted_rows)
    assert table.partitions == {f"day={MONDAY}", f"day={FRIDAY}"}
    assert set(monday_folders) < set(table.folders)
    assert len(table.unused_folders()) == 2


def test_upsert_with_duplicate_keys_is_not_committed(table, rows, reopen):
    with pytest.raises(DuplicateKeyError):
        table.upsert(rows(("x", MONDAY, 1), ("x", FRIDAY, 2)), step=2)
    assert_same_rows(reopen().read().collect(), INITIAL_ROWS)
    assert reopen().notes == {"step": 1}


def test_failed_write_does_not_create_table(rows, reopen):
    with pytest.raises(PySparkException):
        reopen().overwrite(
            rows(*INITIAL_ROWS).withColumn("value", raise_error("lost").cast("int"))
        )
    assert not reopen().exists
    with pytest.raises(FileNotFoundError):
        reopen().read()


def test_self_overwrite_keeps_previous_snapshot_readable(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter(col("value") > 3))
    assert table.read().count() == 1
    assert_same_rows(snapshot_df.collect(), INITIAL_ROWS)


def test_write_from_stale_snapshot_is_rejected(table, rows, reopen):
    reopen().append(rows(("d", FRIDAY, 5)))
    with pytest.raises(FileExistsError):
        table.append(rows(("e", FRIDAY, 6)))


def test_repeated_appends_are_compacted(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PARTITION", 2)
    new_rows = [(name, MONDAY, 0) for name in "xyz"]
    for row in new_rows:
        table.append(rows(row))
        assert sum(folder.endswith(str(MONDAY)) for folder in table.folders) <= 2
    assert_same_rows(table.read().collect(), INITIAL_ROWS + new_rows)


def test_enforce_schema_reports_all_errors_and_allows_extra_fields(spark):
    export_df = frame(spark, [event()])
    extended_df = export_df.withColumn(
        "geo", col("geo").withField("continent", lit("x"))
    )
    assert schemas.enforce_schema(extended_df, schemas.SHARD, "shard").columns == list(
        schemas.SHARD
    )
    invalid_df = export_df.drop("login_id").withColumn(
        "geo", col("geo").withField("city", lit(1))
    )
    with pytest.raises(
        schemas.SchemaError, match="login_id is missing; geo.city is int"
    ):
        schemas.enforce_schema(invalid_df, schemas.SHARD, "shard")


def get_first_input_file(staged_df) -> Path:
    return Path(staged_df.inputFiles()[0].removeprefix("file:"))


def test_staged_files_are_deleted_when_no_longer_needed(spark):
    persistent_file = get_first_input_file(stage(spark.range(3)))
    with temporary_stages():
        rolling_stage = RollingStage()
        first_df = rolling_stage(spark.range(3))
        second_df = rolling_stage(first_df.filter("id > 0"))
        assert not get_first_input_file(first_df).exists() and second_df.count() == 2
    assert not get_first_input_file(second_df).exists()
    assert persistent_file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
