"""Test that file reads and writes limit the rows held per task. All events are synthetic."""

from __future__ import annotations

from unittest import mock

from pyspark.sql import DataFrameWriter

from clickpath.functions.times import DAY
from tests import made_up
from tests.compare import DEMO_JOBS, assert_matches_sql


def test_ingest_uses_concurrent_writers_instead_of_sorting(spark, inputs):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_parquet(writer, path)

    data_dir = inputs(
        ga4_events=[made_up.event(made_up.NOON + day * DAY) for day in (0, 1, 0, 2, 1)]
    )
    with mock.patch.object(DataFrameWriter, "parquet", spy_parquet):
        assert_matches_sql(
            DEMO_JOBS["export_ingest"](spark, data_dir), "export_ingest", data_dir
        )
    assert min(writer_limits) > 3 and spark.conf.get(conf_key) == "0"


def test_session_reports_use_small_input_partitions_unless_overridden(spark, tmp_path):
    for n in range(12):
        made_up.write_file(
            tmp_path / f"ga4_events.parquet/{n}.parquet", [made_up.event(session=n)]
        )

    def count_scan_tasks(conf: dict) -> int:
        session = spark.newSession()
        for key, value in {"spark.sql.files.minPartitionNum": "1", **conf}.items():
            session.conf.set(key, value)
        assert (
            DEMO_JOBS["session_attribution_sources"](session, str(tmp_path)).count()
            == 48
        )
        return session.read.parquet(
            f"{tmp_path}/ga4_events.parquet"
        ).rdd.getNumPartitions()

    # Spark adds a 4 MB open cost per file (spark.sql.files.openCostInBytes).
    assert count_scan_tasks({}) == 3
    assert count_scan_tasks({"spark.sql.files.maxPartitionBytes": "1g"}) == 1


def test_attribution_sorts_each_campaign_tag_once(spark, inputs, capsys):
    events = [
        made_up.event(
            made_up.NOON + n // 2,
            params={"source": "s", "medium": "m", "campaign": "c"},
            traffic_source={"source": "ts", "medium": "tm", "name": "tc"},
            collected_traffic_source={
                "manual_source": f"s{9 - n}",
                "manual_medium": f"m{n}",
            },
            session_traffic_source_last_click={
                "manual_campaign": {"campaign_name": f"c{n}"}
            },
        )
        for n in range(4)
    ]
    data_dir = inputs(ga4_events=events)
    result_df = DEMO_JOBS["session_attribution_sources"](spark, data_dir)
    result_df.explain("formatted")
    assert capsys.readouterr().out.count(".manual_source") == 1
    assert_matches_sql(result_df, "session_attribution_sources", data_dir)
