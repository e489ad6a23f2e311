"""Helpers for comparing Spark results against DuckDB reference queries."""

from __future__ import annotations

import math
import os
from datetime import date, timedelta
from functools import cache

import duckdb
from pyspark.sql import DataFrame

from clickpath import schemas, sql
from clickpath.functions.times import DAY
from clickpath.jobs import JOBS
from clickpath.plans import demo
from clickpath.sources.inputs import INPUT_SCHEMAS, input_path
from tests.made_up import to_epoch_micros

# All jobs, configured with the dates that their reference queries assume.
DEMO_JOBS = {name: getattr(demo, name, job) for name, job in JOBS.items()}

CARRY_OVER_COLUMNS = [
    "session_start_ts",
    "date_ist",
    *(name for name in schemas.SESSIONS if "_with_" in name or name.endswith("_value")),
]

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        if os.path.exists(path := input_path(data_dir, table)):
            connection.read_parquet(path).create_view(table)
    return connection


@cache
def _run_reference_sql(
    name: str, data_dir: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    result = connect(data_dir).sql(sql.build_statement(name))
    types = [_SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types]
    return list(zip(result.columns, types)), result.fetchall()


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    """Return the rows of the named reference query as dictionaries."""
    columns, rows = _run_reference_sql(name, data_dir)
    return [dict(zip(dict(columns), row)) for row in rows]


def simulate_daily_runs(
    data_dir: str, first: date, last: date, as_delivered=False
) -> list[tuple]:
    """Simulate sequential daily runs in memory and return the resulting session rows.

    With ``as_delivered``, the table starts empty, each run reads only shards dated before it,
    and the first run backfills every day in those shards.
    """
    connection = connect(data_dir)

    def fetch_sessions(query):
        return [
            dict(zip(schemas.SESSIONS, row)) for row in connection.sql(query).fetchall()
        ]

    history_query = (
        "SELECT * FROM stored_sessions ORDER BY session_end_ts, session_start_ts DESC"
    )
    sessions = {
        (row["user_id"], row["ga_session_id"]): row
        for row in fetch_sessions(history_query)
    }
    if as_delivered:
        sessions.clear()
    connection.sql("CREATE TABLE whole_export AS SELECT * FROM ga4_events")
    for run_date in (first + timedelta(n) for n in range((last - first).days + 1)):
        cutoff_ts = to_epoch_micros(f"{run_date} 00:00")
        event_filter = f"event_timestamp >= {cutoff_ts - 3 * DAY} AND event_timestamp < {cutoff_ts}"
        if as_delivered:
            event_filter = (
                f"shard_date < '{run_date}' AND ({run_date == first} OR {event_filter})"
            )
        connection.table("whole_export").filter(event_filter).create_view("ga4_events")
        for row in fetch_sessions(sql.build_statement("new_sessions")):
            key = (row["user_id"], row["ga_session_id"])
            if key in sessions and (run_date - sessions[key]["date_ist"]).days in (
                3,
                4,
            ):
                row.update({name: sessions[key][name] for name in CARRY_OVER_COLUMNS})
                row["session_duration_micros"] = (
                    row["session_end_ts"] - row["session_start_ts"]
                )
            sessions[key] = row
    return [tuple(row.values()) for row in sessions.values()]


def assert_matches_sql(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result matches the reference query's columns, types and rows."""
    columns, rows = _run_reference_sql(name, data_dir)
    assert result.dtypes == columns
    assert_same_rows(result.collect(), rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal in any order, with a float tolerance for summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (i, value) for i, value in enumerate(row) if isinstance(value, float)
    ]


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
