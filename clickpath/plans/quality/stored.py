"""Data quality checks on the stored session and user tables, to run before merging into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, when

from clickpath import schemas
from clickpath.functions.times import local_date
from clickpath.functions.values import matching_names
from clickpath.operators.joins import attach
from clickpath.operators.sessions import KEY_EVENTS, session_duration
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.inputs import read_input
from clickpath.sources.tables import publish

# Key checks map to their key columns and count distinct failing keys; row checks count rows.
KEY_CHECKS = {
    "session_key_repeated": SESSION_KEY,
    "session_key_conflicting": SESSION_KEY,
    "user_repeated": ["user_id"],
}
ROW_CHECKS = (
    "user_without_session",
    "wrong_duration",
    "wrong_date",
    "value_without_flag",
)


def stored_tables_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Count uniqueness, referential integrity and consistency failures, and write invalid rows."""
    sessions = read_input(spark, data_dir, "stored_sessions")
    users = read_input(spark, data_dir, "stored_users")
    invalid_rows = find_invalid_sessions(sessions, shop).unionByName(
        find_invalid_users(users, sessions), allowMissingColumns=True
    )
    published = publish(invalid_rows, out_dir, "stored_table_faults")
    check = col("check_name")
    is_session_key_check = check.isin(
        [name for name, key in KEY_CHECKS.items() if key == SESSION_KEY]
    )
    key_counts = published.groupBy(
        check, "user_id", when(is_session_key_check, col("ga_session_id"))
    ).count()
    weight = when(check.isin(*KEY_CHECKS), 1).otherwise(col("count"))
    check_names = lit([*KEY_CHECKS, *ROW_CHECKS])
    zero_counts = spark.range(1, numPartitions=1).select(explode(check_names), lit(0))
    weights = key_counts.select(check, weight.alias("weight")).union(zero_counts)
    return weights.groupBy(check).agg(F.sum("weight").alias("failures"))


def find_invalid_sessions(sessions: DataFrame, shop: Shop) -> DataFrame:
    """Return each session row once per failed check, labelled with ``check_name``."""
    duplicate_keys = (
        sessions.groupBy(*schemas.SESSIONS)
        .count()
        .groupBy(*SESSION_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
        .filter(col("copies") > 1)
    )
    stored_duration = col("session_duration_micros")
    missing_flag_conditions = [
        col(value_col).isNotNull() & (col(flag_col) == 0)
        for flag_col, value_col in KEY_EVENTS.values()
        if value_col
    ]
    failed_check = _explode_failed_checks(
        session_key_repeated=col("copies") > 1,
        session_key_conflicting=col("versions") > 1,
        wrong_duration=(stored_duration < 0) | (stored_duration != session_duration()),
        wrong_date=col("date_ist") != local_date(col("session_start_ts"), shop),
        value_without_flag=greatest(*missing_flag_conditions),
    )
    return attach(sessions, duplicate_keys, SESSION_KEY, "left").select(
        failed_check, *schemas.SESSIONS
    )


def find_invalid_users(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return each user row once per failed check, labelled with ``check_name``."""
    duplicate_keys = users.groupBy("user_id").count().filter(col("count") > 1)
    session_keys = sessions.select(
        *SESSION_KEY, lit(True).alias("has_session")
    ).distinct()
    failed_check = _explode_failed_checks(
        user_repeated=col("count") > 1, user_without_session=col("has_session").isNull()
    )
    joined = attach(
        attach(users, duplicate_keys, ["user_id"], "left"),
        session_keys,
        SESSION_KEY,
        "left",
    )
    return joined.select(failed_check, *schemas.USERS)


def _explode_failed_checks(**checks: Column) -> Column:
    return explode(matching_names(**checks)).alias("check_name")
