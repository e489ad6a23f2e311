"""Process account erasure requests while preserving other users' data on shared devices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, every, lit

from clickpath.operators.joins import attach
from clickpath.sources.inputs import read_export, read_input
from clickpath.sources.scratch import resolve_output_folder, stage, temporary_stages
from clickpath.sources.tables import Table

# Maps each table with personal data to its (cookie id column, partition columns).
PERSONAL_DATA_TABLES = {
    "ga4_events": ("user_pseudo_id", ["shard_date"]),
    "ga4_intraday": ("user_pseudo_id", ["shard_date"]),
    "stored_sessions": ("user_id", ["date_ist"]),
    "stored_users": ("user_id", []),
}


class IncompleteErasureError(RuntimeError):
    """Raised when a table still contains rows that should have been erased."""


def visitor_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase the accounts in ``erasure_requests`` and the cookies linked exclusively to them."""
    return erase_accounts(
        read_input(spark, data_dir, "erasure_requests"), data_dir, out_dir
    )


def erase_accounts(
    requests: DataFrame, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase each requested ``login_id`` from working copies of the personal data tables.

    An account's rows are deleted wherever they occur. All rows for a cookie are deleted only if
    every account ever linked to it is requested. The copies are stored in ``erased`` and the inputs
    are never modified. Later runs update the copies, rewriting only the affected partitions; see
    ``Table.clean_up`` for how superseded files are handled. Returns row counts per table and
    cookie, before and after erasure.
    """
    spark = requests.sparkSession
    folder = f"{resolve_output_folder(spark, out_dir)}/erased"
    targets = {
        name: Table(spark, f"{folder}/{name}", partition_by)
        for name, (_, partition_by) in PERSONAL_DATA_TABLES.items()
    }
    current = {
        name: target.read() if target.exists else _read_original(spark, data_dir, name)
        for name, target in targets.items()
    }
    counts_before = stage(_count_rows_per_cookie(current, "rows_before"))
    with temporary_stages():
        accounts = stage(
            requests.select("login_id").filter(col("login_id") != "").distinct()
        )
        # Erasure removes cookie-to-account links, so persist the cookies until all tables are done.
        pending = Table(spark, f"{folder}/pending_cookies")
        pending.append(
            _find_exclusive_cookies(
                accounts, current["ga4_events"], current["ga4_intraday"]
            )
        )
        cookies = stage(pending.read().distinct())
        for name, target in targets.items():
            _erase_and_verify(
                target,
                current[name],
                cookies.toDF(PERSONAL_DATA_TABLES[name][0]),
                accounts,
            )
        pending.drop(pending.partitions).clean_up()
    counts_after = _count_rows_per_cookie(
        {name: target.read() for name, target in targets.items()}, "rows_after"
    )
    return attach(
        counts_before, counts_after, ["table_name", "user_id"], "left"
    ).fillna(0)


def _read_original(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    if table_name == "ga4_events":
        return read_export(spark, data_dir)
    return read_input(spark, data_dir, table_name)


def _find_exclusive_cookies(accounts: DataFrame, *exports: DataFrame) -> DataFrame:
    """Return the cookies that are linked only to the given accounts."""
    id_pairs = reduce(
        DataFrame.union, (df.select("user_pseudo_id", "login_id") for df in exports)
    )
    links = id_pairs.dropna().filter(col("login_id") != "").distinct()
    return (
        attach(links, accounts.withColumn("requested", lit(True)), ["login_id"], "left")
        .groupBy("user_pseudo_id")
        .agg(every(col("requested").isNotNull()).alias("is_erased"))
        .filter("is_erased")
        .select("user_pseudo_id")
    )


def _erase_and_verify(
    target: Table, source: DataFrame, *ids_to_erase: DataFrame
) -> None:
    """Write ``source`` without rows matching any of ``ids_to_erase``, then verify none remain."""
    id_dfs = [ids for ids in ids_to_erase if ids.columns[0] in source.columns]

    def drop_matches(df: DataFrame) -> DataFrame:
        return reduce(lambda acc, ids: acc.join(ids, ids.columns, "anti"), id_dfs, df)

    def find_matches(df: DataFrame) -> DataFrame:
        return reduce(
            DataFrame.unionByName, (df.join(ids, ids.columns, "semi") for ids in id_dfs)
        )

    if not target.exists:
        target.overwrite(drop_matches(source).select(source.columns))
    elif partitions := target.partitions_of(find_matches(source)):
        target.swap(
            partitions, drop_matches(target.read(partitions)).select(source.columns)
        )
    if not find_matches(target.read()).isEmpty():
        raise IncompleteErasureError(target.path)
    target.clean_up()


def _count_rows_per_cookie(
    tables: dict[str, DataFrame], count_column: str
) -> DataFrame:
    cookie_dfs = (
        tables[name].select(lit(name), PERSONAL_DATA_TABLES[name][0]) for name in tables
    )
    combined = reduce(DataFrame.union, cookie_dfs).toDF("table_name", "user_id")
    return combined.groupBy("table_name", "user_id").agg(count("*").alias(count_column))
