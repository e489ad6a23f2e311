"""Identity resolution across cookies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from clickpath.operators.graphs import find_component_roots
from clickpath.operators.joins import attach
from clickpath.sources.inputs import read_export
from clickpath.sources.scratch import stage


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cookies into people or households, linking them transitively by shared accounts.

    The cluster ID is the minimum cookie ID. A cookie with no sign-ins forms its own cluster.
    """
    export = read_export(spark, data_dir).filter(col("user_pseudo_id").isNotNull())
    sign_ins = export.select("user_pseudo_id", nullif("login_id", lit("")))
    clusters = cluster_cookies(sign_ins.toDF("cookie", "account"))
    return clusters.withColumnRenamed("cookie", "user_pseudo_id")


def cluster_cookies(sign_ins: DataFrame) -> DataFrame:
    """Assign each ``cookie`` to a cluster using ``account``, which is null when not signed in.

    An account's cookies are each linked to its minimum cookie ID, which represents the account.
    """
    links = stage(sign_ins.distinct())
    signed_in = links.filter(col("account").isNotNull())
    accounts = signed_in.groupBy("account").agg(F.min("cookie").alias("low"))
    edges = attach(signed_in, accounts, ["account"]).select(
        col("cookie").alias("high"), "low"
    )
    roots = find_component_roots(edges.filter(col("high") > col("low")))
    cookies = stage(
        links.select("cookie", lit(0).alias("stands_for"))
        .union(accounts.select("low", lit(1)))
        .groupBy("cookie")
        .agg(F.sum("stands_for").alias("stands_for"))
        .join(roots.toDF("cookie", "root"), "cookie", "left")
        .select("cookie", coalesce("root", "cookie").alias("cluster_id"), "stands_for")
    )
    cluster_sizes = cookies.groupBy("cluster_id").agg(
        count("*").alias("cookies"), F.sum("stands_for").alias("accounts")
    )
    return attach(cookies.drop("stands_for"), cluster_sizes, ["cluster_id"])
