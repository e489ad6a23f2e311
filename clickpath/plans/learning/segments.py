"""Visitor segmentation by shopping behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from clickpath.functions.times import SECOND
from clickpath.plans.common import load_sessions
from clickpath.plans.learning.fitting import save_model
from clickpath.settings import DEFAULT_SHOP, Shop
from clickpath.sources.scratch import resolve_output_folder, stage


def visitor_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    shop: Shop = DEFAULT_SHOP,
    segments: int = 5,
    seed: int = 1,
) -> DataFrame:
    """Cluster visitors with k-means on five log-transformed, standardised session metrics.

    The saved pipeline includes the scaler and centroids, so it can also segment new visitors.
    """
    visitors = stage(
        load_sessions(spark, data_dir, shop)
        .groupBy("user_id")
        .agg(
            count("*").alias("sessions"),
            F.sum("session_with_item_view").alias("view_sessions"),
            F.sum("session_with_adds_to_cart").alias("cart_sessions"),
            F.sum("session_with_purchase").alias("purchase_sessions"),
            F.sum(col("session_duration_micros") / SECOND).alias("total_seconds"),
        )
    )
    if visitors.isEmpty():
        return visitors.withColumn("segment", lit(0))
    feature_cols = visitors.columns[1:]
    log_exprs = ", ".join(f"log1p({name}) AS log_{name}" for name in feature_cols)
    model = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {log_exprs} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"log_{name}" for name in feature_cols], outputCol="point"
            ),
            StandardScaler(inputCol="point", outputCol="features", withMean=True),
            # The default solver fails when there are fewer distinct points than segments.
            KMeans(
                k=segments, seed=seed, tol=0.01, solver="row", predictionCol="segment"
            ),
        ]
    ).fit(visitors)
    save_model(spark, model, f"{resolve_output_folder(spark, out_dir)}/segment_model")
    return model.transform(visitors).select(*visitors.columns, "segment")
