"""Product affinity: products that are viewed or purchased together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, struct

from clickpath.functions.values import has_session_keys, is_valid_id
from clickpath.operators.baskets import mine_association_rules
from clickpath.operators.cooccurrence import top_cooccurring_items
from clickpath.plans.common import load_item_lines
from clickpath.schemas import SESSION_KEY
from clickpath.settings import DEFAULT_SHOP, Shop


def products_viewed_together(
    spark: SparkSession, data_dir: str, *, shop: Shop = DEFAULT_SHOP, top: int = 10
) -> DataFrame:
    """List, for each product, the ``top`` products most often viewed in the same session."""
    views = load_item_lines(spark, data_dir, shop, "view_item")
    session_items = views.filter(has_session_keys() & is_valid_id("item_id")).select(
        struct(*SESSION_KEY).alias("group"), col("item_id").alias("item")
    )
    return top_cooccurring_items(session_items, top).toDF(
        "item_id", "item_rank", "other_item_id", "sessions", "lift"
    )


def frequent_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    shop: Shop = DEFAULT_SHOP,
    min_support: float = 0.003,
    min_baskets: int = 2,
) -> DataFrame:
    """Mine association rules from itemsets of two or three products purchased together."""
    lines = load_item_lines(spark, data_dir, shop, "purchase")
    basket_items = lines.filter(
        is_valid_id("transaction_id") & is_valid_id("item_id")
    ).select(col("transaction_id").alias("basket"), col("item_id").alias("item"))
    rules = mine_association_rules(basket_items, min_support, min_baskets)
    return rules.withColumn("antecedent", array_join("antecedent", ","))
