"""Product analytics: sales, refund rates and market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    product,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.money import round_to_cents
from tallyhouse.functions.times import month_of
from tallyhouse.functions.vocabulary import has_kind, has_known_order, is_creation
from tallyhouse.operators.cooccurrence import count_neighbours, page_rank
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.normalize import sound
from tallyhouse.operators.picking import top_per_key
from tallyhouse.scratch import materialize


def distinct_skus() -> Column:
    """Return the distinct non-null SKUs in ``items``."""
    return array_distinct(array_compact("items.sku"))


def line_items(events: DataFrame) -> DataFrame:
    """Explode valid creation and refund events into line items. An event without items yields a row at position 0."""
    return (
        sound(events.filter(is_creation() | has_kind("refund")), "order_id", "items")
        .select("*", posexplode_outer("items").alias("index", "item"))
        .select(
            "event_id",
            coalesce(col("index") + 1, lit(0)).alias("position"),
            when(is_creation(), "order").otherwise("refund").alias("kind"),
            "order_id",
            "item.*",
            (col("item.qty") * col("item.price")).alias("line_total"),
        )
    )


def top_skus_by_region(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top SKUs by revenue per month and region, counting only items with a quantity and price."""

    def is_priced(item: Column) -> Column:
        return (
            item["sku"].isNotNull()
            & item["qty"].isNotNull()
            & item["price"].isNotNull()
        )

    # Counting only a SKU's first line in each order gives a distinct order count without shuffling order ids.
    is_first_line = array_position("skus", col("item.sku")) == col("index") + 1
    sales = (
        get_placed_orders(events, "region", "items")
        .select(
            month_of("occurred_at").alias("month"),
            "region",
            F.filter("items", is_priced).alias("items"),
        )
        .withColumn("skus", col("items.sku"))
        .select("month", "region", "skus", posexplode("items").alias("index", "item"))
        .groupBy("month", "region", "item.sku")
        .agg(
            F.sum("item.qty").alias("units"),
            round_to_cents(F.sum(col("item.qty") * col("item.price"))).alias(
                "revenue_ngn"
            ),
            count_if(is_first_line).alias("orders"),
        )
    )
    top_skus = top_per_key(
        sales, ["month", "region"], [desc("revenue_ngn"), "sku"], top_n
    )
    return top_skus.select(
        "month", "region", "position", "sku", "units", "revenue_ngn", "orders"
    )


def refund_rates(events: DataFrame) -> DataFrame:
    """Compute the share of each SKU's orders in which it was refunded, at item level or with the whole order."""
    # A refund without items covers the whole order and is represented by a null SKU.
    refunded_skus = when(size("items") == 0, array(lit(None))).otherwise(
        distinct_skus()
    )
    refunded = materialize(
        sound(events.filter(has_kind("refund")), "order_id", "items")
        .filter(has_known_order())
        .select("order_id", explode(refunded_skus).alias("sku"))
        .distinct(),
        "refunded",
    )
    return (
        get_placed_orders(events, "items")
        .join(
            refunded.filter("sku IS NULL").select("order_id", lit(True).alias("whole")),
            "order_id",
            "left",
        )
        .select("order_id", "whole", explode(distinct_skus()).alias("sku"))
        .join(refunded.withColumn("named", lit(True)), ["order_id", "sku"], "left")
        .groupBy("sku")
        .agg(
            count("*").alias("orders"),
            count("named").alias("item_refunds"),
            count("whole").alias("whole_refunds"),
            count_if(col("named") | col("whole")).alias("refunded_orders"),
        )
        .withColumn("refund_rate", col("refunded_orders") / col("orders"))
    )


def baskets(events: DataFrame) -> DataFrame:
    """Return the distinct ``skus`` of each placed order, excluding empty baskets."""
    return (
        get_placed_orders(events, "items")
        .select(distinct_skus().alias("skus"))
        .filter("size(skus) > 0")
    )


def frequent_sku_sets(
    events: DataFrame, min_support: float = 0.002, min_baskets: int = 5
) -> DataFrame:
    """Mine frequent itemsets of two or more SKUs; ``lift`` is support relative to that expected under independence."""
    order_baskets = materialize(baskets(events), "baskets")
    basket_count = max(order_baskets.count(), 1)
    min_count = max(math.ceil(basket_count * Fraction(str(min_support))), min_baskets)
    # FPGrowth rounds minSupport * basket_count up, so subtracting 0.5 makes the threshold exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="skus", minSupport=min((min_count - 0.5) / basket_count, 1.0)
    )
    raw_itemsets = fp_growth.fit(
        order_baskets if min_count <= basket_count else order_baskets.limit(0)
    ).freqItemsets
    itemsets = materialize(
        raw_itemsets.withColumn("support", col("freq") / basket_count), "sku-sets"
    )
    singletons = itemsets.filter("size(items) = 1").select(
        get("items", 0).alias("sku"), col("support").alias("own")
    )
    return (
        itemsets.filter("size(items) > 1")
        .withColumn("sku", explode("items"))
        .join(singletons, "sku")
        .groupBy("items", "freq", "support")
        .agg(product("own").alias("by_chance"))
        .select(
            array_join(sort_array("items"), ",").alias("skus"),
            size("items").alias("sku_count"),
            col("freq").alias("baskets"),
            "support",
            (col("support") / col("by_chance")).alias("lift"),
        )
    )


def copurchase_rank(events: DataFrame) -> DataFrame:
    """Compute each SKU's PageRank and neighbour count in the co-purchase graph.

    Generated basket and node ids are materialized before use so that task retries can't change them.
    """
    row_id = monotonically_increasing_id()
    distinct_baskets = (
        baskets(events)
        .groupBy(sort_array("skus").alias("skus"))
        .agg(count("*").alias("weight"))
    )
    indexed_baskets = materialize(
        distinct_baskets.withColumn("basket", row_id), "baskets"
    )
    basket_skus = indexed_baskets.select(
        "basket", "weight", explode("skus").alias("sku")
    )
    nodes = materialize(
        basket_skus.select("sku").distinct().withColumn("node", row_id), "skus"
    )
    nodes_by_basket = lookup_join(basket_skus, nodes, ["sku"]).groupBy(
        "basket", "weight"
    )
    groups = materialize(
        nodes_by_basket.agg(collect_list("node").alias("members")).drop("basket"),
        "groups",
    )
    return (
        page_rank(nodes, groups)
        .join(count_neighbours(groups), "node")
        .select("sku", "neighbours", "score")
    )
