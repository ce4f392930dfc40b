"""Product recommendations based on families of co-purchased products.

Each purchase is a weighted vote for the customer's anchor, the most popular product they bought. A product joins
the family of the anchor whose vote share most exceeds chance. Customers are then recommended the best sellers of
the families they buy from, and the global best sellers. The cost is linear in the number of purchases:
neither product pairs nor a customer-product cross join is ever generated.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.analytics.products import distinct_skus
from tallyhouse.operators.facts import get_placed_orders
from tallyhouse.operators.joins import lookup_join, union_with_label
from tallyhouse.operators.picking import first_per_key, top_per_key
from tallyhouse.operators.running import RowNumber, TotalPerKey, with_running_values
from tallyhouse.scratch import materialize
from tallyhouse.sinks.tables import overwrite_table, write_report

# Weight of global popularity, relative to a combined weight of 1 for the families a customer buys from.
SHOP_WEIGHT = 0.3
# Pseudo-count added to each family's total, so that the top product of a tiny family isn't overrated.
FAMILY_PRIOR_PURCHASES = 50
# The guest email is a hot key that reads deep into every ranking, so ranks are partitioned in chunks of this size.
RANKS_PER_TASK = 1024


def recommend(
    events: DataFrame, cutoff: date, folder: str, places: int = 10
) -> DataFrame:
    """Write and return each customer's top ``places`` unpurchased products, based on purchases before ``cutoff``.

    A report counts the customers who later bought a recommendation, for the model and for a best-seller baseline.
    """
    purchases = materialize(
        get_placed_orders(events, "email", "items")
        .filter("email IS NOT NULL")
        .select("email", "occurred_at", explode(distinct_skus()).alias("sku"))
        .groupBy("email", "sku")
        .agg((F.min("occurred_at") < cutoff).alias("is_past")),
        "purchases",
    )
    train_purchases = purchases.filter("is_past").drop("is_past")
    test_purchases = purchases.filter("NOT is_past").drop("is_past")
    candidates = materialize(
        _score_candidates(
            train_purchases, _assign_product_families(train_purchases), places
        ),
        "offers",
    )
    scores = candidates.groupBy("email", "sku").agg(F.max("score").alias("score"))
    recommendations = top_per_key(
        scores, ["email"], [desc("score"), "sku"], places
    ).select("email", "position", "sku")
    output_df = overwrite_table(recommendations, f"{folder}/recommendations")

    best_sellers = top_per_key(
        candidates.filter("family IS NULL"), ["email"], ["place"], places
    )
    write_report(
        _count_hits(test_purchases, model=output_df, best_sellers=best_sellers),
        folder,
        "recommendations",
    )
    return output_df


def _assign_product_families(purchases: DataFrame) -> DataFrame:
    """Return each ``sku`` with its number of ``buyers``, its ``share`` of all purchases and its ``family``."""
    num_purchases = max(purchases.count(), 1)
    products = materialize(
        purchases.groupBy("sku").agg(
            count("*").alias("buyers"), (count("*") / num_purchases).alias("share")
        ),
        "products",
    )
    # Each customer's vote weights sum to 1, so the guest email counts no more than any other customer.
    anchors = (
        lookup_join(purchases, products, ["sku"])
        .groupBy("email")
        .agg(
            F.max(struct("share", "sku")).alias("anchor"),
            (1 / count("*")).alias("vote"),
        )
        .filter("vote < 1")
    )
    excess_vote_share = col("votes") / col("buyers") - col("anchor.share")
    votes = (
        lookup_join(purchases, anchors, ["email"], "inner")
        .filter("sku != anchor.sku")
        .groupBy("sku", "anchor")
        # Round so that floating-point summation order can't break ties.
        .agg(F.round(F.sum("vote"), 6).alias("votes"))
        .join(products, "sku")
        .select(
            "sku",
            col("anchor.sku").alias("leader"),
            excess_vote_share.alias("beyond_chance"),
        )
        .filter("beyond_chance > 0")
    )
    top_anchors = first_per_key(votes, ["sku"], [-col("beyond_chance"), "leader"])
    leaders = materialize(top_anchors.select("sku", "leader"), "leaders")
    # A leader may have a more popular leader of its own, so resolve one more hop.
    resolved = lookup_join(
        products.join(leaders, "sku", "left"),
        leaders.toDF("leader", "head"),
        ["leader"],
    )
    family = coalesce("head", "leader", "sku")
    return materialize(
        resolved.select("sku", "buyers", "share", family.alias("family")), "families"
    )


def _score_candidates(
    purchases: DataFrame, products: DataFrame, places: int
) -> DataFrame:
    """Return the unpurchased products that could rank in a customer's top ``places``, each with a ``score``.

    Scores increase with sales within each family and globally (the null family). It is therefore enough to read
    each ranking to a depth of ``places`` plus the customer's purchase count in that ranking.
    """
    family_and_global = explode(array("family", lit(None)))
    rankings = with_running_values(
        products.withColumn("family", family_and_global).withColumn(
            "fewer_buyers", -col("buyers")
        ),
        ["family"],
        ["fewer_buyers", "sku"],
        {"place": RowNumber(), "family_buyers": TotalPerKey("buyers")},
    )
    family_purchases = lookup_join(purchases, products, ["sku"]).withColumn(
        "family", family_and_global
    )
    purchase_counts = materialize(
        family_purchases.groupBy("email", "family").count(), "owned"
    )
    customer_totals = purchase_counts.filter("family IS NULL").select(
        "email", col("count").alias("all_owned")
    )
    affinity = when(isnull("family"), 0).otherwise(col("count") / col("all_owned"))
    chunk_start = col("first_place")
    max_rank = col("count") + places
    chunk_ranks = sequence(
        chunk_start, least(chunk_start + RANKS_PER_TASK - 1, max_rank)
    )
    candidate_ranks = (
        lookup_join(purchase_counts, customer_totals, ["email"])
        .withColumn(
            "first_place", explode(sequence(lit(1), max_rank, lit(RANKS_PER_TASK)))
        )
        .repartition("email", "family", chunk_start)
        .select(
            "email",
            "family",
            affinity.alias("taste"),
            explode(chunk_ranks).alias("place"),
        )
    )
    share_of_family = col("buyers") / (col("family_buyers") + FAMILY_PRIOR_PURCHASES)
    score = col("taste") * share_of_family + SHOP_WEIGHT * col("share")
    return (
        lookup_join(
            candidate_ranks,
            materialize(rankings, "charts"),
            ["family", "place"],
            "inner",
        )
        .join(purchases, ["email", "sku"], "left_anti")
        .select("email", "sku", "family", "place", score.alias("score"))
    )


def _count_hits(test_purchases: DataFrame, **recommendations: DataFrame) -> DataFrame:
    """Count, for each method, the customers who later bought a product it recommended to them."""
    hits = union_with_label("method", recommendations).join(
        test_purchases, ["email", "sku"], "left_semi"
    )
    customers = hits.select("method", "email").distinct()
    return customers.agg(
        *(
            count_if(col("method") == method).alias(f"{method}_hits")
            for method in recommendations
        )
    )
