"""Market basket analysis.

A basket is the set of stock codes sold under one invoice number. Lines with a null invoice number
or stock code are excluded, quantities are ignored, and baskets of every size are included.
"""

import math
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components, page_rank
from tillroll.operators.joins import skew_safe_join
from tillroll.operators.overlap import item_sizes, build_memberships, overlapping_pairs
from tillroll.workspace import materialise


def basket_members(sales: DataFrame) -> DataFrame:
    """Return the baskets as (``group``, ``item``) rows; see ``overlap.build_memberships``."""
    return build_memberships(sales, "invoice_no", "stock_code")


def _count_baskets(members: DataFrame) -> int:
    return members.select("group").distinct().count()


def _as_edges(pairs: DataFrame) -> DataFrame:
    return materialise(
        pairs.select("item_a", "item_b", "shared").toDF("a", "b", "weight")
    )


def product_pairs(sales: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Return product pairs sharing at least ``min_baskets`` baskets, with confidence and lift."""
    members = basket_members(sales)
    shared, size_a, size_b = (
        F.col(c).cast("double") for c in ("shared", "size_a", "size_b")
    )
    return overlapping_pairs(members, min_baskets).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("shared").alias("baskets"),
        (shared / size_a).alias("confidence_ab"),
        (shared / size_b).alias("confidence_ba"),
        (shared * _count_baskets(members) / (size_a * size_b)).alias("lift"),
    )


def similar_products(
    sales: DataFrame, min_buyers: int = 10, min_jaccard: float = 0.4
) -> DataFrame:
    """Return product pairs whose buyer sets meet both ``min_buyers`` and ``min_jaccard``."""
    buyers = build_memberships(sales, "customer_id", "stock_code")
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared")
    return overlapping_pairs(
        buyers, min_jaccard=min_jaccard, min_size=min_buyers
    ).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("shared").alias("shared_buyers"),
        (F.col("shared") / union_size).alias("jaccard"),
    )


def product_families(
    sales: DataFrame, min_baskets: int = 5, min_jaccard: float = 0.2
) -> DataFrame:
    """Cluster products by connected component of the co-purchase graph, as a proxy for categories.

    Two products are linked if they share at least ``min_baskets`` baskets with a Jaccard similarity
    of at least ``min_jaccard``. Each ``family`` is labelled with its lowest stock code; an unlinked
    product forms its own family.
    """
    members = basket_members(sales)
    edges = _as_edges(overlapping_pairs(members, min_baskets, min_jaccard))
    components = connected_components(edges).toDF("stock_code", "component")
    products = materialise(
        members.select(F.col("item").alias("stock_code"))
        .distinct()
        .join(components, "stock_code", "left")
        .withColumn("component", F.coalesce("component", "stock_code"))
    )
    families = products.groupBy("component").agg(
        F.min("stock_code").alias("family"), F.count("*").alias("family_size")
    )
    return skew_safe_join(products, families, ["component"]).drop("component")


def anchor_products(sales: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared baskets."""
    edges = _as_edges(overlapping_pairs(basket_members(sales), min_baskets))
    return page_rank(edges).withColumnRenamed("node", "stock_code")


def frequent_product_sets(
    sales: DataFrame, min_baskets: int = 10, min_support: float = 0.005
) -> DataFrame:
    """Find all itemsets of two or more products that meet ``min_baskets`` and ``min_support``.

    Itemsets grow by one stock code per iteration. Each frequent itemset keeps the suffixes of its
    baskets in ``tail``: the later codes that could still extend it. Identical suffixes are merged
    into one weighted row, and suffixes stay distributed across tasks to avoid skew on best sellers.
    """
    members = basket_members(sales)
    basket_count = _count_baskets(members)
    min_count = max(min_baskets, math.ceil(Decimal(str(min_support)) * basket_count))
    # At most (mean basket size / min_support) codes can be frequent, which bounds array sizes.
    frequent_codes = materialise(item_sizes(members).filter(F.col("size") >= min_count))
    suffixes = (
        skew_safe_join(members, frequent_codes, ["item"], "left_semi")
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .select(
            F.array().cast("array<string>").alias("codes"),
            "tail",
            F.lit(1).alias("baskets"),
        )
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        suffixes = materialise(_extend_itemsets(suffixes))
        itemsets = materialise(
            suffixes.select("codes", F.explode("tail").alias("code"), "baskets")
            .groupBy("codes", "code")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_count)
        )
        levels.append(itemsets)
        extensions = itemsets.groupBy("codes").agg(
            F.collect_list("code").alias("extensions")
        )
        suffixes = skew_safe_join(suffixes, extensions, ["codes"]).select(
            "codes", F.array_intersect("tail", "extensions").alias("tail"), "baskets"
        )
    codes = F.array_append("codes", F.col("code"))
    return reduce(DataFrame.union, levels).select(
        codes.alias("stock_codes"),
        F.size(codes).alias("set_size"),
        "baskets",
        (F.col("baskets") / basket_count).alias("support"),
    )


def _extend_itemsets(suffixes: DataFrame) -> DataFrame:
    """Extend each itemset by each code in its suffix; the codes after it form the new suffix."""
    remaining = F.size("tail") - F.col("index") - 1
    return (
        suffixes.select("*", F.posexplode("tail").alias("index", "code"))
        .filter(remaining > 0)
        .groupBy(
            F.array_append("codes", F.col("code")).alias("codes"),
            F.slice("tail", F.col("index") + 2, remaining).alias("tail"),
        )
        .agg(F.sum("baskets").alias("baskets"))
    )
