"""Recommend new products to each customer, based on co-occurrence with their past purchases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import invoice_epoch_day
from tillroll.operators.graph import symmetrise_edges
from tillroll.operators.joins import skew_safe_join, repartition_by_row_count
from tillroll.operators.ordering import top_ranked, with_position
from tillroll.operators.overlap import GROUPS_PER_OWNER, item_sizes, build_memberships
from tillroll.operators.tallies import sum_pair_weights
from tillroll.workspace import materialise

# An item links to another when its evidence (association strength) exceeds this threshold. An
# item's total evidence is below one, so it has fewer than 1 / MIN_LINK_EVIDENCE outgoing links.
MIN_LINK_EVIDENCE = 0.01
# Added to an item's basket count to shrink the evidence from rarely sold items.
SHRINKAGE_BASKETS = 5
# Baseline evidence for every item, so that ranking falls back to popularity without links.
BASE_EVIDENCE = 0.02

# Customers who have bought more items than this have their candidates split across tasks.
_CODES_PER_PART = 2048
# Fixed-point scale: pair weights are stored as integer billionths.
_WEIGHT_SCALE = 10**9


def product_recommendations(
    sales: DataFrame, n: int = 10, held_out_days: int = 90
) -> DataFrame:
    """Return each customer's top ``n`` stock codes by score, excluding those already purchased.

    The last ``held_out_days`` are held out for evaluation; pass 0 to train on all data. An item's
    evidence is the sum of its weighted co-occurrence rates with the customer's purchased items that
    link to it. Its ``score`` is that evidence times the square root of its buyer count.

    The result is the exact top ``n`` over the whole catalogue, although only linked items and the
    most popular ones are scored: any other item has only the base evidence and fewer buyers.
    """
    (latest,) = sales.agg(F.zeroifnull(F.max(invoice_epoch_day()))).first()
    history = sales.filter(invoice_epoch_day() <= latest - held_out_days)
    purchases = build_memberships(history, "customer_id", "stock_code").toDF(
        "customer_id", "item"
    )
    catalogue = materialise(
        with_position(item_sizes(purchases), [], [F.desc("size"), "item"])
    )

    encoded = _encode_by_popularity(
        history.select("invoice_no", "stock_code"), catalogue, "stock_code"
    )
    by_invoice = repartition_by_row_count(encoded, history.count(), "invoice_no")
    links = build_item_associations(
        build_memberships(by_invoice, "invoice_no", "position")
    )

    candidates = _generate_candidates(
        purchases, materialise(_build_adjacency_lists(links, catalogue)), n
    )
    scored = skew_safe_join(candidates, catalogue, ["position"]).withColumn(
        "score", _score()
    )
    top_n = top_ranked(
        scored, ["customer_id"], [F.desc("score"), "position"], n, "list_position"
    )
    return top_n.select(
        "customer_id", "list_position", F.col("item").alias("stock_code"), "score"
    )


def _encode_by_popularity(
    df: DataFrame, catalogue: DataFrame, code_col: str
) -> DataFrame:
    """Replace the stock codes in ``code_col`` with their popularity rank, ``position``."""
    ranks = catalogue.select("item", F.col("position").cast("int")).toDF(
        code_col, "position"
    )
    return skew_safe_join(df, ranks, [code_col]).drop(code_col)


def build_item_associations(memberships: DataFrame) -> DataFrame:
    """Compute the ``evidence`` from ``item`` to ``other``, given baskets from ``build_memberships``.

    Each basket splits a weight of one across the item's co-occurring items, so every basket counts
    but a wholesale order cannot link the whole catalogue. Large baskets together contribute less
    than half of the link threshold. They are therefore never expanded into all pairs, only joined
    to the few candidate pairs from small baskets that can still reach it. The sums remain exact.
    """
    basket_sizes = memberships.groupBy("group").agg(F.count("*").alias("width"))
    large_baskets = materialise(
        basket_sizes.filter(F.col("width") - 1 > 2 / MIN_LINK_EVIDENCE)
    )
    entries = skew_safe_join(memberships, large_baskets, ["group"], "left").withColumn(
        "vote", _pair_weight()
    )
    is_large = F.col("width").isNotNull()
    item_stats = materialise(
        entries.groupBy("item").agg(
            ((F.count("*") + SHRINKAGE_BASKETS) * _WEIGHT_SCALE).alias("all_votes"),
            F.zeroifnull(F.sum("vote")).alias("wide_votes"),
            F.ceil(F.count("*") / GROUPS_PER_OWNER).alias("owners"),
        )
    )

    def exceeds_threshold(weight: Column) -> Column:
        return weight > MIN_LINK_EVIDENCE * F.col("all_votes")

    small_entries = skew_safe_join(
        entries.filter(~is_large).select("group", "item"), item_stats, ["item"]
    )
    pair_weights = _sum_candidate_pair_weights(small_entries, memberships.count())
    is_candidate = exceeds_threshold(F.col("vote") + F.col("wide_votes"))
    pairs = materialise(
        skew_safe_join(pair_weights, item_stats, ["item"]).filter(is_candidate)
    )

    large_entries = entries.filter(is_large).select("group", "item", "vote")
    other_items = large_entries.select("group", F.col("item").alias("other"))
    large_basket_pairs = skew_safe_join(
        large_entries, pairs.drop("vote"), ["item"]
    ).join(other_items, ["group", "other"])
    # Cast to decimal so that sums of evidence are deterministic.
    evidence = (
        (F.col("votes") / F.col("all_votes")).cast("decimal(9,8)").alias("evidence")
    )
    return (
        pairs.unionByName(large_basket_pairs.drop("group"))
        .groupBy("item", "other", "all_votes")
        .agg(F.sum("vote").alias("votes"))
        .filter(exceeds_threshold(F.col("votes")))
        .select("item", "other", evidence)
    )


def _pair_weight() -> Column:
    return F.expr(f"{_WEIGHT_SCALE} div nullif(width - 1, 0)")


def _sum_candidate_pair_weights(entries: DataFrame, row_count: int) -> DataFrame:
    """Sum the weight (``vote``) of each ``item``, ``other`` pair that could form a link.

    The sum is symmetric, so it is computed only for the item with the lower link threshold.
    """
    threshold = F.floor(MIN_LINK_EVIDENCE * F.col("all_votes")) - F.col("wide_votes")
    basket_window = Window.partitionBy("group").orderBy(F.desc("need"), "item")
    full_frame = basket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_frame = basket_window.rowsBetween(Window.unboundedPreceding, -1)
    partner_lists = (
        repartition_by_row_count(
            entries.select("group", "item", "owners", threshold.alias("need")),
            row_count,
            "group",
        )
        .withColumns(
            {
                "width": F.count("*").over(full_frame),
                "partners": F.collect_list("item").over(preceding_frame),
            }
        )
        .withColumns(
            {
                "weight": _pair_weight(),
                "salt": F.pmod(F.xxhash64("group"), "owners"),
                # A salted item has only partial sums in each bucket, so its pairs cannot be pruned.
                "least": F.when(F.col("owners") == 1, F.col("need")).otherwise(0),
            }
        )
    )
    edges = symmetrise_edges(
        sum_pair_weights(partner_lists, row_count).toDF("a", "b", "vote")
    )
    return edges.withColumnsRenamed({"node": "item", "neighbour": "other"})


def _score() -> Column:
    return (F.zeroifnull("evidence").cast("double") + BASE_EVIDENCE) * F.sqrt("size")


def _build_adjacency_lists(links: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each ``item`` with its popularity rank (``own``) and small ``links`` array, if any."""
    with_sizes = skew_safe_join(
        links.toDF("own", "position", "evidence"), catalogue, ["position"]
    )
    link = F.struct("position", "size", "evidence")
    adjacency = with_sizes.groupBy("own").agg(F.collect_list(link).alias("links"))
    return catalogue.select("item", F.col("position").alias("own")).join(
        adjacency, "own", "left"
    )


def _generate_candidates(
    purchases: DataFrame, adjacency: DataFrame, n: int
) -> DataFrame:
    """Return a superset of each customer's top ``n`` new items, as ``position`` and ``evidence``.

    Links are shuffled as arrays, then summed and ranked in the receiving task. Customers with very
    many purchased items are split into shards by the candidate's position.
    """
    item_counts = materialise(
        purchases.groupBy("customer_id").agg(F.count("*").alias("codes"))
    )
    num_shards = F.ceil(F.col("codes") / _CODES_PER_PART)
    shard = F.col("part")
    large_customers = materialise(item_counts.filter(num_shards > 1))

    def get_shard(position: Column) -> Column:
        return (position - 1) % num_shards

    # A sort-merge join keeps an item's buyers adjacent, so its links compress well in the shuffle.
    purchase_links = skew_safe_join(
        skew_safe_join(purchases, adjacency.hint("merge"), ["item"]),
        large_customers,
        ["customer_id"],
        "left",
    )
    is_unsharded = F.col("codes").isNull()
    source_position = F.col("own")
    item_positions = F.coalesce(
        F.array_append("links.position", source_position), F.array(source_position)
    )
    target_shards = F.when(is_unsharded, F.array(F.lit(0))).otherwise(
        F.array_distinct(F.transform(item_positions, get_shard))
    )
    shard_links = F.filter("links", lambda link: get_shard(link["position"]) == shard)
    links = F.when(is_unsharded, F.col("links")).otherwise(shard_links).alias("links")
    link_rows = purchase_links.withColumn("part", F.explode(target_shards)).select(
        "customer_id", "part", source_position, links
    )
    # The ``codes + n`` most popular items are guaranteed to include ``n`` unpurchased ones.
    popular_rows = item_counts.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    popular_positions = F.sequence(shard + 1, F.col("codes") + n, num_shards)

    combined = link_rows.unionByName(popular_rows, allowMissingColumns=True)
    positions = F.when(source_position.isNull(), popular_positions).otherwise(
        item_positions
    )
    link = F.get("links", F.col("index"))
    # Purchases count twice because each one also adds a popularity candidate.
    estimated_rows = 2 * purchases.count() + n * item_counts.count()
    candidates = (
        repartition_by_row_count(combined, estimated_rows, "customer_id", "part")
        .select("*", F.posexplode(positions).alias("index", "position"))
        .groupBy("customer_id", "part", "position")
        .agg(
            F.sum(link["evidence"]).alias("evidence"),
            F.max(link["size"]).alias("size"),
            F.count_if(F.col("position") == source_position).alias("owned"),
        )
        .filter(F.col("owned") == 0)
        .withColumn("is_linked", F.col("size").isNotNull())
    )
    # Unlinked items have no score yet, so they are ranked separately, by position.
    partition_cols = ["customer_id", "part", "is_linked"]
    top_candidates = top_ranked(
        candidates, partition_cols, [_score().desc(), "position"], n, "place"
    )
    return top_candidates.select("customer_id", "position", "evidence")
