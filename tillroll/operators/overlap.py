"""Exact all-pairs similarity search for items that co-occur in groups, such as baskets or buyers.

A self-join is quadratic in the largest group's width (its number of items), and one wholesale order
or large customer can cover most of the catalogue. This module instead follows Bayardo, Ma and
Srikant, "Scaling up all pairs similarity search" (2007), which finds every qualifying pair:

1. Drop items that are in too few groups to qualify, and order the rest by ascending frequency.
2. An item that needs ``k`` shared groups may *defer* up to ``k - 1`` of its widest groups, since a
   qualifying partner must also appear in one of the others (prefix filtering).
3. For each non-deferred group, list the members more frequent than the item. The item's task
   counts co-occurrences in these lists and emits only the candidates that can still qualify.
4. Look up the candidates in the deferred groups to make their counts exact.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import skew_safe_join, spread, repartition_by_row_count
from tillroll.operators.tallies import sum_pair_weights
from tillroll.workspace import materialise

# Deferring requires extra lookups, so groups up to this width are always counted directly.
NARROW_GROUP = 64
# Wider groups are split into strips of about this many members, processed by separate tasks.
STRIP_WIDTH = 1024
# An item in more groups than this is salted across several tasks.
GROUPS_PER_OWNER = 50_000

_PAIR_COLUMNS = ["item_a", "item_b", "size_a", "size_b"]


def build_memberships(rows: DataFrame, group: str, item: str) -> DataFrame:
    """Materialise the distinct non-null (``group``, ``item``) pairs for reuse."""
    members = rows.select(F.col(group).alias("group"), F.col(item).alias("item"))
    not_null = F.col("group").isNotNull() & F.col("item").isNotNull()
    return materialise(members.filter(not_null).distinct())


def item_sizes(members: DataFrame) -> DataFrame:
    """Count the groups containing each ``item``, as ``size``."""
    return members.groupBy("item").agg(F.count("*").alias("size"))


def overlapping_pairs(
    members: DataFrame, min_shared: int = 1, min_jaccard: float = 0.0, min_size: int = 1
) -> DataFrame:
    """Find the item pairs that meet all three thresholds, given ``build_memberships`` output.

    The result has ``item_a`` < ``item_b``, the number of ``shared`` groups, and the number of
    groups containing each item, ``size_a`` and ``size_b``.
    """
    # Use a fraction so that pairs exactly on the threshold are decided by integer arithmetic.
    jaccard = Fraction(min_jaccard).limit_denominator(10_000)

    def min_overlap(size_a: str, size_b: str) -> Column:
        num, denom = (jaccard / (1 + jaccard)).as_integer_ratio()
        jaccard_overlap = F.expr(
            f"(({size_a} + {size_b}) * {num} + {denom - 1}) DIV {denom}"
        )
        return F.greatest(jaccard_overlap, F.lit(min_shared))

    widths = members.groupBy("group").agg(F.count("*").alias("width"))
    wide_groups = materialise(widths.filter(F.col("width") > NARROW_GROUP))
    members_with_width = skew_safe_join(members, wide_groups, ["group"], "left").fillna(
        {"width": NARROW_GROUP}
    )
    items = materialise(
        _index_eligible_items(members_with_width, min_shared, jaccard, min_size)
    )
    entries = skew_safe_join(members_with_width, items, ["item"]).withColumns(
        {
            "is_deferred": (F.col("width") >= F.col("defers_from")).eqNullSafe(True),
            # Partners are at least as frequent, so an equal size gives the lowest required overlap.
            "least_tally": min_overlap("size", "size") - F.col("deferred"),
        }
    )

    (max_partners,) = items.agg(F.zeroifnull(F.sum("reach"))).first()
    pairs = _count_cooccurrences(entries, max_partners // NARROW_GROUP)
    for side in "ab":
        pairs = skew_safe_join(
            pairs, items.toDF(*(f"{c}_{side}" for c in items.columns)), [f"id_{side}"]
        )
    can_qualify = F.col("shared") + F.col("deferred_a") >= min_overlap(
        "size_a", "size_b"
    )
    candidates = materialise(pairs.filter(can_qualify).select(*_PAIR_COLUMNS, "shared"))
    if not items.filter(F.col("deferred") > 0).isEmpty():
        candidates = _add_deferred_groups(
            candidates, entries.filter("is_deferred"), members_with_width
        )
    return _canonicalise_pairs(
        candidates.filter(F.col("shared") >= min_overlap("size_a", "size_b"))
    )


def _index_eligible_items(
    members_with_width: DataFrame, min_shared: int, min_jaccard: Fraction, min_size: int
) -> DataFrame:
    """Assign eligible items an ``id`` that increases with size, and a width threshold for deferral.

    ``reach`` is an upper bound on the total length of an item's partner lists.
    """
    # Pre-aggregate so the windows process one row per distinct group width, not one per group.
    item_window = Window.partitionBy("item")
    by_width = (
        members_with_width.groupBy("item", "width")
        .agg(F.count("*").alias("groups"))
        .withColumn(
            "this_wide", F.sum("groups").over(item_window.orderBy(F.desc("width")))
        )
        .withColumn("size", F.sum("groups").over(item_window))
        .filter(F.col("size") >= max(min_size, min_shared))
    )
    width = F.col("width")
    cumulative_groups = F.col("this_wide")
    num, denom = min_jaccard.as_integer_ratio()
    within_jaccard = (width > NARROW_GROUP) & (
        cumulative_groups * denom < F.col("size") * num
    )
    # Count-based deferral can make every partner a candidate, so limit it to the widest groups.
    within_count = (width > STRIP_WIDTH) & (cumulative_groups < min_shared)
    can_defer = within_jaccard | within_count
    return (
        by_width.groupBy("item", "size")
        .agg(
            F.min(F.when(can_defer, width)).alias("defers_from"),
            F.max(F.when(can_defer, cumulative_groups).otherwise(0)).alias("deferred"),
            F.sum(
                F.when(can_defer, NARROW_GROUP).otherwise(width) * F.col("groups")
            ).alias("reach"),
        )
        .orderBy("size", "item")
        .withColumn("id", F.monotonically_increasing_id())
    )


def _owners(size: str) -> Column:
    return F.ceil(F.col(size) / GROUPS_PER_OWNER)


def _salt() -> Column:
    """Assign an entry to one of its item's salt buckets by hashing its group."""
    return F.pmod(F.xxhash64("group"), _owners("size")).alias("salt")


def _count_cooccurrences(entries: DataFrame, estimated_rows: int) -> DataFrame:
    """Count the non-deferred groups that ``id_a`` shares with each more frequent item ``id_b``."""
    num_strips = F.ceil(F.col("width") / STRIP_WIDTH)
    item_strip = F.pmod(F.xxhash64("id"), num_strips)
    target_strips = F.when(F.col("is_deferred"), F.array(item_strip)).otherwise(
        F.sequence(F.lit(0), num_strips - 1)
    )
    more_frequent = (
        Window.partitionBy("group", "strip")
        .orderBy(F.desc("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partners = F.collect_list(F.when(F.col("strip") == item_strip, F.col("id"))).over(
        more_frequent
    )
    partner_lists = (
        repartition_by_row_count(
            entries.withColumn("strip", F.explode(target_strips)),
            estimated_rows,
            "group",
            "strip",
        )
        .withColumn("partners", partners)
        .filter(~F.col("is_deferred"))
        .select(
            F.col("id").alias("item"),
            _salt(),
            # Each bucket of a salted item has only partial counts, so it cannot prune candidates.
            F.when(_owners("size") == 1, F.col("least_tally"))
            .otherwise(1)
            .alias("least"),
            F.lit(1).alias("weight"),
            "partners",
        )
    )
    return sum_pair_weights(partner_lists, estimated_rows).toDF(
        "id_a", "id_b", "shared"
    )


def _add_deferred_groups(
    candidates: DataFrame, deferred_entries: DataFrame, members_with_width: DataFrame
) -> DataFrame:
    """Increment ``shared`` for each group deferred by ``item_a`` that also contains ``item_b``."""
    deferred_groups = deferred_entries.select(
        F.col("item").alias("item_a"), _salt(), "group"
    )
    salted = candidates.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), _owners("size_a") - 1))
    )
    join_keys = ["item_a", "salt"]
    lookups = spread(deferred_groups, *join_keys).join(
        spread(salted, *join_keys), join_keys
    )
    wide_members = members_with_width.filter(
        F.col("width") > NARROW_GROUP
    ).withColumnRenamed("item", "item_b")
    matches = skew_safe_join(lookups, wide_members, ["item_b", "group"], "left_semi")
    increments = matches.select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
    return (
        candidates.union(increments)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )


def _canonicalise_pairs(pairs: DataFrame) -> DataFrame:
    is_ordered = F.col("item_a") < F.col("item_b")

    def select_side(prefix: str, side: str, other: str) -> Column:
        value = F.when(is_ordered, F.col(f"{prefix}_{side}")).otherwise(
            F.col(f"{prefix}_{other}")
        )
        return value.alias(f"{prefix}_{side}")

    return pairs.select(
        select_side("item", "a", "b"),
        select_side("item", "b", "a"),
        "shared",
        select_side("size", "a", "b"),
        select_side("size", "b", "a"),
    )
