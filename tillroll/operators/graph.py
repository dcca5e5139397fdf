"""Connected components and PageRank for undirected graphs given as (``a``, ``b``) edge lists."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import (
    skew_safe_join,
    join_with_size_hint,
    partition_count_for_rows,
    repartition_by_row_count,
)
from tillroll.workspace import materialise

# PageRank iterations between convergence checks. Each check also truncates the lineage.
ITERATIONS_PER_CHECK = 8
# Graph partitions are hashed to tasks; several per task keeps the load roughly balanced.
_PARTS_PER_TASK = 4
_STATE_COLUMNS = ["id", "strength", "score", "last"]


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as ``node`` and ``neighbour``, keeping other columns."""
    pairs = [
        F.struct(F.col(x).alias("node"), F.col(y).alias("neighbour"))
        for x, y in ("ab", "ba")
    ]
    return edges.select("*", F.inline(F.array(*pairs))).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``component``, identified by one of its nodes.

    Uses randomised contraction: each iteration merges every node into the lowest-hash node among
    itself and its neighbours (Bogeholz, Brand and Todor, "In-database connected component
    analysis", 2020). This shrinks the graph by a constant fraction regardless of topology, so even
    a long chain needs few iterations.
    """
    edges = edges.select("a", "b")
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = F.lit(len(mappings))
        candidates = [
            F.struct(F.xxhash64(seed, name), F.col(name).alias("into"))
            for name in ("node", "neighbour")
        ]
        representative = F.min(F.least(*candidates))["into"].alias("component")
        mapping = materialise(
            symmetrise_edges(edges).groupBy("node").agg(representative)
        )
        mappings.append(mapping)
        for side in "ab":
            edges = skew_safe_join(edges, mapping.toDF(side, f"new_{side}"), [side])
        contracted_edges = edges.filter(F.col("new_a") != F.col("new_b")).select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        edges = materialise(contracted_edges.distinct())

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_safe_join(
            mapping, components.toDF("component", "final"), ["component"], "left"
        )
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the degree (``neighbours``) and weighted PageRank ``score`` of each ``node``.

    Edge weights come from ``weight``. The transition matrix of an undirected graph has real
    eigenvalues, so Chebyshev acceleration applies and needs about a third as many iterations.
    Iteration stops once every score, however small, has a relative error provably within
    ``tolerance``.
    """
    nodes = materialise(
        symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    totals = nodes.agg(F.count("*"), F.sum("strength"), F.sum(F.col("neighbours") + 1))
    node_count, total_strength, edge_count = totals.first()
    if not node_count:
        return nodes.select("node", "neighbours", F.lit(0.0).alias("score"))
    teleport = (1 - damping) / node_count
    next_score = teleport + damping * F.sum(
        F.col("score") * F.col("weight") / F.col("strength")
    )

    def self_loop_value(name: str) -> Column:
        return F.max(F.when(F.col("id") == F.col("target"), F.col(name)))

    aggregates = [
        next_score.alias("stepped"),
        self_loop_value("strength").alias("strength"),
        self_loop_value("score").alias("last"),
        self_loop_value("last").alias("before_last"),
    ]
    initial_score = teleport + damping * F.col("strength") / total_strength
    state = nodes.withColumns({"score": initial_score, "last": initial_score})
    partitioned_edges = _partition_edges(edges, nodes, edge_count).persist()
    try:
        sources = materialise(partitioned_edges.select("part", "id").distinct())
        for iteration, weight in enumerate(_chebyshev_weights(damping), start=1):
            scores = join_with_size_hint(
                sources, state.select(*_STATE_COLUMNS), ["id"], node_count
            )
            accelerated_score = weight * F.col("stepped") + (1 - weight) * F.col(
                "before_last"
            )
            state = (
                _with_scores(partitioned_edges, scores, edge_count)
                .groupBy(F.col("target").alias("id"))
                .agg(*aggregates)
                .withColumn("score", accelerated_score)
            )
            if iteration % ITERATIONS_PER_CHECK == 0:
                state = materialise(state)
                if _relative_error_bound(state, teleport, damping) <= tolerance:
                    break
    finally:
        partitioned_edges.unpersist()
    return nodes.join(state, "id").select(
        "node", "neighbours", F.col("stepped").alias("score")
    )


def _partition_edges(edges: DataFrame, nodes: DataFrame, edge_count: int) -> DataFrame:
    """Return edges in both directions, as numeric ``id`` and ``target``, partitioned by ``part``.

    Each edge is assigned to the partition of its lower-degree endpoint (Xie et al., "Distributed
    power-law graph computing", 2014). This splits high-degree nodes and keeps most others in few
    partitions. ``slot`` is the zero-based dense rank of ``id`` within its ``part``.

    A zero-weight self-loop carries each node's own state through the same shuffle.
    """
    for side in "ab":
        lookup = nodes.select("node", "id", "neighbours").toDF(
            side, f"id_{side}", f"neighbours_{side}"
        )
        edges = skew_safe_join(edges, lookup, [side])
    a_has_lower_degree = F.col("neighbours_a") <= F.col("neighbours_b")
    partition_key = F.when(a_has_lower_degree, F.col("id_a")).otherwise(F.col("id_b"))
    directed = symmetrise_edges(
        edges.select("id_a", "id_b", "weight", partition_key).toDF(
            "a", "b", "weight", "home"
        )
    )
    self_loops = nodes.select("id", "id", F.lit(0), "id").toDF(
        "id", "target", "weight", "home"
    )
    num_parts = _PARTS_PER_TASK * partition_count_for_rows(
        edges.sparkSession, edge_count
    )
    all_edges = self_loops.union(
        directed.select("node", "neighbour", "weight", "home")
    ).select(
        F.pmod(F.xxhash64("home"), F.lit(num_parts)).alias("part"),
        "id",
        "target",
        "weight",
    )
    slot = F.dense_rank().over(Window.partitionBy("part").orderBy("id")) - 1
    return repartition_by_row_count(all_edges, edge_count, "part").withColumn(
        "slot", slot
    )


def _with_scores(edges: DataFrame, scores: DataFrame, edge_count: int) -> DataFrame:
    """Join source node state onto edges, as one array per ``part`` to avoid shuffling the edges."""
    states = F.sort_array(F.collect_list(F.struct(*_STATE_COLUMNS))).alias("states")
    packed = (
        repartition_by_row_count(scores, edge_count, "part").groupBy("part").agg(states)
    )
    state = F.col("states")[F.col("slot")]
    return edges.join(packed.hint("shuffle_hash"), "part").select(
        "target", "weight", *(state[name].alias(name) for name in _STATE_COLUMNS)
    )


def _relative_error_bound(state: DataFrame, teleport: float, damping: float) -> float:
    """Bound every score's relative error using the residual of one unaccelerated iteration.

    The error is the sum of all future updates. A uniform residual of ``teleport`` would accumulate
    to the scores themselves. A residual proportional to node strength stays proportional and
    accumulates to ``1 / (1 - damping)`` times itself; ``scale`` keeps that below the scores too.
    """
    (scale,) = state.agg(
        (1 - damping) * F.min(F.col("last") / F.col("strength"))
    ).first()
    residual = F.abs(F.col("stepped") - F.col("last"))
    return state.agg(
        2 * F.max(residual / (teleport + max(scale, 0.0) * F.col("strength")))
    ).first()[0]


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
