"""Training shards that all have the corpus's mixture of sources. No Python runs on executors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import skew_safe_join
from tillroll.operators.ordering import with_running_total
from tillroll.workspace import materialise


def assign_shards(
    rows: DataFrame, shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard``, and its ``slot`` there, by proportional stratified interleaving.

    The rows of each ``stratum`` are shuffled by a seeded hash and ranked. Sorting all rows by rank
    as a fraction of their stratum spreads every stratum evenly along one sequence, which is then
    cut into ``shards`` runs. Their row counts are at most one apart, and every run of slots has
    the overall mixture. Both rankings work on range slices, so no task holds a whole stratum.

    All columns pass through the sorts; ``write_shards`` keeps wide rows out of them. The result
    depends only on the rows and the seed. Null is a stratum like any other, repeated rows each get
    a slot, an empty table stays empty, and columns called ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    # The serial number only orders identical rows, so that even they can be split among slices.
    drawn = materialise(
        rows.select(
            F.struct("*").alias("row"),
            F.col(stratum).alias("stratum"),
            _row_hash(seed).alias("draw"),
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    ranked = with_running_total(drawn, ["stratum"], ["draw", "serial"], F.lit(1))

    # A phase of its own keeps small strata from all landing in the middle shard.
    phase = _to_unit_interval(F.xxhash64(F.lit(seed), "stratum"))
    fraction = (F.col("position") - 1 + phase) / F.col("total")
    placed = ranked.select("row", "stratum", fraction.alias("fraction"))
    sequence = with_running_total(placed, [], ["fraction", "stratum"], F.lit(1))

    cut = sequence.withColumn("shard", F.expr(f"(position - 1) * {shards} div total"))
    slot = F.expr(f"position - 1 - (shard * total + {shards - 1}) div {shards}")
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return cut.select(row.alias("row")).select("row.*")


def write_shards(
    rows: DataFrame,
    path: str,
    shards: int,
    stratum: str = "source",
    seed: int = 0,
    rows_per_task: int = 100_000,
) -> None:
    """Write the rows as Parquet to the new folders ``path/shard=N``, each file in slot order.

    Slots are planned on digests of the rows, which are then joined in, so texts are never ranked.
    Odd rows are treated as in ``assign_shards``.
    """
    row = F.struct("*")
    digest = F.struct(F.md5(F.to_json(row)), _row_hash(seed))
    keyed = rows.select(
        row.alias("row"), F.col(stratum).alias("stratum"), digest.alias("digest")
    )
    plan = assign_shards(keyed.drop("row"), shards, "stratum", seed)

    copy = F.row_number().over(Window.partitionBy("digest").orderBy("stratum"))
    contents = keyed.withColumn("copy", copy).filter("copy = 1").select("digest", "row")
    placed = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    (
        skew_safe_join(plan, contents, ["digest"])
        .select(placed.alias("row"))
        .select("row.*")
        .repartition("shard", F.expr(f"slot div {rows_per_task}"))
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def _row_hash(seed: int) -> Column:
    """A hash of all columns by their text form, since maps cannot be hashed as they are."""
    return F.xxhash64(F.lit(seed), F.struct("*").cast("string"))


def _to_unit_interval(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 32) / float(1 << 32)
