"""Jump consistent hashing of stable keys to shards.

A key jumps from shard to shard; the next target depends on the key and its
present shard alone, and the last target below the number of shards is the
key's shard.  Appending a shard therefore moves rows only into it, on average
one in as many as there are shards then.  No table of shards is kept.

Rows get gapless slots inside their shard.  A shard is numbered in parts, so
no task holds a whole one.  Null keys are one key; rows that repeat a key
share its shard and have slots of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import shuffle_partitions

_DRAWS = float(1 << 31)


def jump_shard(key: Column, shards: int) -> Column:
    """Shard of ``key`` among ``shards``."""

    def jump(at: Column, _: Column) -> Column:
        # (at + 1) / u with u uniform over (0, 1], drawn from the key and the present shard.
        draw = (F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1) / F.lit(_DRAWS)
        target = F.floor((at + 1) / draw).cast("long")
        return F.when((at < 0) | (at >= shards), at).when(target >= shards, -at - 1).otherwise(target)

    # A settled key is held as -(shard + 1); every jump moves up, so ``shards`` jumps suffice.
    steps = F.sequence(F.lit(1), F.lit(shards))
    return F.aggregate(steps, F.lit(0).cast("long"), jump, lambda at: (-at - 1).cast("int"))


def assign_shards(docs: DataFrame, key: str, shards: int, order: tuple[str, ...] = (), prefix: str = "") -> DataFrame:
    """Add ``shard``, ``slot`` (0, 1, ... inside the shard) and ``grown_shard`` (with one shard more)."""
    parts = max(1, 4 * shuffle_partitions(docs.sparkSession) // shards)
    shard, part = F.col(f"{prefix}shard"), F.pmod(F.xxhash64(F.col(key), F.lit("part")), F.lit(parts))
    placed = docs.withColumn(f"{prefix}shard", jump_shard(F.col(key), shards)).withColumn("_shard_part", part)
    # One row per shard and part: bounded by their product, whatever the data.
    sizes = placed.groupBy(shard.alias("_shard"), F.col("_shard_part").alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_shard", "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    local = F.row_number().over(Window.partitionBy(shard, "_shard_part").orderBy(key, *order))
    return (
        placed.withColumn("_slot", local)
        .join(F.broadcast(offsets), (shard == F.col("_shard")) & (F.col("_shard_part") == F.col("_part")))
        .withColumn(f"{prefix}slot", F.col("_before") + F.col("_slot") - 1)
        .withColumn(f"{prefix}grown_shard", jump_shard(F.col(key), shards + 1))
        .drop("_shard", "_part", "_size", "_before", "_slot", "_shard_part")
    )
