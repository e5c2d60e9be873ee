"""Even, stable placement of rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the free slot it likes best, until the
table is full. Shards so hold equally many slots (one more or less), and
when a shard is added or removed most slots keep their owner. A row's slot is
a hash of its key, so placing it is one lookup in a broadcast table whose size
depends on the number of shards alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHARDS, SLOTS = 64, 6553


def is_prime(n: int) -> bool:
    return n > 1 and all(n % k for k in range(2, int(n ** 0.5) + 1))


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``slot, shard`` for every slot.

    A shard with the hashes ``shift`` and ``step`` of its name puts slot ``s`` at place
    ``(s + shift) * step`` modulo ``slots``, which is a permutation because
    ``slots`` is prime. ``slots`` should be at least a hundred times the number of shards.
    """
    if not is_prime(slots) or not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards need distinct names and a prime number of slots that is no smaller than their number")
    names = F.array(*[F.lit(name) for name in shards])
    order = F.transform(names, lambda name: F.struct(F.pmod(F.xxhash64(name, F.lit("shift")), F.lit(slots)).alias("shift"),
                                                     (F.pmod(F.xxhash64(name, F.lit("step")), F.lit(slots - 1)) + 1).alias("step")))

    def claim(table: Column, turn: Column) -> Column:
        own = F.get(F.col("_order"), F.pmod(turn, F.lit(len(shards))))
        best = F.array_min(F.transform(table["free"], lambda s: F.struct(((s + own["shift"]) * own["step"] % slots).alias("place"), s.alias("slot"))))["slot"]
        return F.struct(F.array_remove(table["free"], best).alias("free"), F.concat(table["taken"], F.array(best)).alias("taken"))

    start = F.struct(F.sequence(F.lit(0).cast("long"), F.lit(slots - 1).cast("long")).alias("free"), F.array().cast("array<bigint>").alias("taken"))
    taken = F.aggregate(F.sequence(F.lit(0), F.lit(slots - 1)), start, claim, lambda table: table["taken"])
    turns = spark.range(1).select(order.alias("_order")).select(F.posexplode(taken).alias("turn", "slot"))
    return turns.select("slot", F.get(names, F.pmod("turn", F.lit(len(shards)))).alias("shard"))


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row by a hash of ``key``; columns of these names are replaced.

    Equal keys share a shard, and all rows with a null key share one slot.
    """
    placed = rows.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64(rows[key]), F.lit(slots)))
    return placed.join(F.broadcast(lookup_table(rows.sparkSession, shards, slots)), "slot", "left").select(*placed.columns, "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """Write one folder per shard; every task adds its own file, so no shard passes through a single task."""
    placed.drop("slot").write.partitionBy("shard").parquet(path)
