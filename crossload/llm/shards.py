"""Reproducible shuffle of a table into shards of equal row counts.

Rows are numbered 0..n-1 in an order that depends on their key alone; a keyed Feistel
permutation of those numbers is the shuffle. Because the permutation is a formula, the
shard and slot of any row number can be worked out without the data (`place`).
"""

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

ROUNDS = 8
ROWS_PER_BUCKET = 100_000


def domain(n: int) -> tuple[int, int]:
    """Sides (a, b) of the smallest near-square grid with at least n cells.

    Cycle walking leaves the n wanted cells only through the a*b - n spare ones, so the
    few spare cells also bound the number of steps.
    """
    root = isqrt(max(n, 1) - 1) + 1
    sides = ((a, -(-n // a)) for a in range(root, root + min(root // 4, 50_000) + 1))
    return min(((a, max(b, 1)) for a, b in sides), key=lambda s: s[0] * s[1])


def permuted(number: Column, n: int, seed: int = 0) -> Column:
    """Position of row `number` (0..n-1) after the shuffle, again in 0..n-1."""
    a, b = domain(n)
    spare = a * b - n

    def rounds(cell: Column) -> Column:
        halves = F.struct(F.floor(cell / F.lit(b)).cast("long").alias("l"), (cell % b).alias("r"))

        def mix(s: Column, i: Column) -> Column:
            side = F.when(i % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
            moved = (s["l"] + F.pmod(F.xxhash64(s["r"], i, F.lit(seed)), side)) % side
            return F.struct(s["r"].alias("l"), moved.alias("r"))

        even = ROUNDS + ROUNDS % 2  # the halves are back on their own sides
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(even - 1)), halves, mix, lambda s: s["l"] * F.lit(b).cast("long") + s["r"]
        )

    walk = F.sequence(F.lit(0), F.lit(spare))
    start = F.struct(number.cast("long").alias("x"), F.lit(False).alias("home"))

    def step(s: Column, _: Column) -> Column:
        x = F.when(s["home"], s["x"]).otherwise(rounds(s["x"]))
        return F.struct(x.alias("x"), (x < n).alias("home"))

    return F.aggregate(walk, start, step, lambda s: s["x"])


def place(number: Column, n: int, shards: int, seed: int = 0) -> tuple[Column, Column]:
    """Shard and slot of row `number` of n: positions are dealt to the shards in turn."""
    at = permuted(number, n, seed)
    return (at % shards).cast("int"), F.floor(at / F.lit(shards)).cast("long")


def number_rows(df: DataFrame, keys: list[str], n: int, into: str = "row_number") -> DataFrame:
    """Adds gapless numbers from 0 that depend on the rows' keys only, not on partitions.

    Rows are dealt to hash buckets of bounded mean size; only the buckets' counts meet in
    one place. Rows with equal keys are numbered in any order.
    """
    buckets = max(1, -(-n // ROWS_PER_BUCKET), min(64, n // 64))
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(buckets)).cast("int")
    dealt = df.withColumn("__bucket", bucket)
    counts = dealt.groupBy("__bucket").agg(F.count("*").alias("__rows"))
    before = F.sum("__rows").over(Window.orderBy("__bucket")) - F.col("__rows")
    starts = counts.select(F.col("__bucket"), before.alias("__before"))
    order = Window.partitionBy("__bucket").orderBy(*[F.col(f"`{k}`") for k in keys])
    numbered = dealt.withColumn("__in_bucket", F.row_number().over(order)).join(starts, "__bucket")
    number = F.col("__before") + F.col("__in_bucket") - 1
    return numbered.withColumn(into, number.cast("long")).drop("__bucket", "__in_bucket", "__before")


def shuffle_to_shards(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Every row with its `shard` and gapless `slot`; shard sizes differ by one row at most.

    An empty table gives no rows. NULL keys are allowed; existing columns named shard or
    slot are replaced.
    """
    n = df.count()
    if n == 0:
        return df.drop("shard", "slot").withColumns(
            {"shard": F.lit(None).cast("int"), "slot": F.lit(None).cast("long")}
        )
    shard, slot = place(F.col("__number"), n, shards, seed)
    numbered = number_rows(df.drop("shard", "slot"), keys, n, "__number")
    return numbered.withColumns({"shard": shard, "slot": slot}).drop("__number")


def write_shards(sharded: DataFrame, path: str, files: int) -> None:
    """Writes one folder per shard with its rows in slot order; large shards get several files."""
    (
        sharded.repartitionByRange(files, "shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places all documents in 24 shuffled shards: id, size and checksum of the text, shard and slot.

    A NULL text counts as empty.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_to_shards(docs, ["doc_id", "size", "text_crc32"], 24, seed=17).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast(T.IntegerType()).alias("grown_shard"),
    )
