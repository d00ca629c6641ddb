"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words. Whole epochs of the source come first; what is left of
the budget is filled in the order of Efraimidis-Spirakis keys, so that documents of higher
weight are more likely to come early.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
MAX_EPOCHS = 3
KEY_BUCKETS = 1024


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, cycle: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Adds each source's `target`: its weight's share of all sizes, at most max_epochs its own size.

    totals has one row per `source` with its `source_size`. Weights repeat along the cycle by
    source name in code-point order, NULL last. What the limits cut off is shared by weight
    among the others; in the order of limit per weight, the first source whose limit is above
    the common level ends the limited ones.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in cycle]), ((F.row_number().over(by_name) - 1) % len(cycle) + 1).cast("int")
    )
    weighed = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_epochs))
    everyone = Window.partitionBy()
    ranked = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    below = ranked.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(below), F.lit(0.0))) / F.sum(
        "weight"
    ).over(ranked.rowsBetween(0, Window.unboundedFollowing))
    levels = weighed.withColumns({"level": level, "most": F.col("limit") / F.col("weight")})
    first = F.min(F.when(F.col("level") <= F.col("most"), F.struct("most", (-F.col("level")).alias("below")))).over(everyone)
    common = -first["below"]
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    df: DataFrame,
    size: Column,
    weight: Column,
    keys: list[str],
    source: str = "source",
    cycle: tuple[int, ...] = (1, 2, 3),
    seed: int = 0,
) -> DataFrame:
    """Every row with `size`, `source_size`, `target` and `copies`, the times the mix takes it.

    keys identify a row: equal seeds and keys give equal draws. Weights that are NULL or not
    above 0 count as 1. Columns of df named like the added ones are replaced. NULL sources form a source of their own, rows of size 0 are taken with
    the whole epochs only, and an empty table gives no rows. Only sums per source and key
    range are brought together; rows are put in order within one such range at a time.
    """
    w = F.when(weight > 0, weight).otherwise(1.0)
    draw = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys], F.lit(seed)), F.lit(1 << 52))
    key = -F.log((draw + 0.5) / float(1 << 52)) / w  # smallest first: the order of u^(1/w), largest first
    own = {"__size": size, "__source": F.col(f"`{source}`"), "__key": key, "__row": F.struct(*[F.col(f"`{k}`") for k in keys])}
    keyed = df.withColumns(own).drop("size", "source_size", "target", "copies").withColumnRenamed("__size", "size")
    bucket = F.floor((1 - F.exp(-F.col("__key"))) * KEY_BUCKETS).cast("int")
    keyed = keyed.withColumn("__bucket", bucket)

    sums = keyed.groupBy("__source", "__bucket").agg(F.sum("size").alias("__sum"))
    targets = source_targets(
        sums.groupBy(F.col("__source").alias("source")).agg(F.sum("__sum").alias("source_size")), cycle
    )
    before = F.sum("__sum").over(Window.partitionBy("__source").orderBy("__bucket")) - F.col("__sum")
    ranges = (
        sums.withColumn("__before", before)
        .join(targets, F.col("__source").eqNullSafe(F.col("source")))
        .select(F.col("__source").alias("__s"), F.col("__bucket").alias("__b"), "__before", "source_size", "target")
    )

    in_range = Window.partitionBy("__source", "__bucket").orderBy("__key", "__row")
    placed = keyed.withColumn("__ahead", F.sum("size").over(in_range.rowsBetween(Window.unboundedPreceding, 0)))
    joined = placed.join(ranges, F.col("__source").eqNullSafe(F.col("__s")) & (F.col("__bucket") == F.col("__b")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    rest = F.col("target") - epochs * F.col("source_size")
    middle = F.col("__before") + F.col("__ahead") - F.col("size") / 2
    drawn = F.when((F.col("size") > 0) & (middle <= rest), 1).otherwise(0)
    return joined.withColumn("copies", (epochs + drawn).cast("int")).drop(
        "__source", "__key", "__row", "__bucket", "__ahead", "__s", "__b", "__before"
    )


def quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds `quality_weight`: 1 for documents labelled good, 0.25 for bad ones, 0.5 for the rest."""
    known = labels.groupBy("doc_id").agg(F.max("quality").alias("__quality"))
    weight = F.when(F.col("__quality") == 1, 1.0).when(F.col("__quality") == 0, 0.25).otherwise(0.5)
    return docs.join(known, "doc_id", "left").withColumn("quality_weight", weight).drop("__quality")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document, with its source's size and target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", "source", word_count(F.col("text")).alias("n_words")
    )
    weighed = quality_weights(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    mixed = mix_sources(weighed, F.col("n_words"), F.col("quality_weight"), ["doc_id"], seed=29)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
