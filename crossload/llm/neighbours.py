"""Approximate nearest neighbours by largest inner product, with cross-polytope hashing.

Each table turns the vectors by a pseudo-random rotation (signs and a fast Hadamard transform,
three times) and files them under the signed axis they lie nearest to. A query looks under its
several nearest axes in every table; what it finds there is scored exactly.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crossload.sources.checkpoints import checkpointed

TABLES = 10
PROBES = 16
#: Vectors that one task scores at a time; fuller cells are split.
CELL_ROWS = 20_000


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row, whose length is a power of two."""
    rows, width = x.shape
    step = 1
    while step < width:
        pairs = x.reshape(rows, -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, width)
        step *= 2
    return x / np.sqrt(width)


def nearest_axes(vectors: np.ndarray, table: int, count: int, seed: int = 0) -> np.ndarray:
    """The `count` nearest signed axes of each rotated vector, nearest first: 2 * axis, plus 1 if negative."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        x = hadamard(x * s)
    ends = np.concatenate([x, -x], axis=1)
    count = min(count, 2 * width)
    best = np.argpartition(-ends, count - 1, axis=1)[:, :count]
    best = np.take_along_axis(best, np.argsort(-np.take_along_axis(ends, best, 1), axis=1, kind="stable"), 1)
    return best % width * 2 + best // width


def _filed(vectors: DataFrame, tables: int, count: int, longest: float | None, seed: int) -> DataFrame:
    """A row per table and axis for each (id, vector).

    Unit vectors are nearest where their inner product is largest. Others get one more
    component that brings all stored vectors to the length of the longest; queries get 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.stack(batch.column(1).to_numpy(zero_copy_only=False)).astype(np.float64)
            if longest is not None:
                rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0)) if count == 1 else np.zeros(len(x))
                x = np.concatenate([x, rest[:, None]], axis=1)
            for table in range(tables):
                axes = nearest_axes(x, table, count, seed)
                rows = batch.take(pa.array(np.repeat(np.arange(len(x)), axes.shape[1])))
                cells = pa.array((table << 32) + axes.ravel().astype(np.int64))
                yield pa.RecordBatch.from_arrays([*rows.columns, cells], names=["id", "vector", "cell"])

    return vectors.select("id", "vector").mapInArrow(run, "id long, vector array<double>, cell long")


def best_in_cell(k: int):
    """Scores one cell's queries against its vectors: the k best of each query, ties to smaller ids."""

    def run(queries: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or stored.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        stored = stored.sort_values("id")
        ids, v = stored["id"].to_numpy(), np.stack(stored["vector"].to_numpy())
        lengths = np.linalg.norm(v, axis=1)
        directions = v / lengths[:, None]
        found = []
        for start in range(0, len(queries), 512):
            part = queries.iloc[start : start + 512]
            q_ids, q = part["id"].to_numpy(), np.stack(part["vector"].to_numpy())
            # Rounded as cosines, so that equal vectors tie however short or long they are.
            scores = np.round(q / np.linalg.norm(q, axis=1)[:, None] @ directions.T, 12) * lengths
            scores[q_ids[:, None] == ids[None, :]] = -np.inf
            if len(ids) > k:
                least = np.partition(scores, -k, axis=1)[:, -k][:, None]
                above, equal = scores > least, scores == least
                chosen = above | (equal & (equal.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True)))
            else:
                chosen = np.ones(scores.shape, dtype=bool)
            i, j = np.nonzero(chosen & np.isfinite(scores))
            exact = (q[i] * v[j]).sum(axis=1)  # summed in one order, so equal vectors score alike
            found.append(pd.DataFrame({"query_id": q_ids[i], "vec_id": ids[j], "score": exact}))
        return pd.concat(found)

    return run


def _search(stored: DataFrame, queries: DataFrame, k: int, tables: int, probes: int, longest, seed: int) -> DataFrame:
    filed = _filed(stored, tables, 1, longest, seed)
    splits = filed.groupBy("cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("splits"))
    dealt = filed.join(splits, "cell").withColumn("split", F.pmod(F.xxhash64("id"), F.col("splits")).cast("int"))
    asked = _filed(queries, tables, probes, longest, seed).join(splits, "cell")
    asked = asked.withColumn("split", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)))
    pairs = (
        asked.select("cell", "split", "id", "vector")
        .groupBy("cell", "split")
        .cogroup(dealt.select("cell", "split", "id", "vector").groupBy("cell", "split"))
        .applyInPandas(best_in_cell(k), "query_id long, vec_id long, score double")
    )
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector as doubles, norm) of the rows whose vector isn't NULL, empty or zero and has only finite components."""
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    rows = df.select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("vector") > 0) & fine).withColumn("norm", norm)
    return rows.filter(F.col("norm") > 0)


def nearest_neighbours(
    df: DataFrame,
    is_query,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 20,
    tables: int = TABLES,
    probes: int = PROBES,
    seed: int = 0,
) -> DataFrame:
    """The k rows with the largest inner product found for each row that the condition is_query selects.

    Gives query_id, rank from 1, vec_id and the exact score; a query never finds its own id.
    Queries whose cells hold fewer than k others are asked again of every cell of one table, so
    only a table of fewer than k others gives shorter lists. Vectors with another number of
    components than most take no part. No usable vectors give no rows.
    """
    stored = usable_vectors(df, id_col, vector_col)
    usual = stored.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    fits = F.size("vector") == (usual["n"] if usual else 0)
    stored, queries = stored.filter(fits), usable_vectors(df.filter(is_query), id_col, vector_col).filter(fits)
    size = stored.agg(F.count("*").alias("n"), F.min("norm").alias("low"), F.max("norm").alias("high")).first()
    longest = None if not size["n"] or size["high"] - size["low"] < 1e-6 * size["high"] else size["high"]
    found = checkpointed(_search(stored, queries, k, tables, probes, longest, seed))
    full = found.filter(F.col("rank") == min(k, max(size["n"] - 1, 1))).select(F.col("query_id").alias("id"))
    short = queries.join(full, "id", "left_anti")
    if size["n"] > 1 and not short.isEmpty():
        every = _search(stored, short, k, 1, 1 << 30, longest, seed)
        found = found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti").unionByName(every)
    return found.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one by id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
