"""Byte-level BPE encoding and decoding of whole documents, however long.

A long text is cut into overlapping chunks that tasks pre-tokenise independently. Where two
neighbours agree on a pre-token boundary inside their overlap, both continue alike, so the text
can be cut there; the pieces between such cuts are encoded in parallel and their ids joined.
No cut follows white space, because how that is split depends on what comes after it.
"""

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

#: Splits a text into the pre-tokens that byte pairs are merged within.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for the regex module, whose own white space also holds some control characters.
PRE_TOKEN = regex.compile(PATTERN.replace(r"\S", r"\P{White_Space}").replace(r"\s", r"\p{White_Space}"))
CHUNK = 1 << 16
OVERLAP = 1 << 10
#: Characters before the end of a chunk where what follows could still change a pre-token.
MARGIN = 4


@lru_cache(maxsize=4)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
    )


@lru_cache(maxsize=4)
def token_bytes(ranks: bytes) -> dict[int, bytes]:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return {int(r): base64.b64decode(t) for t, r in pairs}


def read_ranks(path: str) -> bytes:
    """The rank file's bytes; they travel to the tasks with the code (under 1 MB)."""
    with open(path, "rb") as f:
        return f.read()


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    flat = np.concatenate(arrays) if arrays else np.array([], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32), kind))


def _encode(df: DataFrame, text: str, ids: str, ranks: bytes) -> DataFrame:
    """Replaces the text column by its token ids, each row on its own."""
    carried = [c for c in df.columns if c != text]
    schema = T.StructType([*[df.schema[c] for c in carried], T.StructField(ids, T.ArrayType(T.IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoding(ranks)
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                texts = (t.as_py() or "" for t in batch.column(len(carried)))
                made = [bpe.encode_to_numpy(t, disallowed_special=()) for t in texts]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], _lists(made, pa.int32())], names=[*carried, ids])

    return df.select(*[F.col(f"`{c}`") for c in carried], F.col(f"`{text}`")).mapInArrow(run, schema)


def boundaries(chunk: str) -> np.ndarray:
    """Where pre-tokens of the chunk start or end."""
    return np.array([0, *(m.end() for m in PRE_TOKEN.finditer(chunk))], dtype=np.int32)


def _chunk_edges(chunks: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Adds the boundaries in each chunk's first `overlap` characters and in those it shares with the next.

    Of the latter only those that do not follow white space.
    """
    schema = T.StructType(
        [*chunks.schema.fields, *[T.StructField(c, T.ArrayType(T.IntegerType())) for c in ("head", "tail")]]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for t in batch.column(batch.schema.get_field_index("piece")):
                piece = t.as_py()
                at = boundaries(piece)
                heads.append(at[at < overlap])
                shared = at[(at >= chunk) & (at < chunk + overlap - MARGIN)]
                tails.append(np.array([k - chunk for k in shared.tolist() if not piece[k - 1].isspace()], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, _lists(heads, pa.int32()), _lists(tails, pa.int32())],
                names=[*batch.schema.names, "head", "tail"],
            )

    return chunks.mapInArrow(run, schema)


def cut_texts(texts: DataFrame, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Cuts each `text` at boundaries that encoding respects: (key, part, piece), in order of part.

    The pieces of a key concatenate to its text. Where neighbours never agree (one pre-token
    longer than the overlap), the rest of the text stays one piece.
    """
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))
    slices = F.transform(starts, lambda k: F.substring(F.col("text"), k * chunk + 1, F.lit(chunk + overlap)))
    chunks = texts.select("key", F.posexplode(slices).alias("part", "piece")).repartition("key", "part")
    in_text = Window.partitionBy("key").orderBy("part")
    agreed = F.array_min(F.array_intersect(F.lag("tail").over(in_text), F.col("head")))
    cuts = _chunk_edges(chunks, chunk, overlap).withColumn("cut", F.when(F.col("part") == 0, 0).otherwise(agreed))
    lost = F.sum(F.when(F.col("cut").isNull(), 1).otherwise(0)).over(in_text) > 0
    group = F.when(~F.col("lost"), F.col("part"))
    kept = cuts.withColumn("lost", lost).withColumns(
        {"start": F.when(F.col("lost"), 0).otherwise(F.col("cut")), "group": F.max(group).over(in_text)}
    )
    after = F.lead("start").over(in_text) + chunk
    own = F.substring(
        F.col("piece"), F.col("start") + 1, F.coalesce(F.col("end"), F.lit(chunk + overlap)) - F.col("start")
    )
    pieces = kept.withColumn("end", after).select("key", "group", "part", own.alias("piece"))
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "piece"))), lambda p: p["piece"]), "")
    return pieces.groupBy("key", F.col("group").alias("part")).agg(joined.alias("piece"))


def encode_texts(
    df: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids", carry: list[str] | None = None, chunk: int = CHUNK
) -> DataFrame:
    """Adds the token ids of each whole text, as one encoder over the whole text would give them.

    A NULL or empty text has no ids. `carry` names the columns to return (all by default); one
    called like `ids` is replaced. Texts of up to `chunk` characters are encoded where they are
    read; longer ones once for each different text, cut into pieces over many tasks.
    """
    wanted = [c for c in (df.columns if carry is None else carry) if c.lower() != ids.lower()]
    rows = df.select(*[F.col(f"`{c}`") for c in wanted], F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("__text"))
    is_long = F.length("__text") > chunk
    short = _encode(rows.filter(~is_long), "__text", ids, ranks)
    long = rows.filter(is_long).withColumn("__key", F.sha2("__text", 256))
    texts = long.groupBy(F.col("__key").alias("key")).agg(F.first("__text").alias("text"))
    encoded = _encode(cut_texts(texts, chunk, min(OVERLAP, chunk // 2)), "piece", "part_ids", ranks)
    in_order = F.array_sort(F.collect_list(F.struct("part", "part_ids")))
    whole = encoded.groupBy("key").agg(F.flatten(F.transform(in_order, lambda p: p["part_ids"])).alias(ids))
    joined = long.drop("__text").join(whole.withColumnRenamed("key", "__encoded"), F.col("__key") == F.col("__encoded"))
    return short.unionByName(joined.select(*[F.col(f"`{c}`") for c in wanted], ids))


def decode_ids(df: DataFrame, ranks: bytes, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Adds the bytes that the ids stand for: the concatenation of their tokens' bytes. NULL ids give none."""

    @F.pandas_udf("binary")
    def decode(lists: pd.Series) -> pd.Series:
        table = token_bytes(ranks)
        return lists.map(lambda x: b"" if x is None else b"".join(map(table.__getitem__, x.tolist())))

    return df.withColumn(into, decode(F.col(f"`{ids}`")))


def ids_digest(ids: Column) -> Column:
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)


def encode_documents(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to.

    ranks_path defaults to the 50k-token rank file in the folder that TOKENIZER_DIR names.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    decoded = decode_ids(encode_texts(docs, ranks, carry=["doc_id"]), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("ids")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
