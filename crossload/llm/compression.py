"""Quality rules on how well a text compresses.

Repetitive text compresses far better than prose, and encoded or random text far worse. Short
texts compress less than long ones, so the accepted band depends on the length.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Accepted ratios of compressed to plain bytes, for texts of at least so many bytes.
BANDS = ((0, 0.30, 1.00), (1024, 0.28, 0.85), (4096, 0.25, 0.80), (65536, 0.20, 0.78))
CHUNK_BYTES = 4096
#: A text fails when more than this share of its chunks lies outside the band of a chunk.
BAD_CHUNKS = 0.25
SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

COLUMNS = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
base_failed boolean, ratio double, bad_chunks double, kept boolean"""
KINDS = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]


def band(n_bytes: int) -> tuple[float, float]:
    return next((low, high) for least, low, high in reversed(BANDS) if n_bytes >= least)


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a run of `width` words that occurs at least twice."""
    if len(words) <= width:
        return 0
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], dtype=np.int64)
    runs = ids[: len(ids) - width + 1]
    for k in range(1, width):
        if int(runs.max()) >= (1 << 62) // len(known):
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(known) + ids[k : len(ids) - width + 1 + k]
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(runs), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    covered = np.zeros(len(ids), dtype=bool)
    for k in range(width):
        covered[k : k + len(twice)] |= twice
    return int(covered.sum())


def measure(text: bytes, press: zstandard.ZstdCompressor) -> tuple:
    """The values of COLUMNS for one text."""
    words = text.split()
    n = len(words)
    n_repeat = repeated_words(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    dense = text.translate(None, SPACE)
    chars = len(dense.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    failed = n < 50 or 100 * n_repeat > 50 * n
    ratio = len(press.compress(text)) / len(text) if text else 0.0
    last = max(len(text) - CHUNK_BYTES // 2, 0)  # the last chunk is at least half as long as the others, if the text is
    chunks = [text[min(s, last) : s + CHUNK_BYTES] for s in range(0, max(len(text), 1), CHUNK_BYTES)]
    low, high = band(min(len(text), CHUNK_BYTES))
    off = sum(not low <= len(press.compress(c)) / max(len(c), 1) <= high for c in chunks) / len(chunks)
    low, high = band(len(text))
    kept = not failed and low <= ratio <= high and off <= BAD_CHUNKS
    return n, chars, symbols, len(lines) - len(set(lines)), n_repeat, failed, ratio, off, kept


def compression_rules(df: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds word and repetition counts, compression ratios and the verdict `kept` to every row.

    A NULL text counts as empty and is not kept. `carry` names the columns to return (all by
    default); those that clash with added ones are replaced. Rows are read once, with no shuffle.
    """
    added = T.StructType.fromDDL(COLUMNS)
    taken = {name.lower() for name in added.names}
    wanted = [c for c in (df.columns if carry is None else carry) if c.lower() not in taken]
    source = df.select(*[F.col(f"`{c}`") for c in wanted], F.col(f"`{text}`").alias("__text"))
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            texts = (t.as_py() or "" for t in batch.column(len(wanted)))
            measured = [measure(t.encode("utf-8", "replace"), press) for t in texts]
            columns = list(zip(*measured, strict=True)) or [()] * len(added)
            made = [pa.array(c, k) for c, k in zip(columns, KINDS, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*wanted, *added.names])

    return source.mapInArrow(scan, schema)


def rate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return compression_rules(docs, carry=["doc_id"])
