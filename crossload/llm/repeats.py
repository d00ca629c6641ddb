"""Removal of long passages that stand more than once in a corpus, byte for byte.

Every string of `length` bytes is filed under its smallest n-gram, so equal strings meet in the
same shard without all text being sorted together. Only text around n-grams that occur again
gets that far. In each shard a suffix order, built by induction with queues on disk, brings
equal strings next to each other. Where one n-gram has too much text for a shard, such as a line
that very many documents share, the strings around it are counted by their hashes instead, which
any number of tasks can share.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossload.llm.induction import suffix_order
from crossload.sources.checkpoints import checkpointed

LENGTH = 400
#: Bytes of the n-grams; a power of two, long enough that common phrases do not count as repeats.
GRAM = 64
#: Window starts that are looked at together; longer texts go in steps.
STEP = 1 << 23
POSITION = np.uint64((1 << 24) - 1)
#: Bytes of text that one shard should hold. No n-gram with more text than this is sorted in a shard.
SHARD_BYTES = 2 << 20
SPANS = "array<struct<start:int,end:int>>"


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the GRAM bytes from each position on, joined from those of their halves."""
    hashes = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    size = 8
    while size < GRAM:
        hashes = (hashes[:-size] ^ (hashes[:-size] >> np.uint64(29))) * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[size:]
        size *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def string_hashes(text: bytes, length: int) -> np.ndarray:
    """A hash of the `length` bytes from each position on, joined from those of n-grams that cover them."""
    grams, starts = gram_hashes(text), len(text) - length + 1
    joined = np.zeros(starts, dtype=np.uint64)
    for at in (*range(0, length - GRAM, GRAM), length - GRAM):
        joined = (joined ^ grams[at : at + starts]) * np.uint64(0x94D049BB133111EB)
        joined ^= joined >> np.uint64(32)
    return joined.view(np.int64)


def stretches(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cuts the starts of all strings of `length` bytes into runs that share their smallest n-gram.

    Gives arrays of the first and last start of each run and the n-gram's hash. Which n-gram is
    smallest depends on the string alone: of equal ones it is the first.
    """
    width = length - GRAM + 1
    for begin in range(0, len(text) - length + 1, STEP):
        hashes = gram_hashes(text[begin : begin + STEP + length - 1])
        keys = (hashes & ~POSITION) | np.arange(len(hashes), dtype=np.uint64)
        padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
        padded[: len(keys)] = keys
        blocks = padded.reshape(-1, width)
        upto = np.minimum.accumulate(blocks, axis=1).ravel()
        onward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(keys) - width + 1
        at = (np.minimum(onward[:starts], upto[width - 1 : width - 1 + starts]) & POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1])
        last = np.append(first[1:] - 1, starts - 1)
        yield first + begin, last + begin, hashes[at[first]].view(np.int64)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return ((t.as_py() or "").encode("utf-8", "replace") for t in column)


def _find_stretches(docs: DataFrame, length: int) -> DataFrame:
    """(id, mark, first, last, gram, content) for each stretch of each (id, mark, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, firsts, lasts, grams, contents = [], [], [], [], []
            for k, text in enumerate(_texts(batch.column(2))):
                for first, last, gram in stretches(text, length):
                    owner.append(np.full(len(first), k))
                    firsts.append(first)
                    lasts.append(last)
                    grams.append(gram)
                    ends = (last + length).tolist()
                    contents.extend(
                        xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(first.tolist(), ends, strict=True)
                    )
            if owner:
                who = pa.array(np.concatenate(owner))
                made = [pa.array(np.concatenate(x), t) for x, t in ((firsts, pa.int32()), (lasts, pa.int32()), (grams, pa.int64()))]
                content = pa.array(np.array(contents, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(who), batch.column(1).take(who), *made, content], names=["id", "mark", "first", "last", "gram", "content"]
                )

    return docs.select("id", "mark", "text").mapInArrow(
        run, "id long, mark long, first int, last int, gram long, content long"
    )


def _slices(asked: DataFrame, length: int) -> DataFrame:
    """(gram, content, piece) for each of the `wanted` stretches of (text, wanted) rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (w["gram"], w["content"], text[w["first"] : w["last"] + length])
                for text, wanted in zip(_texts(batch.column(0)), batch.column(1).to_pylist(), strict=True)
                for w in wanted
            ]
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            kinds = (pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["gram", "content", "piece"]
            )

    return asked.select("text", "wanted").mapInArrow(run, "gram long, content long, piece binary")


def repeated_starts(pieces: list[bytes], length: int) -> np.ndarray:
    """Where a string of `length` bytes starts that starts anywhere else too, over all pieces joined by one byte."""
    text = np.frombuffer(b"\0".join([*pieces, b""]), dtype=np.uint8)
    symbols = text.astype(np.uint16) + 2
    ends = np.cumsum([len(p) + 1 for p in pieces])
    symbols[ends - 1] = 1
    symbols[-1] = 0
    room = np.zeros(len(text), dtype=bool)  # whether the string stays in its piece
    for end, piece in zip(ends.tolist(), pieces, strict=True):
        room[end - 1 - len(piece) : max(end - length, end - 1 - len(piece))] = True
    order = suffix_order(symbols, depth=length)
    order = order[room[order]]
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    again = np.zeros(len(text), dtype=bool)
    for k in range(0, len(order) - 1, 8192):
        near = order[k : k + 8193]
        a, b = near[:-1], near[1:]
        close = np.flatnonzero((text[a + length // 2] == text[b + length // 2]) & (text[a + length - 1] == text[b + length - 1]))
        same = close[(strings[a[close]] == strings[b[close]]).all(axis=1)]
        again[a[same]] = True
        again[b[same]] = True
    return again


def covered(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the strings from these places on cover; the places are in order."""
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > length)
    first, last = np.append(starts[0], starts[gaps + 1]), np.append(starts[gaps], starts[-1])
    return list(zip(first.tolist(), (last + length).tolist(), strict=True))


def _sort_shards(pieces: DataFrame, shards: int, length: int) -> DataFrame:
    """(gram, content, spans) of the pieces that hold strings found again in their shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        texts = table.column(2).to_pylist()
        again = repeated_starts(texts, length)
        rows, spans, at = [], [], 0
        for k, piece in enumerate(texts):
            found = covered(np.flatnonzero(again[at : at + len(piece)]), length)
            at += len(piece) + 1
            if found:
                rows.append(k)
                spans.append([{"start": a, "end": b} for a, b in found])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        kept = table.select([0, 1]).take(pa.array(rows, pa.int64())).combine_chunks()
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in kept.columns]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], names=["gram", "content", "spans"])

    return pieces.repartition(shards, "gram").mapInArrow(run, f"gram long, content long, spans {SPANS}")


def _count_strings(pieces: DataFrame, length: int) -> DataFrame:
    """(gram, content, spans) like _sort_shards, from counts of the strings' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 256):
                batch = whole.slice(k, 256)
                hashes = [string_hashes(piece, length) for piece in batch.column(2).to_pylist()]
                who = pa.array(np.repeat(np.arange(len(hashes)), [len(h) for h in hashes]))
                starts = np.concatenate([np.arange(len(h), dtype=np.int32) for h in hashes])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(who), batch.column(1).take(who), pa.array(starts), pa.array(np.concatenate(hashes))],
                    names=["gram", "content", "start", "string"],
                )

    strings = checkpointed(pieces.mapInArrow(run, "gram long, content long, start int, string long"))
    again = checkpointed(strings.groupBy("gram", "string").agg(F.count("*").alias("n")).filter("n > 1").select("gram", "string"))
    starts = strings.join(again, ["gram", "string"]).groupBy("gram", "content").agg(F.sort_array(F.collect_list("start")).alias("starts"))
    spans = F.udf(lambda found: covered(np.array(found), length), SPANS)
    return starts.select("gram", "content", spans("starts").alias("spans"))


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, mark, spans): the byte ranges of each (id, mark, text) that repeated strings cover, in no order."""
    found = _find_stretches(docs, length)
    # Written before the join: Spark splits a frequent key over tasks only where no aggregate stands in between.
    often = checkpointed(found.groupBy("gram").agg(F.count("*").alias("n")).filter("n > 1").select("gram"))
    found = checkpointed(found.join(often, "gram"))

    place = F.struct("id", "mark", "first", "last")
    contents = found.groupBy("gram", "content").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    n_bytes = F.col("place.last") - F.col("place.first") + length
    by_gram = contents.groupBy("gram").agg(F.count("*").alias("kinds"), F.sum(n_bytes).alias("size"))
    varied = checkpointed(by_gram.filter("kinds > 1"))
    sizes = varied.groupBy((F.col("size") > SHARD_BYTES).alias("large")).agg(F.sum("size").alias("size"))
    size = {r["large"]: r["size"] for r in sizes.collect()}

    def pieces(grams: DataFrame) -> DataFrame:
        wanted = contents.join(grams.select("gram"), "gram").select("gram", "content", "place.*")
        per_text = wanted.groupBy("id", "mark").agg(F.collect_list(F.struct("gram", "content", "first", "last")).alias("wanted"))
        return _slices(docs.join(per_text, ["id", "mark"]).dropDuplicates(["id", "mark"]), length)

    shards = max(1, -(-size.get(False, 0) // SHARD_BYTES))
    in_part = _sort_shards(pieces(varied.filter(F.col("size") <= SHARD_BYTES)), shards, length)
    if True in size:
        in_part = in_part.unionByName(_count_strings(pieces(varied.filter(F.col("size") > SHARD_BYTES)), length))

    whole = contents.filter("n > 1").select("gram", "content", F.lit(True).alias("whole"))
    marks = whole.join(in_part, ["gram", "content"], "full")
    all_of_it = F.array(F.struct(F.lit(0).alias("start"), (F.col("last") - F.col("first") + length).alias("end")))
    spans = F.when(F.col("whole"), all_of_it).otherwise(F.col("spans"))
    moved = F.transform(spans, lambda s: F.struct((s["start"] + F.col("first")).alias("start"), (s["end"] + F.col("first")).alias("end")))
    hits = found.join(marks, ["gram", "content"]).select("id", "mark", moved.alias("spans"))
    return hits.groupBy("id", "mark").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def merged(spans: list[dict]) -> list[list[int]]:
    runs: list[list[int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return runs


def without(text: bytes, runs: list[list[int]]) -> bytes:
    ends = [0, *(end for _, end in runs)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(start for start, _ in runs), len(text)], strict=True))


def whole_characters(text: bytes, runs: list[list[int]]) -> list[list[int]]:
    """The runs without the characters that they cover in part."""

    def inside(byte: int) -> bool:
        return byte < len(text) and text[byte] & 0xC0 == 0x80

    shrunk = []
    for start, end in runs:
        while start < end and inside(start):
            start += 1
        while end > start and inside(end):
            end -= 1
        if end > start:
            shrunk.append([start, end])
    return shrunk


def _with_spans(df: DataFrame, length: int, id_col: str, text: str) -> DataFrame:
    """Adds `__text` and its repeated `__spans` to every row."""
    docs = df.withColumns(
        {
            "__id": F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-1)),
            "__mark": F.xxhash64(F.col(f"`{text}`")),
            "__text": F.col(f"`{text}`"),
        }
    )
    keyed = docs.select(F.col("__id").alias("id"), F.col("__mark").alias("mark"), F.col("__text").alias("text"))
    spans = find_repeats(keyed, length).select(*[F.col(c).alias(f"__{c}") for c in ("id", "mark", "spans")])
    return docs.join(spans, ["__id", "__mark"], "left").drop("__id", "__mark")


def remove_repeats(
    df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text: str = "text", carry: list[str] | None = None
) -> DataFrame:
    """Adds what is left of each text as UTF-8 bytes (`kept`), with n_bytes, n_removed and n_spans.

    Removed is each byte that a string of `length` bytes covers which starts at any other place
    of the table too. A NULL text counts as empty; rows that repeat an id or are equal count as
    documents of their own. `carry` names the columns to return (all by default); those called
    like an added one are replaced. An empty table gives no rows.
    """
    added = ["n_bytes", "n_removed", "n_spans", "kept"]

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for t, s in zip(texts, found, strict=True):
            data = (t or "").encode("utf-8", "replace")
            runs = merged(() if s is None else s)
            kept = without(data, runs)
            rows.append((len(data), len(data) - len(kept), len(runs), kept))
        return pd.DataFrame(rows, columns=added)

    wanted = [F.col(f"`{c}`") for c in (df.columns if carry is None else carry) if c.lower() not in added]
    left = _with_spans(df, length, id_col, text).select(*wanted, cut("__text", "__spans").alias("__left"))
    return left.select(*wanted, "__left.*")


def cut_repeats(df: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with repeated passages taken out of their text, but for characters covered in part."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        rows = []
        for t, s in zip(texts, found, strict=True):
            data = (t or "").encode("utf-8", "replace")
            rows.append(t if s is None else without(data, whole_characters(data, merged(s))).decode())
        return pd.Series(rows, dtype=object)

    return _with_spans(df, length, id_col, text).withColumn(text, cut("__text", "__spans")).drop("__text", "__spans")


def dedupe_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages take from every document, and the text that is left with a digest of its bytes.

    A character of which only some bytes are left shows as a replacement character in the text.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    left = remove_repeats(docs, carry=["doc_id"])
    rest = F.make_valid_utf8(F.col("kept").cast("string"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), rest.alias("text"))
