"""Token ids of a whole corpus in compact files that read back in independent blocks.

Ids are written as canonical Huffman codes of limited length, built from their counts in the
whole corpus, so the code is known from the length of each id's code alone. A block holds whole
texts. It lists the bit where every CHECKPOINT-th id begins; a reader decodes from all of these
at once, looking each code up in one table.

A folder of token files holds two Parquet tables: `blocks`, with the texts in ascending order of
their key, and `codes`, with the length of each id's code. `codes` is written last, so a folder
that has it is complete.
"""

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from crossload.llm.segments import Ragged, Segments, flattened, sums
from crossload.sources import files
from crossload.sources.checkpoints import shared_folder

#: A block ends with the text that brings it to this many ids.
BLOCK_IDS = 1 << 19
#: Ids between two places from which a block can be decoded.
CHECKPOINT = 128
#: Bits of the longest code; more only if the ids outnumber the codes of this length.
LONGEST = 16
#: Different stretches of text whose ids a worker remembers (about 200 bytes each).
REMEMBERED = 1_000_000


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits per id of the best prefix code for these counts with no code above `longest` bits.

    Ids that don't occur get 0. Packages of the rarest ids are merged once for each bit.
    """
    lengths = np.zeros(len(counts), dtype=np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    rising = used[np.argsort(counts[used], kind="stable")]
    weights = counts[rising].astype(np.int64)
    packages, rows = weights[:0], []
    for _ in range(longest):
        items = np.concatenate([weights, packages])
        order = np.argsort(items, kind="stable")
        rows.append(order < len(used))
        packages = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for single in reversed(rows):
        ids = int(single[:taken].sum())
        lengths[rising[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


def _in_code_order(lengths: np.ndarray) -> np.ndarray:
    order = np.argsort(lengths, kind="stable")
    return order[lengths[order] > 0]


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: shorter ones first, equally long ones by id."""
    order = _in_code_order(lengths)
    longest = int(lengths.max(initial=1))
    spans = np.int64(1) << (longest - lengths[order].astype(np.int64))
    codes = np.zeros(len(lengths), dtype=np.uint64)
    codes[order] = (np.cumsum(spans) - spans) >> (longest - lengths[order].astype(np.int64))
    return codes


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes one after another, and the bits where every CHECKPOINT-th begins."""
    sizes = lengths[ids].astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    n_words = int(sizes.sum()) // 32 + 2
    word = starts >> 5
    shifted = codes[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
    # Codes don't overlap, so sums put them together; doubles hold sums of 32 bits exactly.
    words = np.bincount(word, shifted >> np.uint64(32), n_words)
    words += np.bincount(word + 1, shifted & np.uint64(0xFFFFFFFF), n_words)
    return words.astype(">u4").tobytes(), starts[::CHECKPOINT]


class Decoder:
    """Looks up ids by the next bits of a block."""

    def __init__(self, lengths: np.ndarray):
        order = _in_code_order(lengths)
        self.longest = int(lengths.max(initial=1))
        spans = 1 << (self.longest - lengths[order].astype(np.int64))
        free = (1 << self.longest) - int(spans.sum())  # only a code of a single id leaves some
        self.ids = np.pad(np.repeat(order, spans), (0, free)).astype(np.uint32)
        self.lengths = np.pad(np.repeat(lengths[order], spans), (0, free), constant_values=1).astype(np.int64)

    def unpack(self, data: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        spare = CHECKPOINT * self.longest // 32 + 2
        words = np.pad(np.frombuffer(data, dtype=">u4").astype(np.uint64), (0, spare))
        pairs = words[:-1] << np.uint64(32) | words[1:]
        at = checkpoints.astype(np.int64)
        out = np.empty((CHECKPOINT, len(at)), dtype=np.uint32)
        top, mask = 64 - self.longest, np.uint64((1 << self.longest) - 1)
        for row in out:
            bits = (pairs[at >> 5] >> (top - (at & 31)).astype(np.uint64) & mask).astype(np.int64)
            row[:] = self.ids[bits]
            at += self.lengths[bits]
        return out.T.reshape(-1)[:n]


@lru_cache(maxsize=2)
def load_tokenizer(spec: str, plain_specials: bool = False) -> Tokenizer:
    """The tokenizer of a JSON text. With plain_specials, special tokens' strings in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


@lru_cache(maxsize=2)
def token_sizes(tokenizer: Tokenizer) -> np.ndarray:
    """Bytes of each token of a byte-level vocabulary, which writes every byte as one character."""
    sizes = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)
    return sizes


def encode_segments(tokenizer: Tokenizer, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of stretches cut from texts, one after another, and how many each has.

    Most are encoded in one go and told apart by their bytes. Those that begin without a space or
    end with white space could run into their neighbours there, so they are encoded alone.
    """
    apart = np.fromiter((not s.startswith(" ") or s[-1].isspace() for s in segments), bool, len(segments))
    joined = [s for s, alone in zip(segments, apart.tolist(), strict=True) if not alone]
    ids = np.array(tokenizer.encode_batch_fast(["".join(joined)], add_special_tokens=False)[0].ids, dtype=np.int64)
    ends = np.cumsum(np.fromiter((len(s.encode()) for s in joined), np.int64, len(joined)))
    upto = np.searchsorted(np.cumsum(token_sizes(tokenizer)[ids]), ends, "right")
    sizes = np.zeros(len(segments), dtype=np.int64)
    sizes[~apart] = np.diff(upto, prepend=0)
    lone = [s for s, alone in zip(segments, apart.tolist(), strict=True) if alone]
    more, sizes[apart] = flattened([e.ids for e in tokenizer.encode_batch_fast(lone, add_special_tokens=False)])
    out = np.empty(int(sizes.sum()), dtype=np.int64)
    of_lone = np.repeat(apart, sizes)
    out[of_lone], out[~of_lone] = more, ids
    return out, sizes


class CachedTokenizer:
    """Encodes texts as the tokenizer would, each different stretch between spaces once."""

    def __init__(self, spec: str):
        self.tokenizer = load_tokenizer(spec)
        self.forget()

    def forget(self) -> None:
        self.segments, self.ids = Segments(), Ragged("u4")

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        if len(self.segments) > REMEMBERED:
            self.forget()
        numbers, per_text = self.segments.number(texts)
        self.ids.add(*encode_segments(self.tokenizer, self.segments.take_fresh()))
        ids, sizes = self.ids.read(numbers)
        return ids, sums(sizes, per_text)


@lru_cache(maxsize=1)
def cached_tokenizer(spec: str) -> CachedTokenizer:
    """A worker's own, so that its later tasks go on with what it knows."""
    return CachedTokenizer(spec)


def _tokenised(df: DataFrame, spec: str, end_id: int, kind: str) -> DataFrame:
    """Blocks of ids of the rows (key, text), in their order: each with its part and its start therein."""
    schema = T.StructType(
        [
            *[T.StructField(c, T.LongType()) for c in ("part", "start", "n")],
            T.StructField("ids", T.BinaryType()),
            T.StructField("keys", T.ArrayType(df.schema["key"].dataType)),
            T.StructField("sizes", T.ArrayType(T.LongType())),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = TaskContext.get().partitionId(), 0, []
        tokenizer = cached_tokenizer(spec)

        def block() -> pa.RecordBatch:
            ids = np.concatenate([h[0] for h in held])
            sizes = np.concatenate([h[1] for h in held])
            keys = pa.concat_arrays([h[2] for h in held])
            whole = pa.array([0, len(sizes)], pa.int32())
            columns = [
                pa.array([part], pa.int64()),
                pa.array([start], pa.int64()),
                pa.array([len(ids)], pa.int64()),
                pa.array([ids.tobytes()], pa.binary()),
                pa.ListArray.from_arrays(whole, keys),
                pa.ListArray.from_arrays(whole, pa.array(sizes)),
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for whole in batches:
            for k in range(0, whole.num_rows, 256):
                batch = whole.slice(k, 256)
                ids, sizes = tokenizer.encode(batch.column(1).to_pylist())
                ids = np.insert(ids.astype(kind), np.cumsum(sizes), end_id)
                held.append((ids, sizes + 1, batch.column(0)))
                if sum(len(h[0]) for h in held) >= BLOCK_IDS:
                    yield block()
                    start += sum(len(h[0]) for h in held)
                    held.clear()
        if held:
            yield block()

    return df.mapInArrow(run, schema)


def count_ids(blocks: DataFrame, kind: str) -> DataFrame:
    """How often each id occurs: (id, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch.column(0):
                more = np.bincount(np.frombuffer(ids.as_buffer(), dtype=kind), minlength=len(counts))
                more[: len(counts)] += counts
                counts = more
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    return blocks.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _packed(blocks: DataFrame, lengths: np.ndarray, before: dict[int, int], kind: str) -> DataFrame:
    """The blocks with their ids packed, and numbered by the ids of the whole corpus before them."""
    kept = ["start", "n", "keys", "sizes"]
    schema = T.StructType(
        [
            *[blocks.schema[c] for c in kept],
            T.StructField("bits", T.BinaryType()),
            T.StructField("checkpoints", T.ArrayType(T.LongType())),
        ]
    )
    codes = canonical_codes(lengths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                ids = np.frombuffer(row.column("ids")[0].as_buffer(), dtype=kind)
                bits, checkpoints = pack(ids, codes, lengths)
                start = before[row.column("part")[0].as_py()] + row.column("start")[0].as_py()
                columns = [
                    pa.array([start], pa.int64()),
                    *[row.column(c) for c in kept[1:]],
                    pa.array([bits], pa.binary()),
                    pa.ListArray.from_arrays(pa.array([0, len(checkpoints)], pa.int32()), pa.array(checkpoints)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return blocks.mapInArrow(run, schema)


def write_token_files(
    df: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Encodes every whole text and writes the ids, each text's followed by end_id, to the new folder `path`.

    `tokenizer` is the JSON text of a byte-level BPE tokenizer; no special tokens are added. Texts
    stand in ascending order of `key`, rows without one first and rows of one key by a hash of
    their texts. A NULL text counts as empty. The counts and the code have one row for each id of
    the vocabulary, and the starts one for each partition; only these pass through the driver.
    """
    spark = df.sparkSession
    kind = "<u2" if max(load_tokenizer(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    rows = df.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    order = [F.col("key"), F.xxhash64("text")]
    plain = f"{shared_folder(spark)}/ids-{uuid.uuid4().hex}"
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    _tokenised(ordered, tokenizer, end_id, kind).write.option("compression", "zstd").parquet(plain)

    blocks = spark.read.parquet(plain)
    counts = np.array(count_ids(blocks, kind).collect(), dtype=np.int64).reshape(-1, 2)
    table = np.zeros(int(counts[:, 0].max(initial=0)) + 1, dtype=np.int64)
    table[counts[:, 0]] = counts[:, 1]
    lengths = code_lengths(table)
    before, total = {}, 0
    for part, n in sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n")).collect())):
        before[part] = total
        total += n
    _packed(blocks, lengths, before, kind).write.option("compression", "none").parquet(f"{path}/blocks")
    used = np.flatnonzero(lengths)
    codes = spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist(), strict=True)), "id long, length int")
    codes.coalesce(1).write.parquet(f"{path}/codes")
    files.remove_path(spark, plain)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every text's key, the number of ids before it, its number of ids, and the ids.

    `ids` holds them as little-endian unsigned 32-bit numbers.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    rows = np.array(spark.read.parquet(f"{path}/codes").collect(), dtype=np.int64).reshape(-1, 2)
    lengths = np.zeros(int(rows[:, 0].max(initial=0)) + 1, dtype=np.uint8)
    lengths[rows[:, 0]] = rows[:, 1]
    key = blocks.schema["keys"].dataType.elementType
    numbers = [T.StructField(c, T.LongType()) for c in ("start", "n_tokens")]
    schema = T.StructType([T.StructField("key", key), *numbers, T.StructField("ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for k in range(batch.num_rows):
                block = {c: batch.column(c)[k] for c in batch.schema.names}
                checkpoints, sizes = (block[c].values.to_numpy() for c in ("checkpoints", "sizes"))
                ids = decoder.unpack(block["bits"].as_py(), checkpoints, block["n"].as_py()).astype("<u4")
                ends = np.cumsum(sizes)
                for a in range(0, len(sizes), 1024):  # texts that go to Spark at once
                    own, upto = sizes[a : a + 1024], ends[a : a + 1024]
                    first = int(upto[0] - own[0])
                    texts = [ids[e - n : e].tobytes() for n, e in zip(own.tolist(), upto.tolist(), strict=True)]
                    starts = block["start"].as_py() + first + np.cumsum(own) - own
                    columns = [block["keys"].values.slice(a, 1024), pa.array(starts), pa.array(own), pa.array(texts, pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return blocks.mapInArrow(run, schema)


def store_documents(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes the token ids of all documents to files and describes each document as read back from them.

    Every document's ids end with id 0. tokenizer_path defaults to the 50k-token file in the folder
    that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        spec = f.read()
    path = f"{shared_folder(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), path, spec)
    stored = read_token_files(spark, path)
    return stored.select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
