"""Aligns the tokens that two tokenizers make of the same texts, and rates how usual each link is.

Two tokens are linked where their bytes overlap; bytes where tokens of both sides end cut a text
into groups. The ends of both sides are merged like two sorted lists. A binary search along each
of many diagonals splits the merging into pieces of equal work that don't need each other; a group
that runs over the edge of a piece is put together from both.

A link's count is the number of texts of the corpus that hold it. Texts are handled in blocks. A
block asks once for the counts of all its links, so what is shuffled are different links per block,
not tokens.
"""

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossload.llm.segments import Ragged, Segments, distinct, flattened, sums
from crossload.llm.token_files import encode_segments, load_tokenizer
from crossload.sources.checkpoints import shared_folder

#: Token ends of both sides that one piece of the merging holds.
PIECE = 1 << 15
#: A block of texts is full with this many stretches between spaces (about five links each).
BLOCK_SEGMENTS = 1 << 18
#: Different stretches that a worker remembers (about 350 bytes each).
REMEMBERED = 200_000
#: Bytes that byte-level vocabularies write as the character of the same number; the others are
#: written as the characters from 256 on, in order.
AS_THEY_ARE = [*range(33, 127), *range(161, 173), *range(174, 256)]


def diagonal_splits(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of the first d ends of the merged order come from a, for each d; a goes first in ties."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        at = middle[open_]
        earlier = np.zeros(len(low), dtype=bool)
        earlier[open_] = a[at] <= b[diagonals[open_] - at - 1]
        low = np.where(earlier, middle + 1, low)
        high = np.where(open_ & ~earlier, middle, high)
    return low


def merge_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between the tokens with these rising ends, as two arrays of positions, and where both sides end.

    The latter are positions in b. Both sides cover the same bytes.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    from_a = diagonal_splits(a, b, diagonals)
    lefts, rights, cuts = [], [], []
    for k in range(len(diagonals) - 1):
        i, i_end = from_a[k], from_a[k + 1]
        j, j_end = diagonals[k] - i, diagonals[k + 1] - i_end
        own_a, own_b = a[i:i_end], b[j:j_end]
        open_b = j + np.searchsorted(own_b, own_a, "left")  # the token of b in which one of a ends
        open_a = i + np.searchsorted(own_a, own_b, "right")
        both = (open_a > 0) & (a[open_a - 1] == own_b)  # the end in a may lie in the piece before
        lefts += [np.arange(i, i_end), open_a[~both]]
        rights += [open_b, np.arange(j, j_end)[~both]]
        cuts.append(np.arange(j, j_end)[both])
    return np.concatenate(lefts), np.concatenate(rights), np.concatenate(cuts)


@lru_cache(maxsize=2)
def load_sides(spec: str, model: bytes) -> tuple:
    """Both tokenizers, and the bytes of each of their tokens."""
    first = load_tokenizer(spec, plain_specials=True)
    others = (b for b in range(256) if b not in set(AS_THEY_ARE))
    byte_of = {chr(b): b for b in AS_THEY_ARE} | {chr(256 + n): b for n, b in enumerate(others)}
    bytes_a = [b""] * first.get_vocab_size()
    for token, number in first.get_vocab().items():
        bytes_a[number] = bytes(byte_of[c] for c in token)
    second = sentencepiece.SentencePieceProcessor(model_proto=model)
    bytes_b = [
        bytes([int(piece[3:5], 16)]) if second.is_byte(n) else piece.replace("▁", " ").encode()
        for n, piece in enumerate(map(second.id_to_piece, range(second.get_piece_size())))
    ]
    return first, second, bytes_a, bytes_b


class Aligner:
    """Aligns each different stretch between spaces once. Tokens of neither side reach over a stretch's end."""

    def __init__(self, spec: str, model: bytes):
        self.first, self.second, self.bytes_a, self.bytes_b = load_sides(spec, model)
        self.size_a, self.size_b = (np.fromiter(map(len, t), np.int64, len(t)) for t in (self.bytes_a, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        self.segments = Segments()
        self.links = Ragged("i8")  # id of a * number of ids of b + id of b
        self.measures = np.zeros((0, 4), dtype=np.int64)  # tokens of a and b, groups, links
        self.whole = np.zeros(0, dtype=bool)  # whether both sides' bytes are the stretch's own
        self.groups: list[str] = []

    def number(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the texts' stretches, with a space before each text, and how many each has.

        An empty text, or one that either side doesn't give back byte for byte, has none.
        """
        numbers, per_text = self.segments.number(texts, spaced=True)
        if fresh := self.segments.take_fresh():
            self._align(fresh)
        without = sums(~self.whole[numbers], per_text) > 0
        without |= np.fromiter((not t for t in texts), bool, len(texts))
        return numbers[~np.repeat(without, per_text)], np.where(without, 0, per_text)

    def _align(self, fresh: list[str]) -> None:
        a, per_a = encode_segments(self.first, fresh)
        made = self.second.encode([s[1:] for s in fresh], num_threads=1)  # it adds the first space, but not to ""
        space = [self.second.piece_to_id("▁")]
        b, per_b = flattened([ids if s != " " else space for ids, s in zip(made, fresh, strict=True)])
        whole = self._are_whole(fresh, a, per_a, self.bytes_a) & self._are_whole(fresh, b, per_b, self.bytes_b)
        a, b = a[np.repeat(whole, per_a)], b[np.repeat(whole, per_b)]
        per_a, per_b = np.where(whole, per_a, 0), np.where(whole, per_b, 0)
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        left, right, cuts = merge_ends(ends_a, ends_b)
        of_a, of_b = (np.repeat(np.arange(len(fresh)), per) for per in (per_a, per_b))
        order = np.argsort(of_a[left], kind="stable")
        n_links = np.bincount(of_a[left], minlength=len(fresh))
        n_groups = np.bincount(of_b[cuts], minlength=len(fresh))
        self.links.add((a[left] * len(self.bytes_b) + b[right])[order], n_links)
        self.measures = np.concatenate([self.measures, np.column_stack([per_a, per_b, n_groups, n_links])])
        self.whole = np.append(self.whole, whole)
        group_a, group_b = (np.searchsorted(ends_b[cuts], ends) for ends in (ends_a, ends_b))
        self._write_groups(np.append(a, b), np.append(2 * group_a, 2 * group_b + 1), np.append(of_a, of_b), per_a + per_b)

    @staticmethod
    def _are_whole(fresh: list[str], ids: np.ndarray, sizes: np.ndarray, token_bytes: list[bytes]) -> np.ndarray:
        """Which stretches their tokens' bytes spell exactly."""
        tokens = list(map(token_bytes.__getitem__, ids.tolist()))
        ends = np.cumsum(sizes).tolist()
        spelt = (b"".join(tokens[end - n : end]) for end, n in zip(ends, sizes.tolist(), strict=True))
        return np.fromiter((s.encode() == own for s, own in zip(fresh, spelt, strict=True)), bool, len(fresh))

    def _write_groups(self, ids: np.ndarray, side: np.ndarray, stretch: np.ndarray, sizes: np.ndarray) -> None:
        """Writes each stretch's groups. `side` counts up with every group, and within it from a to b."""
        order = np.argsort(side, kind="stable")
        step = np.diff(side[order], append=0)
        marks = np.where(step == 0, ",", np.where(side[order] % 2 == 0, "|", ";"))
        marks[np.diff(stretch[order], append=-1) != 0] = ""
        written = [""] * (2 * len(ids))
        written[::2] = map(str, ids[order].tolist())
        written[1::2] = marks.tolist()
        ends = (2 * np.cumsum(sizes)).tolist()
        self.groups += ["".join(written[end - 2 * n : end]) for end, n in zip(ends, sizes.tolist(), strict=True)]

    def written_groups(self, numbers: np.ndarray, per_text: np.ndarray) -> list[str]:
        """Each text's groups: ids of a and b divided by |, groups by ;."""
        parts = list(map(self.groups.__getitem__, numbers.tolist()))
        ends = np.cumsum(per_text).tolist()
        return [";".join(parts[end - n : end]) for end, n in zip(ends, per_text.tolist(), strict=True)]


@lru_cache(maxsize=1)
def cached_aligner(spec: str, model: bytes) -> Aligner:
    """A worker's own, so that its later tasks go on with what it knows."""
    return Aligner(spec, model)


def align_texts(df: DataFrame, tokenizer: str, model: bytes, text: str = "text", into: str = "groups") -> DataFrame:
    """Adds the aligned groups of every whole text, such as "12,7|301;9|4,88": ids of both sides in order.

    `tokenizer` is the JSON text of a byte-level BPE tokenizer, `model` a sentencepiece model. Both
    read the text with a space before it, and special tokens' strings in it as plain text. NULL and
    empty texts, and those that a side doesn't give back byte for byte, have no groups. A column
    called like `into` is replaced.
    """
    carried = [c for c in df.columns if c.lower() != into.lower()]
    schema = T.StructType([*[df.schema[c] for c in carried], T.StructField(into, T.StringType())])
    source = df.select(*[F.col(f"`{c}`") for c in carried], F.col(f"`{text}`").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = cached_aligner(tokenizer, model)
        for whole in batches:
            for k in range(0, whole.num_rows, 256):
                batch = whole.slice(k, 256)
                if len(aligner.segments) > REMEMBERED:
                    aligner.forget()
                groups = aligner.written_groups(*aligner.number([t or "" for t in batch.column(len(carried)).to_pylist()]))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(groups, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)


def pack_numbers(values: np.ndarray) -> bytes:
    """Numbers from 0 on in as few bytes each as the largest needs; the first byte tells how many."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{data[0]}", offset=1).astype(np.int64)


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _blocks(df: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Blocks of aligned rows (key, text).

    A block's `links` are its different ones, each with the number of its `texts` that hold it. The
    other lists tell which stretches each text has and which links each stretch has.
    """
    lists, packed = ["measures", "links", "texts"], ["parts", "per_text", "part_links", "per_part"]
    schema = T.StructType(
        [
            T.StructField("block", T.LongType()),
            T.StructField("keys", T.ArrayType(df.schema["key"].dataType)),
            T.StructField("digests", T.ArrayType(T.StringType())),
            *[T.StructField(c, T.ArrayType(T.LongType())) for c in lists],
            *[T.StructField(c, T.BinaryType()) for c in packed],
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        aligner, held, full = cached_aligner(tokenizer, model), [], 0

        def block() -> pa.RecordBatch:
            numbers, per_text = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            met = np.bincount(numbers, minlength=1) > 0
            used, parts = np.flatnonzero(met), (np.cumsum(met) - 1)[numbers]
            codes, per_part = aligner.links.read(used)
            links = distinct(codes)
            part_links = np.searchsorted(links, codes)
            of_part = Ragged("i8")
            of_part.add(part_links, per_part)
            text_of = np.repeat(np.arange(len(per_text)), per_text)
            once = distinct(text_of * len(used) + parts)  # each stretch of a text
            held_links, sizes = of_part.read(once % max(len(used), 1))
            pairs = distinct(np.repeat(once // max(len(used), 1), sizes) * len(links) + held_links)
            texts = np.bincount(pairs % max(len(links), 1), minlength=len(links))
            measures = np.column_stack([sums(m, per_text) for m in aligner.measures[numbers].T]).reshape(-1)
            columns = [
                pa.array([number], pa.int64()),
                _one_list(pa.concat_arrays([h[3] for h in held])),
                _one_list(pa.array([d for h in held for d in h[2]], pa.string())),
                *[_one_list(pa.array(x)) for x in (measures, links, texts)],
                *[pa.array([pack_numbers(x)], pa.binary()) for x in (parts, per_text, part_links, per_part)],
            ]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for whole in batches:
            for k in range(0, whole.num_rows, 256):
                batch = whole.slice(k, 256)
                numbers, per_text = aligner.number([t or "" for t in batch.column(1).to_pylist()])
                groups = aligner.written_groups(numbers, per_text)
                held.append((numbers, per_text, [g and sha256(g.encode()).hexdigest() for g in groups], batch.column(0)))
                full += len(numbers)
                if full >= BLOCK_SEGMENTS or len(aligner.segments) > REMEMBERED:
                    yield block()
                    number, full = number + 1, 0
                    held.clear()
                    if len(aligner.segments) > REMEMBERED:
                        aligner.forget()
        if held:
            yield block()
        aligner.forget()  # later stages need the memory

    return df.mapInArrow(run, schema)


def _counted(blocks: DataFrame, n_b: int) -> DataFrame:
    """For each block the corpus-wide counts of its links: a list of (at, count, best)."""
    asked = blocks.select("block", F.posexplode(F.arrays_zip("links", "texts")).alias("at", "l"))
    asked = asked.select("block", "at", F.col("l.links").alias("link"), F.col("l.texts").alias("texts"))
    counts = asked.groupBy("link").agg(F.sum("texts").alias("count")).withColumn("a", F.expr(f"link div {n_b}"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    rated = counts.join(highest, "a").select("link", "count", (F.col("count") == F.col("highest")).alias("best"))
    return asked.join(rated, "link").groupBy("block").agg(F.collect_list(F.struct("at", "count", "best")).alias("counts"))


def rate_alignments(df: DataFrame, tokenizer: str, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How each text's tokens of two tokenizers align, and how usual its links are in the corpus.

    Returns `key`, the numbers of tokens (n_a, n_b), groups and links, n_best (links whose count no
    other link of their first token exceeds), count_sum (over the links) and groups_sha256, the
    digest of what `align_texts` gives. See there for texts without tokens; they have zeros and ''.
    """
    spark = df.sparkSession
    rows = df.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    path = f"{shared_folder(spark)}/aligned-{os.urandom(8).hex()}"
    _blocks(rows, tokenizer, model).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    counts = _counted(blocks, sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = T.StructType(
        [
            T.StructField(key, rows.schema["key"].dataType),
            *[T.StructField(c, T.LongType()) for c in numbers],
            T.StructField("groups_sha256", T.StringType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                keys, digests, measures, answer = (batch.column(c)[k].values for c in ("keys", "digests", "measures", "counts"))
                packed = ("parts", "per_text", "part_links", "per_part")
                own = {c: unpack_numbers(batch.column(c)[k].as_py()) for c in packed}
                count = np.zeros((2, len(answer) if answer is not None else 0), dtype=np.int64)
                if answer is not None:
                    at = answer.field("at").to_numpy()
                    count[0, at] = answer.field("best").to_numpy(zero_copy_only=False)
                    count[1, at] = answer.field("count").to_numpy()
                of_parts = [sums(c[own["part_links"]], own["per_part"]) for c in count]
                rated = [sums(p[own["parts"]], own["per_text"]) for p in of_parts]
                columns = [*measures.to_numpy().reshape(-1, 4).T, *rated]
                yield pa.RecordBatch.from_arrays([keys, *map(pa.array, columns), digests], names=schema.names)

    told = blocks.drop("links", "texts").join(counts, "block", "left")
    return told.mapInArrow(run, schema)


def align_documents(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, model_path: str | None = None
) -> DataFrame:
    """Aligns the tokens of all documents under a byte-level and a word-piece vocabulary.

    The paths default to the 50k-token and the 32k-piece file in the folder that TOKENIZER_DIR names.
    """
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return rate_alignments(spark.read.parquet(f"{tables_dir}/documents.parquet"), tokenizer, model)
