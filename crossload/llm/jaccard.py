"""Near-duplicate documents: a similarity join on word n-grams with MinHash bands.

Every document gets several short MinHash signatures. Documents meet where one of these agrees;
all have the greatest length at which pairs at the threshold still meet with the wanted
probability. What meets is compared exactly, inside its group, so that a group gives one
row per document and not one per pair.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crossload.llm.components import components
from crossload.sources.checkpoints import checkpointed

WIDTH = 5
THRESHOLD = 0.8
TREES = 10
DEPTH = 8
RECALL = 0.999
#: Documents of one group that a task compares at a time.
BLOCK = 4096


def prefix_length(threshold: float, trees: int = TREES, depth: int = DEPTH, recall: float = RECALL) -> int:
    """The longest signature beginning that still brings pairs at the threshold together."""
    length = depth
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


class WordHashes(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str, known: WordHashes, width: int = WIDTH) -> np.ndarray:
    """Sorted hashes of the different runs of `width` words; a shorter text is one run."""
    words = text.encode("utf-8", "replace").split()
    if not words:
        return np.array([], dtype=np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(words) - width + 1 + k]
    runs ^= runs >> np.uint64(31)
    runs *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(runs ^ (runs >> np.uint64(29)))


def prefixes(runs: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """For each tree one number that stands for the beginning of the MinHash signature.

    factors has a row per tree and an odd number per place of the beginning.
    """
    least = np.full(factors.size, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(runs), 4096):
        least = np.minimum(least, (runs[start : start + 4096, None] * factors.ravel()).min(axis=0))
    joined = np.zeros(len(factors), dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        joined = (joined ^ column) * np.uint64(0x94D049BB133111EB)
        joined ^= joined >> np.uint64(32)
    return joined.view(np.int64)


def signatures(docs: DataFrame, factors: np.ndarray, width: int = WIDTH) -> DataFrame:
    """(id, row_id, set_id, n_runs, prefixes) of each (id, row_id, text); equal sets of runs have equal set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            sets, counts, starts = [], [], []
            for text in batch.column(2):
                runs = shingles(text.as_py() or "", known, width)
                sets.append(blake2b(runs.tobytes(), digest_size=16).digest())
                counts.append(len(runs))
                starts.append(prefixes(runs, factors))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(sets, pa.binary()), pa.array(counts, pa.int64()), pa.array(starts, pa.list_(pa.int64()))],
                names=["id", "row_id", "set_id", "n_runs", "prefixes"],
            )

    kinds = "id long, row_id long, set_id binary, n_runs long, prefixes array<long>"
    return docs.select("id", "row_id", "text").mapInArrow(run, kinds)


def run_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(id, runs) with the hashes of each text's runs as packed integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            packed = [shingles(t.as_py() or "", known, width).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "runs"])

    return docs.select("id", "text").mapInArrow(run, "id long, runs binary")


def shared_runs(sets: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many runs each two sets have in common.

    Runs that few sets hold, or few lack, are counted over those few; only the others take a
    matrix product.
    """
    n = len(sets)
    if n == 2:
        a, b = sets
        both = len(np.intersect1d(a, b, assume_unique=True))
        return np.array([[len(a), both], [both, len(b)]])
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, run, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, counts = owner[np.argsort(run, kind="stable")], counts[counts > 0]
    groups = np.split(owner, np.cumsum(counts)[:-1])
    few = max(n // 16, 2)
    common = np.zeros((n, n), dtype=np.int32)
    lacking, held_by_most, dense = np.zeros(n, dtype=np.int32), 0, []
    for who in groups:
        if len(who) == 1:
            common[who[0], who[0]] += 1
        elif len(who) <= few:
            common[np.ix_(who, who)] += 1
        elif n - len(who) <= few:
            absent = np.setdiff1d(np.arange(n), who, assume_unique=True)
            held_by_most += 1
            lacking[absent] += 1
            common[np.ix_(absent, absent)] += 1
        else:
            dense.append(who)
    common += held_by_most - lacking[:, None] - lacking[None, :]
    for start in range(0, len(dense), 1024):
        part = dense[start : start + 1024]
        held = np.zeros((n, len(part)), dtype=np.float32)
        for k, who in enumerate(part):
            held[who, k] = 1
        common += (held @ held.T).astype(np.int32)
    return common


def linked(ids, copies, starts, sets, sides, across: bool, tree: int, threshold: float):
    """(id, links, smallest id reached) of the documents of one group that have links.

    A pair counts only in the first tree where its signatures begin alike. If the rows come from
    two blocks of a large group (across), sides tells these apart and only pairs across count.
    """
    common = shared_runs(sets)
    size = np.array([len(s) for s in sets])
    link = common >= threshold * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(link, False)
    for earlier in range(tree):
        link &= starts[:, earlier, None] != starts[None, :, earlier]
    if across:
        link &= sides[:, None] != sides[None, :]
    has = link.any(axis=1)
    if not has.any():
        return
    ids, link = ids[has], link[np.ix_(has, has)]
    links, label = link @ copies[has], ids.copy()
    while True:
        lower = np.minimum(label, np.where(link, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    yield from zip(ids.tolist(), links.tolist(), label.tolist(), strict=True)


def _compare(members: DataFrame, threshold: float) -> DataFrame:
    """(id, links, near) from groups of (tree, prefix, x, y, side, id, copies, prefixes, runs) rows in order."""
    key = ["tree", "prefix", "x", "y"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, found, current = [], [], None

        def finish():
            if len(held) > 1:
                ids, copies, starts, packed, sides = zip(*held, strict=True)
                sets = [np.frombuffer(r, dtype=np.uint64) for r in packed]
                tree, _, x, y = current
                arrays = (np.array(v) for v in (ids, copies, starts))
                found.extend(linked(*arrays, sets, np.array(sides), x != y, tree, threshold))

        def out():
            rows = list(zip(*found, strict=True)) or [(), (), ()]
            found.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in rows], names=["id", "links", "near"])

        for batch in batches:
            columns = batch.to_pydict()
            rows = zip(*(columns[c] for c in ("id", "copies", "prefixes", "runs", "side")), strict=True)
            for group, row in zip(zip(*(columns[k] for k in key), strict=True), rows, strict=True):
                if group != current:
                    finish()
                    held, current = [], group
                held.append(row)
            yield out()
        finish()
        yield out()

    ordered = members.repartition(*key).sortWithinPartitions(*key, "id")
    return ordered.mapInArrow(run, "id long, links long, near long")


def row_id(id_col: str, text: str) -> Column:
    """Tells rows apart that have no id or share one; rows equal in id and text have the same."""
    return F.xxhash64(F.col(f"`{id_col}`"), F.col(f"`{text}`"))


def near_duplicates(
    df: DataFrame, id_col: str = "doc_id", text: str = "text", threshold: float = THRESHOLD, width: int = WIDTH
) -> DataFrame:
    """One row per row: class_id, the smallest id its links lead to, n_links, n_copies, row_id and is_first.

    Two rows are linked if the sets of their runs of `width` words have at least this Jaccard
    similarity; n_links counts all linked rows and n_copies those with an equal set. A text of
    fewer words is one run; one without words (or NULL) has no links. Rows that repeat an id are
    separate documents with that id, and a NULL id is as good as any, but the last to name a class.
    is_first marks the row that stands for its class. An empty table gives no rows.
    """
    length = prefix_length(threshold)
    factors = np.random.default_rng(11).integers(0, 1 << 63, (TREES, length), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    docs = df.select(F.col(f"`{id_col}`").alias("id"), row_id(id_col, text).alias("row_id"), F.col(f"`{text}`").alias("text"))
    signed = checkpointed(signatures(docs, factors, width))
    filled = signed.filter("n_runs > 0")
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row_id")).alias("first")
    sets = filled.groupBy("set_id", "prefixes").agg(first, F.count("*").alias("copies"))
    sets = sets.withColumn("id", F.col("first.row_id"))  # from here on, a set goes by its first row

    begun = sets.select("id", "copies", "prefixes", F.posexplode("prefixes").alias("tree", "prefix"))
    who = [F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"who{k}") for k in (1, 2)]
    groups = begun.groupBy("tree", "prefix").agg(F.count("*").alias("n"), *who).filter("n > 1")
    # The same documents often meet in several trees; they are compared in the first.
    firsts = groups.groupBy("n", "who1", "who2").agg(F.min(F.struct("tree", "prefix")).alias("group"))
    crowded = firsts.select("group.*", "n")
    members = checkpointed(begun.join(crowded, ["tree", "prefix"]))
    texts = docs.select(F.col("row_id").alias("id"), "text").join(members.select("id").distinct(), "id", "left_semi")
    runs = run_sets(texts, width).dropDuplicates(["id"])
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        members.withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"x": F.least("own", "other"), "y": F.greatest("own", "other")})
        .withColumn("side", F.col("own") != F.col("x"))
        .select("tree", "prefix", "x", "y", "side", "id", "copies", "prefixes")
    )
    found = checkpointed(_compare(dealt.join(runs, "id"), threshold))

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("id").alias("u"), F.col("near").alias("v"))).withColumnRenamed("node", "id")
    heads = classes.join(sets.select("id", "first"), "id").groupBy("component").agg(F.min("first").alias("head"))
    per_set = (
        sets.select("set_id", "id", "first", "copies")
        .join(links, "id", "left")
        .join(classes.join(checkpointed(heads), "component").select("id", "head"), "id", "left")
        .select(
            "set_id",
            F.coalesce("head", "first").alias("head"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            (F.col("copies") - 1).alias("n_copies"),
        )
    )
    none = F.lit(0).cast("long")
    alone = signed.filter("n_runs = 0").select(
        "id", F.col("id").alias("class_id"), none.alias("n_links"), none.alias("n_copies"), "row_id", F.lit(True).alias("is_first")
    )
    together = (
        filled.select("id", "row_id", "set_id")
        .join(per_set, "set_id")
        .select("id", F.col("head.id").alias("class_id"), "n_links", "n_copies", "row_id", (F.col("row_id") == F.col("head.row_id")).alias("is_first"))
    )
    return together.unionByName(alone).withColumnRenamed("id", id_col)


def keep_one_per_class(df: DataFrame, classes: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The first row of each class; of rows that repeat its id and text, one. Texts without words all stay."""
    kept = classes.filter("is_first").select(F.col("row_id").alias("__row")).distinct()
    has_words = F.coalesce(F.col(f"`{text}`"), F.lit("")).rlike(r"[^ \t\n\x0B\f\r]")
    rows = df.withColumns({"__row": row_id(id_col, text), "__alone": F.when(~has_words, F.monotonically_increasing_id())})
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row", "__alone"]).drop("__row", "__alone")


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "class_id", "n_links", "n_copies")
