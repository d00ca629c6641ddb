"""Groups spelling variants: each word's near words, its usual form, and the root that forms lead to.

Two words are near if one inserted, deleted or replaced character turns one into the other. One
half of a word is then free of errors. So words are dealt out by their halves, and a word is only
searched among those that share its left or its right half. An index of suffix ranks over the
delimited words, read in both directions, matches that half exactly and extends over the other
half with one error.
"""

from collections.abc import Iterator
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossload.llm.segments import distinct
from crossload.sources.checkpoints import checkpointed

#: Runs of basic Latin letters and of the characters from À to ÿ.
LETTERS = "[A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words of one index; a half that more words share is searched in several.
INDEX_WORDS = 50_000
#: Words searched at once; each holds some 50 candidates per position.
SEARCHED = 10_000

Intervals = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # word, letters left, first and last rank


def split_words(df: DataFrame, text: str = "text", into: str = "word") -> DataFrame:
    """One row for each run of letters of the whole texts, with A-Z in lower case. A NULL text has none."""
    runs = F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(LETTERS), F.lit(0)))
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in (text.lower(), into.lower())]
    return df.select(*kept, runs.alias(into)).withColumn(into, F.translate(into, CAPITALS, CAPITALS.lower()))


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words one after another, and where each word ends."""
    flat = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    return flat, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))


class WordIndex:
    """Finds words by their last letters, then the ones before, one letter at a time.

    The words stand one after another with a delimiter around each. All their suffixes that begin
    with what is matched so far have consecutive ranks.
    """

    def __init__(self, words: list[str]):
        self.words = sorted(set(words))
        flat, ends = _letters(self.words)
        self.alphabet = np.unique(flat)
        n = len(self.words)
        text = np.zeros(len(flat) + n + 1, dtype=np.int64)
        text[np.arange(len(flat)) + np.repeat(np.arange(n), np.diff(ends, prepend=0)) + 1] = self.codes(flat)
        self.size = len(text)
        # Delimiters rank by place; the words are sorted, so a word's delimiter tells its number.
        rank = np.where(text == 0, np.cumsum(text == 0) - 1, text + n)
        step = 1
        while int(rank.max()) + 1 < self.size or len(distinct(rank)) < self.size:
            after = np.append(rank[step:] + 1, np.zeros(min(step, self.size), dtype=np.int64))[: self.size]
            both = rank * (self.size + len(self.alphabet) + 2) + after
            rank = np.searchsorted(distinct(both), both)
            step *= 2
        before = np.empty(self.size, dtype=np.int64)
        before[rank] = np.append(len(self.alphabet) + 1, text[:-1])  # nothing stands before the first delimiter
        self.places = np.sort(before * self.size + np.arange(self.size))

    def codes(self, letters: np.ndarray) -> np.ndarray:
        """Letters as numbers from 1; unknown ones get a number that never occurs."""
        at = np.minimum(np.searchsorted(self.alphabet, letters), len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == letters, at + 1, len(self.alphabet) + 2)

    def _extend(self, found: Intervals, letters: np.ndarray, used: int = 1) -> Intervals:
        """Puts a letter before what is matched, and drops what then matches nothing."""
        word, left, low, high = found
        low, high = (np.searchsorted(self.places, letters * self.size + at) + 1 for at in (low, high))
        some = high > low
        return word[some], left[some] - used, low[some], high[some]

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in `words`, number in self.words) that one error tells apart.

        The last `exact` letters of each word match; the error lies in the letters before them.
        """
        flat, ends = _letters(words)
        letters, starts = self.codes(flat), ends - np.diff(ends, prepend=0)
        count = len(words)
        found = (np.arange(count), ends - starts, np.full(count, 1), np.full(count, len(self.words) + 1))
        rest = ends - starts - exact

        def next_letter(of: Intervals) -> np.ndarray:
            return letters[starts[of[0]] + of[1] - 1]

        def where(of: Intervals, mask: np.ndarray) -> Intervals:
            return tuple(x[mask] for x in of)

        ready = []
        while len(found[0]):
            done = found[1] == rest[found[0]]
            ready.append(where(found, done))
            found = where(found, ~done)
            found = self._extend(found, next_letter(found))
        right = tuple(np.concatenate(x) for x in zip(*ready, strict=True))
        wrong = where(right, np.zeros(len(right[0]), dtype=bool))
        pairs = []
        while len(right[0]) or len(wrong[0]):
            done = wrong[1] == 0
            word, _, low, high = where(wrong, done)
            low, high = (np.searchsorted(self.places, at) for at in (low, high))  # a delimiter must stand before
            pairs.append((word[high > low] * len(self.words) + low[high > low]))
            wrong = where(wrong, ~done)
            wrong = self._extend(wrong, next_letter(wrong))
            more = where(right, right[1] > 0)
            due = next_letter(more)
            any_letter = np.arange(1, len(self.alphabet) + 1)
            spread = tuple(np.repeat(x, len(any_letter)) for x in right)
            inserted = self._extend(spread, np.tile(any_letter, len(right[0])), used=0)
            spread = tuple(np.repeat(x, len(any_letter)) for x in more)
            other = np.tile(any_letter, len(more[0]))
            differs = other != np.repeat(due, len(any_letter))
            replaced = self._extend(where(spread, differs), other[differs])
            deleted = (more[0], more[1] - 1, more[2], more[3])
            wrong = tuple(np.concatenate(x) for x in zip(wrong, inserted, replaced, deleted, strict=True))
            right = self._extend(more, due)
        found_pairs = distinct(np.concatenate(pairs)) if pairs else np.empty(0, dtype=np.int64)
        return found_pairs // max(len(self.words), 1), found_pairs % max(len(self.words), 1)


def _dealt(vocabulary: DataFrame) -> DataFrame:
    """Words to index and words to search, by the half they share: (side, home, half, part, n, exact, word).

    On side 0 the right half is exact. Side 1 holds the words backwards, so there it is the left
    one. `exact` is NULL for words to index. A word is filed under its halves as words with one
    letter more or less would be cut.
    """
    length = F.length("word")
    half = F.floor(length / 2).cast("int")

    def rows(side: int, sizes: Column, exact: Column) -> DataFrame:
        word = F.col("word") if side == 0 else F.reverse("word")
        filed = vocabulary.select(F.lit(side).alias("side"), word.alias("word"), "n", F.explode(sizes).alias("size"), exact.alias("exact"))
        return filed.select("side", F.expr("right(word, size)").alias("half"), "word", "n", "exact")

    none = F.lit(None).cast("int")
    indexed = rows(0, F.array(half, half + 1), none).unionByName(
        rows(1, F.array(F.floor((length - 1) / 2).cast("int"), F.floor((length + 1) / 2).cast("int")), none)
    )
    searched = rows(0, F.array(length - half), length - half).unionByName(rows(1, F.array(half), half))
    shared = indexed.groupBy("side", "half").agg(F.count("*").alias("words"))
    crowded = shared.filter(F.col("words") > INDEX_WORDS).withColumn("parts", F.ceil(F.col("words") / INDEX_WORDS).cast("int"))
    homes = max(1, ceil(4 * vocabulary.count() / INDEX_WORDS))
    both = indexed.unionByName(searched).join(crowded.drop("words"), ["side", "half"], "left")
    own = F.pmod(F.xxhash64("word"), F.col("parts"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    # In a crowded half every part of the index meets every part of the searched words.
    few = both.filter("parts IS NULL").select("*", F.lit(0).alias("a"), F.lit(0).alias("b"))
    index = both.filter("parts IS NOT NULL AND exact IS NULL").select("*", own.cast("int").alias("a"), every.alias("b"))
    search = both.filter("parts IS NOT NULL AND exact IS NOT NULL").select("*", every.alias("a"), own.cast("int").alias("b"))
    home = F.when(F.col("parts").isNull(), F.pmod(F.xxhash64("half"), F.lit(homes))).otherwise(-1)
    crowd = F.when(F.col("parts").isNotNull(), F.col("half"))
    return few.unionByName(index).unionByName(search).select("side", home.alias("home"), crowd.alias("crowd"), "a", "b", "exact", "word", "n")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every pair of near words of a vocabulary (word, n): (word, near, near_n), each in both directions."""

    def search(table: pa.Table) -> pa.Table:
        side = table.column("side")[0].as_py()
        exact = table.column("exact").combine_chunks()
        to_index = table.filter(exact.is_null())
        counts = dict(zip(to_index.column("word").to_pylist(), to_index.column("n").to_pylist(), strict=True))
        queries = table.filter(exact.is_valid())
        words, sizes = queries.column("word").to_pylist(), queries.column("exact").to_numpy()
        pairs = []
        if counts:
            index = WordIndex(list(counts))
            for k in range(0, len(words), SEARCHED):
                for q, v in zip(*index.near(words[k : k + SEARCHED], sizes[k : k + SEARCHED]), strict=True):
                    word, near = words[k + q], index.words[v]
                    # Side 1 finds those that share the left half too.
                    if side == 1 or not near.startswith(word[: len(word) // 2]):
                        turn = 1 if side == 0 else -1
                        pairs.append((word[::turn], near[::turn], counts[near]))
        columns = list(zip(*pairs, strict=True)) or [(), (), ()]
        kinds = (pa.string(), pa.string(), pa.int64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["word", "near", "near_n"])

    groups = _dealt(vocabulary).groupBy("side", "home", "crowd", "a", "b")
    return groups.applyInArrow(search, "word string, near string, near_n long")


def _roots(forms: DataFrame, most: int, ratio: int) -> DataFrame:
    """(word, root) for words with a form. Each turn doubles the steps taken; every step multiplies n by `ratio`."""
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    longest = log(max(most, ratio), ratio) + 1
    for _ in range(ceil(log2(longest))):
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = checkpointed(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return roots


def group_variants(words: DataFrame, word: str = "word", shortest: int = 6, rarest: int = 5, ratio: int = 5) -> DataFrame:
    """Groups the spelling variants among words given one row per occurrence.

    Takes part: every word of at least `shortest` characters that occurs `rarest` times or more. A
    word's form is its most frequent near word (the first in code-point order of equally frequent
    ones), if that is at least `ratio` times as frequent. Returns word, n, n_near (number of near
    words), form and its form_n (NULL without one), and root, to which the forms lead from word to
    word; it is the word itself where there is no form. NULL words don't count.
    """
    counted = words.select(F.col(f"`{word}`").alias("word")).filter(F.length("word") >= shortest).groupBy("word")
    vocabulary = checkpointed(counted.agg(F.count("*").alias("n")).filter(F.col("n") >= rarest))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= F.col("n") * ratio
    formed = vocabulary.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n"),
    )
    formed = checkpointed(formed)
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = _roots(formed.filter("form IS NOT NULL"), most, ratio)
    return formed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
