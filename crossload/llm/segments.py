"""Numbers for the stretches between spaces, so that a tokenizer sees each different one once.

A text is cut before every space that follows another character than white space. Byte-level
BPE splits there whatever stands around, and no piece of a vocabulary whose spaces only lead a
piece reaches across, so the ids of the stretches concatenate to the ids of the text.
"""

import re
from itertools import chain

import numpy as np

LONE_SPACE = re.compile(r"(?<=\S) ")
SPACE_RUN = re.compile(r"\s ")


def cut(text: str) -> list[str]:
    """The stretches of a text, each but the first without the space it begins with."""
    return LONE_SPACE.split(text) if text.startswith(" ") or SPACE_RUN.search(text) else text.split(" ")


class Segments(dict):
    """Numbers different stretches in the order in which they are met.

    The key of a stretch that opens its text, with no space before it, is a tuple.
    """

    def __init__(self):
        self.fresh: list[str] = []

    def __missing__(self, key: str | tuple[str]) -> int:
        self[key] = number = len(self)
        self.fresh.append(key[0] if isinstance(key, tuple) else " " + key)
        return number

    def number(self, texts: list[str], spaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all stretches, and how many each text has. `spaced` puts a space before each text."""
        numbers: list[int] = []
        ends = []
        for text in texts:
            first, *rest = cut(text)
            numbers.append(self[first if spaced else (first,)])
            numbers.extend(map(self.__getitem__, rest))
            ends.append(len(numbers))
        return np.array(numbers, dtype=np.int64), np.diff(np.array(ends, dtype=np.int64), prepend=0)

    def take_fresh(self) -> list[str]:
        """The stretches, with their spaces, numbered since the last call."""
        fresh, self.fresh = self.fresh, []
        return fresh


class Ragged:
    """Lists of numbers, many of which can be read at once."""

    def __init__(self, kind: str):
        self.flat = np.empty(0, dtype=kind)
        self.ends = np.zeros(1, dtype=np.int64)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.flat = np.concatenate([self.flat, flat.astype(self.flat.dtype)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes, dtype=np.int64)])

    def read(self, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the wanted lists one after another, and each list's size."""
        sizes = self.ends[lists + 1] - self.ends[lists]
        shift = self.ends[lists] - np.cumsum(sizes) + sizes
        return self.flat[np.repeat(shift, sizes) + np.arange(sizes.sum())], sizes


def flattened(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all lists one after another, and each list's size."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int64, int(sizes.sum())), sizes


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, rising."""
    rising = np.sort(values)
    return rising[np.append(True, rising[1:] != rising[:-1])[: len(rising)]]


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive groups of the given sizes; an empty group gives 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]
