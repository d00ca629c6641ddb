"""Suffix sorting by induction, with queues that move to disk when a shard outgrows memory.

Only the suffixes that start at a local minimum of the text are sorted among themselves. One
scan upwards and one scan downwards through the symbols then induce the place of every other
suffix from that of its successor: each suffix that is placed puts its predecessor at the end
of the queue of the predecessor's first symbol. Whole stretches of a queue are handled at once.
"""

import tempfile

import numpy as np

#: Bytes of text, order and queued entries that stay in memory; what is larger goes to temporary files.
MEMORY = 256 << 20


def array(size: int, dtype, memory: int = MEMORY) -> np.ndarray:
    """An empty array, backed by an unnamed temporary file if it is large."""
    if size * np.dtype(dtype).itemsize <= memory:
        return np.empty(size, dtype)
    with tempfile.TemporaryFile() as f:
        f.truncate(size * np.dtype(dtype).itemsize)
        return np.memmap(f, dtype, "r+", shape=(size,))


class Queues:
    """A first-in first-out queue of positions for each symbol, with the oldest on disk."""

    def __init__(self, symbols: int, memory: int):
        self.parts: list[list] = [[] for _ in range(symbols)]
        self.held, self.memory, self.file = 0, memory, None

    def put(self, positions: np.ndarray, symbols: np.ndarray) -> None:
        order = np.argsort(symbols, kind="stable")
        positions = positions[order]
        counts = np.bincount(symbols, minlength=len(self.parts))
        ends = np.cumsum(counts)
        for s in np.flatnonzero(counts):
            self.parts[s].append(positions[ends[s] - counts[s] : ends[s]])
        self.held += positions.nbytes
        if self.held > self.memory:
            self.spill()

    def spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for queue in self.parts:
            for k, part in enumerate(queue):
                if isinstance(part, np.ndarray):
                    at = self.file.seek(0, 2)
                    self.file.write(part.tobytes())
                    queue[k] = (at, len(part), part.dtype)
        self.held = 0

    def take(self, symbol: int) -> np.ndarray:
        parts, self.parts[symbol] = self.parts[symbol], []
        read = []
        for part in parts:
            if isinstance(part, np.ndarray):
                self.held -= part.nbytes
            else:
                self.file.seek(part[0])
                part = np.frombuffer(self.file.read(part[1] * part[2].itemsize), part[2])
            read.append(part)
        return np.concatenate(read) if read else np.array([], dtype=np.int64)


def rises(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one. The last symbol must be the only smallest one."""
    step = np.sign(np.diff(text.astype(np.int32)))
    at = np.where(step != 0, np.arange(len(step)), len(step))
    following = np.minimum.accumulate(at[::-1])[::-1]  # the next place where the symbol changes
    return np.append(np.append(step, 1)[following] > 0, True)


def induce(text: np.ndarray, rising: np.ndarray, starts: np.ndarray, symbols: int, memory: int) -> np.ndarray:
    """Places all suffixes, given the order of those that start at a local minimum."""
    first = text[starts]
    given = np.split(starts[np.argsort(first, kind="stable")], np.cumsum(np.bincount(first, minlength=symbols))[:-1])

    def scan(order, from_symbol, up: bool):
        queues, placed = Queues(symbols, memory), [None] * symbols

        def before(positions: np.ndarray, symbol: int) -> np.ndarray:
            """Queues the predecessors of placed suffixes; returns those with the same symbol."""
            previous = positions[positions > 0] - 1
            previous = previous[rising[previous] != up]
            first = text[previous]
            same = first == symbol
            if not same.all():
                queues.put(previous[~same], first[~same])
            return previous[same]

        for s in order:
            wave, done = queues.take(s), []
            while len(wave):
                done.append(wave)
                wave = before(wave, s)
            placed[s] = np.concatenate(done) if done else np.array([], dtype=np.int64)
            before(from_symbol(s), -1)
        return placed

    falling = scan(range(symbols), lambda s: given[s], up=True)
    rising_ = scan(range(symbols - 1, -1, -1), lambda s: falling[s][::-1], up=False)
    order, end = array(len(text), np.int64, memory), 1
    order[0] = len(text) - 1
    for s in range(symbols):
        for part in (falling[s], rising_[s][::-1]):
            order[end : end + len(part)] = part
            end += len(part)
    return order


def name_runs(text: np.ndarray, minima: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Numbers the stretches from one local minimum to the next by their order; equal ones alike."""
    length = np.zeros(len(text), dtype=np.int64)
    length[minima[:-1]] = np.diff(minima) + 1
    length[minima[-1]] = 1
    a, b = ordered[:-1], ordered[1:]
    differs = length[a] != length[b]
    open_, offset = np.flatnonzero(~differs), 0
    while len(open_):
        unequal = text[a[open_] + offset] != text[b[open_] + offset]
        differs[open_[unequal]] = True
        offset += 1
        open_ = open_[~unequal & (length[a[open_]] > offset)]
    names = np.zeros(len(text), dtype=np.int64)
    names[ordered] = np.concatenate([[0], np.cumsum(differs)])
    return names[minima]


def order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """Order of the suffixes of the text of names by their first `depth` names.

    Pairs of neighbours are renamed by their order, twice as far each time, until all differ.
    """
    n, step = len(names), 1
    while True:
        following = np.zeros(n, dtype=np.int64)
        following[: n - step] = names[step:] + 1
        key = names * (n + 1) + following
        order = np.argsort(key)
        sorted_ = key[order]
        ranks = np.concatenate([[0], np.cumsum(sorted_[1:] != sorted_[:-1])])
        names = np.empty(n, dtype=np.int64)
        names[order] = ranks
        step *= 2
        if ranks[-1] == n - 1 or step >= min(n, depth):
            return order


def suffix_order(text: np.ndarray, depth: int | None = None, memory: int = MEMORY) -> np.ndarray:
    """Start positions of all suffixes of the text in their order.

    The last symbol must be 0 and stand nowhere else. With a depth, suffixes that agree in so
    many symbols stand together but in any order.
    """
    if len(text) < 2:
        return np.arange(len(text))
    symbols = int(text.max()) + 1
    rising = rises(text)
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(minima):
        return np.arange(len(text))[::-1].copy()
    sorted_by_run = induce(text, rising, minima, symbols, memory)
    is_minimum = np.zeros(len(text), dtype=bool)
    is_minimum[minima] = True
    names = name_runs(text, minima, sorted_by_run[is_minimum[sorted_by_run]])
    return induce(text, rising, minima[order_names(names, depth or len(text))], symbols, memory)
