"""Periodic runs: stretches of words that repeat with a fixed period, found in whole texts.

A run of period q holds, near its start, a block of words that recurs q words later. So for
every power of two, blocks of that length are taken at every half length, and their next
occurrences within about three lengths are looked up: the suffix array puts all occurrences
of a block side by side, and a wavelet tree over it gives the first one at or after any
place. Occurrences that start within half a block of each other form an arithmetic
progression, whose ends give the candidate periods. Each candidate is then extended to both
sides as far as its period holds.

Many texts are searched at once: words of different texts get different numbers, so no run
crosses from one text into the next.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The shortest blocks; they serve all periods up to ten, as runs have twelve words or more.
SHORTEST_BLOCK = 2
MIN_LENGTH = 12
# Words searched at once; a longer text is searched on its own.
BATCH_WORDS = 150_000


class Factors:
    """Ranks of all stretches of a power of two of a sequence, and its suffix array.

    ``ranks[k][i]`` is the place in the suffix array where the suffixes begin that share
    their first 2**k values with suffix i: two stretches are equal if their ranks are.
    """

    def __init__(self, values: np.ndarray):
        n = self.n = len(values)
        order = np.argsort(values, kind="stable")
        self.ranks = [self._starts(order, values[order], np.arange(n), np.empty(n, np.int64))]
        self.suffixes = order
        shared = np.flatnonzero(np.bincount(self.ranks[0], minlength=n)[self.ranks[0]] > 1)
        while len(shared):
            width, rank = 1 << (len(self.ranks) - 1), self.ranks[-1]
            after = np.where(shared + width < n, rank[np.minimum(shared + width, n - 1)], -1)
            pair = rank[shared] * (n + 1) + after + 1
            by_pair = np.argsort(pair, kind="stable")
            slots = np.sort(self._slots(rank, shared))
            order = shared[by_pair]
            self.suffixes[slots] = order
            self.ranks.append(self._starts(order, pair[by_pair], slots, rank.copy()))
            found = self.ranks[-1]
            shared = shared[np.bincount(found[shared], minlength=n)[found[shared]] > 1]

    def _slots(self, rank: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """The places in the suffix array that suffixes with shared ranks take."""
        by_rank = np.sort(rank[shared])
        first = np.flatnonzero(np.diff(by_rank, prepend=-1))
        return by_rank + np.arange(len(by_rank)) - np.repeat(first, np.diff(first, append=len(by_rank)))

    @staticmethod
    def _starts(order: np.ndarray, keys: np.ndarray, slots: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Give each of the sorted suffixes the slot of the first one with an equal key."""
        new = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, bool)
        rank[order] = slots[np.flatnonzero(new)][np.cumsum(new) - 1]
        return rank

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values from places a and b on are equal (a < b)."""
        return self._extend(a, b, 1)

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many values before places a and b are equal (a < b)."""
        return self._extend(a, b, -1)

    def _extend(self, a: np.ndarray, b: np.ndarray, way: int) -> np.ndarray:
        length = np.zeros(len(a), np.int64)
        for k in range(len(self.ranks) - 1, -1, -1):
            step = 1 << k
            x, y = (a + length, b + length) if way > 0 else (a - length - step, b - length - step)
            inside = (y + step <= self.n) & (x >= 0)
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            length += step * (inside & (self.ranks[k][x] == self.ranks[k][y]))
        return length


class WaveletTree:
    """Finds values in any range of an array by their size."""

    def __init__(self, values: np.ndarray, top: int):
        self.levels = []
        for bit in range(max(1, int(top).bit_length()) - 1, -1, -1):
            ones = (values >> bit) & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(1 - ones)])))
            values = np.concatenate([values[ones == 0], values[ones == 1]])

    def below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values at places low to high (exclusive) are smaller than ``bound``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            z_low, z_high, one = zeros[low], zeros[high], ((bound >> bit) & 1).astype(bool)
            count += np.where(one, z_high - z_low, 0)
            low = np.where(one, zeros[-1] + low - z_low, z_low)
            high = np.where(one, zeros[-1] + high - z_high, z_high)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, skip: np.ndarray) -> np.ndarray:
        """The value after the ``skip`` smallest ones at places low to high; -1 beyond the last."""
        valid = (skip >= 0) & (skip < high - low)
        low, high, skip = (np.where(valid, v, d) for v, d in ((low, 0), (high, 1), (skip, 0)))
        value = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            z_low, z_high = zeros[low], zeros[high]
            one = skip >= z_high - z_low
            skip = np.where(one, skip - (z_high - z_low), skip)
            value |= one.astype(np.int64) << bit
            low = np.where(one, zeros[-1] + low - z_low, z_low)
            high = np.where(one, zeros[-1] + high - z_high, z_high)
        return np.where(valid, value, -1)


def _block_windows(factors: Factors) -> tuple[np.ndarray, ...]:
    """(place, first and last start to look at, range in the suffix array, half length) of
    every block that occurs more than once, with one row for each half length of its window."""
    found = []
    for k in range(SHORTEST_BLOCK, len(factors.ranks)):
        length, half = 1 << k, 1 << (k - 1)
        rank = factors.ranks[k]
        count = np.bincount(rank, minlength=factors.n)
        blocks = np.arange(0, factors.n - length + 1, half)
        blocks = blocks[count[rank[blocks]] > 1]
        nearest = 1 if k == SHORTEST_BLOCK else length + half - 1
        for start in range(nearest, 3 * length - 1, half):
            low = rank[blocks]
            last = np.full(len(blocks), min(start + half, 3 * length - 1) - 1)
            found.append((blocks, blocks + start, blocks + last, low, low + count[low]))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, np.int64),) * 5


def _candidates(factors: Factors) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods that every run has one of."""
    block, start, stop, low, high = _block_windows(factors)
    if not len(block):
        return block, block
    # Only suffixes that share their start with another are ever looked for.
    rank = factors.ranks[SHORTEST_BLOCK]
    shared = np.bincount(rank, minlength=factors.n)[rank[factors.suffixes]] > 1
    place = np.concatenate([[0], np.cumsum(shared)])
    low, high = place[low], place[high]
    tree = WaveletTree(factors.suffixes[shared], factors.n)
    skip = tree.below(low, high, start)
    upto = tree.below(low, high, np.minimum(stop + 1, factors.n))
    some = upto > skip
    block, low, high, skip, upto = (v[some] for v in (block, low, high, skip, upto))
    first, last = tree.smallest(low, high, skip), tree.smallest(low, high, upto - 1)
    places, periods = [block, block], [first - block, last - block]
    many = upto - skip > 1
    block, first, last, low, high, skip = (v[many] for v in (block, first, last, low, high, skip))
    step = tree.smallest(low, high, skip + 1) - first
    # The block has period ``step``: so have the stretches around it and around its copies.
    here = block - factors.backward(block, block + step), block + step + factors.forward(block, block + step)
    there = first - factors.backward(first, first + step), first + step + factors.forward(first, first + step)
    for edge in (0, 1):
        places.append(block)
        periods.append(there[edge] - here[edge])
    # Where the two stretches touch, each member of the progression may be a period.
    touching = (here[0] != there[0]) & (here[1] >= there[0])
    longest = np.minimum(np.minimum(here[1] - here[0], there[1] - there[0]), (there[1] - here[0]) // 2)
    last = np.minimum(last, block + longest)
    members = np.where(touching, np.maximum(0, (last - first) // step + 1), 0)
    owner = np.repeat(np.arange(len(block)), members)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(members) - members, members)
    places.append(block[owner])
    periods.append(first[owner] + nth * step[owner] - block[owner])
    place, period = np.concatenate(places), np.concatenate(periods)
    return place[period > 0], period[period > 0]


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs in a sequence of numbers, by start, then period."""
    empty = np.empty(0, np.int64)
    if len(values) < MIN_LENGTH:
        return empty, empty, empty
    factors = Factors(values)
    place, period = _candidates(factors)
    inside = place + period < factors.n
    place, period = place[inside], period[inside]
    start = place - factors.backward(place, place + period)
    end = place + period + factors.forward(place, place + period)
    run = end - start >= np.maximum(MIN_LENGTH, 2 * period)
    start, end, period = start[run], end[run], period[run]
    # Multiples of a run's period hold over the same stretch: the smallest comes first.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _search(texts: Sequence[str | None]) -> tuple[list[list[dict]], list[str]]:
    """The runs of each text, and each text without the words that repeat a period."""
    words = [WORD.findall(t or "") for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    flat = list(chain.from_iterable(words))
    numbers = {w: i for i, w in enumerate(set(flat))}
    values = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
    values += np.repeat(np.arange(len(words)), sizes) * len(numbers)
    start, length, period = find_runs(values)
    dropped = np.zeros(len(flat) + 1, np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, start + length, -1)
    kept = np.cumsum(dropped[:-1]) == 0
    owner = np.searchsorted(starts, start, "right") - 1
    runs: list[list[dict]] = [[] for _ in words]
    for text, s, n, p in zip(owner.tolist(), (start - starts[owner]).tolist(), length.tolist(), period.tolist()):
        runs[text].append({"start": s, "length": n, "period": p})
    changed = set(owner.tolist())
    return runs, [
        " ".join(w if i not in changed else [x for x, k in zip(w, kept[at : at + len(w)]) if k])
        for i, (w, at) in enumerate(zip(words, starts.tolist()))
    ]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of every document.

    ``runs`` lists (start, length, period) in words, by start, then period: each longest
    stretch of at least twelve words that consists of two or more periods. ``collapsed`` is
    the text's words, joined by single spaces, where each run keeps its first period only. A
    null or empty text has no runs and an empty ``collapsed``; repeated rows are searched
    one by one, and an empty table gives no rows. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            at = 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and (end == at or size + len(texts[end] or "") <= 6 * BATCH_WORDS):
                    size += len(texts[end] or "")
                    end += 1
                runs, collapsed = _search(texts[at:end])
                columns = [ids.slice(at, end - at), pa.array(runs, RUNS), pa.array(collapsed, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])
                at = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
