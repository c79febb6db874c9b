"""Re-Pair grammars over arrays of ids: frequent neighbours become one new symbol.

Each round counts all neighbouring pairs, gives the frequent ones a new symbol and puts
it in their place. Decoding needs the rules only; with the length each symbol expands to,
any stretch of ids can be decoded without the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLOTS = 20  # bits of the table in which a round looks up its pairs


@dataclass(frozen=True)
class Grammar:
    """``symbols`` below ``base`` are ids; symbol ``base + i`` stands for the pair rules[i],
    and lengths[i] is the number of ids it expands to."""

    base: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def widths(self, symbols: np.ndarray) -> np.ndarray:
        """The number of ids of each symbol."""
        return np.concatenate([np.ones(self.base, np.int64), self.lengths])[symbols]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        if len(symbols) <= len(self.rules):
            return self._unfold(symbols)
        # Each rule is unfolded once, and copied to wherever it occurs.
        ids = np.concatenate([np.arange(self.base), self._unfold(self.base + np.arange(len(self.rules)))])
        width = np.concatenate([np.ones(self.base, np.int64), self.lengths])
        first, width = (np.cumsum(width) - width)[symbols], width[symbols]
        places = np.repeat(first - np.cumsum(width) + width, width)
        places += np.arange(len(places))
        return ids[places]

    def _unfold(self, symbols: np.ndarray) -> np.ndarray:
        while len(symbols) and symbols.max() >= self.base:
            pair = symbols >= self.base
            at = np.arange(len(symbols)) + np.cumsum(pair) - pair
            out = np.empty(len(symbols) + int(pair.sum()), symbols.dtype)
            rule = self.rules[symbols[pair] - self.base]
            out[at[~pair]] = symbols[~pair]
            out[at[pair]], out[at[pair] + 1] = rule[:, 0], rule[:, 1]
            symbols = out
        return symbols

    def read(self, start: int, length: int) -> np.ndarray:
        """The ids from ``start`` on, decoding only the symbols that cover them."""
        ends = np.cumsum(self.widths(self.symbols))
        first = int(np.searchsorted(ends, start, "right"))
        last = int(np.searchsorted(ends, start + length, "left")) + 1
        before = int(ends[first - 1]) if first else 0
        return self.expand(self.symbols[first:last])[start - before : start - before + length]

    def to_bytes(self) -> bytes:
        """Four numbers (base, rules, symbols, bytes per symbol), then the rules, their
        lengths and the symbols, all little-endian."""
        wide = 2 if self.base + len(self.rules) <= 1 << 16 else 4
        head = np.array([self.base, len(self.rules), len(self.symbols), wide], "<u4")
        parts = [head, self.rules.astype("<u4"), self.lengths.astype("<u4"), self.symbols.astype(f"<u{wide}")]
        return b"".join(p.tobytes() for p in parts)

    @staticmethod
    def from_bytes(data: bytes) -> Grammar:
        base, rules, symbols, wide = np.frombuffer(data, "<u4", 4).tolist()
        return Grammar(
            base,
            np.frombuffer(data, "<u4", 2 * rules, 16).reshape(rules, 2).astype(np.int64),
            np.frombuffer(data, "<u4", rules, 16 + 8 * rules).astype(np.int64),
            np.frombuffer(data, f"<u{wide}", symbols, 16 + 12 * rules).astype(np.int64),
        )


def _slot(pairs: np.ndarray) -> np.ndarray:
    """The place of each pair in a round's table, by multiplicative hashing."""
    bits = 8 * pairs.itemsize
    return (pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits) | 1)) >> pairs.dtype.type(bits - SLOTS)


def compress(ids: np.ndarray, rounds: int = 8, least: int = 8, most_rules: int = 12_000) -> Grammar:
    """Build the grammar of ``ids``.

    A round takes the most frequent pairs that occur ``least`` times or more; it ends the
    work when it saves less than 1% of the symbols.
    """
    base = int(ids.max()) + 1 if len(ids) else 0
    # Two symbols make one number, of 32 bits if that is enough.
    half = 16 if base + most_rules <= 1 << 16 else 32
    symbols = ids.astype(np.uint32 if half == 16 else np.uint64)
    rules, lengths = np.empty((0, 2), np.int64), np.empty(0, np.int64)
    for _ in range(rounds):
        room = most_rules - len(rules)
        if len(symbols) < 2 or not room:
            break
        pairs = symbols[:-1] << half | symbols[1:]
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        counts = np.diff(np.append(edges, len(ordered)))
        frequent = np.flatnonzero(counts >= least)
        frequent = frequent[np.argsort(-counts[frequent], kind="stable")[: min(room, most_rules // 3)]]
        chosen = ordered[edges[frequent]]
        if not len(chosen):
            break
        table = np.zeros(1 << SLOTS, np.int32)
        table[_slot(chosen[::-1])] = np.arange(len(chosen))[::-1]
        which = table[_slot(pairs)]
        at = np.flatnonzero(chosen[which] == pairs)
        # Matches that overlap form runs of neighbours: every second one is replaced.
        place = np.arange(len(at))
        starts = np.concatenate([[True], np.diff(at) > 1])[: len(at)]
        at = at[(place - np.maximum.accumulate(np.where(starts, place, 0))) % 2 == 0]
        which = which[at]
        is_used = np.bincount(which, minlength=len(chosen)) > 0
        used = chosen[is_used]
        new = np.stack([used >> half, used & ((1 << half) - 1)], 1).astype(np.int64)
        widths = np.concatenate([np.ones(base, np.int64), lengths])
        symbols[at] = base + len(rules) + (np.cumsum(is_used) - 1)[which]
        rules = np.concatenate([rules, new])
        lengths = np.concatenate([lengths, widths[new].sum(1)])
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        if len(at) < 0.01 * len(keep):
            break
    return Grammar(base, rules, lengths, symbols.astype(np.int64))
