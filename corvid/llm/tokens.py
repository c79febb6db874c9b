"""Token ids of whole texts, with the words of a text encoded once per worker.

A text is cut before single spaces and around single line ends. Both tokenizer families
used here (byte-level BPE and BPE with word ends) never merge across those places, so the
ids of the parts, joined, are the ids of the text. Texts with runs of white space, where
that doesn't hold, are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from itertools import chain, compress, islice

import numpy as np

from corvid.llm.worker import shared

# Parts and ids kept per worker: about 50 MB. A worker that has more keeps those it has met
# again, at most half of them.
MAX_PARTS = 300_000
MAX_IDS = 3_000_000
# Strings that may stand between parts encoded together: a tokenizer serves with the first
# that is one id to it.
SEPARATORS = ("\n", " \x01 ")


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The tokenizer file ``name`` as text, to be sent to the tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Parts(dict[str, int]):
    """Numbers parts of texts in the order in which they are first asked for."""

    def __missing__(self, part: str) -> int:
        number = self[part] = len(self)
        return number


class Encoder:
    """Encodes texts without special tokens; their strings in a text are ordinary text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        single = ((s, self._ids([s])[0]) for s in SEPARATORS)
        self.separator = next(((s, ids[0]) for s, ids in single if len(ids) == 1), None)
        # The ids of part i are ``ids[first[i] : first[i] + count[i]]``; a count of -1 marks a
        # part whose text has to be encoded whole. What lies behind them is spare room.
        self.parts = Parts()
        self.n_ids = 0
        self.ids = np.empty(0, np.uint32)
        self.first = np.empty(0, np.int32)
        self.count = np.empty(0, np.int32)
        self.again = np.empty(0, bool)

    def _forget(self) -> None:
        """Drop the parts that haven't been met again since the last time, at least half of all."""
        known = len(self.parts)
        kept = np.flatnonzero(self.again[:known])[: known // 2]
        kept = kept[np.cumsum(np.maximum(self.count[kept], 0)) <= MAX_IDS // 2]
        chosen = np.zeros(known, bool)
        chosen[kept] = True
        self.parts = Parts(zip(compress(self.parts, chosen.tolist()), range(known)))
        count = np.maximum(self.count[kept], 0)
        ids = self._known_ids(kept, count)
        self.n_ids = len(ids)
        self.ids[: len(ids)] = ids
        self.first[: len(kept)] = np.cumsum(count) - count
        self.count[: len(kept)] = self.count[kept]
        self.again[:] = False

    def _known_ids(self, part: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The first ``count`` ids of each part, joined."""
        # The place of every id: its part's first one, and how far it lies behind that.
        places = np.repeat((self.first[part] - np.cumsum(count) + count).astype(np.int32), count)
        places += np.arange(len(places), dtype=np.int32)
        return self.ids[places]

    def _learn(self, parts: Sequence[str]) -> None:
        """Encode parts that have just got their numbers, the latest ones."""
        safe = np.fromiter(map(self._is_safe, parts), bool, len(parts))
        ids, sizes = self._part_ids(list(compress(parts, safe)))
        count = np.full(len(parts), -1, np.int32)
        count[safe] = sizes
        taken, known = np.maximum(count, 0), len(self.parts) - len(parts)
        self.first = _put(self.first, known, self.n_ids + np.cumsum(taken) - taken)
        self.count = _put(self.count, known, count)
        self.again = _put(self.again, known, np.zeros(len(parts), bool))
        self.ids = _put(self.ids, self.n_ids, ids)
        self.n_ids += len(ids)

    def _ids(self, texts: Sequence[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _part_ids(self, parts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts, and how many each has. A hundred are encoded at a time, as one
        text: that costs a third less than one by one."""
        if self.separator is None or "\n" in parts:
            coded = self._ids(parts)
            return _flat(coded), np.fromiter(map(len, coded), np.int64, len(coded))
        between, mark = self.separator
        coded = self._ids([between.join(parts[at : at + 100]) for at in range(0, len(parts), 100)])
        ids = _flat(chain.from_iterable((c, (mark,)) for c in coded))
        marks = ids == mark
        return ids[~marks], np.diff(np.flatnonzero(marks), prepend=-1) - 1

    @staticmethod
    def _is_safe(part: str) -> bool:
        core = part[1:] if part[:1] == " " else part
        return part == "\n" or (core != "" and core == core.strip() and "\x01" not in core)

    def encode(self, texts: Sequence[str | None], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text.

        A null text is an empty one. ``end`` is appended to every text.
        """
        if len(self.parts) > MAX_PARTS or self.n_ids > MAX_IDS:
            self._forget()
        cut = [t.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if t else [] for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        known = len(self.parts)
        part = np.fromiter(map(self.parts.__getitem__, chain.from_iterable(cut)), np.int32, int(sizes.sum()))
        if len(self.parts) > known:
            # The new ones are the last: walking back to them doesn't pass all others.
            self._learn(list(islice(reversed(self.parts), len(self.parts) - known))[::-1])
        self.again[part[part < known]] = True
        count, ends = self.count[part], np.cumsum(sizes)
        whole = np.fromiter(("\0" in (t or "") for t in texts), bool, len(cut))
        whole[np.searchsorted(ends, np.flatnonzero(count < 0), "right")] = True
        if whole.any():
            count[np.repeat(whole, sizes)] = 0
        upto = np.cumsum(count)
        lengths = np.diff(np.append(0, upto)[ends], prepend=0)
        ids = self._known_ids(part, count)
        if not whole.any() and end is None:
            return ids, lengths
        pieces = np.split(ids, np.cumsum(lengths)[:-1]) if len(cut) else []
        for i, coded in zip(np.flatnonzero(whole), self._ids([texts[i] for i in np.flatnonzero(whole)]), strict=True):
            pieces[i] = np.array(coded, np.uint32)
            lengths[i] = len(coded)
        if end is not None:
            last = np.array([end], np.uint32)
            pieces = list(chain.from_iterable((p, last) for p in pieces))
            lengths = lengths + 1
        return (np.concatenate(pieces) if pieces else ids), lengths


def _flat(coded: Iterable[Sequence[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(coded), np.uint32)


def _put(array: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """``array`` with ``values`` from ``at`` on. It is only copied when it has to grow, and then
    to twice the room, so that many small additions cost little."""
    upto = at + len(values)
    if upto > len(array):
        grown = np.empty(2 * upto, array.dtype)
        grown[:at] = array[:at]
        array = grown
    array[at:upto] = values
    return array


def encoder(definition: str) -> Encoder:
    """The worker's encoder."""
    return shared(Encoder, definition)
