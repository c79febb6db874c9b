"""Pack token sequences by minimum bin slack.

Documents are encoded and cut into pieces of at most a sequence's length. From the pieces
at hand, each sequence takes the longest and then the multiset of other lengths that comes
closest to filling it: a subset-sum dynamic program over bitsets finds the best total, and
walking back through its steps gives how many pieces of each length make it up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from corvid.llm.tokens import encoder

# Pieces held at a time: packing starts at the larger number and pauses at the smaller.
POOL = (2048, 512)


def closest_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room``.

    ``counts`` has the pieces at hand by length. The sum never exceeds ``room``.
    """
    reach, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        left, times = min(counts[length], room // length), 1
        while left > 0:  # 1, 2, 4, ... pieces at once reach every number up to the count
            times = min(times, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & within
            left, times = left - times, times * 2
        if reach >> room:
            break
    total, taken = reach.bit_length() - 1, defaultdict(int)
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            total -= length * times
            taken[length] += times
    return dict(taken)


class Pool:
    """Pieces waiting for a sequence, by length."""

    def __init__(self, room: int):
        self.room, self.size = room, 0
        self.waiting: dict[int, list] = defaultdict(list)

    def add(self, length: int, piece: object) -> None:
        self.waiting[length].append(piece)
        self.size += 1

    def take(self, down_to: int) -> Iterator[list]:
        """Full sequences, as lists of pieces, until ``down_to`` pieces are left."""
        while self.size > down_to:
            counts = {n: len(p) for n, p in self.waiting.items()}
            longest = max(counts)
            counts[longest] -= 1
            chosen = closest_fill({n: c for n, c in counts.items() if c}, self.room - longest)
            chosen[longest] = chosen.get(longest, 0) + 1
            for _ in range(min(len(self.waiting[n]) // c for n, c in chosen.items())):
                yield [self.waiting[n].pop() for n, c in sorted(chosen.items(), reverse=True) for _ in range(c)]
                self.size -= sum(chosen.values())
            for n in chosen:
                if not self.waiting[n]:
                    del self.waiting[n]


SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


def pack(
    docs: DataFrame, tokenizer: str, length: int = 4096, end: int = 2, with_ids: bool = False
) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``length`` ids.

    ``tokenizer`` is a tokenizer file's text; ``end`` closes every document, so an empty or
    null text is a document of one id. Returns one row per piece: doc_id, start (ids of its
    document before it), length, ids_crc32 (of the ids as little-endian 32-bit integers),
    doc_tokens, sequence_id, offset in the sequence, and the ids themselves if asked for.
    Repeated rows are packed as often as they occur; other columns are not read.

    Every task packs what it reads, without a shuffle, and holds some thousand pieces at a
    time. Only its last sequence is left with much padding, so partitions should hold
    many sequences each.
    """
    fields = [(n, pa.int64()) for n in SCHEMA.replace(" long", "").split(", ")]
    schema = pa.schema(fields + [("ids", pa.list_(pa.int32()))] * with_ids)

    def table(first: int, packed: list[list]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for number, pieces in enumerate(packed, first):
            offset = 0
            for doc_id, start, size, crc, tokens, ids in pieces:
                rows.append((doc_id, start, size, crc, tokens, number, offset, ids)[: len(schema)])
                offset += size
        if rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, pool = encoder(tokenizer), Pool(length)
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, sizes = code.encode(part.column(1).to_pylist(), end)
                ids, first, packed = ids.astype("<u4"), 0, []
                for doc_id, tokens in zip(part.column(0).to_pylist(), sizes.tolist(), strict=True):
                    for start in range(0, tokens, length):
                        piece = ids[first + start : first + min(start + length, tokens)]
                        kept = piece.astype(np.int32) if with_ids else None
                        row = (doc_id, start, len(piece), zlib.crc32(piece), tokens, kept)
                        if len(piece) == length:
                            packed.append([row])
                        else:
                            pool.add(len(piece), row)
                    first += tokens
                if pool.size > POOL[0]:
                    packed += pool.take(POOL[1])
                yield from table(number, packed)
                number += len(packed)
        yield from table(number, list(pool.take(0)))

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA + ", ids array<int>" * with_ids)
