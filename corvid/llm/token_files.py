"""Token ids of documents as files of compressed shards, in ascending document order.

A file is a Parquet folder with one row per shard, so Spark's commit protocol, any file
system it can write to, and lost executors are taken care of. A shard holds the ids of
consecutive documents as a Re-Pair grammar (see ``grammar``) in ``data``, and says where
each document lies: doc_ids and ends (ids up to and with that document). ``part`` and
``number`` put the shards in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.grammar import Grammar, compress
from corvid.llm.running import running_total
from corvid.llm.tokens import encoder

FORMAT = pa.schema(
    [
        ("part", pa.int32()),
        ("number", pa.int32()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("data", pa.binary()),
    ]
)


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end: int = 2, shard_ids: int = 1_000_000
) -> None:
    """Encode the texts of ``docs`` (doc_id, text) and write them to ``path``.

    ``tokenizer`` is a tokenizer file's text; ``end`` closes every document, so an empty or
    null text is a document of one id. A null doc_id comes first; rows that share a
    doc_id are ordered by text. A shard closes with the document that brings it to
    ``shard_ids`` ids. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []
        sizes: list[np.ndarray] = []

        def shard() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [part, number, len(ids), doc_ids, np.cumsum(np.concatenate(sizes)), compress(ids).to_bytes()]
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, FORMAT, strict=True)], schema=FORMAT
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                ids, lengths = code.encode(rows.column(1).to_pylist(), end)
                doc_ids += rows.column(0).to_pylist()
                held.append(ids)
                sizes.append(lengths)
                if sum(map(len, held)) >= shard_ids:
                    yield shard()
                    number += 1
                    doc_ids, held, sizes = [], [], []
        if doc_ids:
            yield shard()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(
        run, "part int, number int, n_ids long, doc_ids array<long>, ends array<long>, data binary"
    ).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of its ids as little-endian 32-bit integers) and, if asked for, its ids."""
    shards = spark.read.parquet(path)
    schema = "part int, number int, doc_id long, at long, n_tokens long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = Grammar.from_bytes(row["data"])
                ids = ids.expand(ids.symbols).astype("<u4")
                starts = [0, *row["ends"][:-1]]
                docs = [ids[a:b] for a, b in zip(starts, row["ends"], strict=True)]
                columns = {
                    "part": pa.array([row["part"]] * len(docs), pa.int32()),
                    "number": pa.array([row["number"]] * len(docs), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "at": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(map(len, docs), pa.int64()),
                    "ids_crc32": pa.array(map(zlib.crc32, docs), pa.int64()),
                }
                if with_ids:
                    columns["ids"] = pa.array([d.astype(np.int32) for d in docs], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    documents = shards.mapInArrow(run, schema + ", ids array<int>" * with_ids)
    before = running_total(
        shards.select(F.lit(0).alias("all"), "part", "number", "n_ids"),
        ["all"], "part", ["number"], "n_ids", "before",
    )
    return documents.join(before.select("part", "number", "before"), ["part", "number"]).select(
        "doc_id",
        (F.col("before") + F.col("at")).alias("start"),
        "n_tokens",
        "ids_crc32",
        *(["ids"] * with_ids),
    )


def read_span(spark: SparkSession, path: str, doc_id: int, start: int, length: int) -> list[int]:
    """Some ids of one document, decoding only the symbols that cover them."""
    row = spark.read.parquet(path).where(F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        return []
    place = row["doc_ids"].index(doc_id)
    first = row["ends"][place - 1] if place else 0
    length = max(0, min(length, row["ends"][place] - first - start))
    return Grammar.from_bytes(row["data"]).read(first + start, length).tolist() if length else []
