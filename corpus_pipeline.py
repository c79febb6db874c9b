"""Prepare the documents of a folder for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the
columns of the documents table; the last returns packed sequences of token ids. Stages are
stored between one another, so each starts from finished rows.

All stages keep columns they don't know as they are, treat a null text as an empty one and
give no rows for an empty table. What they do with repeated rows is said for each.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corvid.llm import jobs, language, mixing, near_duplicates, packing, secret_scan
from corvid.llm.tokens import tokenizer_json
from corvid.session import materialize, store_result


def _beside(docs: DataFrame, names: list[str], stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``stage(docs)``, with columns of ``docs`` that bear one of its ``names`` set aside."""
    aside = {n: f"_own_{n}" for n in names if n in docs.columns}
    return stage(docs.withColumnsRenamed(aside)).withColumnsRenamed({b: a for a, b in aside.items()})


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told; learns from the labelled ones.

    Documents without a letter go. Repeated rows are judged alike. If no text has a label,
    nothing can be told, and all documents go.
    """

    def known(docs: DataFrame) -> DataFrame:
        model = language.train(language.labelled_passages(docs))
        return language.identify(docs, model).where("lang_accepted").select(docs.columns)

    return _beside(docs, ["lang_pred", "lang_score", "lang_accepted"], known)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, repeated rows and empty texts
    included."""
    return near_duplicates.keep_first(docs, near_duplicates.near_duplicate_classes(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the credentials in all texts; every row stays."""
    found = secret_scan.find_secrets(docs, jobs.train_secret_model(docs))
    return secret_scan.redact(docs, materialize(found, "secrets"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and cut the sources to their target weights, in the order of the mixture.

    Documents without words go; repeated rows count as documents of their own.
    """
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 4096, repeated rows as often as they
    occur."""
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", mask_secrets),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``.

    What each stage keeps stays in the work folder; its intermediate tables are deleted.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store_result(spark, partial(stage, spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
