"""Jobs that apply the operators to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm import (
    chat,
    language,
    merkle,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    periodic_runs,
    quality_rules,
    secret_scan,
    sharding,
    spotsigs,
    token_files,
)
from corvid.llm.tokens import tokenizer_json
from corvid.session import fresh_path, materialize


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """Put all documents into shards by their id, and say where each would be with one more
    shard, which takes documents only into itself."""
    docs = _table(spark, tables_dir, "documents")
    tree = sharding.even_tree(shards)
    placed = sharding.assign_shards(docs, tree, sharding.with_new_shard(tree))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    docs = _table(spark, tables_dir, "documents")
    sized = materialize(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    taken = F.aggregate("visits", F.lit(0).cast("long"), lambda total, v: total + v["words"])
    return mixing.mix(sized).select(
        "row.doc_id", "row.size", "source_size", "target", taken.alias("taken"), "row.source", "visits"
    )


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 token ids."""
    docs = _table(spark, tables_dir, "documents")
    return packing.pack(docs, tokenizer_json("word_bpe_49k.json", tokenizer_dir))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted text."""
    done = chat.format_conversations(turns)
    read = done.select(
        "conv_id",
        "formatted",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"),
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def store_token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents as compressed files, and read them back."""
    path = fresh_path(spark, "token-files")
    tokenizer = tokenizer_json("byte_bpe_50k.json", tokenizer_dir)
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(spark, path)


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The 10 nearest vectors of each vector whose id ``every`` divides."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % every == 0))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the language of every document, after learning from three quarters of them.

    Documents whose hashed id leaves the remainder 2 by 4 are held out of training.
    """
    docs = _table(spark, tables_dir, "documents")
    hashed = F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8"))
    docs = docs.select("doc_id", "text", "lang", (hashed % 4 == 2).alias("held_out"))
    model = language.train(language.labelled_passages(docs.where("not held_out")))
    found = language.identify(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_accepted")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    classes = near_duplicates.near_duplicate_classes(_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id", "class_size")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint all documents and compare them with edited texts and their successors."""
    return spotsigs.edited_likeness(_table(spark, tables_dir, "documents"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs of documents with similar fingerprints."""
    return spotsigs.similar_documents(_table(spark, tables_dir, "documents"))


def train_secret_model(docs: DataFrame) -> secret_scan.SecretModel:
    """A model for credentials, trained on made-up findings in the prose of ``docs``."""
    return secret_scan.train(secret_scan.labelled_findings(docs), secret_scan.common_words(docs))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the documents hold credentials; the credentials themselves are only hashed."""
    docs = _table(spark, tables_dir, "documents")
    found = secret_scan.find_secrets(docs, train_secret_model(docs))
    return found.select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"), "probability"
    )


def apply_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents to keep, by rules whose cutoffs the labelled documents justify."""
    docs, labels = (_table(spark, tables_dir, name) for name in ("documents", "labels"))
    counts = materialize(quality_rules.text_counts(docs, ["doc_id", "lang"]), "text-counts")
    judged = quality_rules.judge(counts, quality_rules.cutoffs(counts, labels))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def check_received_documents(docs: DataFrame) -> DataFrame:
    """Make a manifest of ``docs`` and check each ``received_text`` against its root."""
    made = merkle.manifest(docs, received_leaf=merkle.leaf("received_text"))
    found = made.select(
        "doc_id", "leaf", "subroot", "root",
        F.sha2(merkle.proof(), 256).alias("proof_sha256"),
        merkle.folded_root("received_leaf").alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def describe_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each document: their number, the longest one, and digests of all
    runs and of the text that keeps one period of each."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    # The greatest struct is the longest run; among equals the one that starts first.
    longest = F.array_max(
        F.transform(
            "runs",
            lambda r: F.struct(
                r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")
            ),
        )
    )
    return (
        periodic_runs.collapse_runs(docs)
        .select("*", longest.alias("top"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.before")).alias("start"),
            F.col("top.length").alias("length"),
            (-F.col("top.shorter")).alias("period"),
            F.floor(1000 * F.col("top.length") / -F.col("top.shorter")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
