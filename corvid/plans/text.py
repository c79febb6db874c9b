"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import text as ops
from corvid.plans.common import RE2_ASCII_PUNCT, RE2_UNICODE_SPACE, output_path, table
from corvid.session import work_dir


def lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "text_lines")


def _write_counts(counts: DataFrame, out: str, sep: str) -> None:
    counts.select(F.concat_ws(sep, "word", F.col("count").cast("string")).alias("value")).write.mode(
        "overwrite"
    ).text(out)


def _read_counts(spark: SparkSession, out: str, sep: str) -> DataFrame:
    # The count is the digits after the last separator; a word never contains it, but may
    # hold characters that a plain "." does not match.
    pattern = rf"(?s)^(.*){sep}([0-9]+)\z"
    v = F.col("value")
    return spark.read.text(out).select(
        F.regexp_extract(v, pattern, 1).alias("word"),
        F.regexp_extract(v, pattern, 2).cast("bigint").alias("count"),
    )


def word_count_raw_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Raw tokens between runs of space, tab, LF, CR and FF with their counts, written
    as ``word<TAB>count`` lines."""
    out = output_path(spark, output, "word-count-raw")
    _write_counts(ops.word_count_raw(lines(spark, tables_dir)), out, "\t")
    return _read_counts(spark, out, "\t")


def word_count_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Lower-cased words between runs of ASCII punctuation or Unicode white space,
    written as ``word count`` lines."""
    out = output_path(spark, output, "word-count")
    _write_counts(ops.word_count(lines(spark, tables_dir)), out, " ")
    return _read_counts(spark, out, " ")


def word_count_ascii_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The improved word count with only ASCII white space as separators besides
    punctuation, written as ``word<TAB>count`` lines."""
    out = output_path(spark, output, "word-count-ascii")
    _write_counts(ops.word_count(lines(spark, tables_dir), unicode_space=False), out, "\t")
    return _read_counts(spark, out, "\t")


def word_count_sorted_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The improved word count written as exactly one file of ``word count`` lines in
    word order.

    Many tasks count the words, sort them by range and store them. A single task then only
    copies the sorted parts, one after the other, into the file.
    """
    out = output_path(spark, output, "word-count-sorted")
    work_dir(spark)  # names the folder for checkpoints
    counts = ops.word_count_sorted(lines(spark, tables_dir)).checkpoint()
    _write_counts(counts.coalesce(1), out, " ")
    return _read_counts(spark, out, " ").orderBy("word")


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """(rank, word, count) of the k most frequent words."""
    return ops.top_words(ops.word_count(lines(spark, tables_dir)), k)


def approx_top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Frequent words with count estimates from mergeable per-task summaries."""
    return ops.approx_top_words(ops.explode_words(lines(spark, tables_dir)), k)


def approx_distinct_words(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Exact number of words and an estimate of distinct words."""
    return ops.approx_distinct_words(ops.explode_words(lines(spark, tables_dir)), rsd)


def words_sql(table_name: str, col: str, separators: str, lower: bool = True) -> str:
    """DuckDB SQL counting the pieces of ``col`` between runs of ``separators``."""
    w = "lower(w)" if lower else "w"
    return f"""
SELECT {w} AS word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array({col}, '{separators}')) AS w FROM {table_name})
WHERE w <> '' GROUP BY {w}
"""


WORD_COUNT_RAW_SQL = words_sql("text_lines", "line", r"[ \t\n\r\f]+", lower=False)
WORD_COUNT_SQL = words_sql("text_lines", "line", f"[{RE2_ASCII_PUNCT}{RE2_UNICODE_SPACE}]+")
WORD_COUNT_ASCII_SQL = words_sql("text_lines", "line", f"[{RE2_ASCII_PUNCT}" + r" \t\n\x{0b}\f\r]+")
TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY count DESC, word ASC)::INTEGER AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word ASC LIMIT 100
"""


def word_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(first, second, count, share) of all words that follow each other in a line."""
    return ops.word_pairs(lines(spark, tables_dir))


WORD_PAIRS_SQL = f"""
WITH w AS (
  SELECT list_filter(regexp_split_to_array(lower(line), '[{RE2_ASCII_PUNCT}{RE2_UNICODE_SPACE}]+'), lambda x: x <> '') AS w
  FROM text_lines
), p AS (SELECT unnest(w[:-2]) AS first, unnest(w[2:]) AS second FROM w WHERE len(w) > 1),
c AS (SELECT first, second, count(*) AS count FROM p GROUP BY ALL)
SELECT first, second, count, count / sum(count) OVER (PARTITION BY first) AS share FROM c
"""
