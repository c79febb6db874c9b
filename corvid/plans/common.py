"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from corvid.session import fresh_path
from corvid.sources.readers import read_lines, read_pagecount_files, read_table

# Inputs that may also be folders of text files, and how to read those.
TEXT_INPUTS = {
    "text_lines": read_lines,
    "log_lines": read_lines,
    "link_lines": read_lines,
    "pagecount_lines": read_lines,
    "pagecount_files": read_pagecount_files,
}


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """``output`` if given, else a fresh folder under the shared work folder."""
    return output or fresh_path(spark, name)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The input ``name``: ``{name}.parquet`` in ``tables_dir``. Inputs of text lines may
    instead be a folder ``{name}`` of plain or gzip text files."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as e:
        if name not in TEXT_INPUTS or e.getCondition() != "PATH_NOT_FOUND":
            raise
    return TEXT_INPUTS[name](spark, f"{tables_dir.rstrip('/')}/{name}")


# White space for DuckDB's RE2 patterns: Unicode White_Space plus U+1C-U+1F.
RE2_UNICODE_SPACE = (
    r"\x{09}-\x{0d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}"
)
# The 32 ASCII punctuation marks as RE2 ranges.
RE2_ASCII_PUNCT = r"!-/:-@\[-`{-~"
