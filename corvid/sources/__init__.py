"""Readers and writers for the files, tables and streams the jobs use."""

from corvid.sources.readers import (
    read_csv,
    read_delimited,
    read_json,
    read_lines,
    read_messages,
    read_pagecount_files,
    read_store,
    read_table,
)
from corvid.sources.sinks import (
    append_table,
    create_table,
    write_csv,
    write_json,
    write_json_arrays,
    write_lines,
    write_split,
)

__all__ = [
    "append_table",
    "create_table",
    "read_csv",
    "read_delimited",
    "read_json",
    "read_lines",
    "read_messages",
    "read_pagecount_files",
    "read_store",
    "read_table",
    "write_csv",
    "write_json",
    "write_json_arrays",
    "write_lines",
    "write_split",
]
