"""Jobs over folders of plain and gzip text files, in place of stored tables."""

import gzip
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from corvid.plans import graph, logs, pages, text
from corvid.plans.common import table

# A made-up access log line.
REQUEST = 'h.example.com - - [01/May/2021:10:00:00 -0400] "GET /a HTTP/1.0" 200 5'


@pytest.fixture()
def folder():
    root = tempfile.mkdtemp(prefix="run-")

    def write(name, plain, packed):
        os.makedirs(os.path.join(root, name))
        with open(os.path.join(root, name, "pagecounts-20160801-130000"), "w", encoding="utf-8") as f:
            f.write(plain)
        with gzip.open(os.path.join(root, name, "pagecounts-20160801-140000.gz"), "wt", encoding="utf-8") as f:
            f.write(packed)
        return root

    return write


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_words_and_pairs(spark, folder):
    root = folder("text_lines", "One two, one\n\nsolo\n", "ONE--two\n")
    assert rows(text.word_count_job(spark, root)) == [("one", 3), ("solo", 1), ("two", 2)]
    assert rows(text.word_pairs_job(spark, root)) == [("one", "two", 2, 1.0), ("two", "one", 1, 1.0)]


def test_links(spark, folder):
    assert rows(graph.connected_components(spark, folder("link_lines", "1: 2\n9:\n", "3: 2 2\n"))) == [(1, 1), (2, 1), (3, 1), (9, 9)]


def test_logs_and_page_counts(spark, folder):
    assert rows(logs.host_traffic(spark, folder("log_lines", REQUEST + "\n", REQUEST + "\nno request\n"))) == [("h.example.com", 2, 10)]
    counted = pages.pagecounts_from_files(spark, folder("pagecount_files", "en A 3 1\n", "de B 4 1\n"))
    assert rows(counted) == [("20160801-13", "en", "A", 3), ("20160801-14", "de", "B", 4)]


def test_a_missing_input_is_an_error(spark, folder):
    root = folder("link_lines", "", "")
    for name in ("comments", "text_lines"):
        with pytest.raises(AnalysisException):
            table(spark, root, name)
