"""Stored results and what is left in the work folder."""

import os

import pytest

from corvid.plans import graph
from corvid.session import materialize, store_result, work_dir


def folders(spark):
    root = work_dir(spark)
    return set(os.listdir(root)) if os.path.isdir(root) else set()


def test_only_the_result_stays(spark):
    kept = materialize(spark.range(3), "kept")
    before = folders(spark)

    def inner():
        return materialize(spark.range(10), "first").where("id > 4")

    def outer():
        half = store_result(spark, inner, "half")
        return materialize(half.union(kept), "second").where("id > 1")

    found = store_result(spark, outer, "found")
    assert sorted(r["id"] for r in found.collect()) == [2, 5, 6, 7, 8, 9]
    left = folders(spark) - before
    assert len(left) == 1 and left.pop().startswith("found-")
    assert kept.count() == 3


def test_failed_job_leaves_no_tables(spark):
    before = folders(spark)

    def fails():
        materialize(spark.range(10), "first")
        raise ValueError("made up for this test")

    with pytest.raises(ValueError, match="made up"):
        store_result(spark, fails, "found")
    assert folders(spark) == before
    materialize(spark.range(1), "later")
    assert len(folders(spark) - before) == 1


def test_search_leaves_its_result_only(spark, tables):
    before = folders(spark)
    assert graph.reachable_nodes(spark, tables).count() > 1
    assert len(folders(spark) - before) == 1
