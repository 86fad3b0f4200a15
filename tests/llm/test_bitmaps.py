"""Rows left out by a bitmap before a shuffle."""

from __future__ import annotations

from tests.llm.test_corpus import documents
from thermograph.llm.bitmaps import possibly_in
from thermograph.llm.near_duplicates import _with_sets


def test_kept_and_left_out_rows_make_up_the_whole(spark):
    frame = documents(spark, [(i, "a") for i in range(500)] + [(None, "b")])
    keys = frame.where("doc_id % 10 = 0").select("doc_id")
    kept, others = (possibly_in(frame, keys, "doc_id", how).select("doc_id").collect() for how in ("left_semi", "left_anti"))
    assert {i for i in range(0, 500, 10)} <= {r.doc_id for r in kept} and len(kept) < 60
    assert len(kept) + len(others) == 501


def test_texts_without_a_match_are_left_out_before_the_shuffle(spark):
    frame = documents(spark, [(i, "a b c d e f") for i in range(50)])
    found = _with_sets(frame, frame.where("doc_id < 3").select("doc_id"), 5)
    assert "_mask" in found._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.id for r in found.collect()) == [0, 1, 2]
