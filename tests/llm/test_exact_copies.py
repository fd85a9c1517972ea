"""Exact duplicates over snapshots, and the filters that screen them, against the rule itself."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marketfold.llm.exact_dedup import Snapshots, document_copies, exact_duplicates
from marketfold.llm.fuse import FuseFilter


@pytest.mark.parametrize("n", [0, 1, 2, 7, 1000, 50_000])
def test_fuse_filter_knows_all_its_keys(n):
    random = np.random.default_rng(n)
    keys = random.integers(0, 2**64, n, np.uint64)
    held = FuseFilter.load(FuseFilter.of(np.concatenate([keys, keys])).dump())
    assert held.contains(keys).all()
    assert held.contains(random.integers(0, 2**64, 20_000, np.uint64)).mean() < 0.01


def expected(rows):
    """Keeper, size of the group and digest of each row, by the rule."""
    groups: dict = {}
    for doc_id, text in rows:
        bare = (text or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r")))
        groups.setdefault(bare, []).append((-len(text or ""), doc_id is None, doc_id))
    return sorted(
        (doc_id is None, doc_id or 0, min(g)[2], len(g), (n, empty, doc_id) == min(g), hashlib.sha256(bare.encode()).hexdigest())
        for bare, g in groups.items()
        for n, empty, doc_id in g
    )


def found(df):
    return sorted((r.doc_id is None, r.doc_id or 0, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in df.collect())


def test_copies_across_snapshots(spark, docs, no_docs, rows):
    texts = [r[:2] for r in rows]
    # Copies in every batch, with more white space, without an id, and repeated rows; all made up for this test.
    more = [(1, texts[0][1]), (3, f" {texts[0][1]}\n"), (5, "new text"), (5, "new text"), (None, "new  text"), (None, "alone"), (7, "x" * 3_000_000)]
    extra = spark.createDataFrame([(i, t, b"?") for i, t in more], "doc_id long, text string, digest binary")
    held = Snapshots.sized(spark, len(rows)).add(docs.where("doc_id % 3 = 0")).add(no_docs).add(docs.where("doc_id % 3 > 0")).add(extra)
    assert found(held.duplicates()) == expected(texts + more)
    assert found(exact_duplicates(docs)) == expected(texts)
    assert exact_duplicates(no_docs).count() == 0


def test_filters_screen_most_new_texts(spark):
    def numbered(a, b):
        return spark.range(a, b).selectExpr("id AS doc_id", "concat('text ', id) AS text")

    held = Snapshots.sized(spark, 4000).add(numbered(0, 2000))
    after = held.add(numbered(1900, 4000))
    arrived = spark.read.parquet(f"{after.folder}/snapshot=2/arrived")
    assert 100 <= held.screened(arrived).count() < 150  # the known ones and few others
    assert after.duplicates().where("group_size = 2").count() == 200


def test_report_of_a_folder(spark, docs, rows, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    report = document_copies(spark, scratch)
    assert report.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert sorted((False, *r) for r in report.collect()) == expected([r[:2] for r in rows])
