"""Line de-duplication, near duplicates and decontamination against brute force."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from marketfold.llm.batches import BY_SPACE, Words
from marketfold.llm.cuckoo import CuckooFilter
from marketfold.llm.decontamination import contamination, without_benchmark
from marketfold.llm.graph import components
from marketfold.llm.line_dedup import LineIndex
from marketfold.llm import ngram_join
from marketfold.llm.ngram_join import gram_sets, near_duplicates
from marketfold.llm.set_trie import SetTrie

LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})


def key(line):
    return line.strip(" \t\n\v\f\r").translate(LOWER)


def deduplicated(texts):
    """Text, lines and dropped lines of each document by the rule itself."""
    holders: dict = {}
    for doc_id, text in texts.items():
        for k in set(map(key, (text or "").split("\n"))):
            if len(k) >= 10:
                holders.setdefault(k, []).append(doc_id)
    out = {}
    for doc_id, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def found_lines(index, docs):
    return {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in index.without_repeats(docs, report=True).collect()}


def test_cuckoo_filter_forgets_only_what_is_deleted():
    random = np.random.default_rng(3)
    hashes = random.integers(0, 2**63, 30_000).astype(np.uint64)
    held = CuckooFilter.sized(5_000)
    held.insert(hashes)
    assert held.contains(hashes).all() and CuckooFilter.load(held.dump()).contains(hashes).all()
    held.delete(hashes[:15_000])
    assert held.contains(hashes[15_000:]).all() and held.contains(hashes[:15_000]).mean() < 0.01


def test_repeated_lines_go_and_come_back(spark, docs, rows):
    texts = {r[0]: r[1] for r in rows}
    some = docs.where("doc_id % 3 > 0")
    first = LineIndex.of(some)
    whole = first.insert(docs.where("doc_id % 3 = 0"))
    assert found_lines(whole, docs) == deduplicated(texts) == found_lines(LineIndex.of(docs), docs)
    back = whole.delete(docs.where("doc_id % 3 = 0").select("doc_id"))
    assert found_lines(back, some) == deduplicated({i: t for i, t in texts.items() if i % 3})


def test_lines_of_odd_tables(spark, docs, no_docs):
    assert LineIndex.of(no_docs).without_repeats(no_docs).count() == 0
    twice = docs.limit(5).union(docs.limit(5)).coalesce(1)
    same = LineIndex.of(twice).without_repeats(twice)
    assert same.columns == docs.columns and same.exceptAll(twice).count() == 0  # rows of one id are one document


def test_lines_of_a_table_with_the_same_column_names(spark, docs):
    clashing = docs.withColumnsRenamed({"ids": "lost_lines", "source": "Lost_Lines_", "lang": "_lost_lines"})
    kept = LineIndex.of(clashing).without_repeats(clashing)
    assert kept.columns == clashing.columns and kept.count() == clashing.count()


def shingles(text):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates(docs, no_docs, rows):
    sets = {r[0]: shingles(r[1]) for r in rows}
    least = {i: i for i in sets}
    for _ in sets:  # spread the smallest id along all links until nothing changes
        before = dict(least)
        for i, x in sets.items():
            for j, y in sets.items():
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    least[i] = min(least[i], least[j])
        if before == least:
            break
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(x), least[i]) for i, x in sets.items()}
    assert len(set(least.values())) < len(sets) - 5
    assert near_duplicates(no_docs).count() == 0


def test_sets_of_very_long_texts(monkeypatch):
    texts = ["a b c d e f g " * 300 + "z " * 40, "x" * 5000, " \n" * 4000, "one two\n" + " " * 5000, "ä " + "y" * 3000 + " b c d e f"]
    whole = [gram_sets(pa.array([t]))[0].tolist() for t in texts]
    monkeypatch.setattr(ngram_join, "LONG", 100)
    assert [gram_sets(pa.array([t]))[0].tolist() for t in texts] == whole


def test_only_white_space_separates_words():
    words = Words(pa.array(["a\0b c", "ab c", "\0", "aAb c"]), BY_SPACE)
    assert words.counts().tolist() == [2, 2, 1, 2]
    assert len(set(words.hashes.tolist())) == 5


def test_set_trie_connects_what_similar_pairs_connect():
    random = np.random.default_rng(5)
    base = random.integers(0, 10**6, (6, 50))
    sets = [np.unique(np.where(random.random(50) < 0.06, random.integers(0, 10**6, 50), base[i % 6])) for i in range(90)]
    trie = SetTrie(sets)
    links = trie.links()

    def similar(a, b):
        return 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))

    assert all(similar(sets[a], sets[b]) for a, b in links)
    assert all(trie.find(a) == trie.find(b) for a in range(90) for b in range(a) if similar(sets[a], sets[b]))


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (60, 50), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in components(edges).collect()}
    assert found == {**{i: 1 for i in range(1, 31)}, 40: 40, 50: 40, 60: 40}


@pytest.fixture(scope="module")
def benchmark_rows(rows):
    texts = {r[0]: r[1] for r in rows}
    words = texts[0].split()
    passages = [" -- ".join(words[:14]), "one", "never seen words", "", None, " ".join(texts[2].split()[:10])]
    return [(i, t) for i, t in enumerate(passages)] + [(None, "two words")]


def test_contamination(spark, docs, no_docs, rows, benchmark_rows):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))

    windows: dict = {}
    for item, text in benchmark_rows:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n and item is not None else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add(item)
    expected = {}
    for doc_id, text, *_ in rows:
        w, hit, items = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if at := windows.get(tuple(w[i : i + n])):
                    items |= at
                    hit |= set(range(i, i + n))
        expected[doc_id] = (len(w), len(hit), sorted(items))
    benchmark = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    for size in (1 << 20, 40):  # in one pass and in several
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination(docs, benchmark, pass_bytes=size).collect()}
        assert found == expected
    assert sum(n > 0 for _, n, _ in expected.values()) >= 4
    clean = without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {i for i, (_, n, _) in expected.items() if not n}
    again = without_benchmark(docs, benchmark, pass_bytes=40)  # several passes, each with one Python step
    assert sorted(r.doc_id for r in again.collect()) == sorted(r.doc_id for r in clean.collect())
    assert again._jdf.queryExecution().toString().count("MapInArrow ") <= clean._jdf.queryExecution().toString().count("MapInArrow ")
    cut = without_benchmark(docs, benchmark, spans=True)
    assert cut.count() == docs.count() and contamination(cut, benchmark).where("n_hit > 0").count() == 0
    assert contamination(no_docs, benchmark).count() == 0 and contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_spans_do_not_depend_on_the_passes(spark):
    """Overlapping passages of different items are cut as a whole, and words that a cut brings together are no hit."""
    words = [f"w{i}" for i in range(60)]
    items = [" ".join(words[a : a + 12]) for a in (10, 15, 20, 25)] + [" ".join(words[5:10] + words[37:42])]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(words), b"x"), (2, None, None), (3, "clean text", None)], "doc_id long, text string, hits binary")
    expected = [(1, " ".join(words[:10]) + "  " + " ".join(words[37:]), b"x"), (2, None, None), (3, "clean text", None)]
    for size in (1 << 20, 40):  # in one pass and in several
        cut = without_benchmark(docs, benchmark, spans=True, pass_bytes=size)
        assert cut.columns == docs.columns and sorted(tuple(r) for r in cut.collect()) == expected
