"""Token files and packing against the tokenizer itself."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketfold.llm.packing import Plan, fitted_repeats, length_patterns, pack_documents
from marketfold.llm.token_files import pack, read_token_files, unpack, write_token_files
from marketfold.llm.tokens import word_tokenizer_path


@pytest.fixture(scope="module")
def expected(rows):
    """Each document's ids, straight from the tokenizer."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_tokenizer_path())
    return {r[0]: tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows}


@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=70))
@settings(max_examples=100, deadline=None)
def test_codes_round_trip(values):
    control, data = pack(np.array(values, np.uint32))
    assert len(control) == -(-len(values) // 4) and unpack(control, data, len(values)).tolist() == values


def test_token_files_round_trip(spark, docs, expected, scratch):
    write_token_files(docs, f"{scratch}/files", word_tokenizer_path(), end_id=2)
    start = 0
    found = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/files").collect()}
    assert len(found) == len(expected)
    for doc_id in sorted(expected):
        ids = expected[doc_id] + [2]
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids, doc_id
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


def test_token_files_without_documents(spark, no_docs, scratch):
    write_token_files(no_docs, f"{scratch}/none", word_tokenizer_path(), end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_keeps_every_token_and_leaves_no_gap(docs, no_docs, expected):
    rows = pack_documents(docs, word_tokenizer_path(), end_id=0, capacity=256).collect()
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows)
    for doc_id, ids in expected.items():
        ids = ids + [0]
        for k, start in enumerate(range(0, len(ids), 256)):
            r, part = pieces.pop((doc_id, k)), np.array(ids[start : start + 256], "<u4")
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part))
    assert not pieces
    sequences: dict = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256 and len(sequences) <= sum(sequences.values()) / 256 * 1.1 + 1
    assert pack_documents(no_docs, word_tokenizer_path()).count() == 0


def test_pattern_fit_uses_complementary_lengths():
    patterns = length_patterns(8)
    assert (patterns.sum(axis=1) == 8).all() and len({tuple(p) for p in patterns}) == len(patterns)
    repeats = fitted_repeats(patterns, np.array([0, 0, 0, 10, 0, 10, 0, 0, 4]))
    used = {tuple(patterns[i].tolist()): round(x) for i, x in enumerate(repeats) if x > 1e-6}
    assert used == {(0, 3, 5): 10, (0, 0, 8): 4}


def test_plan_is_near_the_lower_bound():
    lengths = np.minimum(2048, np.random.default_rng(0).lognormal(6, 1, 20_000).astype(int) + 1)
    assert Plan(np.bincount(lengths, minlength=2049)).sequences <= 1.01 * lengths.sum() / 2048
