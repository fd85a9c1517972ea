"""Alignment of two tokenizers against encoding and comparing every text as a whole."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from marketfold.llm import alignment
from marketfold.llm.alignment import Aligner, Fragment, align_tokenizers, document_alignments, fragment, ranges

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
# Made up: white space of all kinds, special tokens as text, runs without a space, characters that one tokenizer cannot spell.
ODD = [" a", "a ", "  a  b   c ", "a\n b", "\n", "x　 y", " 　y", "a▁b c", "a\0b c\x1c d", "漢字 かな  x", " ", "  ", "<s> </s> <|endoftext|>", "y" * 3000 + " z"]


@pytest.fixture(scope="module")
def aligner():
    return Aligner(*PATHS)


def plain(tokenizers, text):
    """Groups and links of a text from its tokens as a whole, or none if these do not spell it."""
    a = tokenizers.byte_level.encode(" " + text, add_special_tokens=False).ids
    b = tokenizers.pieces.encode(text)
    spelt = [[s[i] for i in ids] for s, ids in zip(tokenizers.spelt, (a, b))]
    if not text or any(b"".join(s) != b" " + text.encode() for s in spelt):
        return "", [], (0, 0)
    ends = [dict(zip(np.cumsum([*map(len, s)]).tolist(), range(1, len(s) + 1))) for s in spelt]
    groups, links, i, j = [], [], 0, 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        m, n = ends[0][end], ends[1][end]
        groups.append(f"{','.join(map(str, a[i:m]))}|{','.join(map(str, b[j:n]))}")
        links.append((a[m - 1], b[n - 1]))
        i, j = m, n
    return ";".join(groups), links, (len(a), len(b))


def as_plain(found, width):
    return (found.groups().decode(), [divmod(x, width) for x in found.links.tolist()], found.counts) if found.right else ("", [], (0, 0))


def test_fragments_of_any_ranges_compose(aligner, rows):
    texts = [r[1] for r in rows if r[1]][:60] + ODD
    for text, found in zip(texts, aligner.align(texts)):
        expected = plain(aligner.tokenizers, text)
        assert as_plain(found, aligner.tokenizers.width) == expected
        for size in (5, 64, 700) if len(text) < 3000 else (700,):
            parts = [aligner.align_range(*r) for r in ranges(text, size)]
            half = len(parts) // 2
            assert as_plain(sum(parts, Fragment()), aligner.tokenizers.width) == expected
            tree = reduce(Fragment.__add__, parts[:half], Fragment()) + reduce(Fragment.__add__, parts[half:], Fragment())
            assert as_plain(tree, aligner.tokenizers.width) == expected


def test_fragments_are_associative():
    random = np.random.default_rng(9)
    a, b = (np.flatnonzero(random.random(60) < 0.4) + 1 for _ in range(2))

    def part(low, high):
        own = [x[(x > low) & (x <= high)].tolist() for x in (a, b)]
        return fragment(own[0], own[0], own[1], own[1], 100)  # a token's end is its id

    def content(f):
        return f.head, f.split, f.closed, f.tail, f.links.tolist(), f.counts

    for low, high in ((3, 9), (10, 11), (20, 50), (31, 32)):
        one, two, three = part(0, low), part(low, high), part(high, 60)
        assert content((one + two) + three) == content(one + (two + three)) == content(part(0, 60))


def test_few_kept_words_do_not_matter(aligner, rows, monkeypatch):
    monkeypatch.setattr(alignment, "KEPT_WORDS", 40)
    small = Aligner(*PATHS)
    for text in [r[1] for r in rows if r[1]][:50]:
        assert as_plain(small.align([text])[0], aligner.tokenizers.width) == plain(aligner.tokenizers, text)


def expected_rows(tokenizers, texts):
    whole = [(i, plain(tokenizers, t or "")) for i, t in texts]
    many = Counter(link for _, (_, links, _) in whole for link in links)
    best = {}
    for (_, b), n in many.items():
        best[b] = max(best.get(b, 0), n)
    return sorted(
        (i, *counts, len(links), len(links), sum(many[x] == best[x[1]] for x in links), sum(many[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
        for i, (groups, links, counts) in whole
    )


def test_documents(spark, docs, no_docs, rows, aligner, scratch):
    texts = [r[:2] for r in rows] + [(1000 + i, t) for i, t in enumerate(ODD)] + [(1000, ODD[0])]
    df = spark.createDataFrame([(i, t, b"") for i, t in texts], "doc_id long, text string, links binary").repartition(3)
    expected = expected_rows(aligner.tokenizers, texts)
    for size in (1 << 16, 300):  # most texts whole, or most in ranges
        assert sorted(map(tuple, align_tokenizers(df, *PATHS, size=size).collect())) == expected
    assert align_tokenizers(no_docs, *PATHS).count() == 0
    df.write.parquet(f"{scratch}/documents.parquet")
    assert sorted(map(tuple, document_alignments(spark, scratch).collect())) == expected
