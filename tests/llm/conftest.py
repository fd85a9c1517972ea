"""Small documents made up for the tests: copies, near copies, shared lines, odd characters, nulls and empty texts."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string"


def made_documents() -> list[tuple]:
    random.seed(11)
    words = [a + b for a in ("ba", "co", "di", "fu", "ge", "hä") for b in ("lan", "mor", "net", "pös", "rui", "sta")]

    def line(n):
        return " ".join(random.choice(words) for _ in range(n)).capitalize() + "."

    texts = ["\n".join(line(random.randint(3, 12)) for _ in range(random.randint(1, 9))) for _ in range(40)]
    shared = line(12)
    texts += [f"{line(9)}\n{shared}\n{line(8)}" for _ in range(6)] + [f"  {shared.upper()}\t\n{line(20)}"]
    base = line(120).split()
    for k in range(6):  # near copies: each changes a few more words
        texts.append(" ".join("new" if i % 40 == 7 and i // 40 < k else w for i, w in enumerate(base)))
    texts += [texts[0], texts[0], texts[3].replace(" ", "  "), None, "", " \n\t ", "one", "One", "two words", "a\x0bb\x1cc\n\n\n", "x" * 70_000]
    texts += ["it's  Bob''s '!s don't…! 3,4e5", "<|endoftext|> and <|ENDOFTEXT|>", "É́ ≠ a≠ İIı ΣΑΣ. é́x", line(3000), "same same same same same same same same"]
    rows = [(2 * i, t, "en", "s", 0, "extra") for i, t in enumerate(texts)]
    random.shuffle(rows)
    return rows


@pytest.fixture(scope="session")
def rows():
    return made_documents()


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents over several partitions, with a column whose name the operators also use."""
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
