"""Learned operators on held-out rows, exact search against brute force, and the pipeline as a whole."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketfold.llm import quality
from marketfold.llm.language import DICTIONARY, Dictionaries, identify_languages, language_samples, letters
from marketfold.llm.quality import AttentionModel, fitted_model, good_documents, held_out, passages, with_quality
from marketfold.llm.top_k import top_matches, whole_vectors
from marketfold.llm.transcripts import TurnModel, learned_model, parsed_transcripts, rendered

SYLLABLES = {"xa": "ka mo ti ru ne sol", "xb": "bre schu pfen gut lich zor"}


def made_text(lang, n, seed):
    random.seed(seed)
    return " ".join("".join(random.choices(SYLLABLES[lang].split(), k=random.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents of two invented languages; every fourth ends in shouted, marked-up words."""
    rows = []
    for i in range(400):
        lang = "xa" if i % 3 else "xb"
        text = made_text(lang, 20 + i % 150, i)
        rows.append((i, text + (" " + " ".join(f"{w.upper()}###" for w in text.split()) if i % 4 == 0 else ""), lang))
    odd = [(1000, None, "xa"), (1001, "", None), (1002, "123 !?", "xa"), (None, made_text("xa", 40, 1), None), (1003, made_text("xb", 60_000, 2), "xb")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string").repartition(3)


def test_quality_on_held_out_documents(spark, labelled):
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (1, None)], "doc_id long, quality int")
    model = fitted_model(labelled, labels)
    found = with_quality(labelled, model).withColumn("held_out", held_out()).collect()
    assert len(found) == 405 and all(0 <= r.score <= 1 for r in found)
    told = [(r.score >= 0.3) == (r.doc_id % 4 > 0) for r in found if r.held_out and r.doc_id < 400]
    assert len(told) > 50 and np.mean(told) > 0.95
    kept = good_documents(labelled, model)
    assert kept.columns == labelled.columns and kept.count() == sum(r.score >= 0.3 for r in found)
    assert with_quality(labelled.limit(0), fitted_model(labelled.limit(0), labels)).count() == 0


def test_passages_of_very_long_texts(monkeypatch):
    texts = ["a b! " * 900, " \n" + "C D\n" * 700, "e" * 5000, "f " * 64, " " * 3000, "g " * 65 + "h" * 3000 + " i"]
    whole = [passages(pa.array([t])) for t in texts]
    monkeypatch.setattr(quality, "RUN_BYTES", 50)
    for text, (x, first) in zip(texts, whole):
        pieces, bounds = passages(pa.array([text]))
        assert np.array_equal(pieces, x) and np.array_equal(bounds, first)


def test_contradictory_labels(spark, labelled):
    rows = [(i, int(i % 4 > 0)) for i in range(60)]
    once = fitted_model(labelled, spark.createDataFrame([(i, 0 if i == 1 else y) for i, y in rows], "doc_id long, quality int"))
    both = fitted_model(labelled, spark.createDataFrame([*rows, (1, 0), (1, 1)], "doc_id long, quality int"))
    assert all(np.allclose(once.weights[k], both.weights[k]) for k in once.weights)


def test_attention_gradients():
    x, first = passages(pa.array(["a b! " * 90, None, "C D", "e " * 200]))
    assert np.diff(first).tolist() == [3, 1, 1, 4] and np.isfinite(x).all()
    model, y = AttentionModel(x.shape[1], 4, 3), np.array([1.0, 0, 1, 0])

    def loss():
        p = model.scores(x, first)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, gradient in model._gradients(x.astype(float), first, y).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        model.weights[name][at] += 1e-5
        up = loss()
        model.weights[name][at] -= 2e-5
        assert (up - loss()) / 2e-5 == pytest.approx(gradient[at], rel=1e-3)
        model.weights[name][at] += 1e-5


def test_language_on_held_out_documents(labelled):
    samples = language_samples(labelled)
    assert list(samples) == ["xa", "xb"]
    rows = identify_languages(labelled, samples).join(labelled.select("doc_id", "lang"), "doc_id").where(held_out()).collect()
    assert np.mean([r.lang_pred == r.lang for r in rows if r.lang_pred != "und"]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)
    unclear = Dictionaries(samples)
    assert [unclear.identify(t)[0] for t in (None, "", "123 !?")] == ["und"] * 3
    assert identify_languages(labelled, {}).where("lang_pred <> 'und'").count() == 0


def test_language_of_long_texts():
    """All of a text counts, and the score does not depend on its length."""
    both = Dictionaries({lang: letters(made_text(lang, 5000, 3))[:DICTIONARY] for lang in SYLLABLES})
    xa, xb = (made_text(lang, 100_000, 4) for lang in SYLLABLES)
    assert both.identify(xa[:70_000] + " " + xb[:500_000])[0] == "xb"
    for lang, text in (("xa", xa), ("xb", xb)):
        scores = [both.identify(text[:n]) for n in (2000, 20_000, 500_000)]
        assert [found for found, _ in scores] == [lang] * 3
        assert min(s for _, s in scores) > 0.8 * max(s for _, s in scores)


def test_top_matches(spark):
    numbers = np.random.default_rng(2)
    vectors = numbers.normal(size=(700, 8)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [float("nan")] * 8), (903, [None] * 8), (None, [1.0] * 8), (904, [1.0, 2.0]), (5, rows[5][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    whole = whole_vectors(table, 64)
    found = top_matches(whole, whole.where("vec_id % 100 = 0 or vec_id = 904"), k=7).collect()
    exact = np.floor(np.float32(vectors).astype(float) * 64).astype(int)
    expected = []
    for q in range(0, 700, 100):
        scores = exact @ exact[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:7]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, found)) == expected  # the vector of another dimension matches nothing
    assert top_matches(whole.limit(0), whole.limit(0)).count() == 0


# Made-up chat turns.
CHATS = [[("user", "How do I cook rice?"), ("assistant", "Boil it.\nThen wait for ten minutes."), ("user", "And beans?"), ("assistant", "The same, but longer.")]] * 9
CHATS += [[("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]] * 3


def test_transcripts(spark):
    turns = spark.createDataFrame([(c, i, r, t) for c, chat in enumerate(CHATS) for i, (r, t) in enumerate(chat)] + [(None, 0, "user", "x"), (1, None, None, None)], "conv_id long, turn long, role string, text string")
    model = learned_model(turns)
    marks = [("System: ", "User: ", "Assistant: "), ("[system] ", "[human] ", "[ai] "), ("### Context\n", "### Question\n", "### Response\n")]
    raw, told = [], {}
    for i, chat in enumerate(CHATS[::4] * 3):
        names = dict(zip(("system", "user", "assistant"), marks[i % 3]))
        raw.append((i, "\n".join(names[r] + t for r, t in chat)))
        told[i] = rendered(chat)
    found = {r.conv_id: r for r in parsed_transcripts(spark.createDataFrame(raw + [(100, None), (101, " \n")], "conv_id long, text string"), model).collect()}
    assert {i: found[i].rendered for i in told} == told
    assert found[100].n_turns == found[101].n_turns == 0


def test_lines_within_a_turn_keep_what_looks_like_a_marker():
    # Counts and chat turns are made up: users and assistants alternate, and assistants write more lines.
    follow = np.array([[0, 1, 0], [0, 0, 1], [0, 1, 0], [0, 1, 0]]) * 100_000
    model = TurnModel(follow, np.ones((6, 16)), np.array([[1, 9], [1, 9], [2, 1]]) * 100_000)
    for question, answer in (("Which one?\nContext: sums.", "The first."), ("Which one?", "This:\n(a) first option"), ("Why?", "So:\n  <a> link"), ("How many?", "Well.\nAnswer: 42")):
        chat = [("user", question), ("assistant", answer), ("user", "Why?"), ("assistant", "Because.")]
        assert model.turns("\n".join({"user": "User: ", "assistant": "Assistant: "}[role] + text for role, text in chat)) == chat


def test_pipeline_keeps_clean_documents(spark, labelled, scratch):
    copy, passage = made_text("xa", 120, 501), made_text("xb", 30, 502)
    extra = [(2000, copy, "xa"), (2001, copy + " more", "xa"), (2002, f"{made_text('xb', 50, 503)} {passage}", "xb"), (2003, made_text("xa", 80, 504), "xa")]
    docs = labelled.union(spark.createDataFrame(extra, labelled.schema)).withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert {2000, 2003} <= packed and not {2001, 2002} & packed
    good = {i for i in range(400) if i % 4}
    assert len(good - packed) <= 4 and len(packed & (set(range(400)) - good)) <= 8


def test_pipeline_of_odd_tables(spark, labelled, scratch):
    docs = labelled.withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("long"), "hits": F.lit(1), "lost_lines": F.lit(2)})
    spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.union(docs.where("doc_id < 20")).write.parquet(f"{scratch}/documents.parquet")  # a part loaded twice
    packed = corpus_pipeline.run(spark, scratch)
    assert packed.count() > 300 and packed.where("doc_id is not null").groupBy("doc_id", "piece").count().where("count > 1").count() == 0
    docs.limit(0).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_a_text_of_100_megabytes(spark, labelled, scratch):
    """Through every stage of the pipeline, as one row."""
    long = spark.range(1).select(F.lit(5000).cast("long").alias("doc_id"), F.expr("repeat('karuneti mosolka rune\nsolti ', 3600000)").alias("text"), F.lit("xa").alias("lang"))
    docs = labelled.limit(50).union(long).withColumns({"source": F.lit("s"), "n_chars": F.length("text").cast("long")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, "never seen")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).where("doc_id = 5000")
    assert packed.count() > 1000
