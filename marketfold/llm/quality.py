"""Document quality by attention over passages.

A document is a bag of passages of 64 words, and only the document is
labelled. Each passage is encoded from the mix of its characters and its
repeated words; gated attention, learned from the documents' labels, weighs
the passages; the weighted sum decides. Every passage of a text counts,
however long it is. The model is a few thousand numbers, fitted on a bounded
sample of labelled documents and sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.batches import BY_SPACE, Words, bounded, next_space, utf8_bytes

#: Words of a passage.
PASSAGE = 64
#: Labelled documents that a model is fitted on, at most.
SAMPLE = 4000
#: Bytes of text whose characters are counted at a time; the counting takes some 20 times as much memory.
RUN_BYTES = 1 << 20
#: Passages of a labelled document that a model is fitted on, at most; of a longer one, as many at equal distances.
FITTED_PASSAGES = 512
#: The score from which a document counts as good.
ACCEPTED = 0.3

#: ASCII marks and white space; each is a character class of its own.
MARKS = " \n\t!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: The class of each byte: lower case, upper case, digits, beyond ASCII, control characters, then the marks.
CLASSES = np.array(
    [3 if i > 127 else 5 + MARKS.index(c) if (c := chr(i)) in MARKS else 2 if c.isdigit() else 1 if c.isupper() else 0 if c.islower() else 4 for i in range(256)]
)
N_CLASSES = 5 + len(MARKS)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The features of each passage of each text, and each text's first passage.

    The features are the square roots of the shares of the character classes,
    the share of words that repeat the one before, and the log of the length.
    Null and empty texts are one passage of zeros. A very long text is looked
    at in pieces, each from the start of a passage on.
    """
    if len(texts) > 1 or texts.null_count or pc.binary_length(texts)[0].as_py() <= 2 * RUN_BYTES:
        return _passages(texts)[:2]
    raw, found, at, step = texts[0].as_py().encode(), [], 0, RUN_BYTES
    while True:
        end = next_space(raw, at + step)
        features, _, start = _passages(pa.array([raw[at:end]], pa.binary()))
        if end == len(raw):
            found.append(features)
            break
        if len(features) == 1:
            step *= 2  # the passage is longer than the piece
            continue
        found.append(features[:-1])
        at, step = at + int(start[-1]), RUN_BYTES
    whole = np.concatenate(found)
    return whole, np.array([0, len(whole)])


def _passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for texts that are looked at together, and the byte at which each passage starts."""
    raw, offsets = utf8_bytes(texts)
    words = Words(texts, BY_SPACE)
    counts = words.counts()
    many = np.maximum(1, -(-counts // PASSAGE))
    first = np.concatenate([[0], np.cumsum(many)])
    row = np.repeat(np.arange(len(many)), many)
    nth = np.arange(first[-1]) - first[row]
    head = np.minimum(words.first[row] + nth * PASSAGE, max(0, len(words.starts) - 1))
    start = np.where(nth > 0, (words.starts[head] if len(words.starts) else head) - row - 1, offsets[row])
    sizes = np.diff(np.append(start, len(raw)))
    place = np.repeat(np.arange(len(row)) * N_CLASSES, sizes)
    place += CLASSES[raw]
    mix = np.bincount(place, minlength=len(row) * N_CLASSES).reshape(-1, N_CLASSES) / np.maximum(1, sizes)[:, None]
    same = np.concatenate([[0, 0], np.cumsum(words.hashes[1:] == words.hashes[:-1])])
    low = words.first[row] + nth * PASSAGE
    high = np.minimum(low + PASSAGE, words.first[row + 1])
    repeats = (same[high] - same[np.minimum(low + 1, high)]) / np.maximum(1, high - low - 1)
    return np.column_stack([np.sqrt(mix), repeats, np.log1p(sizes) / 8]).astype(np.float32), first, start


class AttentionModel:
    """Passage encoder, gated attention and a logistic decision on the weighted sum."""

    def __init__(self, features: int, hidden: int = 24, gates: int = 12, seed: int = 7):
        random = np.random.default_rng(seed)
        sizes = {"encode": (features, hidden), "bias": (hidden,), "value": (hidden, gates), "gate": (hidden, gates), "attend": (gates,), "decide": (hidden,), "shift": (1,)}
        self.weights = {k: random.normal(0, 1 / np.sqrt(n[0]), n) if len(n) > 1 or k in ("attend", "decide") else np.zeros(n) for k, n in sizes.items()}

    def _forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        h = np.tanh(x @ w["encode"] + w["bias"])
        t, s = np.tanh(h @ w["value"]), 1 / (1 + np.exp(-h @ w["gate"]))
        e = np.exp((t * s) @ w["attend"])  # both factors are below 1, so this stays small
        a = e / np.add.reduceat(e, first[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, first[:-1])
        return {"bag": bag, "h": h, "t": t, "s": s, "a": a, "z": z, "p": 1 / (1 + np.exp(-(z @ w["decide"] + w["shift"])))}

    def scores(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of a good document for each bag of passages; ``first`` as from ``passages``."""
        return self._forward(x, first)["p"] if len(first) > 1 else np.zeros(0)

    def fit(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, steps: int = 250, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
        """Gradient descent with momentum per weight (Adam) on the log loss over all bags."""
        x = x.astype(float)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            for k, g in self._gradients(x, first, y).items():
                g = g + decay * self.weights[k]
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.999 * square[k] + 0.001 * g * g
                self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
        return self

    def _gradients(self, x: np.ndarray, first: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self._forward(x, first)
        bag, h, t, s, a = (f[k] for k in ("bag", "h", "t", "s", "a"))
        off = (f["p"] - y) / len(y)
        spread = (off[:, None] * w["decide"])[bag]
        pull = (h * spread).sum(axis=1)
        score = a * (pull - np.add.reduceat(a * pull, first[:-1])[bag])
        gated = score[:, None] * w["attend"]
        dt, ds = gated * s * (1 - t * t), gated * t * s * (1 - s)
        dh = (a[:, None] * spread + dt @ w["value"].T + ds @ w["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ dh, "bias": dh.sum(axis=0), "value": h.T @ dt, "gate": h.T @ ds,
            "attend": (t * s).T @ score, "decide": f["z"].T @ off, "shift": off.sum(keepdims=True),
        }


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> AttentionModel:
    """A model of ``labels.quality`` from at most ``sample`` documents, chosen by hash, none of them held out.

    A document with different labels counts with the lowest; null labels do
    not count. Without any label, the model is as it starts.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~held_out()).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text", RUN_BYTES):
            x, first = passages(run.column("text"))
            bounds = zip(first[:-1].tolist(), first[1:].tolist())
            bags = [x[np.unique(np.linspace(a, b - 1, min(b - a, FITTED_PASSAGES)).astype(int))].tobytes() for a, b in bounds]
            yield pa.RecordBatch.from_arrays([run.column("quality"), pa.array(bags, pa.binary())], ["quality", "bag"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = texts.mapInArrow(encode, "quality int, bag binary").collect()
    width = N_CLASSES + 2
    model = AttentionModel(width)
    if rows:
        bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, width) for r in rows]
        model.fit(np.concatenate(bags), np.cumsum([0, *map(len, bags)]), np.array([r["quality"] for r in rows], float))
    return model


def with_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score``, from 0 to 1, of each row; other columns are left out.

    Null texts score like empty ones. Rows keep a null or repeated ``doc_id``.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text", RUN_BYTES):
            scores = model.scores(*passages(run.column("text")))
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, model: AttentionModel, accepted: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` that score ``accepted`` or more, with all their columns; null texts score like empty ones."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text", RUN_BYTES):
            yield run.filter(pa.array(model.scores(*passages(run.column("text"))) >= accepted))

    return docs.mapInArrow(choose, docs.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document below ``root``, by a model of its labels."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    return with_quality(docs, fitted_model(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
