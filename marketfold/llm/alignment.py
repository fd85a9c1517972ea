"""Alignment of two tokenizers' tokens over the same texts, by the bytes that they cover.

Where a token of both tokenizers ends at the same byte, a group of tokens
closes. A byte range of a text is a fragment: tokens before its first such
place, which belong to a group that began earlier, closed groups, and tokens
after the last one. Fragments compose associatively, so the ranges of a very
long text are aligned in different tasks and joined in a tree. A word with the
space before it is a fragment too, and as both tokenizers give it the same
tokens wherever it stands, each worker aligns a word only once.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.batches import bounded
from marketfold.llm.tables import landed
from marketfold.llm.tokens import BYTE_CHARACTERS

#: Bytes of a range; longer texts are aligned in several.
RANGE = 1 << 16
#: Bytes of a word that a range may end in; a longer one stays whole.
SPLIT_WORD = 1 << 10
#: Fragments that are composed at a time.
FAN_IN = 8
#: Words whose fragments a worker keeps.
KEPT_WORDS = 300_000
#: A space begins a word if no other space is before it and no white space after it.
WORD = re.compile(r"(?<=[^ ]) (?=\S)")
#: Texts without such a place can be split at every space.
OTHER_SPACE = re.compile(r"^ | (?!\S)")
#: First bytes of white space beyond ASCII.
WIDE_SPACE = b"\xc2\xe1\xe2\xe3"

Ids = tuple[tuple[int, ...], tuple[int, ...]]
NONE: Ids = ((), ())


@dataclass
class Fragment:
    """The groups of a byte range: ``head`` and ``tail`` are open, ``closed`` ones lie between.

    ``split`` says whether tokens of both tokenizers end, or began, together
    anywhere in it; if not, all tokens are in ``head``. ``head`` and ``tail``
    hold the ids of either tokenizer, ``closed`` the groups as text, and
    ``links`` the last ids of each group that ends here, as one number.
    ``right`` is false where the tokens' bytes are not the text's.
    """

    head: Ids = NONE
    split: bool = False
    closed: bytes = b""
    tail: Ids = NONE
    links: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))
    counts: tuple[int, int] = (0, 0)
    right: bool = True

    def __add__(self, other: Fragment) -> Fragment:
        links = np.concatenate([self.links, other.links])
        counts = (self.counts[0] + other.counts[0], self.counts[1] + other.counts[1])
        right = self.right and other.right
        if not self.split:
            return Fragment(joined(self.head, other.head), other.split, other.closed, other.tail, links, counts, right)
        if not other.split:
            return Fragment(self.head, True, self.closed, joined(self.tail, other.head), links, counts, right)
        closed = listed([self.closed, rendered(joined(self.tail, other.head)), other.closed])
        return Fragment(self.head, True, closed, other.tail, links, counts, right)

    def groups(self) -> bytes:
        """The groups of a whole text."""
        return listed([rendered(self.head), self.closed])

    def dump(self) -> bytes:
        return pickle.dumps([getattr(self, f.name) for f in fields(self)])

    @classmethod
    def load(cls, data: bytes) -> Fragment:
        return cls(*pickle.loads(data))


def joined(one: Ids, two: Ids) -> Ids:
    return one[0] + two[0], one[1] + two[1]


def rendered(group: Ids) -> bytes:
    """A group's ids of either tokenizer."""
    return "|".join(",".join(map(str, ids)) for ids in group).encode() if group != NONE else b""


def listed(groups: list[bytes]) -> bytes:
    return b";".join(g for g in groups if g)


def fragment(a: list[int], a_ends: list[int], b: list[int], b_ends: list[int], width: int, right: bool = True) -> Fragment:
    """The fragment of tokens by their ids and ends; the second tokenizer has ``width`` ids."""
    i = j = 0
    groups, links = [], []
    for end in sorted(set(a_ends) & set(b_ends)):
        m, n = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
        groups.append((tuple(a[i:m]), tuple(b[j:n])))
        links.append(a[m - 1] * width + b[n - 1])
        i, j = m, n
    rest, counts = (tuple(a[i:]), tuple(b[j:])), (len(a), len(b))
    if not groups:
        return Fragment(rest, counts=counts, right=right)
    return Fragment(groups[0], True, listed(list(map(rendered, groups[1:]))), rest, np.array(links, np.uint32), counts, right)


class Tokenizers:
    """A byte-level tokenizer and a piece tokenizer with byte fallback, whose pairs of ids fit in 32 bits."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_file(byte_path)
        self.byte_level.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_path)
        self.width = self.pieces.get_piece_size()
        shown = {chr(BYTE_CHARACTERS.get(i, i)): i for i in range(256)}
        tokens = sorted((i, t) for t, i in self.byte_level.get_vocab().items())
        names = map(self.pieces.id_to_piece, range(self.width))
        self.spelt = (
            [bytes(map(shown.__getitem__, t)) if set(t) <= set(shown) else t.encode() for _, t in tokens],
            [bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)],
        )
        self.lengths = [np.array(list(map(len, s))) for s in self.spelt]
        if len(tokens) * self.width > 1 << 32:
            raise ValueError("the pairs of ids do not fit in 32 bits")

    def encode(self, texts: list[str]) -> tuple[tuple[np.ndarray, np.ndarray], bool]:
        """The ids of either tokenizer for a space and each text, one text after another, and whether they spell them."""
        a = [i for x in self.byte_level.encode_batch_fast([" " + t for t in texts], add_special_tokens=False) for i in x.ids]
        b = [i for x in self.pieces.encode(texts, num_threads=1) for i in x]
        raw = "".join(" " + t for t in texts).encode()
        right = all(b"".join(map(s.__getitem__, x)) == raw for s, x in zip(self.spelt, (a, b)))
        return (np.array(a, np.int64), np.array(b, np.int64)), right


class Aligner(dict):
    """Aligns texts. It maps each word to a number; its fragment's groups, links and counts lie in tables.

    Words are aligned many at a time. When there are too many, those used most stay.
    """

    def __init__(self, byte_path: str, piece_path: str):
        self.tokenizers = Tokenizers(byte_path, piece_path)
        marks = ((b",", b"|"), (b",", b";"))  # after an id and after the last of a group, for either tokenizer
        self.shown = [[str(i).encode() + m for i in range(len(s)) for m in own] for s, own in zip(self.tokenizers.spelt, marks)]
        self.widths = np.array([*map(len, self.shown[0]), *map(len, self.shown[1])])
        self.shown = [*self.shown[0], *self.shown[1]]
        self.new: list[str] = []
        self.groups: list[bytes] = []
        self.links = np.zeros(0, np.uint32)
        self.sizes, self.starts, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.counts = np.zeros((0, 3), np.int64)

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def _thin(self) -> None:
        """Keep the quarter of all words that was used most."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[: KEPT_WORDS // 4])
        words = list(self)
        self.clear()
        self.update((words[k], n) for n, k in enumerate(kept.tolist()))
        self.links = self.links[self._places(kept)]
        self.groups = [self.groups[k] for k in kept.tolist()]
        self.sizes, self.counts, self.uses = self.sizes[kept], self.counts[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _places(self, number: np.ndarray) -> np.ndarray:
        """Where the links of these words lie, one after another."""
        sizes = self.sizes[number]
        return np.repeat(self.starts[number] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def _learn(self) -> None:
        """Align the new words in strings of many, in which each keeps its tokens; those with other spaces stand alone."""
        if not self.new:
            return
        words, self.new = self.new, []
        alone = {k for k, w in enumerate(words) if w[:1].isspace() or w[-1:] in ("", " ")}
        plain = [k for k in range(len(words)) if k not in alone]
        found: list = [None] * len(words)
        for own in [*(plain[k : k + 256] for k in range(0, len(plain), 256)), *([k] for k in alone)]:
            aligned_words = self._aligned([words[k] for k in own])
            if aligned_words is None:  # some word is not spelt by its tokens
                aligned_words = [(self._aligned([words[k]]) or [(b"", np.zeros(0, np.uint32), 0, 0, 1)])[0] for k in own]
            for k, one in zip(own, aligned_words):
                found[k] = one
        self.groups += [f[0] for f in found]
        self.links = np.concatenate([self.links, *(f[1] for f in found)])
        self.sizes = np.concatenate([self.sizes, [len(f[1]) for f in found]])
        self.counts = np.concatenate([self.counts, [f[2:] for f in found]])
        self.uses = np.concatenate([self.uses, np.zeros(len(found), np.int64)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def _aligned(self, words: list[str]) -> list[tuple] | None:
        """Groups as text, links and token counts of each of some words that follow one another."""
        ids, right = self.tokenizers.encode([" ".join(words)])
        if not right:
            return None
        ends = [np.cumsum(n[i]) for n, i in zip(self.tokenizers.lengths, ids)]
        common = np.intersect1d(*ends, assume_unique=True)
        last = [np.searchsorted(e, common) for e in ends]  # token of each group's end
        links = (ids[0][last[0]] * self.tokenizers.width + ids[1][last[1]]).astype(np.uint32)
        # All ids in the order of their groups, the first tokenizer's before the second's, each with the mark after it.
        order = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, (i, e) in enumerate(zip(ids, ends)):
            group = np.searchsorted(common, e)
            before = np.concatenate([[0], last[1 - side] + 1])[group + side]  # of the other's tokens
            code = 2 * i + (common[group] == e) + side * 2 * len(self.tokenizers.spelt[0])
            order[np.arange(len(i)) + before] = code
        text = b"".join(map(self.shown.__getitem__, order.tolist()))
        places = np.concatenate([[0], np.cumsum(self.widths[order])])
        word_ends = np.cumsum([1 + len(w.encode()) for w in words])
        group = np.concatenate([[0], np.searchsorted(common, word_ends) + 1])
        a, b = (np.concatenate([[0], n + 1])[group] for n in last)
        at, (a_many, b_many) = places[a + b].tolist(), (np.diff(a).tolist(), np.diff(b).tolist())
        bounds = group.tolist()
        return [
            (text[at[k] : at[k + 1] - 1], links[bounds[k] : bounds[k + 1]], a_many[k], b_many[k], 0) for k in range(len(words))
        ]

    def _whole(self, number: np.ndarray) -> Fragment:
        """The fragment of whole words; it begins and ends where tokens of both tokenizers do."""
        a, b, wrong = self.counts[number].sum(axis=0).tolist()
        closed = listed(list(map(self.groups.__getitem__, number.tolist())))
        return Fragment(split=True, closed=closed, links=self.links[self._places(number)], counts=(a, b), right=not wrong)

    def _numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def align(self, texts: list[str]) -> list[Fragment]:
        """The fragment of a space and each text."""
        if len(self) > KEPT_WORDS:
            self._thin()
        numbers = [self._numbers(words_of(t)) for t in texts]
        self._learn()
        if numbers:
            self.uses += np.bincount(np.concatenate(numbers), minlength=len(self))
        return [self._whole(n) for n in numbers]

    def align_range(self, text: str, low: int, high: int) -> Fragment:
        """The fragment of the tokens that end after byte ``low`` of a space and ``text``, and up to ``high``."""
        words = words_of(text)
        ends = np.cumsum([1 + len(w.encode()) for w in words])
        starts = np.concatenate([[0], ends[:-1]])
        inside = np.flatnonzero((starts >= low) & (ends <= high))
        parts = {}
        for k in np.flatnonzero(((starts < low) & (ends > low)) | ((starts < high) & (ends > high))).tolist():
            ids, right = self.tokenizers.encode([words[k]])
            kept = []
            for n, i in zip(self.tokenizers.lengths, ids):
                end = starts[k] + np.cumsum(n[i])
                own = (end > low) & (end <= high)
                kept += [i[own].tolist(), end[own].tolist()]
            parts[k] = fragment(*kept, self.tokenizers.width, right)
        if len(inside):
            number = self._numbers(words[inside[0] : inside[-1] + 1])
            self._learn()
            parts[int(inside[0])] = self._whole(number)
        return sum((parts[k] for k in sorted(parts)), Fragment())


def words_of(text: str) -> list[str]:
    """The words of a space and ``text``, each without the space before it."""
    return WORD.split(text) if OTHER_SPACE.search(text) else text.split(" ")


def word_start(raw: bytes, at: int, step: int) -> int:
    """The nearest place from ``at`` on where a word begins, to the left or right, or the text's end."""
    while 0 < at < len(raw):
        if raw[at] == 32 != raw[at - 1] and at + 1 < len(raw) and raw[at + 1] > 32 and raw[at + 1] not in WIDE_SPACE:
            return at
        at = raw.rfind(b" ", 0, at) if step < 0 else raw.find(b" ", at + 1)
        if at < 0:
            return 0 if step < 0 else len(raw)
    return min(max(at, 0), len(raw))


def ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Byte ranges of a space and ``text`` of about ``size`` bytes.

    Each comes as the whole words that it touches, without the first space, and its bounds in them.
    """
    raw = b" " + text.encode()
    low = 0
    while low < len(raw):
        high = min(low + size, len(raw))
        start, end = word_start(raw, low, -1), word_start(raw, high, 1)
        if end - word_start(raw, high - 1, -1) > SPLIT_WORD:
            high = end
        yield raw[start + 1 : end].decode(), low - start, high - start
        low = high


ALIGNED = "doc_id long, n_a long, n_b long, links binary, groups_sha256 string"


def finished(doc_id: pa.Array, fragments: list[Fragment]) -> pa.RecordBatch:
    """A row for each whole text; where tokens do not spell it, it has none. Links are sorted, which packs them well."""
    held = [f if f.right else Fragment() for f in fragments]
    columns = [pa.array([f.counts[k] for f in held], pa.int64()) for k in (0, 1)]
    links = pa.array([np.sort(f.links).tobytes() for f in held], pa.binary())
    digests = pa.array([hashlib.sha256(f.groups()).hexdigest() if f.counts[0] else "" for f in held])
    return pa.RecordBatch.from_arrays([doc_id, *columns, links, digests], ["doc_id", "n_a", "n_b", "links", "groups_sha256"])


def aligned(docs: DataFrame, byte_path: str, piece_path: str, size: int = RANGE) -> DataFrame:
    """Each row's token counts, its links and the digest of its groups; texts beyond ``size`` bytes in ranges."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_path, piece_path)
        for run in bounded(batches, "text"):
            texts = run.column("text").to_pylist()
            found = iter(aligner.align([t for t in texts if t]))
            yield finished(run.column("doc_id"), [next(found) if t else Fragment() for t in texts])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text"):
            for row in run.to_pylist():
                for nth, (text, low, high) in enumerate(ranges(row["text"], size)):
                    yield pa.RecordBatch.from_pylist([{"doc_id": row["doc_id"], "row": row["row"], "nth": nth, "text": text, "low": low, "high": high}], schema=cut_schema)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_path, piece_path)
        for run in bounded(batches, "text"):
            found = [aligner.align_range(r["text"], r["low"], r["high"]).dump() for r in run.to_pylist()]
            yield pa.RecordBatch.from_arrays([*(run.column(c) for c in ("doc_id", "row", "nth")), pa.array(found, pa.binary())], ["doc_id", "row", "nth", "fragment"])

    def compose(group: pa.Table) -> pa.Table:
        group = group.sort_by("nth")
        found = sum(map(Fragment.load, group.column("fragment").to_pylist()), Fragment())
        nth = pa.array([group.column("nth")[0].as_py() // FAN_IN], pa.int32())
        return group.slice(0, 1).select(["doc_id", "row"]).append_column("nth", nth).append_column("fragment", pa.array([found.dump()], pa.binary()))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield finished(batch.column("doc_id"), list(map(Fragment.load, batch.column("fragment").to_pylist())))

    docs = docs.select("doc_id", "text")
    bytes_ = F.coalesce(F.octet_length("text"), F.lit(0))
    short = docs.where(bytes_ <= size).mapInArrow(whole, ALIGNED)
    longest = docs.agg(F.max(bytes_)).first()[0] or 0
    if longest <= size:
        return short
    cut_schema = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("nth", pa.int32()), ("text", pa.string()), ("low", pa.int64()), ("high", pa.int64())])
    pieces = landed(docs.where(bytes_ > size).withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, "doc_id long, row long, nth int, text string, low long, high long"), "text-ranges")
    fragments = pieces.repartition(1 + pieces.count() // 32, "row", "nth").mapInArrow(part, "doc_id long, row long, nth int, fragment binary")
    reach = 1
    while reach <= longest // size + 1:
        fragments = fragments.groupBy("row", F.floor(F.col("nth") / FAN_IN)).applyInArrow(compose, "doc_id long, row long, nth int, fragment binary")
        reach *= FAN_IN
    return short.unionByName(fragments.mapInArrow(finish, ALIGNED))


def link_counts(found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """All links of a corpus in ascending order, and how often each occurs.

    Of two linked tokens, which end together, one's bytes end the other's. So
    there are no more different links than bytes in both vocabularies, whatever
    the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, many = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        for run in bounded(batches, "links"):
            new = np.frombuffer(b"".join(run.column("links").to_pylist()), np.uint32)
            links, place = np.unique(np.concatenate([links, new]), return_inverse=True)
            many = np.bincount(place, np.concatenate([many, np.ones(len(new))]), len(links)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(links.astype(np.int64)), pa.array(many)], ["link", "n"])

    table = found.select("links").mapInArrow(count, "link long, n long").groupBy("link").agg(F.sum("n").alias("n")).toArrow().sort_by("link")
    return table.column("link").to_numpy().astype(np.uint32), table.column("n").to_numpy()


def with_link_strength(found: DataFrame, width: int) -> DataFrame:
    """Add ``count_sum``, how often the rows' links occur in all of ``found``, and ``n_best``.

    A link is among the best if no other link of its second token occurs more
    often.
    """
    links, many = link_counts(found)
    best = np.zeros(width, np.int64)
    np.maximum.at(best, links % width, many)
    is_best = many == best[links % width]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "links"):
            own = [np.searchsorted(links, np.frombuffer(x, np.uint32)) for x in run.column("links").to_pylist()]
            columns = [pa.array([int(f(x)) for x in own], pa.int64()) for f in (len, lambda x: is_best[x].sum(), lambda x: many[x].sum())]
            yield pa.RecordBatch.from_arrays(
                [*(run.column(c) for c in ("doc_id", "n_a", "n_b")), columns[0], *columns, run.column("groups_sha256")],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"],
            )

    return found.mapInArrow(
        weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, size: int = RANGE) -> DataFrame:
    """How two tokenizers' tokens of each text correspond, and how usual their links are.

    ``n_a`` and ``n_b`` tokens form ``n_groups``; each group's last two tokens
    are a link, of which ``n_best`` are the most frequent of their second
    token, and ``count_sum`` adds up how often each occurs in all texts.
    ``groups_sha256`` is the digest of all groups' ids. Null and empty texts
    and those that a tokenizer cannot spell have no tokens: zeros and an empty
    digest. Rows keep a null or repeated ``doc_id``; other columns are left out.
    """
    found = landed(aligned(docs, byte_path, piece_path, size), "alignment", "zstd")
    return with_link_strength(found, Tokenizers(byte_path, piece_path).width)


def document_alignments(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of a byte-level and a piece tokenizer over every document below ``root``."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return align_tokenizers(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
