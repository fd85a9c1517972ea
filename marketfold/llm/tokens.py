"""Token ids of whole texts with a public tokenizer file, each distinct piece encoded once per worker."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketfold.llm.batches import Words, bounded, byte_table

LETTERS = b"abcdefghijklmnopqrstuvwxyz"
#: Space and line feed separate pieces; other bytes count as they are, with A-Z as a-z.
PIECES = byte_table(bytes(set(range(1, 128)) - {10, 32}))
#: The tokenizer always cuts between an ASCII letter (1) and ASCII digits or marks (2) other than an apostrophe.
KINDS = np.array([1 if i in LETTERS else 2 if 32 < i < 127 and i != ord("'") else 0 for i in range(256)], np.uint8)

#: Byte-level vocabularies write the bytes without a visible Latin-1 character as those from U+0100 on.
HIDDEN = [*range(33), *range(127, 161), 173]
BYTE_CHARACTERS = {byte: 256 + n for n, byte in enumerate(HIDDEN)}


def word_tokenizer_path(folder: str | None = None) -> str:
    """The lower-casing word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class PieceEncoder:
    """Encodes columns of text with a tokenizer that drops white space and lower-cases.

    Such a tokenizer gives a text the ids of its pieces one after another, so
    a piece is encoded when it is first seen and its ids are kept in a table
    of ``2 ** bits`` places by the piece's 64-bit hash; a newer piece takes
    the place of an older one. Texts with ``<|`` may hold special tokens,
    which are case-sensitive, and those with a zero byte are rare: both are
    encoded directly.
    """

    def __init__(self, path: str, bits: int = 21):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.bits = bits
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.starts = np.zeros(1 << self.bits, np.int32)
        self.sizes = np.zeros(1 << self.bits, np.int32)
        self.flat = np.zeros(1 << 20, np.uint32)
        self.used = 0

    def _encoded(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece; letters up to Latin-1 are one unit of the model and need no normalising but lower case."""
        tokenize = self.tokenizer.model.tokenize
        found: list[list[int]] = []
        others = []
        for i, piece in enumerate(pieces):
            if not piece.isalpha() or not piece.isascii() and max(piece) > "\u00ff":
                found.append([])
                others.append(i)
                continue
            if not piece.isascii():
                piece = piece.lower().encode().decode("latin-1").translate(BYTE_CHARACTERS)
            found.append([t.id for t in tokenize(piece)])
        direct = self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False)
        for i, encoding in zip(others, direct):
            found[i] = encoding.ids
        return found

    def _learn(self, words: Words, new: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode one word of each distinct hash and keep its ids; where they lie and how many they are."""
        held = words.bytes.tobytes()
        bounds = zip(words.starts[new].tolist(), words.ends[new].tolist())
        found = self._encoded([held[a:b].decode() for a, b in bounds])
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        total = int(sizes.sum())
        if self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros(max(total, len(self.flat)), np.uint32)])
        self.flat[self.used : self.used + total] = np.fromiter((i for ids in found for i in ids), np.uint32, total)
        starts = (self.used + np.cumsum(sizes) - sizes).astype(np.int32)
        self.used += total
        place = (hashes & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        self.keys[place], self.starts[place], self.sizes[place] = hashes, starts, sizes
        # Of pieces that share a place, assignment keeps the last in all three tables alike.
        return starts, sizes

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text as an array of unsigned 32-bit integers; null counts as empty."""
        if self.used > 1 << 22:
            self._forget()
        texts = pc.fill_null(texts, "")
        odd = pc.or_(pc.match_substring(texts, "<|"), pc.match_substring(texts, "\0")).to_numpy(zero_copy_only=False)
        words = Words(pc.if_else(pa.array(odd), "", texts) if odd.any() else texts, PIECES, KINDS)
        place = (words.hashes & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        first, sizes = self.starts[place], self.sizes[place]
        missing = np.flatnonzero(self.keys[place] != words.hashes)
        if len(missing):
            hashes, one, which = np.unique(words.hashes[missing], return_index=True, return_inverse=True)
            starts, many = self._learn(words, missing[one], hashes)
            first[missing], sizes[missing] = starts[which], many[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        shift = np.repeat((first - ends[:-1]).astype(np.int32), sizes)
        shift += np.arange(len(shift), dtype=np.int32)
        ids = self.flat[shift]
        bounds = ends[words.first].tolist()
        out = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(odd).tolist():
            out[i] = np.array(self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
        return out


def encoded_rows(
    batches: Iterator[pa.RecordBatch], path: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Runs of (doc_id, text) rows with the ids of each text and ``end_id`` after them."""
    encoder = PieceEncoder(path)
    end = np.array([end_id], np.uint32)
    for run in bounded(batches, "text"):
        yield run, [np.concatenate([ids, end]) for ids in encoder.encode(run.column("text"))]


def id_type(path: str) -> str:
    """The narrowest unsigned little-endian type that holds all ids of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if Tokenizer.from_file(path).get_vocab_size() <= 1 << 16 else "<u4"


def token_ids(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids and ``end_id`` as integers of the tokenizer's ``id_type``.

    Null texts count as empty and give the end id alone; rows keep a null or
    repeated ``doc_id``; other columns are left out.
    """
    kind = id_type(path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run, found in encoded_rows(batches, path, end_id):
            ids = pa.array([x.astype(kind).tobytes() for x in found], pa.binary())
            yield pa.RecordBatch.from_arrays([run.column("doc_id"), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")
