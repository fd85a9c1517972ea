"""Near-duplicate documents: all pairs whose sets of word n-grams have a Jaccard similarity of 0.8 or more.

N-grams have one global order: a fixed share of them by how many documents
hold them, then the others, by hash. Of two similar sets, each must hold one
of the other's first fifth. Documents with enough n-grams of their own are
thereby done; the others form clusters that share such n-grams, and are
clustered once more by all n-grams of their sets, which sets apart documents
with only some frequent lines in common. In each cluster, a prefix tree of the
sets finds the similar ones. Large clusters are cut into blocks, and each pair
of blocks is searched on its own. Exact copies count once, and only links that
connect something new are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketfold.llm.batches import BY_SPACE, Words, bounded, next_space, windows
from marketfold.llm.graph import components
from marketfold.llm.set_trie import SetTrie
from marketfold.llm.tables import landed

#: Words of an n-gram.
SIZE = 5
#: Jaccard similarity of linked documents, in percent.
PERCENT = 80
#: The share of all n-grams, by hash, whose documents are counted.
COUNTED = 0.25
#: Bytes of a text that are looked at together.
LONG = 4 << 20
#: N-grams in a block of a cluster.
BLOCK = 100_000


def gram_sets(texts: pa.Array, size: int = SIZE) -> list[np.ndarray]:
    """The hashes of each text's distinct n-grams in ascending order; fewer words are one n-gram, none give none."""
    if len(texts) == 1 and texts.is_valid()[0].as_py() and pc.binary_length(texts)[0].as_py() > LONG:
        return [long_gram_set(texts[0].as_py().encode(), size)]
    words = Words(texts, BY_SPACE)
    full = words.windows(size)
    short = {n: words.windows(n) for n in range(1, size)}
    out = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        n = b - a
        out.append(np.unique(full[a : b - size + 1]) if n >= size else short[n][a : a + 1] if n else full[:0])
    return out


def long_gram_set(raw: bytes, size: int) -> np.ndarray:
    """The same for a very long text, piece by piece; a piece begins with the last words of the one before."""
    found, before, at = np.zeros(0, np.uint64), np.zeros(0, np.uint64), 0
    while at < len(raw):
        end = next_space(raw, at + LONG)
        before = np.concatenate([before, Words(pa.array([raw[at:end]], pa.binary()), BY_SPACE).hashes])
        if len(before) >= size:
            found = np.union1d(found, windows(before, size))
            before = before[len(before) - size + 1 :]
        at = end
    return found if len(found) else windows(before, max(1, len(before)))


def prefix_length(n: int, percent: int) -> int:
    """How many first n-grams of a set of ``n`` must include one of any similar set."""
    return n - -(-percent * n // 100) + 1


def digest(grams: np.ndarray) -> tuple[int, int]:
    """A set's 128-bit hash as two signed numbers."""
    return tuple(np.frombuffer(xxhash.xxh3_128_digest(grams.tobytes()), np.int64).tolist())


def gram_lists(sets: list[np.ndarray]) -> pa.Array:
    """The n-grams of each set as a list of signed numbers."""
    bounds = pa.array(np.cumsum([0, *map(len, sets)]).astype(np.int32))
    return pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))


def set_heads(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Each row's set: its number ``node``, ``n_shingles``, its digest ``high`` and ``low``, and the first n-grams ``head``."""
    limit = np.uint64(int(COUNTED * 2**64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text"):
            sets = gram_sets(run.column("text"), size)
            heads = [g[: max(int(np.searchsorted(g, limit)), prefix_length(len(g), percent)) if len(g) else 0] for g in sets]
            digests = np.array([digest(g) for g in sets], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id"),
                    pa.array([len(g) for g in sets], pa.int64()),
                    pa.array(digests[:, 0]),
                    pa.array(digests[:, 1]),
                    gram_lists(heads),
                ],
                ["doc_id", "n_shingles", "high", "low", "head"],
            )

    described = docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, high long, low long, head array<long>"
    )
    return landed(described.withColumn("node", F.monotonically_increasing_id()), "shingle-heads")


def candidate_clusters(heads: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all rows that may have a similar one; similar rows share a component."""
    rows = heads.where("doc_id is not null")
    grams = rows.select("node", F.explode("head").alias("gram"))
    shared = grams.join(grams.groupBy("gram").count().where("count > 1"), "gram")
    own = Window.partitionBy("node")
    # A row's first n-grams that no other row counts need no look; as many fewer of the shared ones do.
    wanted = F.expr(f"n_shingles - ceil({percent} * n_shingles / 100) + 1 - size(head)")
    first = (
        shared.withColumn("held", F.count("*").over(own))
        .withColumn("nth", F.row_number().over(own.orderBy("count", "gram")))
        .join(rows.select("node", wanted.alias("wanted")), "node")
        .where("nth <= wanted + held")
        .select("node", "gram")
    )
    first = landed(first, "shared-shingles")
    hubs = first.groupBy("gram").agg(F.min("node").alias("b"))
    return components(first.join(hubs, "gram").select(F.col("node").alias("a"), "b").distinct())


def whole_sets(docs: DataFrame, heads: DataFrame, clusters: DataFrame, size: int) -> DataFrame:
    """The rows of ``heads`` that share a cluster with another set, one for each set, with all n-grams as their ``head``."""
    sets = heads.join(clusters, "node").groupBy("component", "high", "low").agg(F.min(F.struct("node", "doc_id")).alias("one"))
    several = sets.groupBy("component").count().where("count > 1").select("component")
    members = sets.join(several, "component").select("high", "low", "one.*")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in bounded(batches, "text"):
            grams = gram_sets(run.column("text"), size)
            wanted = zip(run.column("high").to_pylist(), run.column("low").to_pylist())
            right = pa.array([digest(g) == w for g, w in zip(grams, wanted)], pa.bool_())  # else another row with this doc_id
            counts = pa.array([len(g) for g in grams], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), run.column("node"), counts, gram_lists(grams)], ["doc_id", "node", "n_shingles", "head"]
            ).filter(right)

    texts = docs.select("doc_id", "text").join(members.hint("shuffle_hash"), "doc_id").select("doc_id", "node", "high", "low", "text")
    return landed(texts.mapInArrow(expand, "doc_id long, node long, n_shingles long, head array<long>"), "shingle-sets")


def similar_sets(sets: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between nodes with similar sets in one cluster, enough to connect all such nodes."""
    members = sets.join(clusters, "node")
    blocks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: (k != F.col("block")) | (F.col("blocks") == 1))
    pairs = (
        members.join(blocks, "component")
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
        .withColumn("other", F.explode(others))
        .select("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "node", "head")
    )

    def search(group: pa.Table) -> pa.Table:
        nodes = group.column("node").to_pylist()
        lists = group.column("head").combine_chunks()
        bounds, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        found = SetTrie([flat[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], percent).links()
        return pa.table({"a": pa.array([nodes[i] for i, _ in found], pa.int64()), "b": pa.array([nodes[j] for _, j in found], pa.int64())})

    return pairs.groupBy("component", "one", "two").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = SIZE, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links lead to, for each row.

    Null texts and texts without words have no n-grams and no links. Rows
    without ``doc_id`` are their own component, without an id. Other columns
    are left out.
    """
    heads = set_heads(docs, size, percent)
    clusters = candidate_clusters(heads, percent)
    sets = whole_sets(docs, heads, clusters, size)
    links = components(similar_sets(sets, candidate_clusters(sets, percent), percent))
    named = heads.where("n_shingles > 0 and doc_id is not null").groupBy("high", "low").agg(F.min("doc_id").alias("least"))
    linked = heads.select("node", "high", "low").join(links, "node").select("high", "low", "component").join(named, ["high", "low"])
    joined = linked.groupBy("component").agg(F.min("least").alias("joined"))
    joined = linked.join(joined, "component").select("high", "low", "joined")
    named = named.join(joined, ["high", "low"], "left").select("high", "low", F.coalesce("joined", "least").alias("component_id"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return heads.select("doc_id", "n_shingles", "high", "low").join(named, ["high", "low"], "left").select(
        "doc_id", "n_shingles", own.alias("component_id")
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document below ``root``."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
