"""Near-duplicate documents by SimHash, found with BK-trees.

A document's fingerprint has 64 bits, each the majority vote of its shingles' hashes.  Documents
whose fingerprints differ in few bits are linked, and linked documents form groups.

Fingerprints are dealt to shards so that any two within the distance meet in at least one: their
bits are cut into ``distance + 2`` blocks, of which at least two must be equal, and every pair of
blocks with its values is a shard.  A shard's distinct fingerprints form a BK-tree, whose children
hang under their Hamming distance to the parent, and a search follows only edges within the
distance.  A tree is sent to the tasks whose fingerprints can match it and to no others, so the
work follows the number of distinct fingerprints, not its square.  Large shards are cut into
several trees, each searched by a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import component_labels, spanning_links
from sluice.llm.tables import corpus_table, stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BITS = 64
HASH_SEED = 42

# Fingerprints in one tree at most.
TREE_SIZE = 4096
# Pairs of a search and a tree node that one step looks at, at most.
STEP_PAIRS = 4_000_000


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned integer; 0 without a word.

    Letters A-Z are lower-cased and words are split at ASCII white space.  Repeated shingles
    vote each time.  A bit is 1 if more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[: n - 1].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, 65_025):
        hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(starts[at : at + 65_025], stops[at : at + 65_025])]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        for i in range(0, len(bits), 255):  # sums of 255 bits fit into a byte
            ones += np.add.reduce(bits[i : i + 255], axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of each whole text as a bigint with the same 64 bits."""

    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64)
            yield pd.Series(values.view(np.int64))

    votes.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(votes, "long")(text)


def search_trees(
    prints: np.ndarray, shards: np.ndarray, in_tree: np.ndarray, distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within the distance: searched fingerprint and tree node of its shard.

    Builds and searches the trees of all shards together, one level at a time.  ``shards`` holds
    the number of each fingerprint's shard, ``in_tree`` marks those that the trees hold.  The
    fingerprints of a shard's tree must differ.
    """
    members = np.flatnonzero(in_tree)
    held, first = np.unique(shards[members], return_index=True)
    roots = np.full(int(shards.max()) + 1, -1)
    roots[held] = members[first]
    waiting = np.setdiff1d(members, members[first], assume_unique=True)
    parents = roots[shards[waiting]]
    edges, children = [np.empty(0, dtype=np.int64)], [np.empty(0, dtype=np.int64)]
    while len(waiting):
        edge = parents * (BITS + 1) + np.bitwise_count(prints[waiting] ^ prints[parents])
        taken, first, same = np.unique(edge, return_index=True, return_inverse=True)
        edges.append(taken)
        children.append(waiting[first])
        placed = np.zeros(len(waiting), dtype=bool)
        placed[first] = True
        parents = waiting[first][same][~placed]
        waiting = waiting[~placed]
    edge, child = np.concatenate(edges), np.concatenate(children)
    order = np.argsort(edge)
    edge, child = edge[order], child[order]

    sizes = np.bincount(shards[members], minlength=len(roots))
    searches = np.flatnonzero(roots[shards] >= 0)
    step = np.cumsum(sizes[shards[searches]]) // STEP_PAIRS
    for query in np.split(searches, np.flatnonzero(np.diff(step)) + 1):
        node = roots[shards[query]]
        while len(query):
            apart = np.bitwise_count(prints[query] ^ prints[node]).astype(np.int64)
            found = (apart <= distance) & (query != node)
            if found.any():
                yield query[found], node[found]
            low = np.searchsorted(edge, node * (BITS + 1) + np.maximum(apart - distance, 0))
            high = np.searchsorted(edge, node * (BITS + 1) + np.minimum(apart + distance, BITS), "right")
            n = high - low
            query = np.repeat(query, n)
            node = child[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(query))]


def _shard_links(distance: int):
    """Links of each shard, reduced to a spanning forest; batches arrive sorted by shard."""

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            changes = np.flatnonzero(rows["shard"].ne(rows["shard"].shift()).to_numpy())
            rest, whole = rows.iloc[changes[-1] :] if len(rows) else rows, rows.iloc[: changes[-1]] if len(rows) else rows
            yield from within(whole)
        if rest is not None:
            yield from within(rest)

    def within(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        if len(rows) < 2:
            return
        prints = rows["print"].to_numpy().view(np.uint64)
        number = np.cumsum(rows["shard"].ne(rows["shard"].shift()).to_numpy()) - 1
        shared = np.bincount(number)[number] > 1
        if not shared.any():
            return
        prints, number, held = prints[shared], number[shared], rows["in_tree"].to_numpy()[shared]
        a, b = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        for query, node in search_trees(prints, number, held, distance):
            a, b = np.concatenate([a, query]), np.concatenate([b, node])
            if len(a) > STEP_PAIRS:
                a, b = spanning_links(a, b, len(prints))
        a, b = spanning_links(a, b, len(prints))
        if len(a):
            values = prints.view(np.int64)
            yield pd.DataFrame({"a": values[a], "b": values[b]})

    return links


def similar_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between the distinct fingerprints in ``print``, enough to connect all
    that are within ``distance`` bits, directly or through others."""
    blocks = distance + 2
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    pairs = [np.uint64(x | y).view(np.int64).item() for x, y in combinations(masks, 2)]
    shards = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(pairs)])
    placed = prints.select("print", F.explode(shards).alias("shard"))
    large = stored(
        placed.groupBy("shard").agg(F.count("*").alias("n")).where(F.col("n") > TREE_SIZE)
        .select("shard", F.ceil(F.col("n") / TREE_SIZE).cast("int").alias("trees")),
        "large_shards",
    )
    trees = F.coalesce("trees", F.lit(1))
    spread = (
        placed.join(large, "shard", "left")
        .select("print", "shard", F.pmod(F.xxhash64("print"), trees).alias("own"), F.explode(F.sequence(F.lit(0), trees - 1)).alias("tree"))
        .select(F.xxhash64("shard", "tree").alias("shard"), "print", (F.col("own") == F.col("tree")).alias("in_tree"))
    )
    return spread.repartition("shard").sortWithinPartitions("shard").mapInPandas(
        _shard_links(distance), "a long, b long"
    )


def near_duplicate_groups(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Add ``component_id`` to ``prints`` (``doc_id``, ``print``): the smallest ``doc_id`` that
    links reach from the document, itself included.  ``root`` is the same for exactly the
    documents of one group.

    Equal fingerprints are always linked, so documents without a word form one group.  A null
    ``doc_id`` takes part but names no group unless all ids of its group are null.
    """
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "fingerprints")
    labels = component_labels(similar_fingerprints(distinct, distance))
    grouped = distinct.join(labels.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("root", "print").alias("root")
    )
    grouped = stored(grouped, "fingerprint_groups")
    ids = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.join(ids, "root").select("print", "root", "component_id"), "print")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    docs = corpus_table(spark, folder, "documents")
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("print")), "document_fingerprints")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
