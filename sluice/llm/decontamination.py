"""Find benchmark items in documents by SimHash over windows of each item's own length.

Every window of a document with as many words as an item gets a SimHash fingerprint.  An index holds, for
every value of each block of eleven bits, how far it is from that block of up to eight items' fingerprints.
Looking up a window's six blocks and adding what they give finds all items within the search radius of
23 bits.  The weighted shingles of the windows found and of the item are then compared exactly.

Windows of many texts are looked up at once, in runs of bounded length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Container, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Bits in which the fingerprints of a window and an item may differ.  Windows of the wanted similarity
# hardly ever exceed them.
MAX_DISTANCE = 23
# Fingerprints are cut into blocks of eleven bits; the last one is shorter.
BLOCK_BITS = 11
BLOCK_STARTS = np.arange(0, 64, BLOCK_BITS, dtype=np.uint64)
BLOCK_VALUES = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
# Distances of up to eight items are added at once, a byte each.  They start so high that those beyond
# the radius, and only those, reach the byte's highest bit.
FAR = 1 << 7
START = FAR - 1 - MAX_DISTANCE
ALL_FAR = np.full(8, FAR, dtype=np.uint8).view(np.uint64)[0]

# Items, and bytes of their texts, that one search holds; a larger benchmark is searched in parts.
ITEMS_PER_SEARCH = 5000
BYTES_PER_SEARCH = 32 << 20
# Windows that are looked up at once.
RUN = 1 << 15
# Rows over which eight bits are added up at once, a byte each, without one running over.
SUM_ROWS = 128
# An odd number with irregular bits, to spread hashes.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the text's words, in lower case."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), dtype=">u8").astype(np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the shingles of ``size`` words, given the words' hashes; repeats are included."""
    n = max(0, len(words) - size + 1)
    hashes = words[:n].copy()
    for i in range(1, size):
        hashes *= SPREAD
        hashes += words[i : i + n]
    # Each bit of a sum depends only on lower bits, so the higher ones are mixed in.
    for _ in range(2):
        hashes ^= hashes >> 32
        hashes *= SPREAD
    hashes ^= hashes >> 32
    return hashes


def digits_for(length: int) -> int:
    """Binary digits that tell whether a sum grows over ``length`` hashes."""
    return length.bit_length() + 1


def bit_sums(hashes: np.ndarray, longest: int) -> np.ndarray:
    """For each of the 64 bits, how much oftener it is set than not, before each hash and at the end.

    Row ``j`` holds binary digit ``j`` of these 64 sums, as a number for each place.  The digits
    suffice for windows of up to ``longest`` hashes.
    """
    digits = digits_for(longest)
    kind = np.uint8 if digits <= 8 else np.uint32
    rows = np.zeros(-(-(len(hashes) + 1) // SUM_ROWS) * SUM_ROWS, dtype=np.uint64)
    rows[1 : len(hashes) + 1] = hashes
    bits = np.unpackbits(rows.view(np.uint8).reshape(-1, 8), axis=1).view(np.uint64).reshape(-1, SUM_ROWS, 8)
    sums = np.cumsum(bits, axis=1).view(np.uint8).astype(kind, copy=False)
    sums[1:] += np.cumsum(sums[:-1, -1], axis=0, dtype=kind)[:, None]
    sums = sums.reshape(-1, 64)[: len(hashes) + 1]
    sums += sums
    sums -= np.arange(len(sums)).astype(kind)[:, None]
    return np.array([np.packbits(sums & kind(1 << j)) for j in range(digits)]).view(np.uint64)


def fingerprints(before: np.ndarray, after: np.ndarray, space: np.ndarray | None = None) -> np.ndarray:
    """SimHashes of windows, given the bit sums before and after each: the bits whose sums grow.

    ``space`` may hold three rows to work in; the first is returned.
    """
    grown, differ, change = np.empty((3, before.shape[1]), np.uint64) if space is None else space[:, : before.shape[1]]
    np.bitwise_xor(before[0], after[0], out=differ)
    np.bitwise_and(differ, after[0], out=grown)
    for low, high in zip(before[1:-1], after[1:-1]):
        # The highest digit that differs decides.
        np.bitwise_xor(low, high, out=differ)
        np.bitwise_xor(grown, high, out=change)
        change &= differ
        grown ^= change
    # Sums are kept without their higher digits, so the last one tells the sign of the difference.
    grown ^= before[-1]
    grown ^= after[-1]
    return grown


class SameLength:
    """Up to eight items of one length, with their distances from every value of each fingerprint block."""

    def __init__(self, length: int, numbers: list[int], targets: list[int]):
        self.length, self.numbers = length, numbers
        blocks = np.array(targets, dtype=np.uint64) >> BLOCK_STARTS[:, None] & BLOCK_VALUES[-1]
        distances = np.zeros((len(blocks), len(BLOCK_VALUES), 8), dtype=np.uint8)
        distances[:, :, : len(targets)] = np.bitwise_count(BLOCK_VALUES[:, None] ^ blocks[:, None, :])
        distances[0] += START
        distances[0, :, len(targets) :] = FAR
        self.distances = distances.view(np.uint64)[:, :, 0]

    def lookup(
        self, prints: np.ndarray, space: np.ndarray | None = None, wanted: Container[int] | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Each item's number with the places of all fingerprints within the radius.

        ``space`` may hold three rows to work in.  ``wanted`` are the items to report, all if None.
        """
        total, block, distance = np.empty((3, len(prints)), np.uint64) if space is None else space[:, : len(prints)]
        # Blocks are always valid places, so take() needn't check them (mode "clip").
        np.bitwise_and(prints, BLOCK_VALUES[-1], out=block)
        self.distances[0].take(block.view(np.int64), mode="clip", out=total)
        for table, start in zip(self.distances[1:], BLOCK_STARTS[1:]):
            np.right_shift(prints, start, out=block)
            if start < 64 - BLOCK_BITS:
                block &= BLOCK_VALUES[-1]
            total += table.take(block.view(np.int64), mode="clip", out=distance)
        at = np.flatnonzero(np.bitwise_and(total, ALL_FAR, out=block) != ALL_FAR)
        near = total[at].view(np.uint8).reshape(-1, 8) < FAR
        for i, number in enumerate(self.numbers):
            if wanted is None or number in wanted:
                yield number, at[near[:, i]]


class ItemIndex:
    """Benchmark items by number of shingles, with their shingles and fingerprint blocks."""

    def __init__(self, items: list[tuple[int, str]], shingle_words: int = SHINGLE_WORDS):
        self.items = []  # id, shingle counts
        self.holders: dict[int, dict[int, list[int]]] = {}
        alike: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for item_id, text in items:
            words = word_hashes(text)
            if not len(words):
                continue
            size = min(shingle_words, len(words))
            hashes, number = shingle_hashes(words, size), len(self.items)
            for h in set(hashes.tolist()):
                self.holders.setdefault(size, {}).setdefault(h, []).append(number)
            sums = bit_sums(hashes, len(hashes))
            target = int(fingerprints(sums[:, :1], sums[:, -1:])[0])
            alike.setdefault(size, {}).setdefault(len(hashes), []).append((number, target))
            self.items.append((item_id, Counter(hashes.tolist())))
        self.groups = {
            size: [SameLength(n, *map(list, zip(*x[i : i + 8]))) for n, x in sorted(lengths.items()) for i in range(0, len(x), 8)]
            for size, lengths in alike.items()
        }
        self.known = {size: np.sort(np.array(list(x), dtype=np.uint64)) for size, x in self.holders.items()}

    def search(self, texts: list[str | None], similarity: float = SIMILARITY) -> list[list[tuple[int, int, float]]]:
        """``(item_id, position, similarity)`` of the best window for each item in each text.

        A text shorter than an item is one window.
        """
        found: list[list[tuple[int, int, float]]] = [[] for _ in texts]
        long_enough: dict[int, tuple[list[int], list[np.ndarray]]] = {size: ([], []) for size in self.groups}
        for i, text in enumerate(texts):
            words = word_hashes(text)
            for size, (numbers, parts) in long_enough.items():
                if len(words) >= size:
                    numbers.append(i)
                    parts.append(shingle_hashes(words, size))
        for size, (numbers, parts) in long_enough.items():
            if numbers:
                ends = np.cumsum([len(p) for p in parts])
                for (text, item), (start, score) in self._best(size, np.concatenate(parts), ends, similarity).items():
                    place = start - int(ends[text]) + len(parts[text])
                    found[numbers[text]].append((self.items[item][0], place, score))
        return [sorted(f, key=lambda x: (x[0] is None, x[0] or 0, x[1])) for f in found]

    def _best(self, size: int, hashes: np.ndarray, ends: np.ndarray, similarity: float) -> dict[tuple[int, int], tuple[int, float]]:
        """The best window's start and similarity for each text and item."""
        shared = self._shared_places(size, hashes)
        best: dict[tuple[int, int], tuple[int, float]] = {}
        for item, starts, stops in self._near_windows(size, hashes, ends, similarity, shared):
            wanted, at = self.items[item][1], shared[item]
            total = wanted.total()
            # Few windows hold enough of the item's shingles; these are compared in full.
            enough = np.searchsorted(at, stops) - np.searchsorted(at, starts) >= similarity * total - 1e-9
            for start, stop in zip(starts[enough].tolist(), stops[enough].tolist()):
                text = int(np.searchsorted(ends, start, "right"))
                if stop > ends[text]:
                    continue  # reaches into the next text
                same = (Counter(hashes[start:stop].tolist()) & wanted).total()
                score = same / (stop - start + total - same)
                if score >= similarity and ((text, item) not in best or (-score, start) < (-best[text, item][1], best[text, item][0])):
                    best[text, item] = start, score
        return best

    def _shared_places(self, size: int, hashes: np.ndarray) -> dict[int, list[int]]:
        """Where shingles of each item lie."""
        known, places = self.known[size], {}
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        for i in np.flatnonzero(known[at] == hashes).tolist():
            for item in self.holders[size][int(hashes[i])]:
                places.setdefault(item, []).append(i)
        return places

    def _near_windows(
        self, size: int, hashes: np.ndarray, ends: np.ndarray, similarity: float, shared: dict[int, list[int]]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Items with the starts and stops of all windows whose fingerprints lie within the radius.

        Items are left out for a run of windows that has too few of their ``shared`` shingles.
        """
        least = {item: similarity * self.items[item][1].total() - 1e-9 for item in shared}
        groups = self.groups[size]
        longest = groups[-1].length
        begins = np.concatenate([[0], ends[:-1]])
        # New arrays of this size would cost more time than the work in them.
        space = np.empty((6, min(RUN, len(hashes))), dtype=np.uint64)
        for first in range(0, len(hashes), RUN):
            sums = bit_sums(hashes[first : first + RUN + longest - 1], longest)
            stop = first + RUN + longest
            wanted = {i for i, at in shared.items() if bisect_left(at, stop) - bisect_left(at, first) >= least[i]}
            here = np.flatnonzero((begins >= first) & (begins < first + RUN) & (ends - begins < longest))
            begin, end = begins[here], ends[here]
            length = 0
            for group in groups:
                if group.length != length:
                    length = group.length
                    n = max(0, min(RUN, sums.shape[1] - length))
                    digits = sums[: digits_for(length)]
                    prints = fingerprints(digits[:, :n], digits[:, length : length + n], space[:3])
                    whole = (end - begin < length) & (end - begin >= similarity * length - 1e-9)
                    starts, stops = begin[whole], end[whole]
                    short = fingerprints(digits[:, starts - first], digits[:, stops - first])
                for item, at in group.lookup(prints, space[3:], wanted):
                    yield item, at + first, at + (first + length)
                for item, at in group.lookup(short, wanted=wanted) if len(short) else ():
                    yield item, starts[at], stops[at]


def benchmark_matches(spark: SparkSession, text: Column, items: DataFrame) -> Column:
    """Array of ``item_id``, ``position`` (word, from 0) and ``similarity`` for each whole text.

    ``items`` has ``item_id`` and ``text``; null or wordless items and texts match nothing.  The
    items are read in parts of at most ``ITEMS_PER_SEARCH`` items and about ``BYTES_PER_SEARCH`` bytes,
    each sent to all tasks.  Repeated items and texts are each reported; of equally similar windows the
    first is.  No items, or no texts, give no matches.
    """

    def matches_of(block: list[tuple[int, str]]) -> Column:
        shared = spark.sparkContext.broadcast(block)

        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            index = ItemIndex(shared.value)
            for texts in batches:
                found = index.search(texts.tolist())
                yield pd.Series([[{"item_id": i, "position": p, "similarity": s} for i, p, s in f] for f in found], dtype=object)

        find.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
        return F.pandas_udf(find, "array<struct<item_id long, position int, similarity double>>")(text)

    blocks, block, size = [], [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if len(block) == ITEMS_PER_SEARCH or size > BYTES_PER_SEARCH:
            blocks.append(matches_of(block))
            block, size = [], 0
    blocks.append(matches_of(block))
    return F.concat(*blocks)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, place and similarity."""
    found = benchmark_matches(spark, F.col("text"), corpus_table(spark, folder, "benchmark"))
    docs = corpus_table(spark, folder, "documents")
    return docs.select("doc_id", F.explode(found).alias("match")).select("doc_id", "match.*")
