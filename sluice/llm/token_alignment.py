"""Align the tokens of two tokenizers, and count how often each pair of tokens meets.

Both tokenizers cut the same bytes.  Where both cut, a group of tokens of one stands for a group of
the other; where two tokens share bytes, they are linked.  How often a pair of ids is linked in the
whole corpus tells which ids correspond, for instance to start one vocabulary's embeddings from
another's.

The first pass finds the distinct pairs.  A minimal perfect hash numbers them without gaps, so counts
are dense vectors, which are summed in a tree.  The second pass aligns the documents again and looks
each link up; the pair stored at its number tells whether it is the one meant.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.subwords import WORD, ByteTokenizer, PieceTokenizer, byte_tokenizer, piece_tokenizer, vocabulary
from sluice.llm.tables import corpus_table, stored

# Pairs that the hash numbers at most: those found in most places.  With their counts they take
# about 70 MB.  Rarer pairs are counted by grouping and joined.
INDEXED = 4_000_000
# Counts in one row of a vector, and vectors that are summed at once.
SLICE = 65_536
FAN = 32
# Characters of text that are aligned at once.
BLOCK_CHARS = 12_000_000
# Words that are encoded at once.
ENCODED_WORDS = 5_000
# A pair is held as id of the first tokenizer times this plus id of the second.
PAIR = 1 << 32


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    values = (values.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


class PerfectHash:
    """Numbers distinct integers from 0 on without gaps.

    Each level hashes what is left into a bitmap; keys that fall on a bit alone are placed there, the
    others go to the next level.  A key's number is the number of placed keys before its bit.
    """

    def __init__(self, keys: np.ndarray):
        self.levels = []  # bitmap and the number of keys before each of its words
        left, placed = keys, 0
        while len(left):
            size = 2 * len(left) + 64
            bit = (_mixed(left, len(self.levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(bit, minlength=size) == 1
            words = np.packbits(np.pad(alone, (0, -size % 64)), bitorder="little").view("<u8")
            ranks = placed + np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((size, words, ranks))
            left, placed = left[~alone[bit]], int(ranks[-1])
        self.keys = np.empty(placed, dtype=np.int64)
        self.keys[self._numbers(keys)] = keys

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, words, ranks) in enumerate(self.levels):
            bit = _mixed(keys[left], level) % np.uint64(size)
            word, place = words[bit >> np.uint64(6)], bit & np.uint64(63)
            here = (word >> place) & np.uint64(1) == 1
            before = np.bitwise_count(word & ((np.uint64(1) << place) - np.uint64(1)))
            found[left[here]] = (ranks[bit >> np.uint64(6)] + before)[here]
            left = left[~here]
        return found

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 for one that isn't held."""
        found = self._numbers(keys)
        if len(self.keys):
            found[self.keys[found] != keys] = -1
        return found


class AlignedWords:
    """The alignment of distinct words, each as it stands in a text."""

    def __init__(self, words: list[str], tokenizers: tuple[bytes, bytes]):
        first, second = byte_tokenizer(tokenizers[0]), piece_tokenizer(tokenizers[1])
        self.size = len(words)
        # Words whose tokens don't give their bytes back have no alignment.
        self.broken = np.zeros(len(words), dtype=bool)
        sides: tuple[list, list, list, list] = ([], [], [], [])
        for at in range(0, max(1, len(words)), ENCODED_WORDS):
            part = words[at : at + ENCODED_WORDS]
            a, b = first.encode(part), second.encode(part)
            same = [self._bytes(x, ids) == "".join(part).encode("utf-8", "surrogatepass") for x, ids in ((first, a), (second, b))]
            for i, word in enumerate([] if all(same) else part):
                data = word.encode("utf-8", "surrogatepass")
                if self._bytes(first, a[i : i + 1]) != data or self._bytes(second, b[i : i + 1]) != data:
                    self.broken[at + i] = True
                    a[i], b[i] = [], []
            for side, ids in ((0, a), (1, b)):
                sides[side].append(np.fromiter(chain.from_iterable(ids), np.int32))
                sides[2 + side].append(np.fromiter(map(len, ids), np.int32, len(ids)))
        self.a, self.b, self.n_a, self.n_b = map(np.concatenate, sides)
        # Each stretch between neighbouring ends of tokens belongs to one token on either side: a link.
        a_ends, b_ends = (np.cumsum(np.array(list(map(len, x.bytes)))[ids]) for x, ids in ((first, self.a), (second, self.b)))
        ending = np.zeros(a_ends[-1] + 1 if len(a_ends) else 1, dtype=np.int8)
        ending[a_ends] += 1
        ending[b_ends] += 2
        ending = ending[ending > 0]
        of_a, of_b = ending & 1, ending >> 1
        self.at_a, self.at_b = np.cumsum(of_a) - of_a, np.cumsum(of_b) - of_b
        self.pairs = self.a[self.at_a] * np.int64(PAIR) + self.b[self.at_b]
        self.whole = ending == 3  # the links that end a group
        self.first_links = np.searchsorted(self.at_a, np.append(0, np.cumsum(self.n_a)))
        self.n_links = np.diff(self.first_links)
        self.n_groups = self.per_word(self.whole)

    @staticmethod
    def _bytes(tokenizer: ByteTokenizer | PieceTokenizer, words: list[list[int]]) -> bytes:
        return b"".join([tokenizer.bytes[i] for i in chain.from_iterable(words)])

    def per_word(self, link_values: np.ndarray) -> np.ndarray:
        """The sum of the links' values for each word."""
        sums = np.append(0, np.cumsum(link_values, dtype=np.int64))
        return np.diff(sums[self.first_links])

    def group_texts(self) -> list[str]:
        """The groups of each word, written as ``a1,a2|b1;a3|b2,b3``."""
        names = list(map(str, range(max(self.a.max(initial=0), self.b.max(initial=0)) + 1)))
        a, b = ([names[i] for i in ids.tolist()] for ids in (self.a, self.b))
        to_a, to_b = ((x[self.whole] + 1).tolist() for x in (self.at_a, self.at_b))
        groups = [
            ",".join(a[i:j]) + "|" + ",".join(b[k:n]) for i, j, k, n in zip([0, *to_a], to_a, [0, *to_b], to_b)
        ]
        edges = np.concatenate([[0], np.cumsum(self.n_groups)]).tolist()
        return [";".join(groups[i:j]) for i, j in zip(edges, edges[1:])]


def _blocks(batches: Iterator[pd.Series]) -> Iterator[tuple[list[str], list[np.ndarray]]]:
    """The distinct words of as many texts as are aligned at once, and each text as numbers of words."""
    number: defaultdict = defaultdict()
    number.default_factory = number.__len__
    block, size = [], 0
    for texts in batches:
        for text in texts:
            block.append(np.fromiter(map(number.__getitem__, WORD.findall(" " + text) if text else ()), np.int32))
            size += len(text or "")
            if size > BLOCK_CHARS:
                yield list(number), block
                number.clear()
                block, size = [], 0
    if block:
        yield list(number), block


def pair_counts(texts: DataFrame, tokenizers: tuple[bytes, bytes]) -> DataFrame:
    """``pair`` and ``n``: linked ids with their number of links in a part of ``texts`` (``text``)."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for words, block in _blocks(batch["text"] for batch in batches):
            aligned = AlignedWords(words, tokenizers)
            weights = np.zeros(len(words), dtype=np.int64)
            for text in block:
                if not aligned.broken[text].any():
                    np.add.at(weights, text, 1)
            pairs, place = np.unique(aligned.pairs, return_inverse=True)
            n = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(n, place, np.repeat(weights, aligned.n_links))
            yield pd.DataFrame({"pair": pairs[n > 0], "n": n[n > 0]})

    return texts.select("text").mapInPandas(count, "pair long, n long")


def summed_vectors(counts: DataFrame, index: PerfectHash) -> np.ndarray:
    """The total ``n`` of each indexed ``pair``, by its number.

    Each task fills one vector.  Up to ``FAN`` vectors are summed at a time, slice by slice, until
    one is left.
    """
    shared = counts.sparkSession.sparkContext.broadcast(index)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(shared.value.keys), dtype=np.int64)
        for batch in batches:
            at = shared.value.lookup(batch["pair"].to_numpy())
            np.add.at(total, at[at >= 0], batch["n"].to_numpy()[at >= 0])
        for i in range(0, len(total), SLICE):
            yield pd.DataFrame({"leaf": [TaskContext.get().partitionId()], "first": [i], "n": [total[i : i + SLICE].tobytes()]})

    def add(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(n, dtype=np.int64) for n in rows["n"])
        return pd.DataFrame({"leaf": [key[0]], "first": [key[1]], "n": [total.tobytes()]})

    vectors = stored(counts.mapInPandas(fill, "leaf long, first long, n binary"), "count_vectors")
    while (vectors.agg(F.max("leaf")).first()[0] or 0) > 0:
        branch = F.floor(F.col("leaf") / FAN).alias("leaf")
        vectors = stored(vectors.groupBy(branch, "first").applyInPandas(add, "leaf long, first long, n binary"), "count_vectors")
    return np.frombuffer(b"".join(r.n for r in vectors.orderBy("first").collect()), dtype=np.int64)


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
ALIGNED = ", ".join(f"{m} long" for m in MEASURES) + ", groups_sha256 string, rest array<struct<pair: long, times: long>>"


def align_documents(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes) -> DataFrame:
    """Align the tokens of every row of ``docs`` (``doc_id``, ``text``) under two tokenizers.

    The first, ``a``, is a byte-level BPE vocabulary and reads a space before each text; the second,
    ``b``, is a SentencePiece model, which adds that space.  ``n_groups`` counts the places where
    both end a token, ``n_links`` the pairs of tokens that share bytes, ``n_best`` the links whose
    pair is the most frequent one of its ``b`` id in all documents, ties included, and ``count_sum``
    adds up the links' frequencies.  ``groups_sha256`` is the hash of the groups' ids.

    Null and empty texts, and those that a tokenizer doesn't give back byte for byte, have no tokens:
    zeros and an empty hash, and no part in the frequencies.  Repeated rows count each time and an
    empty table gives no row.  Texts are aligned whole, and other columns are ignored.
    """
    spark, tokenizers = docs.sparkSession, (byte_vocabulary, piece_model)
    docs = docs.select("doc_id", "text")
    counts = stored(pair_counts(docs, tokenizers), "pair_counts")
    spread = counts.groupBy("pair").agg(F.count("*").alias("places"))
    chosen = stored(spread.orderBy(F.desc("places"), "pair").limit(INDEXED).select("pair"), "indexed_pairs")
    index = PerfectHash(chosen.toPandas()["pair"].to_numpy())
    totals = summed_vectors(counts, index)
    rare = stored(counts.join(chosen, "pair", "left_anti").groupBy("pair").agg(F.sum("n").alias("n")), "rare_pairs")

    # The highest count of each id of the second tokenizer.
    tops = rare.groupBy(F.pmod("pair", F.lit(PAIR)).alias("b")).agg(F.max("n").alias("n")).toPandas()
    best = np.zeros(len(piece_tokenizer(piece_model).bytes), dtype=np.int64)
    np.maximum.at(best, index.keys % PAIR, totals)
    np.maximum.at(best, tops["b"].to_numpy(dtype=np.int64), tops["n"].to_numpy(dtype=np.int64))
    shared = spark.sparkContext.broadcast((index, totals, totals == best[index.keys % PAIR]))

    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.concat([rows_of(*block) for block in _blocks([texts])])

    def rows_of(words: list[str], block: list[np.ndarray]) -> pd.DataFrame:
        index, totals, is_best = shared.value
        aligned = AlignedWords(words, tokenizers)
        at = index.lookup(aligned.pairs)
        known, groups = at >= 0, aligned.group_texts()
        values = np.column_stack([
            aligned.n_a, aligned.n_b, aligned.n_groups, aligned.n_links,
            aligned.per_word(np.append(is_best, False)[at]),
            aligned.per_word(np.append(totals, 0)[at]),
        ])
        unknown: dict[int, list[int]] = {}
        for word, pair in zip(np.repeat(np.arange(len(words)), aligned.n_links)[~known].tolist(), aligned.pairs[~known].tolist()):
            unknown.setdefault(word, []).append(pair)
        rows = []
        for text in block:
            if not len(text) or aligned.broken[text].any():
                rows.append((0, 0, 0, 0, 0, 0, "", []))
                continue
            numbers = text.tolist()
            digest = hashlib.sha256(";".join([groups[i] for i in numbers]).encode()).hexdigest()
            rest = Counter(p for i in numbers for p in unknown.get(i, ())) if unknown else {}
            rows.append((*values[text].sum(axis=0).tolist(), digest, [{"pair": p, "times": n} for p, n in rest.items()]))
        return pd.DataFrame(rows, columns=[*MEASURES, "groups_sha256", "rest"])

    align.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    aligned = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.pandas_udf(align, ALIGNED)("text").alias("found")),
        "aligned_documents",
    )
    tops = spark.createDataFrame(list(enumerate(best.tolist())), "b long, top long")
    judged = rare.join(F.broadcast(tops), F.pmod("pair", F.lit(PAIR)) == F.col("b"))  # as many rows as the model has pieces
    rest = (
        aligned.select("row", F.explode("found.rest").alias("rest")).select("row", "rest.*")
        .join(judged, "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n") == F.col("top"), F.col("times")).otherwise(0)).alias("more_best"),
            F.sum(F.col("n") * F.col("times")).alias("more_sum"),
        )
    )
    return aligned.join(rest, "row", "left").select(
        "doc_id", "found.n_a", "found.n_b", "found.n_groups", "found.n_links",
        (F.col("found.n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("found.count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "found.groups_sha256",
    )


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The alignment of every document under a byte-level vocabulary and a piece model."""
    docs = corpus_table(spark, folder, "documents")
    return align_documents(docs, vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model"))
