"""Count the tokens of documents without keeping a token.

Texts repeat few different pre-tokens: a run of letters or of other characters with the spaces
before it.  Each distinct one is tokenized once.  A document's count is the sum of its pre-tokens'
counts times their frequencies in the document.

The pre-tokens that most rows have are sent to all tasks, so that a word found in every document
never has to meet all its documents in one task.  The others are joined.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.subwords import PRETOKEN, piece_tokenizer, vocabulary
from sluice.llm.tables import corpus_table, stored

# Pre-tokens that every task holds, and the length from which a hash stands for one.  Together they
# bound what is sent: about 10 MB.
FREQUENT = 100_000
NAME_LENGTH = 40
# Different pre-tokens that a task counts before it hands them on.
HELD = 500_000

# Longest text that sensibly trains as one sequence.
MAX_TOKENS = 4096


def _pretokens(text: str | None) -> Counter:
    # The model reads the sign U+2581 as a space.
    return Counter(PRETOKEN.findall(" " + text.replace("▁", " "))) if text else Counter()


def _name(pretoken: str) -> str:
    """The pre-token, or a longer text's hash, which no short pre-token equals."""
    if len(pretoken) < NAME_LENGTH:
        return pretoken
    return hashlib.sha256(pretoken.encode("utf-8", "surrogatepass")).hexdigest()


def _rows_with(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Distinct pre-tokens with the number of rows that have them."""
    rows: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            rows.update(_pretokens(text).keys())
            if len(rows) > HELD:
                yield _named(rows)
                rows.clear()
    yield _named(rows)


def _named(rows: Counter) -> pd.DataFrame:
    found = {"name": list(map(_name, rows)), "pretoken": list(rows), "rows": list(rows.values())}
    return pd.DataFrame(found, dtype=object)  # Arrow may split columns of pandas' own text type


def pretoken_sizes(texts: DataFrame, model: bytes) -> DataFrame:
    """``name``, ``rows`` and ``tokens`` of each distinct pre-token of ``texts`` (``text``)."""

    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pretokens in batches:
            yield pd.Series(map(len, piece_tokenizer(model).encode(pretokens.to_list())), dtype="int64")

    tokens.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    found = texts.select("text").mapInPandas(_rows_with, "name string, pretoken string, rows long")
    distinct = found.groupBy("name", "pretoken").agg(F.sum("rows").alias("rows"))
    return stored(distinct.select("name", "rows", F.pandas_udf(tokens, "long")("pretoken").alias("tokens")), "pretokens")


def _known_and_rest(spark: SparkSession, sizes: DataFrame, text: Column) -> Column:
    """A struct of each text's ``tokens`` in frequent pre-tokens, and the ``rest`` with frequencies."""
    frequent = sizes.orderBy(F.desc("rows"), "name").limit(FREQUENT).select("name", "tokens").toPandas()
    shared = spark.sparkContext.broadcast(dict(zip(frequent["name"], frequent["tokens"].tolist())))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for texts in batches:
            tokens, rest = [], []
            for text in texts:
                total, others = 0, []
                for pretoken, n in _pretokens(text).items():
                    name = _name(pretoken)
                    size = known.get(name)
                    if size is None:
                        others.append({"name": name, "n": n})
                    else:
                        total += size * n
                tokens.append(total)
                rest.append(others)
            yield pd.DataFrame({"tokens": tokens, "rest": rest})

    count.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(count, "tokens long, rest array<struct<name string, n long>>")(text)


def count_tokens(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs`` (``doc_id``, ``text``).

    ``model`` is a SentencePiece model.  Tokens are those of the whole text, without begin or end
    marks; strings of special tokens are plain text.  A null text is empty and has none, however
    long a text is it is counted whole, repeated rows and rows without an id each have their row,
    and an empty table gives none.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sizes = pretoken_sizes(docs, model)
    counted = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
            _known_and_rest(docs.sparkSession, sizes, F.col("text")).alias("found"),
        ),
        "frequent_tokens",
    )
    rest = (
        counted.select("row", F.explode("found.rest").alias("rest"))
        .select("row", "rest.*")
        .join(sizes, "name")
        .groupBy("row")
        .agg(F.sum(F.col("n") * F.col("tokens")).alias("rest"))
    )
    return counted.join(rest, "row", "left").select(
        "doc_id", "n_bytes", (F.col("found.tokens") + F.coalesce("rest", F.lit(0))).alias("n_tokens")
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document, and whether it is too long for one training sequence."""
    counts = count_tokens(corpus_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
