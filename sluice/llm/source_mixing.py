"""Mix documents towards target shares of several dimensions at once.

Token totals are gathered per cell, one cell for each combination of source, language and
topic.  Iterative proportional fitting rakes the cell weights until every dimension has its
target shares; a document is then sampled at its cell's rate.  Only the cells take part in the
fitting, so its cost depends on their number and not on the documents.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table, stored

# Shares are proportional to tokens to this power; below 1 lifts what is rare.
SHARE_POWERS = {"source": 0.8, "lang": 0.8, "topic": 0.9}

MAX_SWEEPS = 20
# Largest relative distance of a share from its target at which the fitting stops.
TOLERANCE = 0.01


def topic_of(text: Column) -> Column:
    """A coarse topic by the first rule that holds: ``table``, ``legal``, ``contact``, ``prose``."""
    return (
        F.when(text.rlike(r"\|[^|\n]*\|[^|\n]*\|"), F.lit("table"))
        .when(text.rlike(r"(?i)licen[cs]e|copyright"), F.lit("legal"))
        .when(text.rlike(r"[A-Za-z0-9]@[A-Za-z0-9]"), F.lit("contact"))
        .otherwise(F.lit("prose"))
    )


def tempered_shares(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares (``column``, ``share``) proportional to the tokens to the given power."""
    totals = cells.groupBy(column).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("mass"))
    whole = totals.agg(F.sum("mass").alias("whole"))
    # One row: the sum over all values.
    return totals.join(F.broadcast(whole)).select(column, (F.col("mass") / F.col("whole")).alias("share"))


def given_shares(cells: DataFrame, column: str, weights: dict[str, float]) -> DataFrame:
    """Target shares (``column``, ``share``) proportional to ``weights``, over the values that the cells have."""
    spark = cells.sparkSession
    wanted = spark.createDataFrame([(v, float(w)) for v, w in weights.items() if w > 0], f"{column} string, mass double")
    present = cells.select(column).distinct().join(F.broadcast(wanted), column)
    whole = present.agg(F.sum("mass").alias("whole"))
    return present.join(F.broadcast(whole)).select(column, (F.col("mass") / F.col("whole")).alias("share"))


def rake(
    cells: DataFrame,
    shares: dict[str, DataFrame],
    max_sweeps: int = MAX_SWEEPS,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add ``weight`` to the cells, so that it sums to the target shares in each dimension.

    Each step scales the weights of one dimension to its targets.  Targets that no weights can
    meet together, because cells are missing, end after ``max_sweeps`` with the last dimension
    met and a warning.  Weights sum to 1.  Cells whose value has no target share are left out.
    """
    names = cells.columns
    fitted = stored(cells.withColumn("weight", F.col("tokens").cast("double")), "raking")
    for _ in range(max_sweeps):
        off = F.lit(0.0)
        for column, share in shares.items():
            sums = fitted.groupBy(column).agg(F.sum("weight").alias("sum")).join(share, column)
            scale = sums.select(column, (F.col("share") / F.col("sum")).alias(f"scale_{column}"))
            fitted = fitted.join(scale, column).withColumn(
                "weight", F.col("weight") * F.col(f"scale_{column}")
            )
            off = F.greatest(off, F.abs(F.col(f"scale_{column}") - 1))
        fitted = stored(fitted.select(*names, "weight", off.alias("off")), "raking")
        furthest = fitted.agg(F.max("off")).first()[0]
        if furthest is None or furthest <= tolerance:
            break
    else:
        warnings.warn(f"a share is still {furthest:.1%} off its target after {max_sweeps} sweeps", stacklevel=2)
    return fitted.select(*names, "weight")


def sample_mixture(
    docs: DataFrame,
    powers: dict[str, float] = SHARE_POWERS,
    seed: int = 17,
    targets: dict[str, dict[str, float]] | None = None,
    topic: Column | None = None,
) -> DataFrame:
    """Sample ``docs`` (``doc_id``, ``text``, ``source``, ``lang``) to the target shares.

    ``targets`` gives weights for the values of ``source``, ``lang`` or ``topic``; values without one
    are left out.  Other dimensions get shares proportional to their tokens to a power of ``powers``.
    ``topic`` is the documents' topic; by default it is derived from the text.

    The sample has about as many tokens as the input.  ``rate`` is the calibrated expected number
    of uses of a document and ``copies`` the drawn one: its whole part, and one more with the
    probability of the rest.  Documents drawn zero times are left out; the others keep all their
    columns, with ``topic``, ``tokens``, ``rate`` and ``copies`` added or replaced.

    The draw depends on the document's id, text and the seed alone, so repeated rows share it and
    a rerun gives the same sample.  A null source or language is the value ``unknown`` in the
    shares.  A document without a word weighs one token.  An empty table gives no row.
    """
    added = ["topic", "tokens", "rate", "copies"]
    text = F.coalesce("text", F.lit(""))
    known = [F.coalesce(c, F.lit("unknown")).alias(f"__{c}") for c in ("source", "lang")]
    counted = docs.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in added],
        *known,
        F.coalesce(topic_of(text) if topic is None else topic, F.lit("unknown")).alias("topic"),
        F.greatest(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(1)).cast("long").alias("tokens"),
    )
    cells = stored(
        counted.groupBy(F.col("__source").alias("source"), F.col("__lang").alias("lang"), "topic")
        .agg(F.sum("tokens").alias("tokens")),
        "mixture_cells",
    )
    targets = targets or {}
    shares = {c: tempered_shares(cells, c, power) for c, power in powers.items() if c not in targets}
    shares |= {c: given_shares(cells, c, weights) for c, weights in targets.items()}
    shares = {c: stored(share, "shares") for c, share in shares.items()}
    whole = cells.agg(F.sum("tokens").alias("whole"))
    rates = stored(
        rake(cells, shares)
        .join(F.broadcast(whole))
        .select(
            F.col("source").alias("__source"), F.col("lang").alias("__lang"), "topic",
            (F.col("weight") * F.col("whole") / F.col("tokens")).alias("rate"),
        ),
        "mixture_rates",
    )
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.floor("rate") + F.when(draw < F.col("rate") - F.floor("rate"), 1).otherwise(0)
    return (
        counted.join(rates, ["__source", "__lang", "topic"])
        .withColumn("copies", drawn.cast("int"))
        .where("copies > 0")
        .select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *added)
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for the training mixture, with their number of uses."""
    return sample_mixture(corpus_table(spark, folder, "documents")).select(
        "doc_id", "source", "lang", "topic", "tokens", "rate", "copies"
    )
