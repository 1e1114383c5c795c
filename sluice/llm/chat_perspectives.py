"""Chat training rows from every participant's point of view.

For each participant of a dialogue the whole dialogue is rendered once with that speaker as the
assistant and everyone else as a named user.  The loss mask covers what the assistant of that
rendering says.  One dialogue with three speakers so gives three training rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import corpus_table

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

# Dialogues longer than this many turns are rendered as consecutive parts, each headed by the system
# turns before it.
PART_TURNS = 512


def _plain(text: Column | str) -> Column:
    """Text that can't be read as a turn marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render each dialogue of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) once per speaker.

    Returns ``conv_id``, ``perspective`` (the speaker who is the assistant), ``part``,
    ``n_turns``, ``rendered`` and ``loss_spans``: the spans of ``rendered``, in code points and
    end exclusive, that count in training.  A span holds the assistant's text and its end marker.

    System turns stay system turns and are nobody's perspective, so a dialogue of system turns
    alone gives no row.  A null role is the speaker ``unknown``, a null text is empty, turns
    without a number follow the numbered ones of part 0, ties are ordered by speaker and text,
    repeated turns are all rendered, and turns without ``conv_id`` belong to no dialogue.  Other columns
    are ignored, and an empty table gives no row.
    """
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("speaker"),
        _plain(F.col("text")).alias("said"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"),
    )
    later = said.where("part > 0").select("conv_id", F.col("part").alias("later")).distinct()
    instructions = said.where("speaker = 'system'").join(later, "conv_id").where("later > part")
    said = said.unionByName(instructions.withColumn("part", F.col("later")).drop("later"))
    speakers = (
        said.where(F.col("speaker") != "system")
        .select("conv_id", F.col("speaker").alias("perspective"))
        .distinct()
    )
    own = F.col("speaker") == F.col("perspective")
    heading = (
        F.when(F.col("speaker") == "system", F.lit("system"))
        .when(own, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user name="), F.regexp_replace(_plain("speaker"), r"\s+", "_")))
    )
    views = said.join(speakers, "conv_id").withColumns(
        {"own": own, "opening": F.concat(F.lit(TURN_START), heading, F.lit("\n"))}
    )
    views = views.withColumn("segment", F.concat("opening", "said", F.lit(TURN_END + "\n")))

    group = ["conv_id", "perspective", "part"]
    order = [F.col("turn").asc_nulls_last(), F.col("speaker"), F.col("said")]
    in_order = Window.partitionBy(*group).orderBy(*order)
    placed = views.withColumns(
        {
            "place": F.row_number().over(in_order),
            "ends": F.sum(F.char_length("segment")).over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    begins = F.col("ends") - F.char_length("segment") + F.char_length("opening")
    span = F.struct(begins.alias("start"), (F.col("ends") - 1).alias("end"))
    return (
        placed.groupBy(*group)
        .agg(
            F.count("*").alias("n_turns"),
            F.sort_array(F.collect_list(F.struct("place", "segment"))).alias("segments"),
            F.sort_array(F.collect_list(F.when(F.col("own"), span))).alias("loss_spans"),
        )
        .select(
            *group, "n_turns",
            F.array_join(F.transform("segments", lambda s: s["segment"]), "").alias("rendered"),
            "loss_spans",
        )
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation, rendered once from each participant's point of view."""
    return rotate_perspectives(corpus_table(spark, folder, "conversations"))
