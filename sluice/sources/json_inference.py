"""Schema inference for landed JSON lines, from one full pass over every line.

Only lines that are exactly one JSON object (single-quoted strings allowed) contribute.  A
column is ``bigint`` when every non-null value is a 64-bit integer, ``double`` when all are
numbers and one has a fraction, ``boolean`` when all are booleans and ``string`` otherwise or
when every value is null; date-like text stays text.  An integer beyond 64 bits, however long, makes
the column ``string`` unless it also has fractions.  Columns are sorted by name in code-point order.  A ``_corrupt_record`` column is added when any non-blank line is not one
object.

The pass is one aggregation: each line is read into a map of key to ``variant`` value with
Spark's JSON parser, the map is exploded into (key, value) pairs, and
``schema_of_variant_agg`` merges the value types per key.  It aggregates partially in every
task, so the shuffle carries one row per key and task, however many lines there are.  The
merged variant type maps onto the rules above: integer types to ``bigint``, decimals and
floating types to ``double``, mixed kinds (merged to ``VARIANT``), nulls only (``VOID``) and
text to ``string``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.sources.json_lines import single_json_value
from sluice.sources.landed import non_blank_lines

CORRUPT_RECORD = "_corrupt_record"

# How JSON lines are read before their types are known.
READ_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
}

# Variant type names, as schema_of_variant_agg reports them, for each inferred type.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_FRACTION_PREFIXES = ("DECIMAL", "DOUBLE", "FLOAT")


def inferred_type(variant_type: str, has_wide_integer: bool = False, has_fraction: bool = True) -> T.DataType:
    """The column type for a merged variant type name.

    ``has_wide_integer`` tells of a whole number beyond 64 bits, which only a double column can
    hold, and only beside fractions.
    """
    name = variant_type.upper()
    if name in _INTEGER_TYPES:
        return T.LongType()
    if name.startswith(_FRACTION_PREFIXES):
        return T.StringType() if has_wide_integer and not has_fraction else T.DoubleType()
    if name == "BOOLEAN":
        return T.BooleanType()
    return T.StringType()


def is_one_object(value: Column) -> Column:
    return value.rlike(r"^\s*\{") & single_json_value(value)


def infer_json_lines_schema(spark: SparkSession, lines: DataFrame) -> T.StructType:
    """Infer the schema of the ``value`` column of landed JSON lines (one Spark job).

    Lines that are not one object contribute a single placeholder pair, grouped apart by the
    ``is_object`` flag, so the same aggregation also tells whether such lines exist.
    """
    value = F.col("value")
    is_object = is_one_object(value)
    placeholder = F.create_map(F.lit(""), F.lit(None).cast("variant"))
    parsed = F.from_json(value, "map<string,variant>", READ_OPTIONS)
    entries = F.when(is_object, F.coalesce(parsed, F.create_map())).otherwise(placeholder)
    # Spark holds integers of over 38 digits as doubles, so the few lines with that many digits in a
    # row are also read as text.
    as_text = F.when(value.rlike("[0-9]{39}"), F.from_json(value, "map<string,string>", READ_OPTIONS))
    pairs = (
        non_blank_lines(lines)
        .select(is_object.alias("is_object"), as_text.alias("texts"), F.explode(entries).alias("key", "v"))
        .withColumn("kind", F.schema_of_variant("v"))
    )
    long_integer = F.col("kind").startswith("DOUBLE") & F.coalesce(F.col("texts")[F.col("key")].rlike(r"^-?[0-9]+$"), F.lit(False))
    beyond_64_bits = F.col("kind").startswith("DECIMAL") & F.try_variant_get("v", "$", "bigint").isNull()
    whole_decimal = F.col("kind").startswith("DECIMAL") & F.col("kind").endswith(",0)")
    merged = pairs.groupBy("is_object", "key").agg(
        F.expr("schema_of_variant_agg(v)").alias("variant_type"),
        (F.count_if(beyond_64_bits | long_integer) > 0).alias("has_wide_integer"),
        (F.count_if(F.col("kind").rlike("^(DECIMAL|DOUBLE|FLOAT)") & ~whole_decimal & ~long_integer) > 0).alias("has_fraction"),
    )
    fields = {}
    other_lines = False
    # One row per distinct key (plus one for other lines): the size of the schema, not the data.
    for row in merged.collect():
        if not row["is_object"]:
            other_lines = True
            continue
        found = inferred_type(row["variant_type"], row["has_wide_integer"], row["has_fraction"])
        fields[row["key"]] = T.StructField(row["key"], found)
    if other_lines:
        fields.setdefault(CORRUPT_RECORD, T.StructField(CORRUPT_RECORD, T.StringType()))
    return T.StructType([fields[name] for name in sorted(fields)])


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """One row per column: 1-based ``position``, ``name`` and Spark ``type`` name."""
    rows = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields, start=1)]
    return spark.createDataFrame(rows, "position int, name string, type string")
