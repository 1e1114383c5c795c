"""Rows that belong together although they aren't equal: texts one edit apart, people under several numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def one_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Pairs ``a`` < ``b`` of different values of ``column`` that one inserted, deleted or replaced character parts.

    Two such texts are equal once the right character is removed from one or both.  So each text is
    filed under itself and under all that remains when one character goes, and only texts filed
    together are compared.  A text is filed once for each of its characters.
    """
    distinct = texts.select(F.col(column).alias("text")).where("text IS NOT NULL").distinct()
    without_one = F.transform(
        F.sequence(F.lit(1), F.char_length("text")),
        lambda i: F.xxhash64(F.concat(F.substring("text", F.lit(1), i - 1), F.substring(F.col("text"), i + 1, F.char_length("text")))),
    )
    left = F.when(F.char_length("text") > 0, without_one).otherwise(F.array().cast("array<bigint>"))
    filed = distinct.select("text", F.explode(F.array_distinct(F.array_append(left, F.xxhash64("text")))).alias("key"))
    pairs = (
        filed.select("key", F.col("text").alias("a"))
        .join(filed.select("key", F.col("text").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.abs(F.char_length("a") - F.char_length("b")) <= 1))
        .where(F.levenshtein("a", "b", 1) == 1)
    )
    return pairs.select("a", "b").distinct()


def same_person(staff: DataFrame) -> DataFrame:
    """Employments of people with several numbers, in order.

    ``staff`` has ``emp_no``, ``first_name``, ``last_name``, ``birth_date``, ``gender`` and ``hire_date``.
    Numbers belong together when names, without capitals and edge spaces, and birth date agree and
    gender doesn't speak against it.  A missing birth date agrees with nothing.  A missing gender agrees
    with the others' if they have only one.  Repeated rows count once.
    """
    names = [F.upper(F.trim(c)).alias(f"known_{c}") for c in ("first_name", "last_name")]
    known = staff.where("birth_date IS NOT NULL").select("emp_no", "birth_date", "gender", "hire_date", *names).distinct()
    agree = ["known_first_name", "known_last_name", "birth_date"]
    alike = Window.partitionBy(*agree)
    several = F.min("gender").over(alike) != F.max("gender").over(alike)
    split = known.withColumn("several", F.coalesce(several, F.lit(False))).where("NOT several OR gender IS NOT NULL")
    person = Window.partitionBy(*agree, F.when(F.col("several"), F.col("gender")))
    in_order = person.orderBy("hire_date", "emp_no")
    return (
        split.select(
            "emp_no",
            F.first("emp_no").over(in_order).alias("person_no"),
            F.row_number().over(in_order).alias("employment"),
            "hire_date",
            F.lag("hire_date").over(in_order).alias("previous_hire_date"),
            F.count("*").over(person).alias("numbers"),
        )
        .where("numbers > 1")
        .drop("numbers")
    )
