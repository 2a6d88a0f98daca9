"""As-of joins: what was last known at a given time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str, values: Sequence[str]) -> DataFrame:
    """Every left row with the values of its keys' latest right row at or before its time.

    Left rows stay as they are, repeats included; where nothing was known, or
    a key or time is null, the added columns (``right_on`` and ``values``) are
    null. Of several right rows at one time, the one with the largest values
    counts.

    Both sides' times are laid on one line per key and the last known values
    carried along it. Only each distinct key and time of the left side takes
    part, so a key with very many rows costs no more than its moments, and the
    answers join back by plain equality.
    """
    asked = left.select(*by, F.col(left_on).alias("_at")).dropna().distinct()
    known = right.select(*by, F.col(right_on).alias("_at"), F.struct(right_on, *values).alias("_known")).dropna(subset=[*by, "_at"])
    line = asked.withColumn("_asked", F.lit(True)).unionByName(known, allowMissingColumns=True)
    so_far = Window.partitionBy(*by).orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    answers = line.withColumn("_last", F.max("_known").over(so_far)).where("_asked")
    answers = answers.select(*[F.col(c).alias(f"_{c}") for c in by], "_at", *[F.col("_last")[c].alias(c) for c in (right_on, *values)])
    same = [F.col(c) == F.col(f"_{c}") for c in by]
    return left.join(answers, [*same, F.col(left_on) == F.col("_at")], "left").drop("_at", *[f"_{c}" for c in by])
