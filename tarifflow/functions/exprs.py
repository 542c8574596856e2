"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LEVEL = "__MISSING__"
NA_LEVEL = "NA"

# A decimal number as typed: optional sign, digits, optional point with digits,
# with only spaces around it.
DECIMAL_TEXT = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def ratio_or_zero(num: Column, den: Column) -> Column:
    """``num / den``, and 0 where ``den`` is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def ratio_or_null(num: Column, den: Column) -> Column:
    """``num / den``, and NULL where ``den`` is 0 or NULL."""
    return F.try_divide(num, den)


def text_to_number(text: Column) -> Column:
    """The value of a decimal-number text, else 0 (NULL, junk, NaN and infinities)."""
    trimmed = F.trim(text)
    return F.when(text.rlike(DECIMAL_TEXT), trimmed.cast("double")).otherwise(F.lit(0.0))


def clean_number(value: Column) -> Column:
    """A numeric feature with missing, NaN and infinite values set to 0."""
    v = value.cast("double")
    bad = v.isNull() | F.isnan(v) | (F.abs(v) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(v)


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of a seed and key columns.

    It depends only on the values, so draws made from it do not change with
    partitioning, task retries or row order.
    """
    return F.xxhash64(F.lit(int(seed)), *cols)

