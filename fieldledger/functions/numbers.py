"""Exact number parsing from landed text.

Spark's casts accept forms the source files never mean as numbers (``1d``,
``NaN``, ``Infinity``), so every parse is guarded by a plain decimal pattern
and goes through a wide decimal before narrowing. All parses return null
instead of failing, which keeps ANSI mode on for the rest of the plan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.text import trim_edges

# Optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# DECIMAL_PATTERN with an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integral number, possibly written with a zero fraction ('41.0').
INTEGRAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# An integral number without a fraction, the common case.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
PLAIN_DIGITS = r"^[0-9]+$"
ZERO_PADDED = r"^0[0-9]+$"
MONEY = "decimal(20,4)"
WIDE = "decimal(38,10)"


def parse_integral(col: Column, dtype: str = "int", trim: bool = True) -> Column:
    """Integer from text: '0041' is 41, '41.0' is 41, '41.5' and 'N/A' are null.

    Plain digits cast directly; only values with a zero fraction take the
    slower path through a wide decimal.
    """
    s = trim_edges(col) if trim else col
    return F.when(s.rlike(SIGNED_DIGITS), s.try_cast(dtype)).when(s.rlike(INTEGRAL_PATTERN), s.try_cast(WIDE).try_cast(dtype))


def parse_int(col: Column, trim: bool = True) -> Column:
    return parse_integral(col, "int", trim)


def parse_long(col: Column, trim: bool = True) -> Column:
    return parse_integral(col, "bigint", trim)


def parse_double(col: Column, trim: bool = True) -> Column:
    s = trim_edges(col) if trim else col
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_decimal(col: Column, dtype: str = MONEY, trim: bool = True) -> Column:
    """Decimal from text, rounded half up once to the target scale; too large is null."""
    s = trim_edges(col) if trim else col
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(dtype))


def parse_dollars(col: Column) -> Column:
    """Report amount text: thousands separators removed, else null."""
    s = trim_edges(F.replace(col, F.lit(","), F.lit("")))
    return F.when(s.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), s.try_cast(WIDE)).try_cast(MONEY)


def round_half_up(col: Column, scale: int = 2) -> Column:
    """Round a decimal half up (Spark's decimal ``round`` is HALF_UP)."""
    return F.round(col, scale)


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Ratio of two sums rounded half up; 0 when the denominator is 0 or null."""
    # decimal(24,4) operands keep 14 places in the quotient, so rounding to
    # 2 places is not disturbed by an earlier rounding step.
    q = F.try_divide(numerator.cast("decimal(24,4)"), denominator.cast("decimal(24,4)"))
    return (
        F.when(denominator.isNull() | (denominator == 0), F.lit(0.0))
        .otherwise(F.round(q, scale).cast("double"))
    )


def parse_by_type(col: Column, dtype: str, trim: bool = True) -> Column:
    """Dispatch a text parse to the declared Spark type name."""
    dtype = dtype.lower()
    if dtype in ("int", "integer"):
        return parse_int(col, trim)
    if dtype in ("bigint", "long"):
        return parse_long(col, trim)
    if dtype == "double":
        return parse_double(col, trim)
    if dtype.startswith("decimal"):
        return parse_decimal(col, dtype, trim)
    raise ValueError(f"not a numeric type: {dtype}")
