"""Numeric parsing, the lost-decimal-point repair and half-up rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# All characters of a decimal number.  Spark's cast also reads type suffixes
# ('55f', '60D'), hexadecimal text and words such as 'NaN'.
NUMBER_TEXT = r"^[-+.0-9eE\s]+$"


def parse_number(raw: Column) -> Column:
    """Text to double; null when the text is not a decimal number."""
    return F.when(raw.rlike(NUMBER_TEXT), raw.try_cast("double"))


def with_decimal_point(raw: Column) -> Column:
    """Temperature text with its scale written out; see ``repair_decimal``."""
    parts = F.split(raw, "[eE]", 2)
    exponent = F.coalesce(F.get(parts, F.lit(1)), F.lit("0")).try_cast("int") + 3 - F.length(raw)
    scaled = F.concat(F.get(parts, F.lit(0)), F.lit("E"), exponent.cast("string"))
    return F.when(raw.contains("."), raw).otherwise(scaled)


def repair_decimal(raw: Column) -> Column:
    """Temperature text to kelvin, restoring a lost decimal point.

    Text with a '.' is read as is.  Text without one is scaled by
    10^(3 - character count), sign and leading zeros included:
    '28957' -> 289.57, '29' -> 290, '-2915' -> -29.15, '1e3' -> 1000.
    """
    return parse_number(with_decimal_point(raw))


def is_finite(x: Column) -> Column:
    """True for a value that is neither NaN nor infinite, false for null.

    Spark orders NaN above every number, so one comparison rejects NaN and
    both infinities, and the value is referenced once.
    """
    return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))


def round_half_up(x: Column, scale: int = 5) -> Column:
    """Round half away from zero on the value's decimal text (Spark's round)."""
    return F.round(x, scale)


def shortest_double_text(x: Column) -> Column:
    """Shortest decimal text that reads back to the same double.

    Plain notation for magnitudes in [1e-4, 1e16), with at least one decimal
    digit ('290.0'); scientific notation otherwise ('3e-05').
    """

    def shortest(decimals: range, form: str) -> Column:
        # Higher-order functions keep the generated code small: one step for all lengths.
        places = F.sequence(F.lit(decimals.start), F.lit(decimals.stop - 1))
        texts = F.transform(places, lambda d: F.call_function("format_string", F.concat(F.lit("%."), d, F.lit(form)), x))
        return F.get(F.filter(texts, lambda text: text.try_cast("double") == x), F.lit(0))

    fixed, sci = shortest(range(1, 18), "f"), shortest(range(0, 17), "e")
    magnitude = F.abs(x)
    plain = (x == 0) | ((magnitude >= 1e-4) & (magnitude < 1e16))
    return F.when(x.isNull(), None).when(plain, fixed).otherwise(sci)


# Readings carry at most ten decimals, so this decimal type holds them exactly.
EXACT_VALUE = "decimal(24,12)"
# Counts as decimals: as wide as a long, so no group is too large.
EXACT_COUNT = "decimal(20,0)"


def exact_quotient(total: Column, count: Column) -> Column:
    """decimal(34,12) divided by a count: decimal(38,16), null for no rows."""
    return total / F.nullif(count, F.lit(0)).cast(EXACT_COUNT)


def pooled_total(total: Column, oversized: Column, count: Column) -> Column:
    """The mean of ``count`` values as decimal(38,16), from their exact total and
    the double sum of those too large for it."""
    added = F.coalesce(oversized / F.nullif(count, F.lit(0)), F.lit(0.0)).try_cast("decimal(37,15)")
    return (exact_quotient(total, count) + added).try_cast("decimal(38,16)")


def exact_totals(x: Column) -> tuple[Column, Column]:
    """Aggregates: the exact sum of ``x`` as decimal(34,12), and the double sum of
    the values too large for it (null without any).

    Nearly all readings have at most two decimals and are summed as whole
    hundredths, which is much cheaper than a sum of decimals.
    """
    hundredths = F.when(F.abs(x) < 1e5, F.rint(x * 100))
    short = F.coalesce(hundredths / 100 == x, F.lit(False))
    exact = x.try_cast(EXACT_VALUE)
    zero = F.lit(0).cast("decimal(34,12)")
    short_total = F.sum(F.when(short, hundredths.cast("long"))).cast(EXACT_COUNT) * F.lit("0.01").cast("decimal(3,2)")
    long_total = F.sum(F.when(~short, exact))
    total = (F.coalesce(short_total, zero) + F.coalesce(long_total, zero)).cast("decimal(34,12)")
    return total, F.sum(F.when(~short & exact.isNull(), x))


def pooled_mean_decimal(x: Column) -> Column:
    """Aggregate: the mean of ``x`` as decimal(38,16), from an exact decimal
    sum, so it does not depend on summation order.

    Values of 10^12 and more, which no exact total could hold, are summed as
    doubles and added to the same mean; they are far too coarse to have decimals.
    """
    return pooled_total(*exact_totals(x), F.count(x))


def pooled_mean(x: Column) -> Column:
    """Aggregate: the mean of ``x`` as a double, computed exactly."""
    return F.coalesce(pooled_mean_decimal(x).cast("double"), F.avg(x))


def pooled_mean_rounded(x: Column, scale: int = 5) -> Column:
    """Aggregate: the mean of ``x`` rounded half-up to ``scale`` decimals.

    The rounding applies to the exact decimal mean, so a mean that lies
    exactly halfway always rounds away from zero, whatever the partitioning.
    A mean beyond 10^22 has no decimals to round.
    """
    return F.coalesce(F.round(pooled_mean_decimal(x), scale).cast("double"), F.avg(x))
