"""Column expressions for keys, limits and normalised text.

All of them are built from Spark's own expressions, so they stay inside
whole-stage code generation and are pushed down where Spark can push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A food id is usable when, trimmed of white space, it is an optional sign
# followed by digits with an optional decimal point and digits, or by a point
# and digits.  The key is the integer part (0 when there is none), which must
# fit a 32-bit integer.
FOOD_KEY_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)$"

# Amount limits per unit: an amount at or above the limit is implausible.
# Units match exactly ('mg' has no limit); other units have none.
AMOUNT_LIMITS = {"G": 100.0, "MG": 100000.0}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: str | Column) -> Column:
    """Trim every kind of leading and trailing white space, not only blanks."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def food_key(c: str | Column) -> Column:
    """Integer food key from id text, or NULL when the text is not a usable id.

    ``' 12 '``, ``'+12'``, ``'12.7'`` and ``'007'`` give 12, 12, 12 and 7;
    ``'.5'`` gives 0; ``''``, ``'12a'``, ``'1e3'`` and ``'2147483648'`` give NULL.
    """
    text = trim_space(c)
    integer_part = F.regexp_extract(text, r"^[+-]?(\d*)", 1)
    digits = F.when(integer_part == "", F.lit("0")).otherwise(integer_part)
    signed = F.concat(F.regexp_extract(text, r"^([+-]?)", 1), digits)
    return F.when(text.rlike(FOOD_KEY_PATTERN), signed.try_cast("int"))


def amount_limit(unit: str | Column, limits: dict[str, float] | None = None) -> Column:
    """The amount limit of a unit, NULL for units without one."""
    limits = AMOUNT_LIMITS if limits is None else limits
    u = _col(unit)
    expr = None
    for name, value in limits.items():
        expr = F.when(u == name, F.lit(float(value))) if expr is None else expr.when(u == name, F.lit(float(value)))
    return expr if expr is not None else F.lit(None).cast("double")


def over_limit(amount: str | Column, unit: str | Column, limits: dict[str, float] | None = None) -> Column:
    """True when the amount reaches its unit's limit.

    NaN counts as above every limit (Spark orders NaN above all numbers).  A
    NULL amount or a unit without a limit gives False, never NULL, so that
    ``~over_limit`` keeps those rows.
    """
    return F.coalesce(_col(amount) >= amount_limit(unit, limits), F.lit(False))


def keep_amount(amount: str | Column, unit: str | Column, limits: dict[str, float] | None = None) -> Column:
    """True for plausible amounts: the negation of :func:`over_limit`."""
    return ~over_limit(amount, unit, limits)


def normalized_text(c: str | Column) -> Column:
    """Lower-cased, trimmed, inner white space runs made one space; NULL stays NULL."""
    return F.regexp_replace(trim_space(F.lower(_col(c))), r"\s+", " ")


def usable_amount(c: str | Column) -> Column:
    """True for amounts that are neither NULL nor NaN."""
    return _col(c).isNotNull() & ~F.isnan(_col(c))


def word_tokens(c: str | Column) -> Column:
    """Maximal runs of Unicode letters or digits, each lower-cased, as an array."""
    runs = F.filter(F.split(_col(c), r"[^\p{L}\p{Nd}]+"), lambda t: t != "")
    return F.transform(runs, lambda t: F.lower(t))


def exact_part(c: str | Column) -> Column:
    """The part of a value that decimals with 12 fractional digits hold; NULL for NaN and from 1e15 up."""
    x = _col(c)
    return F.when(F.abs(x) < 1e15, x.cast("decimal(38,12)"))


def inexact_part(c: str | Column) -> Column:
    """What :func:`exact_part` leaves of a value: a tiny rest, or all of it."""
    x = _col(c)
    return x - F.coalesce(exact_part(x).cast("double"), F.lit(0.0))


def stable_mean(c: str | Column) -> Column:
    """Mean of non-NULL values that does not depend on the order rows are added in.

    A plain double ``avg`` can differ in its last bit between runs, because
    partial sums meet in whatever order tasks finish.  So values are summed
    exactly as decimals, and only what a decimal can't hold is summed as doubles.
    """
    x = _col(c)
    return (F.coalesce(F.sum(exact_part(x)).cast("double"), F.lit(0.0)) + F.sum(inexact_part(x))) / F.count(x)
