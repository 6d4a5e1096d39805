"""Null-safe column helpers.

Spark and the statistical conventions the factors follow disagree on a few edge cases: division
by zero, NaN, clamping a missing value and ranking with missing values.  These helpers pin the
intended behaviour down once, as plain Column expressions that stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a symbol: ASCII white space plus the Unicode space
# separators (no-break space, the U+2000 block, line and paragraph separators, narrow no-break
# space, medium mathematical space, ideographic space) and the next-line control.
_EDGE_SPACE = "\t\n\v\f\r \u0085\u00A0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202F\u205F\u3000"


def norm_ticker(c: Column) -> Column:
    """Trim Unicode white space from both ends, then upper-case."""
    return F.upper(F.btrim(c, F.lit(_EDGE_SPACE)))


def fin(c: Column) -> Column:
    """The value if it is a finite number, else null (NaN and +-Inf become null)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def div(a: Column, b: Column) -> Column:
    """a / b as a double; null when b is 0 or either side is null, never an error."""
    return fin(F.try_divide(a.cast("double"), b.cast("double")))


def clip(x: Column, lo: Column, hi: Column) -> Column:
    """Clamp x to [lo, hi]; a missing x, lo or hi gives a missing result (no skipping)."""
    return F.when(x.isNotNull() & lo.isNotNull() & hi.isNotNull(),
                  F.greatest(F.least(x, hi), lo))


def clip_if_bounded(x: Column, lo: Column, hi: Column) -> Column:
    """Clamp x to [lo, hi] where both bounds exist; pass x through otherwise."""
    return F.when(lo.isNull() | hi.isNull(), x).otherwise(clip(x, lo, hi))


def flag(cond: Column) -> Column:
    """A boolean condition as 1.0 / 0.0, null when the condition is null."""
    return F.when(cond, F.lit(1.0)).when(~cond, F.lit(0.0))


def no_negative_zero(c: Column) -> Column:
    """Map -0.0 to 0.0 (IEEE: -0.0 + 0.0 is +0.0)."""
    return c + F.lit(0.0)


def is_valid_number(c: Column) -> Column:
    """True when c is non-null and not NaN."""
    return c.isNotNull() & ~F.isnan(c)
