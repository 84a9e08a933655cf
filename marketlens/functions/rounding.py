"""Exact rounding of ratios and means.

Metrics are rounded half away from zero on the exact value. Floating-point
means and Spark's decimal ``avg`` (which keeps six places) can both land a
cent off, so every rounded ratio here is computed from exact integral or
decimal numerators and denominators.

Dividing two ``decimal(20, 0)`` values gives a ``decimal(38, 18)`` quotient
rounded half up. Rounding that again to ``p`` places is exact whenever the
denominator is below ``10 ** (18 - p)``: the quotient can only be moved onto a
tie by an error smaller than its distance from the nearest tie.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WIDE_INT = "decimal(20,0)"


def money(col: Column) -> Column:
    """Cast an exact amount to the published money type, ``decimal(18,2)``."""
    return col.cast(MONEY)


def round_money(col: Column) -> Column:
    """Round a raw floating amount to cents, half away from zero.

    The value is first read as ``decimal(38,9)``, which takes the shortest
    decimal text of the double (so 12.345 stays 12.345), then rounded.
    """
    return F.round(col.cast("decimal(38,9)"), 2).cast(MONEY)


def _as_integer(col: Column, scale: int) -> Column:
    if scale == 0:
        return col.cast(_WIDE_INT)
    return (col * F.lit(10**scale)).cast(_WIDE_INT)


def _quotient(num: Column, den: Column, num_scale: int, den_scale: int) -> Column:
    """Exact quotient of two scaled integers as ``decimal(38,18)``."""
    n = _as_integer(num, num_scale)
    d = _as_integer(den, den_scale)
    shift = den_scale - num_scale
    if shift > 0:
        n = (n * F.lit(10**shift)).cast(_WIDE_INT)
    elif shift < 0:
        d = (d * F.lit(10 ** (-shift))).cast(_WIDE_INT)
    return F.when(d != 0, n / d)


def round_ratio(
    num: Column,
    den: Column,
    places: int,
    *,
    num_scale: int = 0,
    den_scale: int = 0,
    as_type: str = "double",
) -> Column:
    """``num / den`` rounded to ``places`` decimals, half away from zero.

    ``num`` and ``den`` must be exact: integers, or decimals whose scale is
    given by ``num_scale`` / ``den_scale`` (2 for money). A zero or NULL
    denominator gives NULL.
    """
    q = _quotient(num, den, num_scale, den_scale)
    return F.round(q, places).cast(as_type)


def unrounded_ratio(
    num: Column, den: Column, *, num_scale: int = 0, den_scale: int = 0
) -> Column:
    """``num / den`` as a double, computed in exact decimal arithmetic first."""
    return _quotient(num, den, num_scale, den_scale).cast("double")


def exact_mean(
    col: Column, places: int, *, scale: int = 0, as_type: str = "double"
) -> Column:
    """Aggregate: mean of the non-NULL values of an exact column, rounded.

    ``scale`` is the number of decimals the values carry exactly (0 for
    integers, 2 for money or for scores that are already rounded to cents).
    """
    if scale:
        units = F.sum(F.round(col * F.lit(10**scale)).cast("long"))
        return round_ratio(units, F.count(col) * F.lit(10**scale), places, as_type=as_type)
    return round_ratio(F.sum(col.cast("long")), F.count(col), places, as_type=as_type)
