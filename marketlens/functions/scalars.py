"""Column-level helpers: rounding, safe arithmetic, labelling and date parts.

Every function here takes and returns ``pyspark.sql.Column`` objects built
from Spark's own expressions, so they stay inside whole-stage code generation
and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Doubles are rounded through this decimal so that a value such as 1.005,
# whose shortest decimal form ends in 5, rounds as written rather than as
# its binary neighbour.  28 integer digits hold any realistic money sum.
_ROUNDING_DECIMAL = DecimalType(38, 10)

# English weekday names, Monday first (weekday number 0).
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Meteorological seasons by calendar month.
SEASON_MONTHS = {
    "winter": (12, 1, 2),
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "autumn": (9, 10, 11),
}


def col_of(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, digits: int = 0) -> Column:
    """Round halves away from zero, as SQL ``round(numeric, d)`` does; returns double."""
    return F.round(col_of(c).cast(_ROUNDING_DECIMAL), digits).cast("double")


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Round halves to the even neighbour, as pandas and NumPy do; returns double."""
    return F.bround(col_of(c).cast(_ROUNDING_DECIMAL), digits).cast("double")


def round_to(c: Column | str, digits: int = 0, mode: str = "half_up") -> Column:
    """Round with the named convention: ``half_up`` (SQL) or ``half_even`` (pandas)."""
    if mode == "half_up":
        return round_half_up(c, digits)
    if mode == "half_even":
        return round_half_even(c, digits)
    raise ValueError(f"unknown rounding mode {mode!r}")


def safe_ratio(num: Column | str, den: Column | str, integer: bool = False) -> Column:
    """``num / den`` as double, NULL when the denominator is 0 or NULL.

    With ``integer=True`` the quotient is truncated towards zero, as integer
    division in SQL does.
    """
    n, d = col_of(num), col_of(den)
    if integer:
        return _int_div(n, d)
    return F.try_divide(n.cast("double"), F.nullif(d.cast("double"), F.lit(0.0)))


def _int_div(n: Column, d: Column) -> Column:
    q = F.try_divide(n.cast("double"), F.nullif(d.cast("double"), F.lit(0.0)))
    return F.when(q >= 0, F.floor(q)).otherwise(F.ceil(q)).cast("bigint")


def strip_token(c: Column | str, token: str) -> Column:
    """Remove every occurrence of a literal, e.g. the ``p:`` of ``p:12``."""
    return F.replace(col_of(c), F.lit(token), F.lit(""))


def parse_datetime(c: Column | str, coerce: bool = False) -> Column:
    """Text to a zone-less timestamp; bad text fails the job, or gives NULL with ``coerce``."""
    x = col_of(c)
    if coerce:
        return x.try_cast("timestamp_ntz")
    return x.cast("timestamp_ntz")


def weekday_number(c: Column | str) -> Column:
    """Weekday of a date or timestamp, Monday 0 to Sunday 6."""
    return F.weekday(col_of(c))


def date_parts(c: Column | str, prefix: str = "") -> list[Column]:
    """Year, month, calendar date and weekday (Monday 0) of a timestamp or date."""
    x = col_of(c)
    return [
        F.year(x).alias(f"{prefix}year"),
        F.month(x).alias(f"{prefix}month"),
        F.to_date(x).alias(f"{prefix}date"),
        F.weekday(x).alias(f"{prefix}weekday"),
    ]


def add_days(d: Column | str, days: Column | str) -> Column:
    """Date plus a day count; a fractional count is rounded half away from zero first."""
    n = col_of(days)
    return F.date_add(col_of(d), round_half_up(n, 0).cast("int"))


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Whole 24-hour periods from start to end, floored (one hour before is -1)."""
    # Differences of zone-less times are wall-clock differences, whatever the
    # session time zone (no daylight-saving hour appears or disappears).
    micros = F.timestamp_diff("MICROSECOND", col_of(start), col_of(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("bigint")


def label_ranges(
    c: Column | str,
    ranges: Sequence[tuple[float | None, float | None, str]],
    null_label: str | None = None,
    default: str | None = None,
) -> Column:
    """``CASE`` over closed ranges ``[lo, hi]``; first match wins.

    ``lo`` or ``hi`` may be None for an open end.  A NULL input gets
    ``null_label``; a value in no range gets ``default``.
    """
    x = col_of(c)
    expr = F.when(x.isNull(), F.lit(null_label))
    for lo, hi, label in ranges:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (x >= lo)
        if hi is not None:
            cond = cond & (x <= hi)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def cut(c: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Bins of the form ``(lo, hi]`` over consecutive edges; out of range is NULL."""
    if len(labels) != len(edges) - 1:
        raise ValueError("cut needs one label per pair of edges")
    x = col_of(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x > lo) & (x <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def season_of(d: Column | str) -> Column:
    """Season name of a date by calendar month (December to February is winter)."""
    m = F.month(col_of(d))
    expr = None
    for name, months in SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def map_values(c: Column | str, mapping: Mapping, as_text: bool = True) -> Column:
    """Recode values through a mapping; values not in it pass through (as text)."""
    x = col_of(c)
    m = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))
    fallback = x.cast("string") if as_text else x
    return F.coalesce(F.try_element_at(m, x), fallback)


def weekday_name(c: Column | str) -> Column:
    """English weekday name of a date or timestamp."""
    return map_values(F.weekday(col_of(c)), dict(enumerate(WEEKDAY_NAMES)))


def convert_currency(
    amount: Column | str,
    currency: Column | str,
    rate: Column | str,
    foreign: str | Iterable[str],
    nominal: Column | str | int = 100,
) -> Column:
    """``amount * rate / nominal`` for the foreign currency, the amount unchanged otherwise."""
    foreign = [foreign] if isinstance(foreign, str) else list(foreign)
    nom = F.lit(nominal) if isinstance(nominal, int) else col_of(nominal)
    a = col_of(amount)
    return F.when(col_of(currency).isin(*foreign), a * col_of(rate) / nom).otherwise(a)


def normal_sf(z: Column | str) -> Column:
    """Upper tail of the standard normal, ``erfc(z / sqrt 2) / 2``, exact far into the tail.

    Uses the JVM's commons-math ``erfc`` through ``reflect``; NULL in, NULL out.
    Meant for aggregated rows (one per test), not for fact rows.
    """
    x = col_of(z)
    arg = x / F.lit(2.0 ** 0.5)
    erfc = F.reflect(F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), arg)
    return F.when(x.isNotNull() & ~F.isnan(x), erfc.cast("double") / F.lit(2.0))
