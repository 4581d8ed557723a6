"""Column expressions shared by every layer of the warehouse.

All helpers return built-in Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never cross into Python at run time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SHOP = "shop"
BASKET = "basket"

MONEY = DecimalType(18, 2)
MONEY_SUM = DecimalType(28, 2)

# Version timestamps are written with microseconds when hashed into a version id.
VERSION_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# End of an open validity interval when a closed upper bound is required.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal, parsed from text so no time zone applies."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def surrogate_key(label: str, *parts: str | Column) -> Column:
    """Lowercase hex MD5 of ``label|part1[|part2]``; NULL when any part is NULL.

    ``concat`` (not ``concat_ws``) is used on purpose: it propagates NULL, so a
    missing natural key yields a missing surrogate key instead of a hash of
    a shorter string.
    """
    pieces: list[Column] = [F.lit(label)]
    for p in parts:
        pieces.append(F.lit("|"))
        pieces.append(_col(p).cast("string"))
    return F.md5(F.concat(*pieces))


def ntz_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` text of a ``timestamp_ntz``, whatever the session zone.

    Fields are read from the wall-clock value itself; the fraction comes from
    the epoch microseconds, whose sub-second part no zone offset changes.
    """
    t = _col(ts)
    micros = F.pmod(F.unix_micros(t.cast("timestamp")), F.lit(1_000_000))
    return F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%06d",
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t), micros,
    )


def version_id(key: str | Column, valid_from: str | Column) -> Column:
    """Version id of an SCD2 row: MD5 of ``key|valid_from`` with microseconds."""
    return F.md5(F.concat(_col(key).cast("string"), F.lit("|"), ntz_text(valid_from)))


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz`` wall-clock value.

    Built from the date and time-of-day fields, so no session zone (and no
    daylight-saving gap) changes it.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = F.hour(t).cast("long") * 3600 + F.minute(t) * 60 + F.second(t)
    fraction = F.pmod(F.unix_micros(t.cast("timestamp")), F.lit(1_000_000))
    return days * F.lit(86_400_000_000) + seconds * F.lit(1_000_000) + fraction


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Microseconds from ``start`` to ``end`` (``timestamp_ntz``), zone-free."""
    return ntz_micros(end) - ntz_micros(start)


def clean(c: str | Column) -> Column:
    """Strip leading and trailing spaces (tabs stay); NULL becomes ``Unknown``."""
    return F.coalesce(F.trim(_col(c)), F.lit("Unknown"))


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing spaces only; NULL stays NULL."""
    return F.trim(_col(c))


# Loyalty tier spellings folded to a standard name (compared case-insensitively,
# without trimming): bronz/bronze, silvr/silver, gol/gold, plat/platinum.
TIER_SPELLINGS = {
    "Bronze": ["bronz", "bronze"],
    "Silver": ["silvr", "silver"],
    "Gold": ["gol", "gold"],
    "Platinum": ["plat", "platinum"],
}


def normalize_tier(c: str | Column) -> Column:
    """Standard loyalty tier; NULL gives ``Unknown`` and anything else passes."""
    raw = _col(c)
    low = F.lower(raw)
    expr = F.when(raw.isNull(), F.lit("Unknown"))
    for tier, spellings in TIER_SPELLINGS.items():
        expr = expr.when(low.isin(*spellings), F.lit(tier))
    return expr.otherwise(raw)


def date_key(c: str | Column) -> Column:
    """Integer ``yyyyMMdd`` key of a date or timestamp; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(c: str | Column) -> Column:
    """Date of a ``yyyyMMdd`` key; the placeholder key 0 (or any key <= 0) gives NULL.

    Pure integer arithmetic: no string is formatted or parsed per row.
    """
    k = _col(c).cast("int")
    return F.when(k > 0, F.make_date(F.floor(k / 10000).cast("int"), F.pmod(F.floor(k / 100), F.lit(100)).cast("int"), F.pmod(k, F.lit(100))))


def hour_boundaries(start: str | Column, end: str | Column) -> Column:
    """Number of hour boundaries crossed from ``start`` to ``end``.

    10:59 to 11:01 counts as one hour, as a calendar-hour difference does.
    """
    hour = F.lit(3_600_000_000)
    return (F.floor(ntz_micros(end) / hour) - F.floor(ntz_micros(start) / hour)).cast("long")


UNIT_MICROS = {"MINUTE": 60_000_000, "HOUR": 3_600_000_000, "DAY": 86_400_000_000}


def whole_units_between(unit: str, start: str | Column, end: str | Column) -> Column:
    """Whole ``unit``s elapsed from ``start`` to ``end``, rounded down (zone-free)."""
    return F.floor(micros_between(start, end) / F.lit(UNIT_MICROS[unit])).cast("long")


def money(c: str | Column) -> Column:
    """Cast to the warehouse money type, decimal(18,2)."""
    return _col(c).cast(MONEY)


def ratio_half_up(num: str | Column, den: str | Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as double.

    The quotient is formed exactly on integers: both operands are scaled to
    whole numbers, the rounding is done with one integral division, and only
    the final value becomes a double. A zero or NULL divisor gives NULL.
    Operands may be integers or decimals with up to 4 fractional digits.
    """
    n = _col(num).cast(DecimalType(38, 4))
    d = _col(den).cast(DecimalType(38, 4))
    scale = 10**places
    n_abs = F.abs(n)
    d_abs = F.abs(d)
    # floor(|n| * 10^p / |d| + 1/2) == (2|n|10^p + |d|) div (2|d|), taken as an
    # exact multiple so no intermediate decimal quotient is rounded.
    top = n_abs * F.lit(2 * scale) + d_abs
    bottom = d_abs * F.lit(2)
    rounded = ((top - F.pmod(top, bottom)) / bottom).cast(DecimalType(38, 0))
    sign = F.when((n < 0) != (d < 0), F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(d.isNull() | (d == 0), F.lit(None).cast("double")).otherwise(
        sign * rounded.cast("double") / F.lit(float(scale))
    )


def audit_columns(layer: str, run_ts: dt.datetime, label: str | None = None) -> dict[str, Column]:
    """Audit columns of a layer: bronze gets source, load time and load date."""
    ts = ts_lit(run_ts)
    if layer == "bronze":
        return {
            "_source_system": F.lit(label),
            "_bronze_loaded_at": ts,
            "_bronze_load_date": ts.cast("date"),
        }
    if layer == "silver":
        return {"_silver_loaded_at": ts}
    if layer == "gold":
        return {"_gold_loaded_at": ts}
    raise ValueError(f"unknown layer {layer!r}")
