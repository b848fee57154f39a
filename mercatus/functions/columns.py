"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_status(c: str | Column = "order_status") -> Column:
    """Order status with case and surrounding white space removed."""
    return F.lower(F.trim(col(c)))


def clean_state(c: str | Column) -> Column:
    """Two-letter state code, trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))


def days_between(start: str | Column, end: str | Column) -> Column:
    """Fractional days from ``start`` to ``end`` (null if either is null).

    Elapsed time is taken in microseconds, so sub-second parts count.
    """
    return (F.timestamp_diff("MICROSECOND", col(start), col(end))
            .cast("double") / F.lit(float(MICROS_PER_DAY)))


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days: the floor of elapsed seconds / 86400."""
    micros = F.timestamp_diff("MICROSECOND", col(start), col(end))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def late_flag(delay: str | Column) -> Column:
    """1 when the delay is positive, else 0; an unknown delay is not late."""
    return F.when(col(delay) > 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def month_start(ts: str | Column) -> Column:
    """First day of the month of a naive timestamp, as a date."""
    return F.trunc(F.to_date(col(ts)), "MM")


def quarter_label(ts: str | Column) -> Column:
    """Year, 'Q' and quarter number, such as ``2020Q3``."""
    return F.concat(F.year(col(ts)).cast("string"), F.lit("Q"),
                    F.quarter(col(ts)).cast("string"))


def day_of_week(ts: str | Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(col(ts)).cast("int")


def money(c: str | Column) -> Column:
    """A money column as a double for reporting."""
    return col(c).cast("double")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, null when the denominator is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    return F.lit(100.0) * ratio(num, den)


def seeded_hash(key: str | Column, seed: int) -> Column:
    """A repeatable 64-bit pseudo-random value per key."""
    return F.xxhash64(F.lit(seed), col(key))


def one_row(df: DataFrame) -> Column:
    """A one-row aggregate as a single scalar subquery holding a struct, so
    that its fields are computed by one job however many are used."""
    return df.select(F.struct(*df.columns).alias("_row")).scalar()


# Most rows a table read from files may have to be broadcast to every
# executor; larger tables are joined by shuffle.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    For lookup tables read from files (translations, coordinates): their
    size is checked by counting at most ``max_rows + 1`` rows, and a larger
    table is left to the planner, which shuffles both sides (or broadcasts
    under adaptive execution's measured size threshold)."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
