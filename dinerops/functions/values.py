"""Money and time-of-day expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(20, 2)
MICROS_PER_SECOND = 1_000_000


def line_amount(quantity: str | Column = "quantity", price: str | Column = "item_price") -> Column:
    """quantity x price of one line, 0 when either is null (exact decimal)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(price) if isinstance(price, str) else price
    return F.coalesce(q.cast(T.DecimalType(10, 0)) * p, F.lit(0).cast(T.DecimalType(10, 0)))


def to_money(amount: Column) -> Column:
    """Store an amount as decimal(10,2); 100,000,000.00 or more fails the job."""
    return amount.cast(MONEY)


def time_of_day_micros(ts: Column) -> Column:
    """Microseconds since midnight of a wall-clock timestamp, fractions kept.

    Fields are extracted directly so the session time zone never shifts the value.
    """
    seconds = F.extract(F.lit("SECOND"), ts)
    return (
        F.hour(ts).cast("long") * 3_600_000_000
        + F.minute(ts).cast("long") * 60_000_000
        + (seconds * MICROS_PER_SECOND).cast("long")
    )


def micros(ts: str | Column) -> Column:
    """Microseconds from 1970 to a wall-clock timestamp, whatever time zone the session has."""
    at = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(at)).cast("long") * 86_400_000_000 + time_of_day_micros(at)


def whole_hour(col: str) -> Column:
    """Wall-clock time cut down to the hour, in whatever time zone the session has."""
    at = F.col(col)
    return F.make_timestamp_ntz(F.year(at), F.month(at), F.day(at), F.hour(at), F.lit(0), F.lit(0))
