"""Business-key expressions: migrated client codes and order numbers, and the
parts of reservation numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client codes the migration gives clients 1 and 2 when they have none.
CODE_OVERRIDES = {1: "IvanovII", 2: "PetrovAA"}
# Prefix of the code the migration gives every other client without one.
CODE_PREFIX = "Client_"
# Order numbers filled by the migration: prefix, id zero-padded to 9 digits, fixed suffix.
ORDER_PREFIX, ORDER_ID_WIDTH, ORDER_SUFFIX = "ЗКЗ-", 9, "-23"
# Reservation numbers: "БР/" + two-digit year + "/" + counter zero-padded to 10 digits.
RESERVATION_PREFIX, COUNTER_WIDTH = "БР/", 10


def filled_client_code(
    id_col: str = "id", code_col: str = "client_code", overrides: dict | None = None, prefix: str = CODE_PREFIX
) -> Column:
    """The client's code, or the code the migration fills in when it is null."""
    overrides = CODE_OVERRIDES if overrides is None else overrides
    fill = F.concat(F.lit(prefix), F.col(id_col).cast("string"))
    for client_id, code in overrides.items():
        fill = F.when(F.col(id_col) == client_id, F.lit(code)).otherwise(fill)
    return F.coalesce(F.col(code_col), fill)


def filled_order_number(
    id_col: str = "id",
    number_col: str = "order_number",
    prefix: str = ORDER_PREFIX,
    width: int = ORDER_ID_WIDTH,
    suffix: str = ORDER_SUFFIX,
) -> Column:
    """The order's number, or prefix + id padded (and cut) to ``width`` + suffix."""
    fill = F.concat(F.lit(prefix), F.lpad(F.col(id_col).cast("string"), width, "0"), F.lit(suffix))
    return F.coalesce(F.col(number_col), fill)


def two_digit_year(ts: Column) -> Column:
    """The two-digit year of a timestamp as text ('24' for 2024); null stays null."""
    return F.lpad(F.pmod(F.year(ts), F.lit(100)).cast("string"), 2, "0")


def reservation_year_prefix(yy: Column) -> Column:
    """'БР/<yy>/', the prefix shared by one year's reservation numbers."""
    return F.concat(F.lit(RESERVATION_PREFIX), yy, F.lit("/"))


def reservation_number(yy: Column, counter: Column) -> Column:
    """Format a reservation number; a counter over ten digits fails the job."""
    text = counter.cast("string")
    checked = F.when(
        F.length(text) > COUNTER_WIDTH, F.raise_error(F.lit("reservation counter exceeds ten digits"))
    ).otherwise(text)
    return F.concat(reservation_year_prefix(yy), F.lpad(checked, COUNTER_WIDTH, "0"))


def counter_part(number: Column) -> Column:
    """Characters 7-16 of a reservation number: where the counter sits."""
    start = len(RESERVATION_PREFIX) + 4
    return F.substring(number, start, COUNTER_WIDTH)


WELL_FORMED_RESERVATION = r"^БР/[0-9]{2}/[0-9]{10}\z"
