"""Outcome codes reported per call, in the order each procedure checks them."""

OK = "OK"
TABLE_EXISTS = "TABLE_EXISTS"
CLIENT_NOT_FOUND = "CLIENT_NOT_FOUND"
TABLE_NOT_FOUND = "TABLE_NOT_FOUND"
GUESTS_BELOW_ONE = "GUESTS_BELOW_ONE"
OVER_CAPACITY = "OVER_CAPACITY"
VISIT_BEFORE_CREATION = "VISIT_BEFORE_CREATION"
INGREDIENT_NOT_FOUND = "INGREDIENT_NOT_FOUND"
INGREDIENT_IN_USE = "INGREDIENT_IN_USE"
DISH_NOT_FOUND = "DISH_NOT_FOUND"
ALREADY_LINKED = "ALREADY_LINKED"
ORDER_NOT_FOUND = "ORDER_NOT_FOUND"
QUANTITY_BELOW_ONE = "QUANTITY_BELOW_ONE"
RESERVATION_NOT_FOUND = "RESERVATION_NOT_FOUND"
TOO_LATE = "TOO_LATE"
SERVE_BEFORE_VISIT = "SERVE_BEFORE_VISIT"
WAITER_NOT_FOUND = "WAITER_NOT_FOUND"
ORDER_EXISTS = "ORDER_EXISTS"
NULL_CODE = "NULL_CODE"
CODE_EXISTS = "CODE_EXISTS"
INSERTED = "INSERTED"


def first_failing(*rules):
    """Build the outcome column: the first (condition, code) that holds, else OK.

    A null condition does not hold, so a comparison with a null passes.
    """
    from pyspark.sql import functions as F

    expr = None
    for cond, code in rules:
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(OK))
