"""Re-runnable loads: insert rows whose business key is new, never update."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerops.operators import outcomes as oc
from dinerops.operators.ordering import ORDER, first_per_key


def insert_if_absent(incoming: DataFrame, existing_keys: DataFrame, key: str) -> DataFrame:
    """Judge incoming rows (with an order column) against stored keys and earlier rows.

    ``NULL_CODE`` for a null key; ``CODE_EXISTS`` when the key is stored or an
    earlier row inserted it; ``INSERTED`` for the first row of a new key.  Keys
    compare exactly.  ``existing_keys`` has one column named like ``key``.
    """
    stored = existing_keys.select(F.col(key)).filter(F.col(key).isNotNull()).distinct()
    firsts = first_per_key(incoming, [key]).join(stored, key, "left_anti")
    judged = incoming.join(firsts, key, "left")
    outcome = (
        F.when(F.col(key).isNull(), F.lit(oc.NULL_CODE))
        .when(F.col("first_order").eqNullSafe(F.col(ORDER)), F.lit(oc.INSERTED))
        .otherwise(F.lit(oc.CODE_EXISTS))
    )
    return judged.withColumn("outcome", outcome).drop("first_order")
