"""Text normalisation for lookup diagnostics.

Spark has no Unicode normalisation function, so it runs on whole Arrow batches.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _fold(values: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.utf8_normalize(pc.utf8_trim_whitespace(values), form="NFC"))


def folded(col: Column) -> Column:
    """White space trimmed at both ends, Unicode NFC, lower case."""
    return F.arrow_udf(_fold, StringType())(col)
