"""Build small state tables and call feeds for tests."""

from __future__ import annotations

import datetime as dt
import itertools

from dinerops.sources import schemas

_ids = itertools.count(1)


def write(spark, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with its declared schema;
    columns a row leaves out are null."""
    for name, rows in tables.items():
        schema = schemas.ALL[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def call(procedure: str, request_id: int, **args) -> dict:
    """One call of the feed, made and received at a fixed time unless given."""
    at = dt.datetime(2024, 3, 1, 9, 0) + dt.timedelta(seconds=request_id)
    return {"request_id": request_id, "called_at": at, "received_at": at, "caller_role": "restaurant_admin",
            "procedure": procedure, **args}


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
