"""Replay of the whole call feed against shared state.

Every call of every procedure takes effect in request order against the state
all earlier calls left.  The replay needs no loop over calls: each kind of state
is a timeline in call order (a dining table exists from the call that added it
on, a booking from the call that made it, an ingredient is gone from the call that
deleted it, an order's lines restart at each reset), and each procedure's calls
are judged against those timelines with joins, aggregates and bucketed windows.
The dependencies run one way: tables -> bookings -> cancellations and pre-orders;
ingredients <-> links (one joint timeline); opened orders -> order lines and resets.

The result is written as a snapshot (see :mod:`dinerops.sources.snapshot`): the
input folder is never written, a table is marked done once committed, and the
snapshot is marked complete only after all of them.  Ids and numbers are assigned
deterministically, so a run stopped at any point and started again on the same
inputs writes exactly what one uninterrupted run writes.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerops.operators import catalog, changes, lookups, orders, reservations
from dinerops.operators import outcomes as oc
from dinerops.operators.ordering import BY_REQUEST, ORDER, Ordering, assign_sequence
from dinerops.plans import state
from dinerops.session import fresh_dir, shared_dir
from dinerops.sources import snapshot
from dinerops.sources.schemas import FEEDS, MIGRATED_KEYS, STATE, STATE_TABLES
from dinerops.sources.staging import stage
from dinerops.sources.tables import read_full, unique_feed

# The tables that accepted calls of each procedure change.
CHANGES = {
    "restaurant_table_insert": ["restaurant_table"],
    "reservation_insert_auto": ["reservation", "reservation_tables"],
    "ingredient_delete": ["ingredient"],
    "menu_ingredient_insert": ["menu_ingredient"],
    "order_add_item_recalc": ["order_items", "guest_orders"],
    "reservation_cancel": ["reservation"],
    "reservation_item_insert": ["reservation_items"],
    "open_order": ["guest_orders"],
    "reset_order": ["order_items", "guest_orders"],
}
PROCEDURES = list(CHANGES)
INPUTS = ["service_calls", "client", "waiter", "restaurant_table", "menu", "ingredient", "menu_ingredient",
          "guest_orders", "order_items", "reservation", "reservation_tables", "reservation_items"]
# To be raised with every change of what the replay writes, so that no earlier run is taken up.
RULES_VERSION = 3
RUNS_AT_A_TIME = 3
OUTCOMES = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("procedure", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("reservation_number", T.StringType()), T.StructField("order_total", T.DecimalType(10, 2)),
])


class ReplayStopped(RuntimeError):
    """Raised when a run is told to stop part way (used to exercise restarts)."""


def _at_once(do: Callable, items: list) -> list:
    """Results of ``do`` for each item, several at a time: small steps leave most cores idle."""
    with ThreadPoolExecutor(RUNS_AT_A_TIME) as pool:
        return list(pool.map(do, items))


def _outcome(df: DataFrame, procedure: str | Column, number=None, total=None) -> DataFrame:
    return df.select(
        "request_id",
        F.lit(procedure).alias("procedure"),
        "outcome",
        (number if number is not None else F.lit(None)).cast("string").alias("reservation_number"),
        (total if total is not None else F.lit(None)).cast("decimal(10,2)").alias("order_total"),
    )


def replay_frames(spark: SparkSession, data_dir: str, calls: DataFrame, folder: str, order: Ordering = BY_REQUEST,
                  procedures: list[str] = PROCEDURES, list_changes: bool = False) -> dict[str, DataFrame]:
    """Lazy frames of the replay: ``outcomes`` and the eleven state tables after it; with
    ``list_changes`` also ``changes``, the rows of all tables that the calls add, remove or change.

    ``calls`` is the de-duplicated call feed, with calls of ``procedures`` only.  The frames that
    several outputs share are cut from their lineage: written as Parquet under ``folder`` (the
    run folder, so a restarted run reuses the stages it already committed).
    """
    def keep(name: str, df: DataFrame) -> DataFrame:
        path = f"{folder}/_stage/{name}.parquet"
        if not snapshot.table_done(spark, folder, f"_stage_{name}"):
            df.write.mode("overwrite").parquet(path)
            snapshot.write_text(spark, f"{folder}/_done/_stage_{name}", "")
        return spark.read.schema(df.schema).parquet(path)

    def of(procedure: str) -> DataFrame | None:
        return order.attach(calls.filter(F.col("procedure") == procedure)) if procedure in procedures else None

    def numbered(name: str, df: DataFrame, out: str, table: DataFrame) -> DataFrame:
        """New rows with ids above those of the table they join."""
        return keep(name, assign_sequence(df, out, base=F.lit(lookups.next_ids(table).first()[0])))

    def append(name: str, rows: DataFrame) -> None:
        after[name] = after[name].unionByName(rows, allowMissingColumns=True)
        come[name].append(rows)

    given = {name: state.keyed(spark, data_dir, name) for name in STATE_TABLES}
    after, outcomes = dict(given), []
    # Rows that calls take from each table or put into it; a replaced row is in both.
    gone, come = ({name: [] for name in STATE_TABLES} for _ in range(2))
    menu, reservation, guest_orders = given["menu"], given["reservation"], given["guest_orders"]

    def apply_bookings() -> None:
        # Dining tables first: bookings see tables added by earlier calls.
        new_tables = None
        if (adds := of("restaurant_table_insert")) is not None:
            judged = keep("tables", catalog.add_tables(adds, given["restaurant_table"]))
            outcomes.append(_outcome(judged, "restaurant_table_insert"))
            new_tables = numbered("tables_ok", judged.filter(F.col("outcome") == oc.OK), "table_id", given["restaurant_table"])
            append("restaurant_table", new_tables.select(F.col("table_id").alias("id"), "table_number", "seats_count"))

        # Bookings, numbered per year; cancellations and pre-orders see earlier bookings.
        booked = None
        if (bookings := of("reservation_insert_auto")) is not None:
            tables = catalog.table_timeline(given["restaurant_table"], new_tables)
            judged = keep("bookings", reservations.book(bookings, given["client"], tables, reservation))
            outcomes.append(_outcome(judged, "reservation_insert_auto", number=F.col("reservation_number")))
            booked = numbered("bookings_ok", reservations.booked_rows(judged), "reservation_id", reservation)
            append("reservation", booked.select(F.col("reservation_id").alias("id"), *STATE["reservation"].names[1:]))
            append("reservation_tables", booked.select("reservation_id", "table_id"))
        timeline = reservations.reservation_timeline(reservation, booked)
        if (cancels := of("reservation_cancel")) is not None:
            judged = keep("cancellations", reservations.cancel(cancels, timeline))
            outcomes.append(_outcome(judged, "reservation_cancel"))
            cancelled = judged.filter(F.col("outcome") == oc.OK).select("reservation_number")
            gone["reservation"].append(after["reservation"].join(cancelled, "reservation_number", "left_semi"))
            come["reservation"].append(reservations.cancellation_state(judged, after["reservation"]))
            after["reservation"] = reservations.apply_cancellations(after["reservation"], judged)
        if (preorders := of("reservation_item_insert")) is not None:
            judged = keep("preorders", reservations.preorder(preorders, timeline, menu))
            outcomes.append(_outcome(judged, "reservation_item_insert"))
            append("reservation_items", judged.filter(F.col("outcome") == oc.OK).select(*STATE["reservation_items"].names))

    def apply_ingredient_calls() -> None:
        # Ingredient deletions and links share each ingredient's history.
        deletes, links = of("ingredient_delete"), of("menu_ingredient_insert")
        if deletes is not None or links is not None:
            found = catalog.ingredient_calls(deletes, links, menu, given["ingredient"], given["menu_ingredient"])
            if deletes is not None:
                judged = keep("ingredient_deletes", found["deletes"])
                outcomes.append(_outcome(judged, "ingredient_delete"))
                deleted = judged.filter(F.col("outcome") == oc.OK).select(F.col("ingredient_id").alias("id"))
                gone["ingredient"].append(after["ingredient"].join(deleted, "id", "left_semi"))
                after["ingredient"] = after["ingredient"].join(deleted, "id", "left_anti")
            if links is not None:
                judged = keep("ingredient_links", found["links"])
                outcomes.append(_outcome(judged, "menu_ingredient_insert"))
                append("menu_ingredient", judged.filter(F.col("outcome") == oc.OK).select("menu_id", "ingredient_id"))

    def apply_orders() -> None:
        # Orders: opened orders take lines; resets restart an order's lines.
        opened = None
        if (opens := of("open_order")) is not None:
            judged = keep("opens", orders.open_orders(opens, given["client"], given["waiter"], guest_orders))
            outcomes.append(_outcome(judged, "open_order"))
            opened = numbered("opens_ok", orders.opened_rows(judged), "order_id", guest_orders)
            append("guest_orders", opened.select(F.col("order_id").alias("id"), *STATE["guest_orders"].names[1:]))
        lines, resets = of("order_add_item_recalc"), of("reset_order")
        if lines is not None or resets is not None:
            no_lines = order.attach(spark.createDataFrame([], FEEDS["service_calls"]))
            found = orders.apply_order_calls(no_lines if lines is None else lines, resets,
                                             orders.order_timeline(guest_orders, opened), menu, given["order_items"], keep=keep)
            if lines is not None:
                outcomes.append(_outcome(found["lines"], "order_add_item_recalc", total=F.col("order_total")))
            if resets is not None:
                outcomes.append(_outcome(found["resets"], "reset_order"))
            touched = after["guest_orders"].join(found["totals"].select(F.col("order_id").alias("id")), "id", "left_semi")
            gone["guest_orders"].append(touched)
            come["guest_orders"].append(orders.apply_totals(touched, found["totals"]))
            after["guest_orders"] = orders.apply_totals(after["guest_orders"], found["totals"])
            gone["order_items"].append(found["removed_lines"])
            come["order_items"].append(found["new_lines"])
            after["order_items"] = found["order_items"]

    # These change different tables and need nothing of each other.
    _at_once(lambda step: step(), [apply_bookings, apply_ingredient_calls, apply_orders])

    unknown = calls.filter(~F.col("procedure").isin(PROCEDURES) | F.col("procedure").isNull())
    outcomes.append(_outcome(unknown.withColumn("outcome", F.lit(None).cast("string")), F.col("procedure")))
    frames = {"outcomes": reduce(DataFrame.unionByName, outcomes), **after}
    if list_changes:
        def rows(name: str, parts: list[DataFrame]) -> DataFrame:
            none = given[name].filter(F.lit(False))
            return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, none)

        # All other rows are equal in both states, so only these need to be compared.
        frames["changes"] = state.all_rows({
            name: changes.changed_rows(rows(name, gone[name]), rows(name, come[name]))
            for name in STATE_TABLES if gone[name] or come[name]
        }, "change")
    return frames


def _staged_calls(spark: SparkSession, folder: str, calls: DataFrame) -> DataFrame:
    """The de-duplicated calls to apply, written once per run and partitioned by procedure
    so each procedure's read prunes to its own files."""
    if not snapshot.table_done(spark, folder, "_calls"):
        calls.write.mode("overwrite").partitionBy("procedure").parquet(f"{folder}/_calls")
        snapshot.write_text(spark, f"{folder}/_done/_calls", "")
    return spark.read.schema(FEEDS["service_calls"]).parquet(f"{folder}/_calls").select(
        *FEEDS["service_calls"].names
    )


def run_replay(spark: SparkSession, data_dir: str, folder: str, stop_after: int | None = None,
               procedures: list[str] | None = None, calls: DataFrame | None = None,
               order: Ordering = BY_REQUEST, list_changes: bool = False) -> str:
    """Replay into ``folder`` (a new folder, or the folder of an interrupted run on
    the same inputs) and mark it complete.  Tables already marked done are kept.

    ``procedures`` names the kinds of call to apply, all by default; the others leave no
    trace in the written tables, and tables that no chosen call can change are carried over
    from ``data_dir`` unless they lack keys.  With ``list_changes`` the changed rows are
    written too, as ``changes``.  A restarted run keeps the calls it began with.  ``calls`` are
    the call feed of ``data_dir`` by default; they take effect along ``order``.
    ``stop_after`` stops the run after that many table writes, as a crash would.
    """
    if folder.rstrip("/") == data_dir.rstrip("/"):
        raise ValueError("the replay never writes into the folder it reads")
    if procedures is not None and (unknown := set(procedures) - set(PROCEDURES)):
        raise ValueError(f"unknown procedures: {sorted(unknown)}")
    if snapshot.is_complete(spark, folder):
        return folder
    calls = unique_feed(spark, data_dir) if calls is None else calls
    carried = []
    if procedures is not None:
        calls = calls.filter(F.col("procedure").isin(procedures))
        changed = {name for procedure in procedures for name in CHANGES[procedure]}
        changed |= {name for name, key in MIGRATED_KEYS.items()
                    if name not in changed and not read_full(spark, data_dir, name).filter(F.col(key).isNull()).isEmpty()}
        carried = [name for name in STATE_TABLES if name not in changed
                   and snapshot.exists(spark, snapshot.locate(spark, data_dir, name))]
    frames = replay_frames(spark, data_dir, _staged_calls(spark, folder, calls), folder, order,
                           PROCEDURES if procedures is None else procedures, list_changes)
    names = ["outcomes", *["changes"] * list_changes, *STATE_TABLES]
    names = [name for name in names if not snapshot.table_done(spark, folder, name)][:stop_after]

    def write(name: str) -> None:
        if name in carried:
            snapshot.carry_over(spark, folder, name, data_dir)
        else:
            snapshot.write_table(spark, folder, name, frames[name])

    _at_once(write, names)
    if stop_after is not None and len(names) == stop_after:
        raise ReplayStopped(f"stopped after writing {names[-1]}")
    snapshot.complete(spark, folder, STATE_TABLES)
    return folder


def resume_folder(spark: SparkSession, data_dir: str) -> str:
    """The run folder for these inputs and rules: the same while both stay the same."""
    return f"{shared_dir(spark)}/dinerops/replay-v{RULES_VERSION}-{snapshot.input_fingerprint(spark, data_dir, INPUTS)}"


def _outcomes_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/outcomes.parquet").select(*OUTCOMES.names)


def replay_service_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole feed into a new snapshot; one outcome row per call."""
    return _outcomes_of(spark, run_replay(spark, data_dir, fresh_dir(spark, "replay")))


def resume_call_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the whole feed, resuming the interrupted run on the same inputs if
    there is one; a complete earlier run is returned as it is."""
    return _outcomes_of(spark, run_replay(spark, data_dir, resume_folder(spark, data_dir)))


def write_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the state after the replay as a new snapshot; rows per written table."""
    folder = run_replay(spark, data_dir, fresh_dir(spark, "snapshot"))
    counts = snapshot.manifest(spark, folder)
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in STATE_TABLES], "table_name string, row_count long"
    )


def replayed_state_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the eleven tables that the replay writes, read back from the written state."""
    folder = run_replay(spark, data_dir, fresh_dir(spark, "state"))
    return state.all_rows({name: read_full(spark, folder, name) for name in STATE_TABLES})


def apply_procedure(spark: SparkSession, data_dir: str, procedure: str, folder: str | None = None,
                    calls: DataFrame | None = None) -> DataFrame:
    """Apply one procedure's calls, write the new state to ``folder`` (a new one by default) and
    list every row that changed (see :func:`dinerops.operators.changes.changed_rows`).

    Filling missing keys is no change."""
    folder = run_replay(spark, data_dir, folder or fresh_dir(spark, procedure), procedures=[procedure], calls=calls,
                        list_changes=True)
    return spark.read.parquet(f"{folder}/changes.parquet").select(F.lit(procedure).alias("procedure"), "*")


def apply_single_procedure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows that each procedure changes if only its calls are applied to the given state.

    Repeated calls are removed and missing keys filled once for all runs.  The runs share
    nothing else, so several go on at a time."""
    calls = stage(unique_feed(spark, data_dir), "calls", "procedure")
    given = run_replay(spark, data_dir, fresh_dir(spark, "given"), procedures=[], calls=calls)
    runs = _at_once(lambda procedure: apply_procedure(spark, given, procedure, calls=calls), PROCEDURES)
    return reduce(DataFrame.unionAll, runs)


def call_outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per (procedure, outcome) after replaying the whole feed."""
    frames = replay_frames(spark, data_dir, unique_feed(spark, data_dir), fresh_dir(spark, "summary"))
    return frames["outcomes"].groupBy("procedure", "outcome").agg(F.count(F.lit(1)).alias("calls"))


def read_state_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the eleven state tables with their declared schemas (creating absent
    ones empty) and report each table's rows and whether it was created."""
    rows = []
    for name in STATE_TABLES:
        created = snapshot.exists(spark, f"{data_dir.rstrip('/')}/{name}.parquet") is False
        rows.append((name, read_full(spark, data_dir, name).count(), created))
    return spark.createDataFrame(rows, "table_name string, row_count long, created boolean")
