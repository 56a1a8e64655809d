"""Planning jobs: purchases, staffing and free tables, from bookings and pre-orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinerops.functions.values import micros
from dinerops.operators import outcomes as oc
from dinerops.plans import replay, state
from dinerops.session import fresh_dir

SITTING_HOURS = 2
PREORDERS = 20_000  # pre-ordered dishes whose ingredients one task sums
HOUR = 3_600_000_000  # microseconds


def purchase_plan(reservation: DataFrame, preorders: DataFrame, links: DataFrame, ingredient: DataFrame) -> DataFrame:
    """Pre-ordered portions that need each ingredient, and their bookings, for each visit date.

    Only active bookings with a visit time count.  A dish's portions are summed for each booking
    before its ingredients are looked up.

    Dates and ids take so few bytes that tasks of equal bytes would sum ever more rows, so the
    tasks are dealt by rows."""
    visits = reservation.filter("status = 'active' and planned_visit_at is not null").select(
        F.col("id").alias("reservation_id"), F.to_date("planned_visit_at").alias("visit_date")
    )
    dishes = preorders.groupBy("reservation_id", "menu_id").agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("portions"))
    needed = dishes.join(visits, "reservation_id").join(links.select("menu_id", "ingredient_id").distinct(), "menu_id")
    needed = needed.repartition(preorders.count() // PREORDERS + 1, "visit_date", "ingredient_id")
    each = needed.groupBy("visit_date", "ingredient_id", "reservation_id").agg(F.sum("portions").alias("portions"))
    plan = each.groupBy("visit_date", "ingredient_id").agg(F.sum("portions").alias("portions"), F.count(F.lit(1)).alias("bookings"))
    names = ingredient.select(F.col("id").alias("ingredient_id"), "name")
    return plan.join(names, "ingredient_id", "left").select("visit_date", "ingredient_id", "name", "portions", "bookings")


def ingredient_purchase_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call feed and plan purchases for all visit dates."""
    folder = replay.run_replay(spark, data_dir, fresh_dir(spark, "purchases"))
    return purchase_plan(*(state.table(spark, folder, name) for name in (
        "reservation", "reservation_items", "menu_ingredient", "ingredient")))


def free_tables(wanted: DataFrame, tables: DataFrame, busy: DataFrame, hours: float = SITTING_HOURS) -> DataFrame:
    """For each row of ``wanted`` (request_id, planned_visit_at, guests_count) the smallest table
    with enough seats that nobody holds less than ``hours`` before or after; null if there is none.

    ``busy`` has a row for each booking (table_id, planned_visit_at).  Tables are ranked by seats
    and id, so the best free one is the first gap in the ranks that are taken at that time.
    Bookings are matched in slices of time; one moment has no more taken ranks than there are tables.
    """
    span = int(hours * HOUR)
    # The dining tables of the chain: a reference table, ranked in one task.
    ranked = tables.filter("table_number is not null and seats_count is not null").select(
        F.row_number().over(Window.orderBy("seats_count", "id")).alias("rank"), F.col("id").alias("table_id"), "table_number", "seats_count"
    )
    least = ranked.groupBy("seats_count").agg(F.min("rank").alias("from_rank"))
    sizes = wanted.select("guests_count").distinct()
    first = sizes.join(least, F.col("seats_count") >= F.col("guests_count")).groupBy("guests_count").agg(F.min("from_rank").alias("from_rank"))
    asked = wanted.join(first, "guests_count").withColumn("at", micros("planned_visit_at"))
    held = busy.join(ranked, "table_id").select("rank", micros("planned_visit_at").alias("held_at")).distinct()
    held = held.withColumn("slice", F.floor(F.col("held_at") / F.lit(span)))
    times = asked.select("at").distinct()
    near = times.withColumn("slice", F.explode(F.sequence(F.floor(F.col("at") / F.lit(span)) - 1, F.floor(F.col("at") / F.lit(span)) + 1)))
    taken = near.join(held, "slice").filter(F.abs(F.col("at") - F.col("held_at")) < span).groupBy("at").agg(
        F.sort_array(F.collect_set("rank")).alias("taken")
    )
    asked = asked.join(taken, "at", "left")
    after = F.filter(F.coalesce("taken", F.array().cast("array<int>")), lambda rank: rank >= F.col("from_rank"))
    gaps = F.filter(F.transform(after, lambda rank, k: F.when(rank != F.col("from_rank") + k, F.col("from_rank") + k)), lambda g: g.isNotNull())
    best = asked.select("request_id", F.coalesce(F.element_at(gaps, F.when(F.size(gaps) > 0, 1)), F.col("from_rank") + F.size(after)).alias("rank"))
    offered = best.join(ranked, "rank")
    return wanted.select("request_id").join(offered, "request_id", "left").select("request_id", "table_id", "table_number", "seats_count")


def suggest_free_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the call feed and offer a free table to every booking that was refused for its table.

    Each refused booking is looked at alone; nothing is booked."""
    folder = replay.run_replay(spark, data_dir, fresh_dir(spark, "suggestions"))
    refused = spark.read.parquet(f"{folder}/outcomes.parquet").filter(
        (F.col("procedure") == "reservation_insert_auto") & F.col("outcome").isin(oc.TABLE_NOT_FOUND, oc.OVER_CAPACITY)
    )
    calls = state.calls(spark, data_dir, "reservation_insert_auto").join(refused, "request_id", "left_semi")
    wanted = calls.filter("guests_count >= 1 and planned_visit_at >= created_at").select("request_id", "planned_visit_at", "guests_count")
    active = state.table(spark, folder, "reservation").filter("status = 'active' and planned_visit_at is not null")
    links = state.table(spark, folder, "reservation_tables")
    busy = links.join(active, links["reservation_id"] == active["id"]).select("table_id", "planned_visit_at")
    return free_tables(wanted, state.table(spark, folder, "restaurant_table"), busy)


def peak_guests_per_day(spark: SparkSession, data_dir: str, hours: float = SITTING_HOURS) -> DataFrame:
    """Each date's greatest number of booked guests in the house at once, and when it is first reached.

    Arrivals and departures are summed for each moment before they are added up along a date."""
    active = state.table(spark, data_dir, "reservation").filter("status = 'active' and planned_visit_at is not null")
    span, day = int(hours * HOUR), 24 * HOUR
    stays = active.select(F.coalesce("guests_count", F.lit(0)).cast("long").alias("guests"), micros("planned_visit_at").alias("start"))
    dates = F.sequence(F.floor(F.col("start") / F.lit(day)), F.floor((F.col("start") + (span - 1)) / F.lit(day)))
    stays = stays.withColumn("date", F.explode(dates))
    # Guests from the day before are there at midnight; every date has that moment.
    moments = F.array(
        F.struct(F.greatest(F.col("start"), F.col("date") * day).alias("at"), F.col("guests").alias("change")),
        F.struct((F.col("start") + span).alias("at"), (-F.col("guests")).alias("change")),
        F.struct((F.col("date") * day).alias("at"), F.lit(0).cast("long").alias("change")),
    )
    changes = stays.select("date", F.inline(moments)).filter(F.col("at") < (F.col("date") + 1) * day)
    summed = changes.groupBy("date", "at").agg(F.sum("change").alias("change"))
    house = summed.withColumn("guests", F.sum("change").over(Window.partitionBy("date").orderBy("at")))
    peak = house.groupBy("date").agg(F.min(F.struct((-F.col("guests")).alias("rank"), "at")).alias("best"))
    visit_date = F.date_from_unix_date(F.col("date").cast("int"))
    moment = F.col("best.at") - F.col("date") * day
    return peak.select(
        visit_date.alias("visit_date"), (-F.col("best.rank")).alias("peak_guests"),
        (visit_date.cast("timestamp_ntz") + F.make_dt_interval(secs=(moment / F.lit(1_000_000).cast("decimal(18,6)")).cast("decimal(18,6)"))).alias("peak_at"),
    )
