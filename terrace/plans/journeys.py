"""What customers, orders and devices did over time.

Reports over the curated events, the order change log and the sensor
readings: conversion funnels, order progress, the app event that led to an
order, customer segments and the health of field devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.operators import quality, scd
from terrace.plans import catalog, events, marts, orders
from terrace.session import job_session, new_workspace
from terrace.sources.tables import SENSOR_DEVICES, SENSOR_READINGS, read_table

FUNNEL_STEPS = ["session_start", "view_product", "add_to_cart", "checkout", "purchase"]
SEGMENTS = 5
_TOUCH = ["event_ts", "event_id", "session_id", "event_type", "product_id", "channel"]
_RULE_COLUMNS = {
    "valid_reading_time": "failed_reading_time",
    "valid_temperature": "failed_temperature",
    "valid_humidity": "failed_humidity",
    "valid_soil_ph": "failed_soil_ph",
}


def session_purchase_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per day of their start that reached each step towards a purchase, in order."""
    session = Window.partitionBy("session_id")
    rows = events.curated_events(spark, base_dir).select("session_id", "event_type", "event_ts")
    for k, step in enumerate(FUNNEL_STEPS):
        counts = F.col("event_type") == step
        if k:
            counts = counts & (F.col("event_ts") >= F.col(f"at_{k - 1}"))
        rows = rows.withColumn(f"at_{k}", F.min(F.when(counts, F.col("event_ts"))).over(session))
    reached = rows.groupBy("session_id").agg(*[F.first(f"at_{k}").alias(f"at_{k}") for k in range(len(FUNNEL_STEPS))])
    days = reached.where("at_0 is not null").groupBy(F.to_date("at_0").alias("day")).agg(*[F.count(f"at_{k}").alias(f"n_{k}") for k in range(len(FUNNEL_STEPS))])
    steps = [F.struct(F.lit(k + 1).alias("step"), F.lit(step).alias("event_type"), F.col(f"n_{k}").alias("sessions")) for k, step in enumerate(FUNNEL_STEPS)]
    return days.select("day", F.inline(F.array(*steps)))


def order_last_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last app event of an order's customer up to the time the order was placed.

    Events and orders meet per customer and day, so a customer with a large
    share of the events is spread over the days; a second, small window over
    each day's last event covers orders without an earlier event that day.
    """
    placed = orders.order_history(spark, base_dir).groupBy("order_id").agg(F.min_by(F.struct("customer_id", "op_ts", "order_total_eur"), F.col(scd.START)).alias("first"))
    placed = placed.select("order_id", "first.*").withColumnRenamed("op_ts", "ordered_at")
    touches = events.curated_events(spark, base_dir).select("customer_id", F.col("event_ts").alias("at"), F.struct(*_TOUCH).alias("touch"))
    asked = placed.select("customer_id", F.col("ordered_at").alias("at"), F.struct("order_id", "ordered_at", "order_total_eur").alias("placed"))
    both = touches.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    same_day = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    met = both.withColumn("today", F.max("touch").over(same_day)).where("placed is not null").drop("touch")
    earlier_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = both.groupBy("customer_id", "day").agg(F.max("touch").alias("latest")).withColumn("before", F.max("latest").over(earlier_days)).drop("latest")
    found = met.join(days, ["customer_id", "day"], "left").withColumn("touch", F.when(F.col("customer_id").isNotNull(), F.coalesce("today", "before")))
    return found.select(
        "placed.order_id",
        "customer_id",
        "placed.ordered_at",
        "placed.order_total_eur",
        F.col("touch.event_id").alias("touch_event_id"),
        F.col("touch.event_ts").alias("touch_ts"),
        "touch.session_id",
        "touch.event_type",
        "touch.channel",
    )


def order_status_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, channel and status: orders there at the day's end, and those that entered or left that day."""
    kept = scd.distinct_changes(orders.clean_order_changes(spark, base_dir), [orders.ORDER_KEY], orders.SEQUENCE, orders.DELETE, orders.HISTORY_PAYLOAD)
    place = F.when(~F.col("_rank._is_delete"), F.struct("_rank.sales_channel", "_rank.order_status"))
    by_day = kept.groupBy("order_id", F.to_date("_rank.op_ts").alias("day")).agg(F.max(F.struct(F.col(orders.SEQUENCE).alias("sequence"), place.alias("place"))).alias("last"))
    walk = Window.partitionBy("order_id").orderBy("day")
    states = by_day.withColumn("now", F.max("last").over(walk)["place"])
    moved = states.withColumn("before", F.lag("now").over(walk)).where(~F.col("now").eqNullSafe(F.col("before")))
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    moves = F.array(F.struct(F.col("now").alias("place"), one.alias("came"), none.alias("went")), F.struct(F.col("before").alias("place"), none.alias("came"), one.alias("went")))
    daily = moved.select("day", F.inline(moves)).where("place is not null").groupBy("day", "place").agg(F.sum("came").alias("came"), F.sum("went").alias("went"))
    of_place = Window.partitionBy("place").orderBy("day")
    filled = daily.withColumns({"there": F.sum(F.col("came") - F.col("went")).over(of_place), "next": F.lead("day").over(of_place)})
    last_day = kept.agg(F.max(F.to_date("_rank.op_ts"))).scalar()
    until = F.coalesce(F.date_sub("next", 1), last_day)
    days = filled.select("place", "there", "came", "went", F.posexplode(F.sequence("day", until)).alias("later", "day"))
    counts = {"orders_entered": F.when(F.col("later") == 0, F.col("came")).otherwise(0), "orders_left": F.when(F.col("later") == 0, F.col("went")).otherwise(0)}
    report = days.select("day", "place.sales_channel", "place.order_status", F.col("there").alias("orders_in_status"), *[c.alias(n) for n, c in counts.items()])
    return report.where("orders_in_status > 0 or orders_entered > 0 or orders_left > 0")


def sensor_device_health(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device and day: readings, share failing each rule, lowest battery, longest gap; silent days of registered devices too."""
    raw = catalog.type_sensor_readings(read_table(job_session(spark), base_dir, SENSOR_READINGS)).dropDuplicates(["reading_id"])
    before = F.lag("received_at").over(Window.partitionBy("device_id").orderBy("received_at"))
    gap = (F.unix_micros("received_at") - F.unix_micros(before)) / 1_000_000
    rows = raw.withColumns({"day": F.to_date("received_at"), "gap": gap})
    failed = [F.avg((~quality.passes(catalog.SENSOR_RULES[rule])).cast("int")).alias(name) for rule, name in _RULE_COLUMNS.items()]
    measures = [F.count("*").alias("readings"), *failed, F.min("battery_pct").alias("lowest_battery_pct"), F.max("gap").alias("longest_gap_seconds")]
    daily = rows.groupBy("device_id", "day").agg(*measures)

    devices = read_table(spark, base_dir, SENSOR_DEVICES).select("device_id", "model", "installed_on", "retired_on")
    first_day, last_day = (raw.agg(end(F.to_date("received_at"))).scalar() for end in (F.min, F.max))
    served = devices.withColumns({"begin": F.greatest(first_day, "installed_on"), "end": F.least(last_day, F.date_sub("retired_on", 1))})
    calendar = served.where("begin <= end").select("device_id", F.explode(F.sequence("begin", "end")).alias("day"))
    report = daily.join(calendar, ["device_id", "day"], "full_outer").join(devices.drop("retired_on"), "device_id", "left")
    names = [*_RULE_COLUMNS.values(), "lowest_battery_pct", "longest_gap_seconds"]
    return report.select("device_id", "day", "model", "installed_on", F.coalesce("readings", F.lit(0)).alias("readings"), *names)


def segment_customers(mart: DataFrame, segments: int = SEGMENTS, starts: int = 8) -> DataFrame:
    """Group customers by k-means over their scaled log measures; segment 1 spends least on average.

    The fits pass over the measures many times, so these are written once and
    the mart is computed no more than that.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    names = ["total_orders", "total_spent_eur", "total_events"]
    logs = mart.where("customer_id is not null").select("customer_id", F.col("total_spent_eur").cast("double").alias("spent"), *[F.log1p(F.col(n).cast("double")).alias(n) for n in names])
    path = f"{new_workspace(mart.sparkSession, 'segments')}/measures"
    logs.write.parquet(path)
    logs = mart.sparkSession.read.parquet(path)
    scale = logs.agg(*[f(n).alias(f"{f.__name__}_{n}") for n in names for f in (F.avg, F.stddev_pop)]).first()
    scaled = [F.lit(0.0) if not scale[f"stddev_pop_{n}"] else (F.col(n) - scale[f"avg_{n}"]) / scale[f"stddev_pop_{n}"] for n in names]
    points = logs.select("customer_id", "spent", F.array(*scaled).alias("point"))
    k = min(segments, points.select("point").distinct().limit(segments).count())
    if k < 2:
        return points.select("customer_id", F.lit(1).alias("segment"))
    weighted = points.groupBy("point").agg(F.count("*").cast("double").alias("n")).select(array_to_vector("point").alias("features"), "n")
    fits = [KMeans(k=k, seed=seed, maxIter=200, tol=1e-6, weightCol="n").fit(weighted) for seed in range(1, starts + 1)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    found = best.transform(points.withColumn("features", array_to_vector("point")))
    means = found.groupBy("prediction").agg(F.avg("spent").alias("mean"))  # one row per segment
    order = means.select("prediction", F.row_number().over(Window.orderBy("mean", "prediction")).alias("segment"))
    return found.join(F.broadcast(order), "prediction").select("customer_id", "segment")


def customer_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five segments of customers with similar orders, spend and app activity."""
    return segment_customers(marts.customer_360(spark, base_dir))
