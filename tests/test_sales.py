"""Sales reports on small made-up orders, and the forecast against days it has not seen."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from terrace.plans import sales

LINES = "order_id string, line_number int, product_id string, warehouse_id string, quantity int, ordered_at timestamp"


def test_equal_similarities_follow_the_companion(spark):
    """Made-up orders: A goes once with B (in one order) and twice with C (in four), so both ties are exact."""
    orders = [("1", "AB"), ("2", "AC"), ("3", "AC"), ("4", "C"), ("5", "C"), ("6", "D")]
    rows = [(order, k, product, "W", 1, None) for order, products in orders for k, product in enumerate(products)]
    rows += [("6", 9, "A", "W", -1, None), ("6", 10, "B", "W", None, None)]
    found = sales.companions(spark.createDataFrame(rows, LINES)).orderBy("product_id", "rank").collect()
    assert [(r.product_id, r.rank, r.companion_id, r.orders_together) for r in found] == [
        ("A", 1, "B", 1), ("A", 2, "C", 2), ("B", 1, "A", 1), ("C", 1, "A", 2)
    ]
    assert found[0].similarity == pytest.approx(1 / 3**0.5)


@pytest.mark.parametrize("folder", ["odd", "sf01"])
def test_forecast_of_unseen_days_is_near_the_mean_of_two_weeks_or_better(spark, request, folder):
    lines = sales.order_lines(spark, request.getfixturevalue(folder)).withColumn("day", F.to_date("ordered_at"))
    cut = lines.agg(F.max("day")).first()[0] - dt.timedelta(days=14)
    known, unseen = lines.where(F.col("day") <= F.lit(cut)), lines.where(F.col("day") > F.lit(cut))
    forecast = sales.forecast_demand(known.drop("day"))

    def units(rows, *by):
        kept = rows.where("warehouse_id IS NOT NULL AND quantity >= 1")
        return kept.groupBy("warehouse_id", "product_id", *by).agg(F.sum("quantity").alias("units"))

    real = units(unseen, "day")
    recent = units(known.where(F.col("day") > F.lit(cut - dt.timedelta(days=14)))).withColumnRenamed("units", "recent")
    both = forecast.join(real, ["warehouse_id", "product_id", "day"], "left").join(recent, ["warehouse_id", "product_id"], "left")
    both = both.fillna(0, ["units", "recent"])
    rows, missing, ours, mean = both.agg(
        F.count(F.lit(1)),
        F.count_if(F.col("forecast_units").isNull() | (F.col("forecast_units") < 0)),
        F.sum(F.pow(F.col("units") - F.col("forecast_units"), F.lit(2))),
        F.sum(F.pow(F.col("units") - F.col("recent") / 14, F.lit(2))),
    ).first()
    assert (rows, missing) == (14 * units(known).count(), 0)
    assert ours <= 1.05 * mean


def test_forecast_of_short_and_empty_histories(spark):
    day = dt.datetime(2026, 1, 5, 9)
    one = spark.createDataFrame([("1", 1, "A", "W", 3, day), ("2", 1, "A", None, 5, day), ("3", 1, "A", "W", None, day)], LINES)
    found = sales.forecast_demand(one).collect()
    assert len(found) == 14 and all(r.forecast_units == pytest.approx(3) for r in found)
    assert sales.forecast_demand(one.limit(0)).count() == 0
