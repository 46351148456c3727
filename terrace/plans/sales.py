"""What was sold, what was nearly sold, and what will be.

Reports for shop and purchasing over the order lines, the app events and
the stock snapshots: abandoned baskets, products that sell together, sales
lost to empty shelves, and the demand of the next two weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrace.operators.scd import END, START
from terrace.plans import catalog, events
from terrace.session import job_session
from terrace.sources.tables import ORDER_LINES, STOCK_SNAPSHOTS, read_table

COMPANIONS = 10
#: Dates before a stock-out whose sales tell what it cost.
SALES_DATES = 28
FORECAST_DAYS = 14
#: Days after which a day's sales weigh half as much in the forecast.
HALF_LIFE_DAYS = 5.0


def order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order lines, repeated rows once."""
    return read_table(job_session(spark), base_dir, ORDER_LINES).distinct()


# ------------------------------------------------------------------- baskets


def basket_abandonment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Carts per day and product, those that no purchase followed, and the value left in them."""
    return abandoned_baskets(events.curated_events(spark, base_dir), catalog.product_history(spark, base_dir))


def abandoned_baskets(curated: DataFrame, products: DataFrame) -> DataFrame:
    """The basket report over curated events and a product history.

    A cart is a product added in a session, at the time of its last adding.
    It is abandoned unless the session has a purchase from then on, or one of
    its customers has one within 24 hours. These hours end on the next day, so
    the last purchase of a customer's day and the first of the following day
    decide, and customers with many events need no window of their own.
    """
    bought = curated.where("event_type = 'purchase'")
    by_session = bought.groupBy("session_id").agg(F.max("event_ts").alias("_session_last"))
    by_day = bought.groupBy("customer_id", F.to_date("event_ts").alias("day")).agg(
        F.min("event_ts").alias("_first"), F.max("event_ts").alias("_last")
    )
    same_day = by_day.select("customer_id", "day", F.col("_last").alias("_today_last"))
    next_day = by_day.select("customer_id", F.date_sub("day", 1).alias("day"), F.col("_first").alias("_tomorrow_first"))

    added = curated.where("event_type = 'add_to_cart' AND product_id IS NOT NULL")
    customers = added.groupBy("session_id", "product_id", "customer_id").agg(F.max("event_ts").alias("_added"))
    cart = Window.partitionBy("session_id", "product_id")
    carts = customers.withColumn("at", F.max("_added").over(cart)).withColumn("day", F.to_date("at"))
    followed = (
        carts.join(by_session, "session_id", "left").join(same_day, ["customer_id", "day"], "left").join(next_day, ["customer_id", "day"], "left")
    )
    purchase = (
        (F.col("_session_last") >= F.col("at"))
        | (F.col("_today_last") >= F.col("at"))
        | (F.col("_tomorrow_first") <= F.col("at") + F.expr("INTERVAL 24 HOURS"))
    )
    judged = followed.groupBy("session_id", "product_id", "day").agg(F.max(F.coalesce(purchase, F.lit(False))).alias("_bought"))
    days = judged.groupBy("day", "product_id").agg(F.count(F.lit(1)).alias("carts"), F.count_if(~F.col("_bought")).alias("abandoned_carts"))

    prices = products.select(F.col("product_id").alias("_product"), START, END, "unit_price_eur")
    valid = (F.col("product_id") == F.col("_product")) & (F.col(START) <= F.col("day")) & (F.col(END).isNull() | (F.col(END) > F.col("day")))
    value = (F.col("abandoned_carts") * F.col("unit_price_eur")).cast("decimal(22,2)")
    return days.join(prices, valid, "left").select("day", "product_id", "carts", "abandoned_carts", value.alias("value_left_eur"))


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each product, the ten others most closely tied to it by common orders."""
    return companions(order_lines(spark, base_dir))


def companions(lines: DataFrame, most: int = COMPANIONS) -> DataFrame:
    """The closest companions of each product, by the cosine of the sets of orders with the one and the other.

    Each pair is counted once and then read both ways. Equal similarities
    follow the companion's id; for one product, the order of
    ``together^2 / orders of the companion`` is that of the similarity, and
    whole numbers compare it without rounding for up to two billion orders.
    """
    contained = lines.where("quantity > 0").select("order_id", "product_id").distinct()
    sizes = contained.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    other = contained.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = contained.join(other, "order_id").where("product_id < companion_id")
    counted = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together"))
    both_ways = counted.unionByName(counted.select(F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "orders_together"))
    sized = both_ways.join(sizes, "product_id").join(
        sizes.select(F.col("product_id").alias("companion_id"), F.col("orders").alias("companion_orders")), "companion_id"
    )
    closeness = _exact_ratio(F.col("orders_together") * F.col("orders_together"), F.col("companion_orders"))
    nearest = Window.partitionBy("product_id").orderBy(closeness.desc(), "companion_id")
    similarity = F.col("orders_together") / F.sqrt(F.col("orders").cast("double") * F.col("companion_orders"))
    ranked = sized.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= most)
    return ranked.select("product_id", "rank", "companion_id", "orders_together", similarity.alias("similarity"))


def _exact_ratio(above: Column, below: Column) -> Column:
    """A fraction of whole numbers as its whole part and two times 31 bits after the point."""

    def bits(rest: Column) -> Column:
        return F.shiftleft(rest, 31)

    rest = above % below
    return F.struct(
        F.call_function("div", above, below).alias("whole"),
        F.call_function("div", bits(rest), below).alias("high"),
        F.call_function("div", bits(bits(rest) % below), below).alias("low"),
    )


# --------------------------------------------------------------------- stock


def stock_out_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each time a warehouse ran out of a product, for how long, and how much it had sold a day before."""
    snapshots = read_table(job_session(spark), base_dir, STOCK_SNAPSHOTS)
    return stock_outs(snapshots, order_lines(spark, base_dir))


def stock_outs(snapshots: DataFrame, lines: DataFrame) -> DataFrame:
    """Runs of snapshots without stock, up to the next snapshot with stock.

    A run that has not ended lasts until the warehouse's latest snapshot. The
    daily sales are those of the 28 dates before it, as far as the order lines
    reach back.
    """
    known = catalog.type_snapshots(snapshots).where("quantity IS NOT NULL").select("warehouse_id", "product_id", "snapshot_ts", "quantity").distinct()
    shelf = Window.partitionBy("warehouse_id", "product_id").orderBy("snapshot_ts")
    levels = known.withColumn("_out", F.col("quantity") <= 0)
    turns = levels.withColumn("_before", F.lag("_out").over(shelf)).where(~F.col("_out").eqNullSafe(F.col("_before")))
    outs = turns.withColumn("back_at", F.lead("snapshot_ts").over(shelf)).where("_out")
    latest = known.groupBy("warehouse_id").agg(F.max("snapshot_ts").alias("_latest"))
    until = F.coalesce("back_at", "_latest")
    days_out = (F.unix_micros(until) - F.unix_micros("snapshot_ts")) / F.lit(86_400_000_000.0)
    outs = outs.join(latest, "warehouse_id").select(
        "warehouse_id", "product_id", F.col("snapshot_ts").alias("out_from"), "back_at", days_out.alias("days_without_stock")
    )

    dates = lines.agg(F.min(F.to_date("ordered_at")).alias("first"), F.max(F.to_date("ordered_at")).alias("last"))
    since = F.greatest(F.date_sub(F.to_date("out_from"), SALES_DATES), dates.select("first").scalar())
    until_date = F.least(F.date_sub(F.to_date("out_from"), 1), dates.select("last").scalar())
    counted = outs.withColumns({"_since": since, "_until": until_date}).withColumn("_days", F.datediff("_until", "_since") + 1)
    asked = counted.where("_days > 0").select("warehouse_id", "product_id", "out_from", F.explode(F.sequence("_since", "_until")).alias("day"))
    sold = lines.groupBy("warehouse_id", "product_id", F.to_date("ordered_at").alias("day")).agg(F.sum("quantity").alias("_units"))
    sales = asked.join(sold, ["warehouse_id", "product_id", "day"]).groupBy("warehouse_id", "product_id", "out_from").agg(F.sum("_units").alias("_units"))
    daily = F.when(F.col("_days") > 0, F.coalesce("_units", F.lit(0)) / F.col("_days"))
    return counted.join(sales, ["warehouse_id", "product_id", "out_from"], "left").select(*outs.columns, daily.alias("avg_daily_sales"))


# ------------------------------------------------------------------ forecast


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units that each warehouse will sell of each product on each of the next 14 days."""
    return forecast_demand(order_lines(spark, base_dir))


def forecast_demand(lines: DataFrame, days: int = FORECAST_DAYS, half_life: float = HALF_LIFE_DAYS) -> DataFrame:
    """Expected units per warehouse, product and day after the last date of the lines.

    All sales together tell how busy each weekday is. A product's level in a
    warehouse is its sales over the busyness of the same days, recent ones
    weighing more; the forecast is this level times the busyness of the day to
    come. Days without sales count, as every date is in the second sum.
    """
    demand = (
        lines.where("warehouse_id IS NOT NULL AND quantity >= 1")
        .groupBy("warehouse_id", "product_id", F.to_date("ordered_at").alias("day"))
        .agg(F.sum("quantity").alias("units"))
    )
    totals = demand.groupBy("day").agg(F.sum("units").alias("units"))
    ends = totals.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    dates = ends.where("last IS NOT NULL").select("last", F.explode(F.sequence("first", "last")).alias("day"))
    calendar = dates.join(totals, "day", "left").withColumns({"units": F.coalesce("units", F.lit(0)), "weekday": F.weekday("day")})
    weekdays = calendar.groupBy("weekday").agg(F.avg("units").alias("busy"))

    def weight(last: Column) -> Column:
        return F.pow(F.lit(0.5), F.datediff(last, F.col("day")) / F.lit(half_life))

    exposure = calendar.join(weekdays, "weekday").agg(F.sum(weight(F.col("last")) * F.col("busy")).alias("exposure"))
    ahead = ends.where("last IS NOT NULL").select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", days))).alias("day"))
    shares = ahead.withColumn("weekday", F.weekday("day")).join(weekdays, "weekday", "left")
    usual = F.coalesce("busy", calendar.agg(F.avg("units")).scalar())  # a weekday not seen yet
    future = shares.agg(F.collect_list(F.struct("day", (usual / exposure.scalar()).alias("share"))))  # one entry a day

    levels = demand.groupBy("warehouse_id", "product_id").agg(F.sum(F.col("units") * weight(ends.select("last").scalar())).alias("level"))
    return levels.select("warehouse_id", "product_id", "level", F.inline(future.scalar())).select(
        "warehouse_id", "product_id", "day", (F.col("level") * F.col("share")).alias("forecast_units")
    )
