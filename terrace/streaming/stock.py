"""The current stock job: inventory files and catalog exports kept up to date as one mart.

Each run takes the files that are new, in stages that only start once the
one before has succeeded:

1. Inventory files are appended to ``inventory_raw`` and exports to ``products_raw``.
2. New inventory rows go to ``inventory_curated``, and ``stock_latest``
   keeps the greatest snapshot of each warehouse and product.
3. New exports are applied to the product history ``products_curated``.
4. ``current_stock`` is recomputed for the products that either side has touched.

The order in which files arrive does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.operators import scd
from terrace.plans import catalog, marts
from terrace.streaming import keyed
from terrace.streaming.derived import MATERIALIZED_VIEW, STREAMING_TABLE, await_all, exists, stream_of, write_part
from terrace.streaming.ingest import FileSource, Flow, ingest, read_raw
from terrace.streaming.sinks import BATCH, Lakehouse, Sink, batch_stream, register_view

INVENTORY_RAW, PRODUCTS_RAW = "inventory_raw", "products_raw"
INVENTORY, LATEST, PRODUCTS, TOUCHED, MART = "inventory_curated", "stock_latest", "products_curated", "products_touched", "current_stock"
INVENTORY_TYPES = "quantity int, snapshot_ts timestamp, unit string"  # early files lack the unit


def _update_inventory(spark: SparkSession, house: Lakehouse) -> None:
    """Keep all new rows, and per warehouse and product the greatest snapshot so far."""
    path = house.table_path(LATEST)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = catalog.type_snapshots(batch)
        write_part(rows, house.table_path(INVENTORY), batch_id)
        known = rows.where("warehouse_id IS NOT NULL AND product_id IS NOT NULL AND snapshot_ts IS NOT NULL")
        products = known.select("product_id").distinct()
        if batch_id and exists(spark, path):
            known = known.unionByName(keyed.matching(keyed.current(spark, path, "product_id", before=batch_id), "product_id", products))
        latest = marts.latest_stock(known).select("warehouse_id", "product_id", "s.*")
        keyed.replace(spark, path, "product_id", products, latest, batch_id)
        write_part(products, f"{house.table_path(TOUCHED)}/source=inventory", batch_id)

    await_all([batch_stream(stream_of(spark, house, INVENTORY_RAW), house, INVENTORY, handle)])
    register_view(spark, house, INVENTORY, STREAMING_TABLE)


def _update_products(spark: SparkSession, house: Lakehouse) -> None:
    """Apply new exports to the history and name the products whose current version changed."""
    folder = house.table_path(PRODUCTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("export_date")).first()[0]
        if first is None:
            return
        before = catalog.history_until(spark, folder, before=first)  # a replay sees the same
        exports = read_raw(spark, house, PRODUCTS_RAW).where(F.col("export_date") >= first)
        now = scd.current_versions(catalog.apply_exports(spark, exports, folder))
        changed = now
        if before is not None:
            was = scd.current_versions(before)
            changed = now.exceptAll(was).unionByName(was.exceptAll(now))
        write_part(changed.select("product_id").distinct(), f"{house.table_path(TOUCHED)}/source=products", batch_id)

    await_all([batch_stream(stream_of(spark, house, PRODUCTS_RAW), house, PRODUCTS, handle)])


def _refresh_mart(spark: SparkSession, house: Lakehouse) -> None:
    """Recompute the mart for the products touched since the last refresh."""
    touched = spark.readStream.schema(f"product_id string, source string, {BATCH} bigint").parquet(house.table_path(TOUCHED))
    path, latest = house.table_path(MART), house.table_path(LATEST)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if not exists(spark, latest):
            return
        products = batch.select("product_id").distinct()
        stock = keyed.matching(keyed.current(spark, latest, "product_id"), "product_id", products)
        history = catalog.history_until(spark, house.table_path(PRODUCTS))
        if history is None:
            history = catalog.product_history_of(spark.createDataFrame([], catalog.EXPORT_SCHEMA))
        keyed.replace(spark, path, "product_id", products, marts.current_stock_of(stock, scd.current_versions(history)), batch_id)

    await_all([batch_stream(touched, house, MART, refresh)])
    register_view(spark, house, MART, MATERIALIZED_VIEW, keyed.current_sql(path, "product_id"))


def run(spark: SparkSession, house: Lakehouse, inventory_files: str, export_files: str) -> None:
    """One run of the job over files that are new under the landing folder.

    A failed stage raises, and the next run goes on from it. A run without
    new files changes nothing.
    """
    flows = [
        Flow(FileSource("csv", inventory_files, schema_location=True, schema_hints=INVENTORY_TYPES), Sink(INVENTORY_RAW)),
        Flow(FileSource("parquet", export_files, schema_location=True), Sink(PRODUCTS_RAW)),
    ]
    ingest(spark, house, flows)
    if exists(spark, house.table_path(INVENTORY_RAW)):
        _update_inventory(spark, house)
    if exists(spark, house.table_path(PRODUCTS_RAW)):
        _update_products(spark, house)
    if exists(spark, house.table_path(TOUCHED)):
        _refresh_mart(spark, house)


def mart(spark: SparkSession, house: Lakehouse) -> DataFrame:
    """The current stock mart; fails if no inventory has arrived yet."""
    return keyed.current(spark, house.table_path(MART), "product_id")
