"""Ingest specs, schema evolution, rescued data, incremental history and plan shape."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from terrace.plans import events, orders
from terrace.session import job_session
from terrace.sources import file_groups, files, schemas
from terrace.streaming.ingest import FileSource, Flow, MessageSource, ingest, read_raw, table_schema, validate_flows
from terrace.streaming.sinks import Lakehouse, Partitioning, Sink, SpecError, Trigger

DDL = "event_id string, event_ts string"


def house_at(tmp_path, clock=None) -> Lakehouse:
    return Lakehouse(
        location=str(tmp_path / "tables"), meta=str(tmp_path / "meta"), landing=str(tmp_path / "land"), clock=clock
    )


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as handle:
        handle.write("\n".join(lines) + "\n")


@pytest.mark.parametrize(
    "flows",
    [
        [Flow(FileSource("json", "x/*.json", schema=DDL), Sink("t", trigger=Trigger("continuous", "1 second")))],
        [Flow(FileSource("json", "x/*.json", schema=DDL), Sink("t", trigger=Trigger("realTime", "1 second")))],
        [Flow(FileSource("json", "x/*.json", schema=DDL), Sink("t", trigger=Trigger("once", False)))],
        [Flow(FileSource("json", "x/*.json", schema=DDL), Sink("t", partition=Partitioning("column")))],
        [Flow(FileSource("json", "x/*.json", schema=DDL), Sink("t", partition=Partitioning("year", "c")))],
        [Flow(FileSource("json", "x/*.json", schema=DDL, schema_hints="a int"), Sink("t"))],
        [Flow(MessageSource("json", DDL), Sink("t"))],
        [Flow(FileSource("json", "a/*.json", schema=DDL), Sink("t")), Flow(FileSource("json", "b/*.json", schema=DDL), Sink("t"))],
    ],
    ids=["continuous-on-files", "realtime", "false-trigger", "column-without-column", "year-with-column",
         "schema-with-hints", "no-topic", "duplicate-sink"],
)
def test_bad_specs_are_rejected_before_start(flows):
    with pytest.raises(SpecError):
        validate_flows(flows)


def test_empty_spec_list_does_nothing(spark, tmp_path):
    assert ingest(spark, house_at(tmp_path), []) == {}


def test_schema_evolution_modes():
    saved = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    landed = T.StructType(
        [T.StructField("a", T.LongType()), T.StructField("b", T.StringType()), T.StructField("c", T.StringType())]
    )
    assert schemas.evolve(saved, landed, "addNewColumns").names == ["a", "b", "c"]
    assert schemas.evolve(saved, landed, "addNewColumns")["a"].dataType == T.IntegerType()
    widened = schemas.evolve(saved, landed, "addNewColumnsWithTypeWidening")
    assert widened["a"].dataType == T.LongType() and widened.names == ["a", "b", "c"]
    assert schemas.evolve(saved, landed, "none") == saved
    assert schemas.evolve(saved, landed, "rescue") == saved
    with pytest.raises(schemas.SchemaEvolutionError, match="c"):
        schemas.evolve(saved, landed, "failOnNewColumns")
    narrowed = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])
    with pytest.raises(schemas.SchemaEvolutionError):
        schemas.evolve(saved, narrowed, "addNewColumnsWithTypeWidening")


def test_json_rescue(spark):
    # Made-up JSON lines, including a broken one.
    lines = spark.createDataFrame(
        [('{"a":1,"b":2}',), ('{"a":"x"}',), ("{bad",), ('{"a":null}',), ("",), ('{"A":3}',)], "value string"
    )
    schema = T.StructType([T.StructField("a", T.IntegerType())])
    rows = files.parse_json_lines(lines, schema, rescue=True, corrupt_column=True).collect()
    assert len(rows) == 5
    assert rows[0]["a"] == 1 and json.loads(rows[0]["_rescued_data"]) == {"b": 2}
    assert rows[1]["a"] is None and json.loads(rows[1]["_rescued_data"]) == {"a": "x"}
    assert rows[2]["a"] is None and rows[2]["_rescued_data"] is None and rows[2]["_corrupt_record"] == "{bad"
    assert rows[3]["a"] is None and rows[3]["_rescued_data"] is None
    assert rows[4]["a"] is None and json.loads(rows[4]["_rescued_data"]) == {"A": 3}


def test_file_ingest_reads_only_new_matching_files_and_resumes(spark, tmp_path):
    house = house_at(tmp_path, clock=dt.datetime(2026, 2, 3))
    folder = os.path.join(house.landing, "ev")
    write_lines(folder, "app_events_01.json", ['{"event_id":"1","event_ts":"t","props":"p"}', '{"event_id":"2"}'])
    write_lines(folder, "app_events_001.json", ['{"event_id":"9"}'])
    flow = Flow(FileSource("json", "ev/app_events_??.json", schema=DDL, schema_evolution_mode="rescue"),
                Sink("raw", partition=Partitioning("year_month")))
    ingest(spark, house, [flow])
    write_lines(folder, "app_events_02.json", ['{"event_id":"3"}'])
    ingest(spark.newSession(), house, [flow])
    ingest(spark, house, [flow])
    raw = read_raw(spark, house, "raw")
    assert sorted(r["event_id"] for r in raw.collect()) == ["1", "2", "3"]
    assert {r["_ingested_year_month"] for r in raw.collect()} == {"2026-02"}
    assert json.loads(raw.filter("event_id = '1'").collect()[0]["_rescued_data"]) == {"props": "p"}


def test_add_new_columns_and_fail_on_new_columns(spark, tmp_path):
    for mode, expect_fail in (("addNewColumns", False), ("failOnNewColumns", True)):
        house = house_at(tmp_path / mode)
        folder = os.path.join(house.landing, "ev")
        flow = Flow(FileSource("json", "ev/*.json", schema_location=True, schema_evolution_mode=mode), Sink("raw"))
        write_lines(folder, "a.json", ['{"event_id":"1"}'])
        ingest(spark, house, [flow])
        write_lines(folder, "b.json", ['{"event_id":"2","props":"x"}'])
        if expect_fail:
            with pytest.raises(Exception, match="props"):
                ingest(spark, house, [flow])
            assert [r["event_id"] for r in read_raw(spark, house, "raw").collect()] == ["1"]
        else:
            ingest(spark, house, [flow])
            rows = {r["event_id"]: r["props"] for r in read_raw(spark, house, "raw").collect()}
            assert rows == {"1": None, "2": "x"}


CHANGES = (
    "order_id string, customer_id string, order_status string, sales_channel string, order_total_eur string, "
    "item_count int, op_type string, op_ts timestamp_ntz, sequence_num bigint, is_deleted boolean"
)


def raw_change(order, customer, op, seq, total="5.00"):
    # Made-up raw change rows (total as landed text).
    return (order, customer, "paid", "web", total, 1, op, dt.datetime(2026, 1, seq), seq, op == "D")


def test_history_merges_copies_before_the_shuffle(spark, sf01):
    plan = orders.order_history(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    lines = [line.strip() for line in plan.splitlines()]
    first_exchange = max(i for i, line in enumerate(lines) if "Exchange" in line)
    below = " ".join(lines[first_exchange:])
    assert "partial_max" in below, "copies must collapse map-side before the first exchange"
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_a_failing_flow_lets_the_others_finish_then_raises(spark, tmp_path):
    from terrace.streaming.ingest import IngestError

    house = house_at(tmp_path)
    write_lines(os.path.join(house.landing, "good"), "a.json", ['{"event_id":"1"}'])
    # A made-up broken file, which no schema can be read from.
    write_lines(os.path.join(house.landing, "bad"), "a.parquet", ["not a table"])
    flows = [
        Flow(FileSource("parquet", "bad/*.parquet", schema_location=True), Sink("bad_raw")),
        Flow(FileSource("json", "good/*.json", schema=DDL), Sink("good_raw")),
    ]
    with pytest.raises(IngestError, match="bad_raw"):
        ingest(spark, house, flows)
    assert [r["event_id"] for r in read_raw(spark, house, "good_raw").collect()] == ["1"]


def test_partitions_tell_empty_text_from_null(spark, tmp_path):
    house = house_at(tmp_path)
    lines = ['{"event_id":"1","channel":""}', '{"event_id":"2"}', '{"event_id":"3","channel":"web"}']
    write_lines(os.path.join(house.landing, "ev"), "a.json", lines)
    source = FileSource("json", "ev/*.json", schema="event_id string, channel string")
    ingest(spark, house, [Flow(source, Sink("raw", partition=Partitioning("column", "channel")))])
    raw = read_raw(spark, house, "raw")
    assert {r["event_id"]: r["channel"] for r in raw.collect()} == {"1": "", "2": None, "3": "web"}
    assert sum(name.startswith("_folder_channel=") for name in os.listdir(house.table_path("raw"))) == 3


def test_csv_columns_come_from_header_lines(spark, tmp_path):
    house = house_at(tmp_path)
    folder = os.path.join(house.landing, "stock")
    write_lines(folder, "a.csv", ["id,quantity"] + [f"{i},{i}" for i in range(500)])
    write_lines(folder, "b.csv", ["id,quantity,unit", "9,9,kg"])
    source = FileSource("csv", "stock/*.csv", schema_location=True, schema_hints="quantity int")
    ingest(spark, house, [Flow(source, Sink("stock"))])
    saved = table_schema(spark, house, "stock")
    assert [(f.name, f.dataType.simpleString()) for f in saved.fields] == [("id", "string"), ("quantity", "int"), ("unit", "string")]
    assert read_raw(spark, house, "stock").count() == 501


def lands_during_the_run(monkeypatch, land):
    """Have a file land just after a run has settled its schema."""
    from terrace.sources import schemas

    settle = schemas.evolve

    def settle_then_land(*args):
        land()
        return settle(*args)

    monkeypatch.setattr(schemas, "evolve", settle_then_land)


@pytest.mark.parametrize("mode", ["addNewColumns", "failOnNewColumns"])
def test_a_file_that_lands_during_a_run_is_judged_by_its_own_fields(spark, tmp_path, monkeypatch, mode):
    from terrace.sources.schemas import SchemaEvolutionError
    from terrace.streaming.ingest import IngestError

    house = house_at(tmp_path)
    flows = [Flow(FileSource("json", "in/*.json", schema_location=True, schema_evolution_mode=mode), Sink("raw"))]
    folder = os.path.join(house.landing, "in")
    write_lines(folder, "a.json", ['{"id":"1"}'])
    with monkeypatch.context() as patched:
        lands_during_the_run(patched, lambda: write_lines(folder, "b.json", ['{"id":"2","more":"x"}']))
        ingest(spark, house, flows)
    if mode == "addNewColumns":
        ingest(spark, house, flows)
        assert sorted((r.id, r.more) for r in read_raw(spark, house, "raw").collect()) == [("1", None), ("2", "x")]
    else:
        for _ in range(2):  # it goes on failing, and writes nothing
            with pytest.raises(IngestError) as failed:
                ingest(spark, house, flows)
            assert isinstance(failed.value.__cause__, SchemaEvolutionError)
        assert [r.id for r in read_raw(spark, house, "raw").collect()] == ["1"]


def test_csv_rescue_goes_by_each_files_own_header(spark, tmp_path):
    house = house_at(tmp_path)
    source = FileSource("csv", "in/*.csv", schema="id string, n int, at timestamp", schema_evolution_mode="rescue")
    folder = os.path.join(house.landing, "in")
    write_lines(folder, "a.csv", ["id,n,at", "a,1,2026-01-05 10:00:00", "b,,", "", "c,n/a,noon", '"d, e",3,2026-01-05T10:00:00.5'])
    ingest(spark, house, [Flow(source, Sink("raw"))])
    write_lines(folder, "b.csv", ["at,unit,n,id,N", "2026-01-06 00:00:00,kg,7,f,x", ",,8,g,"])
    write_lines(folder, "c.csv", ["id"])
    ingest(spark, house, [Flow(source, Sink("raw"))])
    rows = read_raw(spark, house, "raw").selectExpr("id", "n", "date_format(at, 'dd HH:mm:ss.S') at", "_rescued_data", "_file_name").collect()
    found = {r.id: (r.n, r.at, r._rescued_data and json.loads(r._rescued_data)) for r in rows}
    assert len(rows) == 6 and {r._file_name for r in rows} == {"a.csv", "b.csv"}
    assert found == {
        "a": (1, "05 10:00:00.0", None),
        "b": (None, None, None),
        "c": (None, None, {"n": "n/a", "at": "noon"}),
        "d, e": (3, "05 10:00:00.5", None),
        "f": (7, "06 00:00:00.0", {"unit": "kg", "N": "x"}),
        "g": (8, None, None),
    }


def test_parquet_rescue_reads_each_file_with_its_own_types(spark, tmp_path):
    house = house_at(tmp_path)
    source = FileSource("parquet", "in/*/*.parquet", schema="id string, n int, eur decimal(4,2)", schema_evolution_mode="rescue")
    spark.sql("SELECT 'a' id, 1 n, ' 1.50' eur UNION ALL SELECT 'b', NULL, 'n/a' UNION ALL SELECT 'c', 2, '100'").write.parquet(f"{house.landing}/in/1")
    ingest(spark, house, [Flow(source, Sink("raw"))])
    spark.sql("SELECT 'd' id, 5000000000L n, 2.5D eur, 'new' code").write.parquet(f"{house.landing}/in/2")
    spark.sql("SELECT 'e' id, 2.5D n, '3' eur, NULL code").write.parquet(f"{house.landing}/in/3")
    ingest(spark, house, [Flow(source, Sink("raw"))])
    raw = read_raw(spark, house, "raw")
    found = {r.id: (r.n, r.eur and str(r.eur), r._rescued_data and json.loads(r._rescued_data)) for r in raw.collect()}
    assert found == {
        "a": (1, "1.50", None),
        "b": (None, None, {"eur": "n/a"}),
        "c": (2, None, {"eur": "100"}),
        "d": (None, "2.50", {"n": "5000000000", "code": "new"}),
        "e": (None, "3.00", {"n": "2.5"}),
    }
    assert "code" not in raw.columns and dict(raw.dtypes)["n"] == "int"


def test_managed_and_external_tables_resume_and_drop_alike(spark, tmp_path):
    kinds = {}
    for kind, location in (("managed", None), ("external", f"{tmp_path}/tables")):
        house = Lakehouse(location, f"{tmp_path}/{kind}", schema=f"{kind}_kind_test", landing=f"{tmp_path}/{kind}-land", external_tables=True)
        flows = [Flow(FileSource("json", "in/*.json", schema=DDL), Sink("raw", partition=Partitioning("year_month")))]
        for name in ("a", "b"):
            write_lines(f"{house.landing}/in", f"{name}.json", [f'{{"event_id":"{name}"}}'])
            ingest(spark, house, flows)
        assert sorted(r.event_id for r in read_raw(spark, house, "raw").collect()) == ["a", "b"]
        table = spark.catalog.getTable(house.qualified("raw"))
        files_before = [path.removeprefix("file:") for path in spark.table(house.qualified("raw")).inputFiles()]
        spark.sql(f"DROP TABLE {house.qualified('raw')}")
        kinds[kind] = (table.tableType, {os.path.exists(path) for path in files_before})
    assert kinds == {"managed": ("MANAGED", {False}), "external": ("EXTERNAL", {True})}
    with pytest.raises(SpecError):
        validate_flows([Flow(FileSource("json", "in/*.json", schema_location=True), Sink("raw"))], Lakehouse(None, "meta"))


def test_messages_of_a_table_in_several_files(spark, tmp_path):
    table, house = f"{tmp_path}/messages.parquet", Lakehouse(f"{tmp_path}/tables", f"{tmp_path}/meta")
    for offset in range(2):  # made-up messages
        rows = spark.createDataFrame([(b'{"a": "x"}', "t", offset)], "value binary, topic string, offset bigint")
        rows.coalesce(1).write.mode("append").parquet(table)
    ingest(spark, house, [Flow(MessageSource("json", "a string", topic="t", table=table), Sink("raw"))])
    assert sorted((r["_offset"], r["a"]) for r in read_raw(spark, house, "raw").collect()) == [(0, "x"), (1, "x")]


def test_many_landed_files_are_listed_without_a_spark_job(spark, tmp_path):
    paths = [str(tmp_path / f"{number}.txt") for number in range(40)]
    for number in range(40):
        write_lines(tmp_path, f"{number}.txt", ["a"])
    spark.sparkContext.setJobGroup("listing", "listing of landed files")
    try:
        job_session(spark).read.schema("value string").text(paths)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) == []


def test_later_runs_reuse_the_parser_of_a_schema(spark, tmp_path, monkeypatch):
    house, built, convert = house_at(tmp_path), [], files._convert
    monkeypatch.setattr(files, "_convert", lambda value, dtype: built.append(dtype) or convert(value, dtype))
    source = FileSource("json", "ev/*.json", schema="reused_id string, reused_count int", schema_evolution_mode="rescue")
    for i in range(2):
        write_lines(os.path.join(house.landing, "ev"), f"{i}.json", [f'{{"reused_id": "{i}", "reused_count": {i}, "more": 1}}'])
        ingest(spark, house, [Flow(source, Sink("raw"))])
    rows = {(r.reused_id, r.reused_count, r._rescued_data) for r in read_raw(spark, house, "raw").collect()}
    assert rows == {("0", 0, '{"more":1}'), ("1", 1, '{"more":1}')}
    assert len(built) == 2


def test_later_batches_reuse_the_columns_between_two_schemas(spark, tmp_path, monkeypatch):
    house, built, converted = house_at(tmp_path), [], file_groups.converted
    monkeypatch.setattr(file_groups, "converted", lambda value, own, wanted: built.append(wanted) or converted(value, own, wanted))
    source = FileSource("parquet", "orders/*/*.parquet", schema_location=True)
    for i in range(2):
        spark.createDataFrame([(f"O{i}", i)], "reused_order string, reused_items int").write.parquet(f"{house.landing}/orders/{i}")
        ingest(spark, house, [Flow(source, Sink("raw"))])
    assert {(r.reused_order, r.reused_items) for r in read_raw(spark, house, "raw").collect()} == {("O0", 0), ("O1", 1)}
    assert len(built) == 2
