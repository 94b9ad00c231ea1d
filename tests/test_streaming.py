"""Streams of ticket exports: stops, restarts, repeated deliveries and late exports."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter, functions as F

from tests.compare import assert_same_rows
from trendweave.operators.tickets import current_tickets, locality_regions
from trendweave.session import scratch_path
from trendweave.sources.tables import Tables
from trendweave.streaming.ticket_counts import batch_monthly_counts, count_tickets, read_counts
from trendweave.streaming.upsert import TICKET_COLUMNS, TICKET_SCHEMA, export_stream, read_tickets, upsert_tickets

DAYS = [dt.datetime(2020, m, 1) for m in range(1, 6)]


def rows(df):
    return [tuple(r) for r in df.collect()]


def deliver(df, folder, name):
    df.select(*TICKET_COLUMNS).write.parquet(f"{folder}/exports/{name}")


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_restarts_late_and_repeated_exports_give_the_batch_result(spark, request, tables):
    tb = Tables(spark, request.getfixturevalue(tables))
    regions = locality_regions(tb.localities, tb.provinces, tb.geo_areas)
    folder = scratch_path(spark, "streams")
    late = F.coalesce(F.year("loaded_at") < 2020, F.lit(True))
    # The newest exports arrive first, then the old ones, then some of them again.
    for name, part in [("a", tb.tickets.where(~late)), ("b", tb.tickets.where(late)), ("c", tb.tickets.where("ticket_id % 3 = 0"))]:
        deliver(part, folder, name)
        exports = export_stream(spark, f"{folder}/exports", files_per_batch=3)
        upsert_tickets(exports, f"{folder}/tickets").awaitTermination()
        count_tickets(exports, regions, f"{folder}/counts").awaitTermination()
    assert_same_rows(rows(read_tickets(spark, f"{folder}/tickets")), rows(current_tickets(tb.tickets).select(*TICKET_COLUMNS)), "tickets")
    assert_same_rows(rows(read_counts(spark, f"{folder}/counts")), rows(batch_monthly_counts(tb.tickets, regions)), "counts")


def test_a_batch_stopped_after_its_write_is_counted_once(spark, monkeypatch):
    regions = spark.createDataFrame([(7, "QV-A")], "locality_id long, region_code string")
    folder = scratch_path(spark, "stopped")

    def run():
        count_tickets(export_stream(spark, f"{folder}/exports"), regions, f"{folder}/counts").awaitTermination()

    deliver(spark.createDataFrame([(1, DAYS[0], 5, 7, None, "QV", DAYS[0]), (2, DAYS[0], 5, 7, None, "QV", DAYS[0])], TICKET_SCHEMA), folder, "a")
    run()
    deliver(spark.createDataFrame([(2, DAYS[1], 5, 7, None, "QV", DAYS[2]), (3, DAYS[1], 2**60 + 1, None, None, None, DAYS[2])], TICKET_SCHEMA), folder, "b")
    write = DataFrameWriter.parquet

    def write_and_stop(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        raise OSError("stopped for the test")

    with monkeypatch.context() as broken:
        broken.setattr(DataFrameWriter, "parquet", write_and_stop)
        with pytest.raises(StreamingQueryException):
            run()
    run()
    month = lambda day: day.date()
    assert sorted(rows(read_counts(spark, f"{folder}/counts")), key=str) == sorted([
        ("QV", 5, "QV-A", month(DAYS[0]), 1), ("QV", 5, "QV-A", month(DAYS[1]), 1), (None, 2**60 + 1, None, month(DAYS[1]), 1)], key=str)


def test_tables_are_empty_before_the_first_export(spark):
    path = scratch_path(spark, "empty")
    assert read_tickets(spark, path).count() == read_counts(spark, path).count() == 0


def test_the_greater_load_time_wins_within_and_across_batches(spark):
    folder = scratch_path(spark, "order")
    row = lambda k, text, loaded: (k, DAYS[0], 5, None, text, "QV", loaded)
    for name, part in [("a", [row(1, "new", DAYS[3]), row(1, "older", DAYS[1]), row(2, None, None)]), ("b", [row(1, "late", DAYS[2]), row(3, "x", DAYS[0])])]:
        deliver(spark.createDataFrame(part, TICKET_SCHEMA), folder, name)
        upsert_tickets(export_stream(spark, f"{folder}/exports"), f"{folder}/tickets").awaitTermination()
    assert {r.ticket_id: r.fields for r in read_tickets(spark, f"{folder}/tickets").collect()} == {1: "new", 2: None, 3: "x"}


def test_state_of_both_streams_is_kept_on_disk(spark):
    regions = spark.createDataFrame([(7, "QV-A")], "locality_id long, region_code string")
    folder = scratch_path(spark, "state")
    deliver(spark.createDataFrame([(1, DAYS[0], 5, 7, None, "QV", DAYS[0])], TICKET_SCHEMA), folder, "a")
    exports = export_stream(spark, f"{folder}/exports")
    for stream in (upsert_tickets(exports, f"{folder}/tickets"), count_tickets(exports, regions, f"{folder}/counts")):
        stream.awaitTermination()
        state = stream.lastProgress.stateOperators[0]
        assert state.numRowsTotal == 1 and any(name.startswith("rocksdb") for name in state.customMetrics)
    assert "RocksDB" not in (spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) or "")
