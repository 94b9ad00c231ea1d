"""Monthly new-ticket counts kept current from a stream of ticket exports.

A ticket counts once, in the group (country, tag, region, month) of its latest export, however late that
arrives. The stream's aggregation state holds each ticket's exports by load time, group and arrival; an
export that moves a ticket takes one from its old group and adds one to the new. Each micro-batch appends
its summed changes under its number, and the counts are the sums of all changes. After a stop Spark repeats
the last micro-batch from the same state, so a batch written twice has the same rows twice, of which readers
take one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendweave.functions.calendar import month_start
from trendweave.operators.tickets import current_tickets
from trendweave.streaming.upsert import read_changes, start_changes

GROUP = ["country", "tag_id", "region_code", "month"]
CHANGE_SCHEMA = "country string, tag_id bigint, region_code string, month date, change bigint, batch bigint"


def with_group(tickets: DataFrame, regions: DataFrame) -> DataFrame:
    """Tickets with the columns they are counted by; ``regions`` maps locality_id to region_code."""
    return (tickets.join(regions.select("locality_id", "region_code"), "locality_id", "left")
            .withColumn("month", month_start("status_new_at")))


def count_tickets(exports: DataFrame, regions: DataFrame, path: str) -> StreamingQuery:
    """Apply a stream of exports to the counts in ``path``; a later call goes on where the last one stopped."""
    # Within a micro-batch the current time is one value, which Spark logs and uses again when it repeats the batch.
    tickets = with_group(exports, regions).withColumn("arrived", F.current_timestamp())
    export = F.struct("loaded_at", F.struct(*GROUP).alias("group"), "arrived")
    held = tickets.groupBy("ticket_id").agg(F.collect_set(export).alias("exports")).withColumn("now", F.current_timestamp())
    moves = held.select(F.array_max("exports")["group"].alias("new"),
                        F.array_max(F.filter("exports", lambda e: e["arrived"] != F.col("now")))["group"].alias("old"))
    moves = moves.where(~F.col("new").eqNullSafe(F.col("old"))).select(F.inline(F.array(
        F.struct(F.col("new").alias("group"), F.lit(1).alias("change")), F.struct(F.col("old").alias("group"), F.lit(-1).alias("change")))))

    def write(batch: DataFrame, number: int) -> None:
        sums = batch.where("group is not null").groupBy("group").agg(F.sum("change").alias("change")).where("change != 0")
        sums.select("group.*", "change", F.lit(number).cast("long").alias("batch")).write.mode("append").parquet(f"{path}/changes")

    return start_changes(moves, path, write)


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Tickets per country, tag, region and month after all micro-batches so far."""
    return (read_changes(spark, path, CHANGE_SCHEMA).distinct().groupBy(*GROUP).agg(F.sum("change").alias("n_tickets"))
            .where("n_tickets > 0"))


def batch_monthly_counts(tickets: DataFrame, regions: DataFrame) -> DataFrame:
    """The same counts computed at once over a whole table."""
    return with_group(current_tickets(tickets), regions).groupBy(*GROUP).agg(F.count("*").alias("n_tickets"))
