"""Keep the current row of every ticket from a stream of exports.

A row replaces its ticket's current one only when its ``loaded_at`` is greater. The current rows are the
stream's aggregation state, so its checkpoint records which exports are applied. Each micro-batch appends
the tickets it changed to the table, whose readers take the latest row per ticket. A micro-batch that is
written twice, after a stop, or an export that is delivered again therefore changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendweave.operators.tickets import current_tickets

TICKET_SCHEMA = ("ticket_id bigint, status_new_at timestamp, tag_id bigint, locality_id bigint, fields string, "
                 "country string, loaded_at timestamp")
TICKET_COLUMNS = ["ticket_id", "status_new_at", "tag_id", "locality_id", "fields", "country", "loaded_at"]


def export_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Ticket exports (Parquet files in ``folder`` or its subfolders) as a stream, oldest files first."""
    return (spark.readStream.schema(TICKET_SCHEMA).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


# The state has an entry per ticket: it is kept on the executors' disks, in bounded memory, and each micro-batch saves only its changes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_changes(changes: DataFrame, path: str, write: Callable[[DataFrame, int], None]) -> StreamingQuery:
    """Pass each micro-batch of ``changes`` to ``write`` until all present input is applied; progress is kept in ``path/checkpoint``."""
    writer = (changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{path}/checkpoint")
              .trigger(availableNow=True))
    conf = changes.sparkSession.conf
    earlier = {key: conf.get(key, None) for key in STATE_STORE}
    try:  # a stream copies the session's settings when it starts
        for key, value in STATE_STORE.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in earlier.items():
            conf.unset(key) if value is None else conf.set(key, value)


def read_changes(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The changes written so far below ``path``; none before the first micro-batch."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/changes")
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/changes")


def upsert_tickets(exports: DataFrame, path: str) -> StreamingQuery:
    """Apply a stream of exports to the ticket table in ``path``; a later call goes on where the last one stopped."""
    # A struct as order also keeps tickets that have no load time at all.
    latest = F.max_by(F.struct(*TICKET_COLUMNS), F.struct("loaded_at"))
    changed = exports.groupBy(F.col("ticket_id").alias("key")).agg(latest.alias("row")).select("row.*")
    return start_changes(changed, path, lambda rows, _: rows.write.mode("append").parquet(f"{path}/changes"))


def read_tickets(spark: SparkSession, path: str) -> DataFrame:
    """The current row of every ticket in the table."""
    return current_tickets(read_changes(spark, path, TICKET_SCHEMA))
