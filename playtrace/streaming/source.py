"""Reading a Parquet table as a stream, and keeping the rows that its micro-batches change.

A job's work folder holds the stream's checkpoint and what the job has stored.
Running the job again goes on from there with the files added since.  A stream
knows files by name only, so the files it has read are noted with their length and
time; if one of them has changed or gone, the job starts afresh in a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from playtrace import storage

EPOCH = "epoch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on the executors' disks instead of in their memory.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, root: str, table: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet table ``table`` under ``root``, be it a folder or one file."""
    reader, name, folder = spark.readStream.schema(schema), f"{table}.parquet", root.rstrip("/")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if name in storage.list_subdirs(spark, root):
        return reader.parquet(f"{folder}/{name}")
    return reader.option("pathGlobFilter", name).parquet(folder)


def work_folder(spark: SparkSession, job: str, root: str, table: str, *params: object) -> str:
    """Where ``job`` goes on with ``table``: its latest folder, or a new one if files it has read were changed or removed."""
    base = storage.work_path(spark, job, root, table, *params)
    now = storage.table_files(spark, f"{root.rstrip('/')}/{table}.parquet")
    for name in reversed(storage.list_subdirs(spark, base)):
        read = {r["value"] for r in spark.read.text(f"{base}/{name}/read").collect()} if storage.exists(spark, f"{base}/{name}/read") else set()
        if read <= set(now):
            folder = f"{base}/{name}"
            break
        if read:
            folder = storage.new_attempt(base)
            break
    else:
        folder = storage.new_attempt(base)
    spark.createDataFrame([(f,) for f in now], "value string").coalesce(1).write.mode("append").text(f"{folder}/read")
    return folder


def keep(rows: DataFrame, path: str, epoch: int) -> None:
    """Adds a micro-batch's rows to a table.  A repeated micro-batch adds them again, which ``newest`` doesn't mind."""
    rows.withColumn(EPOCH, F.lit(epoch).cast("bigint")).write.mode("append").parquet(path)


def newest(spark: SparkSession, path: str, keys: list[str], schema: str | None = None) -> DataFrame:
    """The row of the latest micro-batch for each key; none before the first, in the given ``schema``."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.parquet(path)
    values = [c for c in rows.columns if c not in (*keys, EPOCH)]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), EPOCH).alias("row")).select(*keys, "row.*")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Runs a streaming query over all data available now, and raises its error if it fails."""
    spark = SparkSession.getActiveSession()
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
