"""Running streams over the platform's tables and keeping their results.

Sources are the same Parquet tables read with ``readStream`` and their batch schema
declared up front, so new files (a new day's load, say) are picked up as they arrive.
Each job runs with ``trigger(availableNow=True)``: it processes everything that has
arrived, commits, and stops; scheduling it again continues from the checkpoint.

Results go to idempotent per-batch sinks. ``foreachBatch`` writes micro-batch ``N`` into
its own ``batch_id=N`` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it. Stateful aggregations run in update
mode: the log holds each key's newest value per batch, and readers take the value of
the highest batch per key. Finished batches are merged into one table, so a job that has run
for years starts from that table and the batches since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lessonlens.session import work_path


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``data_dir`` as a stream of its files, with the batch schema."""
    root = data_dir.rstrip("/")
    schema = spark.read.parquet(f"{root}/{name}.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A stream reads folders or patterns; this pattern matches the table's own name only, which
    # may be one file.
    return reader.parquet(f"{root}/{name}.parque[t]")


def job_folder(spark: SparkSession, name: str, work: str | None) -> str:
    """The folder holding a stream's checkpoints and outputs: ``work`` or a new one."""
    return (work or work_path(spark, name)).rstrip("/")


def run_available(df: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
                  output_mode: str = "update") -> None:
    """Process every input that has arrived, then stop; failures are raised."""
    query = (df.writeStream.outputMode(output_mode)
             .option("checkpointLocation", checkpoint)
             .foreachBatch(on_batch)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def batch_log(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink writing each batch to ``path/batch_id=N`` (replaced on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch_id={batch_id}")
    return write


def read_log(spark: SparkSession, path: str) -> DataFrame | None:
    """All batches of a log with their ``batch_id``; empty if no batch ran yet."""
    try:
        return spark.read.option("basePath", path).parquet(path)
    except Exception as err:  # no batch folder yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def latest_by_key(spark: SparkSession, path: str, keys: list[str], values: list[str],
                  schema: str) -> DataFrame:
    """Each key's values from the highest batch that updated it.

    To be called when the stream has stopped, so that no batch still changes. The batches since the
    last call are merged with its result. Two folders take turns in holding that, and a
    mark says which one is whole; without the mark, all batches are merged anew.
    """
    log, mark = read_log(spark, path), read_log(spark, f"{path}-merged/mark")
    if log is None:
        return spark.createDataFrame([], schema)
    upto, turn = (mark.select("upto", "turn").first() if mark else None) or (-1, None)
    place = lambda k: f"{path}-merged/{k}"
    new = log.where(F.col("batch_id") > upto).select(*keys, *values, "batch_id")
    last = new.agg(F.max("batch_id")).first()[0]
    if last is not None:
        if turn is not None:
            new = new.unionByName(spark.read.parquet(place(turn)).withColumn("batch_id", F.lit(upto)))
        turn = 0 if turn is None else 1 - turn
        newest = F.max_by(F.struct(*values), F.col("batch_id"))
        (new.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])
         .write.mode("overwrite").parquet(place(turn)))
        spark.createDataFrame([(last, turn)], "upto int, turn int").write.mode("overwrite").parquet(place("mark"))
    return spark.createDataFrame([], schema) if turn is None else spark.read.parquet(place(turn))
