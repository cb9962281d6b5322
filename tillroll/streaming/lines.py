"""Structured Streaming jobs over nightly line files.

Both jobs read a folder of line files as a file stream, oldest file first,
and run with ``availableNow`` so one call processes everything that has
arrived and then stops.  The checkpoint folder records which files were
taken, so a restart continues where the last run stopped.

* ``ingest_lines`` appends every line, late ones included, to a line table
  partitioned by load date; the file sink commits each micro-batch exactly
  once.
* ``daily_revenue`` keeps one row per sale date of the clean-eligible lines.
  Distinct customers are not an incremental aggregate, so each micro-batch
  stores its per (date, customer) partial sums partitioned by sale date and
  batch id (a replayed batch overwrites its own partitions), then recomputes
  only the dates the batch touched, reading just those date partitions, and
  overwrites them in the daily table.  A batch's cost thus follows the
  dates it touched, not the history kept so far.  Lines that arrive weeks
  late still update their date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.cleaning import valid_line
from tillroll.schemas import INVOICE_LINES


FILES_PER_DATE = 4
DAILY_SCHEMA = "sale_date date, lines long, revenue double, customers long, day date"


def line_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = 1) -> DataFrame:
    return (
        spark.readStream.schema(INVOICE_LINES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def ingest_lines(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Append all arrived lines to ``table_dir`` (partitioned by load_date) and return the table."""
    lines = line_stream(spark, source_dir, files_per_trigger).withColumn("load_date", F.to_date("loaded_at"))
    query = (
        lines.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("load_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = T.StructType([*INVOICE_LINES.fields, T.StructField("load_date", T.DateType())])
    return spark.read.schema(schema).parquet(table_dir)


def _daily_batch(spark: SparkSession, partials_dir: str, daily_dir: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        eligible = batch.filter(valid_line())
        partial = (
            eligible.groupBy(F.to_date("invoice_ts").alias("sale_date"), "customer_id")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
            )
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        # A few files per date and batch; a busy date is spread over several tasks.
        spread = F.pmod(F.hash("customer_id"), F.lit(FILES_PER_DATE))
        partial = partial.repartition("sale_date", spread).persist()
        dates = [r["sale_date"] for r in partial.select("sale_date").distinct().collect()]
        if not dates:
            partial.unpersist()
            return
        (
            partial.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("sale_date", "batch_id")
            .parquet(partials_dir)
        )
        partial.unpersist()
        # Only the touched date folders are listed and read.
        stored = (
            spark.read.option("basePath", partials_dir)
            .parquet(*[f"{partials_dir}/sale_date={d.isoformat()}" for d in dates])
        )
        daily = (
            stored.groupBy("sale_date")
            .agg(
                F.sum("lines").cast("long").alias("lines"),
                F.sum("revenue").alias("revenue"),
                F.count_distinct("customer_id").cast("long").alias("customers"),
            )
            .withColumn("day", F.col("sale_date"))
        )
        (
            daily.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day")
            .parquet(daily_dir)
        )

    return run


def daily_revenue(
    spark: SparkSession, source_dir: str, state_dir: str, checkpoint: str, files_per_trigger: int = 1
) -> DataFrame:
    """Keep daily revenue of eligible lines up to date; return (sale_date, lines, revenue, customers)."""
    partials_dir = f"{state_dir.rstrip('/')}/partials"
    daily_dir = f"{state_dir.rstrip('/')}/daily"
    # The folder exists even when no eligible line ever arrives.
    spark.createDataFrame([], DAILY_SCHEMA).write.mode("append").partitionBy("day").parquet(daily_dir)
    query = (
        line_stream(spark, source_dir, files_per_trigger)
        .writeStream.foreachBatch(_daily_batch(spark, partials_dir, daily_dir))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(DAILY_SCHEMA).parquet(daily_dir).select("sale_date", "lines", "revenue", "customers")
