"""Readers and writers for the Parquet tables the jobs consume and produce."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one input table, with its declared schema when it has one.

    Declaring the schema keeps the column types fixed whatever the files
    say and lets Catalyst prune columns and push filters into the scan.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that scans it back.

    Reading the written files back cuts the lineage, so later stages start
    from the stored table instead of recomputing the chain.  An empty table
    keeps its columns.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_found(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write a table only if it has rows; otherwise a table of an earlier run is emptied, and a new one is not begun."""
    if not df.take(1):
        try:
            df.sparkSession.read.schema(df.schema).parquet(path)
        except AnalysisException:  # no such table yet
            return df
    return write_table(df, path, partition_by)
