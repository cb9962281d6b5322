"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """The path of a folder that does not exist yet, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"


def stored(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``df`` once as compressed Parquet and read it back, which also cuts its lineage."""
    path = new_folder(df.sparkSession)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
