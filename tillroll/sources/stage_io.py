"""Stage tables as files: headed CSV or Parquet, and rule files per segment.

Parquet is the default between stages.  CSV is offered for exchange with
tools that read text: it is read with a declared schema (no inference) and
written with a header; identifiers written as '123.0' are read back as
integers; itemset arrays are written as JSON arrays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_stage(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a stage table with a declared schema, optionally only some columns."""
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(path)
    else:
        text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = spark.read.schema(text).option("header", True).option("escape", '"').csv(path)
        cols = []
        for f in schema.fields:
            c = F.col(f.name)
            if isinstance(f.dataType, T.IntegralType):
                c = F.regexp_replace(c, r"\.0+$", "")
            if isinstance(f.dataType, T.ArrayType):
                cols.append(F.from_json(c, f.dataType).alias(f.name))
            else:
                cols.append(c.cast(f.dataType).alias(f.name))
        df = raw.select(*cols)
    return df.select(*columns) if columns else df


def write_stage(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Overwrite a stage table; CSV gets a header and JSON text for array columns."""
    out = df
    if fmt == "csv":
        out = df.select(
            *[
                F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    else:
        writer.parquet(path)


def write_rules(rules: DataFrame, path: str, by: str | None = None, fmt: str = "parquet") -> bool:
    """Write a rule table, one folder per value of ``by`` if given; nothing at all without rules."""
    if not rules.take(1):
        return False
    write_stage(rules, path, fmt, (by,) if by else ())
    return True
