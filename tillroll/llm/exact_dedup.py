"""Exact duplicates: texts equal once ASCII white space is deleted.

Copies are combined in three steps, each grouping by digest and whole
content: within a task, among the tasks that share a salt, and over all
salts.  A text with any number of copies therefore reaches a step as one row
per task or salt.  The survivor of a group goes back to its documents on
digest and a second salt, so the documents of a huge group are spread too.

The longest original text stays, then the smallest id.  Null texts count as
empty, and all empty texts form one group.  Null ids lose against any other.
Of rows that repeat the surviving id only one stays.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SALTS = 64  # one bit each in a long
_MAX_ID = Decimal(2**63 - 1)
_STEP = Decimal(10**20)  # above any difference of two ids


def normalized(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _priority(text: Column, doc_id: Column) -> Column:
    """One number that rises with length and, among equals, falls with the id.

    A number fits the fixed-width buffers of a hash aggregate; a struct would
    make Spark sort by whole texts instead.
    """
    length = F.length(F.coalesce(text, F.lit(""))).cast("decimal(10,0)")
    behind = F.lit(_MAX_ID) - F.coalesce(doc_id, F.lit(2**63 - 1)).cast("decimal(19,0)")
    return (length * F.lit(_STEP) + behind).cast("decimal(38,0)")


def _combined(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.max("best").alias("best"), F.sum("n").alias("n"), F.bit_or("salts").alias("salts"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out: str = "copies") -> DataFrame:
    """Add struct ``out``: keep_id, group_size, kept, text_sha256."""
    text, doc_id = F.col(text_col), F.col(id_col).cast("long")
    spread = F.pmod(F.xxhash64(doc_id), F.lit(SALTS)).cast("int")
    content = docs.select(
        normalized(text).alias("content"),
        _priority(text, doc_id).alias("best"),
        F.lit(1).cast("long").alias("n"),
        F.expr(f"shiftleft(1L, cast(pmod(xxhash64(cast(`{id_col}` as bigint)), {SALTS}) as int))").alias("salts"),
        F.pmod(F.spark_partition_id(), F.lit(SALTS)).alias("task_salt"),
    ).withColumn("digest", F.sha2("content", 256))
    by_salt = _combined(content, "digest", "content", "task_salt")
    groups = _combined(by_salt, "digest", "content")
    keep_id = (F.lit(_MAX_ID) - F.col("best") % F.lit(_STEP)).cast("long")
    # The documents' salts that occur in the group, so each finds exactly one row.
    present = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.expr("salts").bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), s)) != 0)
    survivors = groups.select(
        F.col("digest").alias("_copy_digest"), F.explode(present).alias("_copy_salt"), keep_id.alias("_copy_keep"), F.col("n").alias("_copy_n")
    )
    keyed = (
        docs.withColumn("_copy_digest", F.sha2(normalized(text), 256))
        .withColumn("_copy_salt", spread)
        .withColumn("_copy_length", F.coalesce(F.length(text), F.lit(0)))  # so the join need not carry texts
    )
    same_id = Window.partitionBy("_copy_digest", "_copy_salt", doc_id).orderBy(F.desc("_copy_length"))
    kept = F.coalesce(doc_id, F.lit(2**63 - 1)) == F.col("_copy_keep")
    marked = keyed.join(survivors, ["_copy_digest", "_copy_salt"]).withColumn("_copy_row", F.row_number().over(same_id))
    return marked.withColumn(
        out,
        F.struct(
            F.when(F.col("_copy_keep") != 2**63 - 1, F.col("_copy_keep")).alias("keep_id"),
            F.col("_copy_n").alias("group_size"),
            (kept & (F.col("_copy_row") == 1)).alias("kept"),
            F.col("_copy_digest").alias("text_sha256"),
        ),
    ).drop("_copy_digest", "_copy_salt", "_copy_keep", "_copy_n", "_copy_length", "_copy_row")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with their columns."""
    return mark_copies(docs, id_col, text_col, "_copies").filter("_copies.kept").select(*docs.columns)
