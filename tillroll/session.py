"""Session-level settings the jobs rely on: checkpoint and output folders.

Iterative jobs (k-means restarts, k-medoids rounds, DBSCAN component
linking) cut their lineage with reliable ``checkpoint()`` calls, and stage
jobs write tables.  Both go under the shared folder the cluster names in
``spark.checkpoint.dir``; the library never picks a machine-local folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "tillroll.warehouse.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is set."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for stage tables: ``tillroll.warehouse.dir`` or one under the checkpoint dir."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/tillroll-warehouse"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rounds(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a table in the checkpoint folder, for loops of many rounds.

    Unlike a checkpoint, the table does not carry the constraints that Spark
    derived from its plan; these pile up over rounds until planning takes minutes.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/round-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, steps: Sequence[Callable]) -> list:
    """Results of independent steps, in order, whose Spark jobs run at the same time.

    Steps of many short jobs leave most cores waiting when they run one after another.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        return [f.result() for f in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def one_row(df: DataFrame):
    """The single row of a one-row aggregate, fetched once.

    Fence bounds, snapshots, quartile edges and row counts are a handful of
    values; fetching them once and using them as literals keeps the later
    plans flat and lets the literal bounds reach the Parquet scan as pushed
    filters, where nested scalar subqueries would re-run their inputs.
    """
    rows = df.take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    return rows[0]
