"""Shared stage inputs: the chains every job starts from.

Each builder reads the input tables under ``tables_dir`` and returns a lazy
DataFrame, so Catalyst sees the whole chain, prunes columns down to the scan
and pushes the validity filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_transactions
from tillroll.operators.rfm import rfm_customers
from tillroll.sources.tables import read_table


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "invoice_lines")


def clean_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_transactions(raw_lines(spark, tables_dir))


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The RFM customer table (one row per customer)."""
    return rfm_customers(clean_lines(spark, tables_dir))


def segment_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_params")


def segment_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "segment_actions")
