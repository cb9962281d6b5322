"""Baskets: the distinct normalised items of each invoice, and their statistics.

An invoice is small (its lines), so grouping lines by invoice and collecting
the distinct items never builds a large group, even for an account that
holds a large share of all lines: that account's lines spread over many
invoices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_item
from tillroll.operators.ranking import ordinal_rank
from tillroll.session import materialize

ACCOUNT_PARTS = 8  # parts over which the lines of one customer are spread


def with_items(lines: DataFrame, col: str = "description") -> DataFrame:
    """Lines with a non-null description, plus ``item`` = the normalised name."""
    return lines.filter(F.col(col).isNotNull()).withColumn("item", normalize_item(col))


def attach_segments(lines: DataFrame, labels: DataFrame, label: str = "segment") -> DataFrame:
    """Lines of labelled customers only, with their label (a many-to-one join).

    One account can hold a large share of all lines, so every customer's lines
    are spread by invoice over ``ACCOUNT_PARTS`` parts, and the label table is
    repeated for each.  The join hashes the labels, so no task sorts its lines.
    """
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(ACCOUNT_PARTS - 1).cast("long")))
    repeated = labels.filter(F.col(label).isNotNull()).select("customer_id", label, parts.alias("_part"))
    spread = lines.withColumn("_part", F.pmod(F.xxhash64("invoice_no"), F.lit(ACCOUNT_PARTS).cast("long")))
    return spread.join(repeated.hint("shuffle_hash"), ["customer_id", "_part"]).drop("_part")


def baskets(lines: DataFrame, min_items: int = 2, by: Sequence[str] = (), more: Sequence[Column] = ()) -> DataFrame:
    """One row per invoice with at least ``min_items`` distinct items, sorted by code point.

    ``more`` are further aggregates over the invoice's lines.
    """
    items = with_items(lines)
    grouped = items.groupBy(*by, "invoice_no").agg(F.array_sort(F.collect_set("item")).alias("items"), *more)
    return grouped.withColumn("n_items", F.size("items").cast("long")).filter(
        F.col("n_items") >= min_items
    )


def basket_items(bsk: DataFrame) -> DataFrame:
    """Long form (invoice_no, item) with the item's 0-based position in the vocabulary."""
    long = bsk.select("invoice_no", F.explode("items").alias("item"))
    vocab = ordinal_rank(long.select("item").distinct(), ["item"], "pos")
    return long.join(vocab, "item").select(
        "invoice_no", "item", (F.col("pos") - 1).cast("long").alias("item_index")
    )


def basket_stats(lines: DataFrame, by: str, overall: str) -> DataFrame:
    """lines, invoices, items, baskets and basket vocabulary per value of ``by``, and of all lines as ``overall``.

    The lines are read once, into one stored row per group and invoice; an
    invoice with lines in several groups is put together for the overall figures.
    """
    groups = materialize(baskets(lines, 1, [by], [F.count(F.lit(1)).alias("lines")]).drop("n_items"))
    whole = groups.groupBy("invoice_no").agg(
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"), F.sum("lines").alias("lines")
    )
    # What counts once per invoice is added up at its first item.
    each = groups.unionByName(whole.withColumn(by, F.lit(overall))).select(
        by, "invoice_no", "lines", (F.size("items") >= 2).alias("in_basket"), F.posexplode("items").alias("pos", "item")
    )
    first = F.col("pos") == 0
    per_item = each.groupBy(by, "item").agg(
        F.sum(F.when(first, F.col("lines")).otherwise(0)).alias("lines"),
        F.count_if(first & F.col("invoice_no").isNotNull()).alias("invoices"),
        F.count_if(first & F.col("in_basket")).alias("baskets"),
        F.max("in_basket").alias("in_basket"),
    )
    return per_item.groupBy(by).agg(
        F.sum("lines").alias("lines"),
        F.sum("invoices").alias("invoices"),
        F.count(F.lit(1)).alias("items"),
        F.sum("baskets").alias("baskets"),
        F.count_if("in_basket").alias("basket_vocabulary"),
    )
