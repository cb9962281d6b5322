"""Itemsets and rules on baskets rebuilt from published supports, and threshold edges."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tillroll.functions.text import WHITE_SPACE_CLASS, normalize_item
from tillroll.operators import baskets

G, P, R = "GREEN REGENCY TEACUP AND SAUCER", "PINK REGENCY TEACUP AND SAUCER", "ROSES REGENCY TEACUP AND SAUCER"


def _baskets(spark, groups):
    """Each basket gets two filler items of its own, so none has a single item."""
    rows, i = [], 0
    for items, count in groups:
        for _ in range(count):
            rows.append((f"inv{i}", sorted([*items, f"FILLER {i} A", f"FILLER {i} B"])))
            i += 1
    return spark.createDataFrame(rows, "invoice_no string, items array<string>")


def test_labels_cut_long_items(spark):
    long_name = "X" * 40
    df = spark.createDataFrame([([long_name, "B"],)], "items array<string>")
    from tillroll.functions.text import itemset_label

    assert df.select(itemset_label("items").alias("l")).first().l == "B & " + "X" * 30 + ".."


def test_item_names_lose_exactly_the_white_space_at_their_ends(spark):
    chars = [chr(c) for c in (*range(1, 0xD800), *range(0xE000, 0x10000))]
    df = spark.createDataFrame([(c, f"{c}a{c}b{c} ") for c in chars], "c string, name string")
    spaces = F.col("c").rlike(f"^{WHITE_SPACE_CLASS}$")
    whole = F.upper(F.when(spaces, F.concat(F.lit("a"), "c", F.lit("b"))).otherwise(F.concat("c", F.lit("a"), "c", F.lit("b"), "c")))
    assert df.filter(normalize_item("name") != whole).count() == 0
    # Trimming needs no regular expression, which would cost more than reading the lines.
    assert "regexp" not in df.select(normalize_item("name"))._jdf.queryExecution().toString()


def test_lines_of_one_large_account_are_spread_over_tasks(spark):
    lines = [(f"inv{i}", 1 if i % 5 else i, f"ITEM {i}") for i in range(400)] + [("none", None, "ITEM")]
    labels = [(1, "Loyal"), (5, "Lost"), (5, "At Risk"), (10, None), (None, "Lost")]
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = baskets.attach_segments(
            spark.createDataFrame(lines, "invoice_no string, customer_id long, description string"),
            spark.createDataFrame(labels, "customer_id long, segment string"),
        )
        rows = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(1, f"inv{i}", "Loyal") for i in range(400) if i % 5] + [(5, "inv5", "At Risk"), (5, "inv5", "Lost")]
    assert sorted((r.customer_id, r.invoice_no, r.segment) for r in rows) == sorted(want)
    assert len({r.task for r in rows if r.customer_id == 1}) > 1
