"""Basket figures per scope, with repeated, unnamed and unnumbered lines."""

from pyspark.sql import functions as F

from tillroll.operators import baskets as bk

LINES = [
    ("A", "1", "cup"),
    ("A", "1", " CUP\t"),
    ("A", "1", "plate"),
    ("A", "2", "bowl"),
    ("A", "2", None),
    ("A", "3", None),
    ("B", "2", "spoon"),  # together with A's bowl this is a basket overall, but in neither group
    ("B", None, "cup"),
    ("B", None, "fork"),
    ("C", "4", ""),
]
COLUMNS = ("lines", "invoices", "items", "baskets", "basket_vocabulary")


def test_figures_overall_and_per_group(spark):
    lines = spark.createDataFrame(LINES, "kind string, invoice_no string, description string")
    stats = bk.basket_stats(lines, "kind", "All")
    assert {r.kind: tuple(r[c] for c in COLUMNS) for r in stats.collect()} == {
        "All": (8, 3, 6, 3, 5),
        "A": (4, 2, 3, 1, 2),
        "B": (3, 1, 3, 1, 2),
        "C": (1, 1, 1, 0, 0),
    }


def test_lines_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    lines = spark.createDataFrame(LINES, "kind string, invoice_no string, description string").coalesce(1)
    named = lines.withColumn("description", seen.asNondeterministic()("description"))
    assert bk.basket_stats(named, "kind", "All").count() == 4
    assert read.value == len(LINES)
