"""Sheet export parsing, and ranks that do not depend on partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.ranking import ordinal_rank
from tillroll.schemas import EXPORT_ROWS
from tillroll.sources.sheets import parse_exports

# Made-up export rows, with typical typing faults.
ROWS = [
    ("f.xlsx", 2, "100", "A1", "MUG", "6", "12/3/2023 8:30", "1.25", "14001.0", "United Kingdom"),
    ("f.xlsx", 3, "100", "A1", "MUG", "6.0", "2023-12-03 08:30:00", "1,25", "14001", ""),
    ("f.xlsx", 4, "100", "A1", " ", " 2 ", "45262.385417", "3", "", "France"),
    ("f.xlsx", 5, "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"),
    ("f.xlsx", 6, "101", "B2", "LAMP", "n/a", "12/3/2023 8:30", "1.0", "14002.0", "Spain"),
    ("f.xlsx", 7, "101", "B2", "LAMP", "1", "31/02/2024 10:00", "1.0", "14002.0", "Spain"),
    ("f.xlsx", 8, "101", "B2", "LAMP", "1", "#VALUE!", "1.0", "14002.0", "Spain"),
    ("f.xlsx", 9, "101", "B2", "LAMP", "1", "12/3/2023 8:30", "", "14002.0", "Spain"),
    ("f.xlsx", 10, "101", "B2", "LAMP", "1.5", "12/3/2023 8:30", "2.0", "14002.0", "Spain"),
]


def test_parse_exports(spark):
    typed, quarantine = parse_exports(spark.createDataFrame(ROWS, EXPORT_ROWS))
    got = {r.row_num: r for r in typed.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].invoice_ts == dt.datetime(2023, 12, 3, 8, 30) and got[2].customer_id == 14001
    assert got[3].unit_price == 1.25 and got[3].country is None
    assert got[4].invoice_ts == dt.datetime(2023, 12, 2, 9, 15) and got[4].customer_id is None
    assert got[4].description is None and got[4].quantity == 2
    reasons = {r.row_num: r.reason for r in quarantine.collect()}
    assert reasons == {5: "header", 6: "bad_quantity", 7: "bad_date", 8: "bad_date", 9: "bad_price", 10: "bad_quantity"}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=5), min_size=1, max_size=60), st.integers(min_value=1, max_value=7))
def test_ordinal_rank_matches_row_number(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v long").repartition(parts)
    got = {r.id: r.rank for r in ordinal_rank(df, ["v", "id"], "rank", partitions=parts).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy("v", "id"))).collect()}
    assert got == want
