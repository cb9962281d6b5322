"""Cleaning, RFM metrics and quartile scores on small hand-built tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, rfm
from tillroll.schemas import INVOICE_LINES


def ts(s):
    return dt.datetime.fromisoformat(s)


# Made-up invoice lines: a duplicate line, a cancellation, zero quantity,
# zero price, a null customer, a null country and a null description.
F1 = [
    ("1001", "A", " red mug ", 1, "2011-12-01 09:00:00", 1.0, 1, "Home"),
    ("1001", "B", "BLUE MUG", 2, "2011-12-01 09:00:00", 2.0, 1, "Home"),
    ("1001", "B", "BLUE MUG", 2, "2011-12-01 09:00:00", 2.0, 1, "Home"),
    ("1002", "A", "RED MUG", 3, "2011-12-08 15:00:00", 3.0, 1, "Home"),
    ("1003", "C", None, 3, "2011-11-30 12:50:00", 3.0, 2, "Abroad"),
    ("1004", "A", "RED MUG", 4, "2011-12-09 12:50:00", 4.0, 3, None),
    ("1004", "B", "BLUE MUG", 4, "2011-12-09 12:50:00", 4.0, 3, None),
    ("1005", "D", "LAMP", 5, "2011-12-05 10:00:00", 9.0, 4, "Home"),
    ("1006", "E", "RUG", 100, "2011-12-05 11:00:00", 20.0, 4, "Home"),
    ("1007", "E", "RUG", 120, "2011-12-05 12:00:00", 20.0, 4, "Home"),
    ("1008", "A", "RED MUG", 1, "2011-12-06 10:00:00", 1.0, None, "Home"),
    ("C1009", "A", "RED MUG", -1, "2011-12-06 11:00:00", 1.0, 1, "Home"),
    ("1010", "A", "RED MUG", 0, "2011-12-06 12:00:00", 1.0, 2, "Abroad"),
    ("1011", "A", "RED MUG", 1, "2011-12-06 13:00:00", 0.0, 2, "Abroad"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(*r[:4], ts(r[4]), r[5], r[6], r[7], ts(r[4]), "f1.xlsx") for r in F1]
    return spark.createDataFrame(rows, INVOICE_LINES)


def test_funnel(raw):
    rows = cleaning.cleaning_funnel(raw).orderBy("step").collect()
    assert [r.rows_left for r in rows] == [14, 13, 12, 11, 10, 8, 7]
    assert rows[0].rows_removed == 0 and rows[6].rows_removed == 1


def test_fences_are_sequential(raw):
    rows = {r.column_name: r for r in cleaning.outlier_fences(raw).collect()}
    assert (rows["quantity"].lower, rows["quantity"].upper) == (-1.5, 8.5)
    assert (rows["unit_price"].lower, rows["unit_price"].upper) == (-1.0, 7.0)
    clean = cleaning.clean_transactions(raw)
    assert "1005" not in {r.invoice_no for r in clean.collect()}


def test_rfm_metrics(raw):
    clean = cleaning.clean_transactions(raw)
    got = {r.customer_id: (r.recency, r.frequency, r.monetary) for r in rfm.rfm_metrics(clean).collect()}
    assert got[1] == (1, 2, 18.0)
    assert got[2] == (10, 1, 9.0)
    assert got[3] == (1, 1, 32.0)


def test_baskets(raw):
    clean = cleaning.clean_transactions(raw)
    got = sorted((r.invoice_no, tuple(r.items)) for r in baskets.baskets(clean).collect())
    assert got == [("1001", ("BLUE MUG", "RED MUG")), ("1004", ("BLUE MUG", "RED MUG"))]


def test_quartile_scores(spark):
    base = [(1, 1, 9, 900.0), (2, 5, 5, 500.0), (3, 20, 1, 300.0), (4, 40, 1, 100.0), (5, 90, 1, 100.0), (6, 300, 1, 50.0)]
    df = spark.createDataFrame(base, "customer_id long, recency long, frequency long, monetary double")
    out = rfm.rfm_segments(rfm.rfm_scores(df)).collect()
    got = {r.customer_id: (r.rfm_code, r.rfm_score, r.segment) for r in out}
    assert got == {
        1: ("444", 12, "Champions"),
        2: ("444", 12, "Champions"),
        3: ("313", 7, "Loyal Customers"),
        4: ("211", 4, "Lost Customers"),
        5: ("122", 5, "At Risk"),
        6: ("131", 5, "At Risk"),
    }


def test_single_customer_scores_one(spark):
    df = spark.createDataFrame([(7, 3, 2, 10.0)], "customer_id long, recency long, frequency long, monetary double")
    row = rfm.rfm_scores(df).first()
    assert (row.f_score, row.m_score) == (1, 1)


def test_nan_price_is_not_positive(spark):
    df = spark.createDataFrame([(float("nan"),), (1.0,), (0.0,)], "p double")
    assert df.filter(cleaning.is_positive("p")).count() == 1
