"""Monthly segments against the customer table built from each month's lines alone."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tillroll.operators import migration, rfm

LINE = "customer_id long, invoice_no string, invoice_ts timestamp_ntz, line_total double"


def made_up_lines(spark):
    rng, start, rows = random.Random(8), datetime(2024, 1, 1), []
    for n in range(500):
        day = rng.choice([d for d in range(200) if not 60 <= d < 91])  # nobody buys in March
        rows += [(rng.choice([7, 7, *range(1, 60)]), f"{n % 350}", start + timedelta(days=day, minutes=rng.randrange(1440)), rng.choice([0.1, 0.2, 0.3, 5.55]))] * rng.randint(1, 3)
    return spark.createDataFrame(rows, LINE)


def test_each_month_is_scored_as_if_it_were_the_last(spark):
    lines = made_up_lines(spark)
    got = {}
    for r in migration.monthly_segments(lines).collect():
        got.setdefault(r.month, {})[r.customer_id] = r.segment
    assert sorted(got) == ["2024-01", "2024-02", "2024-04", "2024-05", "2024-06", "2024-07"]
    for month, segments in got.items():
        until = lines.filter(F.date_format("invoice_ts", "yyyy-MM") <= month)
        assert segments == {r.customer_id: r.segment for r in rfm.rfm_customers(until).collect()}, month


def test_moves_add_up(spark):
    lines = made_up_lines(spark)
    segments = {(r.month, r.customer_id): r.segment for r in migration.monthly_segments(lines).collect()}
    months = sorted({m for m, _ in segments})
    expected = {}
    for (month, customer), segment in segments.items():
        k = months.index(month)
        before = segments.get((months[k - 1], customer), "New") if k else "New"
        expected[month, before, segment] = expected.get((month, before, segment), 0) + 1
    rows = migration.segment_migration(lines).collect()
    assert {(r.month, r.from_segment, r.to_segment): r.customers for r in rows} == expected
    for r in rows:
        left = sum(n for (m, before, _), n in expected.items() if (m, before) == (r.month, r.from_segment))
        assert abs(r.share - 100 * r.customers / left) < 1e-9
    assert migration.segment_migration(lines.limit(0)).count() == 0


def test_equal_spends_tie(spark):
    # 0.1 + 0.2 and 0.3 differ as doubles, but not as money.
    at = datetime(2024, 1, 1)
    rows = [(2, "a", at, 0.1), (2, "b", at, 0.2), (1, "c", at, 0.3)]
    spent = {r.customer_id: r.monetary for r in rfm.rfm_metrics(spark.createDataFrame(rows, LINE)).collect()}
    assert spent == {1: 0.3, 2: 0.3}
