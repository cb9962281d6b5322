"""Large, degenerate and malformed inputs: ranks, rules, dates, few classes, few points, empty streams."""

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from tillroll.operators import reduction
from tillroll.operators.ranking import ordinal_rank
from tillroll.plans import mine
from tillroll.schemas import EXPORT_ROWS, INVOICE_LINES
from tillroll.sources.sheets import parse_exports
from tillroll.streaming.lines import daily_revenue


def test_ranks_are_complete_beyond_the_range_sample(spark):
    n = 400_000
    df = spark.range(n).select(
        "id", F.pmod(F.xxhash64("id"), F.lit(5000)).alias("v"), F.repeat(F.lit("x"), 20).alias("extra")
    ).repartition(16)
    ranked = ordinal_rank(df, ["v", "id"], "rank", partitions=16)
    s = ranked.agg(F.count("*").alias("n"), F.count_distinct("rank").alias("d"), F.min("rank").alias("lo"), F.max("rank").alias("hi")).first()
    assert (s.n, s.d, s.lo, s.hi) == (n, n, 1, n)
    # Ascending: every row's value is at least the value of the row one rank before.
    prev = ranked.select((F.col("rank") + 1).alias("rank"), F.col("v").alias("pv"))
    assert ranked.join(prev, "rank").filter("pv > v").count() == 0


def test_day_serials_out_of_range_are_quarantined(spark):
    # Made-up rows with impossible day serials.
    rows = [("f", i, "1", "A", "MUG", "1", d, "1.0", "", "") for i, d in enumerate(["1000000000", "9" * 20, "45262"])]
    typed, bad = parse_exports(spark.createDataFrame(rows, EXPORT_ROWS))
    assert [r.row_num for r in typed.collect()] == [2]
    assert {r.reason for r in bad.collect()} == {"bad_date"}


def test_two_classes_leave_the_second_axis_null(spark):
    df = spark.createDataFrame([(0.0, 1.0, "a"), (1.0, 0.0, "a"), (5.0, 6.0, "b"), (6.0, 5.5, "b")], "x double, y double, c string")
    out = reduction.fit_lda(df, ["x", "y"], "c").transform(df, 2).collect()
    assert all(r.ld1 is not None and r.ld2 is None for r in out)


def test_stream_without_eligible_lines(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame([], INVOICE_LINES).write.parquet(f"{root}/in")
    assert daily_revenue(spark, f"{root}/in", f"{root}/state", f"{root}/ckpt").count() == 0


def test_export_codes_lose_outer_white_space(spark):
    # A made-up row typed with stray blanks; description and country stay as typed.
    rows = [("f", 2, " 100 ", "A1\t", " MUG ", "1", "45262", "1.0", " 7 ", "France ")]
    line = parse_exports(spark.createDataFrame(rows, EXPORT_ROWS))[0].first()
    assert (line.invoice_no, line.stock_code, line.description, line.customer_id, line.country) == ("100", "A1", " MUG ", 7, "France ")


def test_no_rule_table_without_rules(spark, tmp_path):
    at = datetime(2024, 1, 1)
    line = lambda i, item: (str(i), item, item, 1, at, 1.0, i, "France", at, "f")
    many = [line(i, item) for i in range(40) for item in (("A", "B") if i < 10 else (f"C {i}", f"D {i}"))]
    for name, rows in (("one", [line(0, "ALONE")]), ("many", many)):
        spark.createDataFrame(rows, INVOICE_LINES).write.parquet(str(tmp_path / name / "invoice_lines.parquet"))
    out = tmp_path / "out"
    assert mine.mine_global_rules(spark, str(tmp_path / "one"), str(out)).count() == 0
    assert not (out / "rules_global").exists()
    assert mine.mine_global_rules(spark, str(tmp_path / "many"), str(out)).count() > 0
    # What an earlier run found does not stay beside a run without rules.
    assert mine.mine_global_rules(spark, str(tmp_path / "one"), str(out)).count() == 0
    assert spark.read.parquet(str(out / "rules_global")).count() == 0
