"""Relational helpers and stage files."""

import tempfile

from pyspark.sql import types as T

from tillroll.operators import relational as rel
from tillroll.sources.stage_io import read_stage, write_rules, write_stage
from tillroll.sources.tables import write_table


def test_slice_keeps_nulls_under_inequality(spark):
    df = spark.createDataFrame([("UK", 1), ("FR", 2), (None, 3)], "country string, v long")
    assert sorted(r.v for r in rel.slice_by(df, "country", "UK", negate=True).collect()) == [2, 3]
    assert [r.v for r in rel.slice_by(df, "country", "UK").collect()] == [1]


def test_lookup_domain_members(spark):
    df = spark.createDataFrame([(0, 5), (2, 7)], "cluster long, n long")
    named = rel.map_lookup(df, "cluster", {0: "Champions", 1: "At Risk"}, "label")
    assert {r.cluster: r.label for r in named.collect()} == {0: "Champions", 2: None}
    domain = spark.createDataFrame([(0,), (1,), (2,)], "cluster long")
    full = rel.complete_domain(df, domain, "cluster", {"n": 0})
    assert sorted((r.cluster, r.n) for r in full.collect()) == [(0, 5), (1, 0), (2, 7)]
    keys = spark.createDataFrame([(2,), (2,)], "cluster long")
    assert [r.n for r in rel.keep_members(df, "cluster", keys).collect()] == [7]


def test_sample_is_exact_and_stable(spark):
    df = spark.range(1000).withColumnRenamed("id", "customer_id")
    a = [r.customer_id for r in rel.sample_rows(df.repartition(7), "customer_id", 200).collect()]
    b = [r.customer_id for r in rel.sample_rows(df.repartition(3), "customer_id", 200).collect()]
    assert len(set(a)) == 200 and a == b


def test_minmax_constant_column(spark):
    df = spark.createDataFrame([(1.0, 3.0), (3.0, 3.0)], "a double, b double")
    rows = rel.minmax_scale(df, ["a", "b"]).collect()
    assert sorted(r.a for r in rows) == [0.0, 1.0] and {r.b for r in rows} == {0.0}


def test_csv_round_trip_with_float_ids_and_arrays(spark):
    schema = T.StructType(
        [
            T.StructField("customer_id", T.LongType()),
            T.StructField("items", T.ArrayType(T.StringType())),
            T.StructField("segment", T.StringType()),
        ]
    )
    df = spark.createDataFrame([(14001, ["A", "B, 'C'"], "At Risk"), (None, ["D"], "Lost Customers")], schema)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_stage(df, f"{root}/t", "csv")
    back = read_stage(spark, f"{root}/t", schema, fmt="csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert write_rules(df, f"{root}/rules", by="segment") is True
    assert write_rules(df.limit(0), f"{root}/none") is False


def test_rewriting_with_no_rows_leaves_an_empty_table(spark, tmp_path):
    rules = spark.createDataFrame([("a", 1.5), ("b", 2.0)], "segment string, lift double")
    path = str(tmp_path / "rules")
    assert write_table(rules, path, ("segment",)).count() == 2
    again = write_table(rules.limit(0), path, ("segment",))
    assert again.count() == 0 and set(again.columns) == {"segment", "lift"}
