"""Product suggestions against every customer held against every rule."""

import random

from pyspark.sql import functions as F

from tillroll.operators import recommend
from tillroll.plans import mine

RULE = "antecedent array<string>, consequent array<string>, lift double, confidence double"


def plain_suggestions(bought, rules):
    out = {}
    for customer, items in bought.items():
        for antecedent, consequent, lift, confidence in rules:
            if set(antecedent) <= items:
                for item in set(consequent) - items:
                    n, best, sure = out.get((customer, item), (0, 0.0, 0.0))
                    out[customer, item] = (n + 1, max(best, lift), max(sure, confidence))
    return out


def test_suggestions_match_plain_search(spark):
    rng = random.Random(4)
    items = [f"ITEM {i}" for i in range(12)]
    # One account buys far more often than the others; names differ in case and white space, and some are missing.
    lines = [(rng.choice([1, 1, 1, *range(2, 40)]), rng.choice([None, *items])) for _ in range(400)]
    typed = [(c, d if d is None or k % 3 else f" {d.lower()}\t") for k, (c, d) in enumerate(lines)]
    rules = []
    for _ in range(60):
        picked = rng.sample([*items, "NEVER SOLD"], rng.randint(2, 5))
        cut = rng.randint(1, len(picked) - 1)
        rules.append((sorted(picked[:cut]), sorted(picked[cut:]), rng.random() * 9, rng.random()))
    bought = {}
    for customer, item in lines:
        if item:
            bought.setdefault(customer, set()).add(item)
    owned = recommend.purchases(spark.createDataFrame(typed, "customer_id long, description string"))
    got = recommend.suggest_products(owned, spark.createDataFrame(rules, RULE)).collect()
    assert {(r.customer_id, r["item"]): (r.rules, r.lift, r.confidence) for r in got} == plain_suggestions(bought, rules)
    assert len(got) > 100


def test_without_rules_or_purchases(spark):
    owned = spark.createDataFrame([(1, "A")], "customer_id long, item string")
    rules = spark.createDataFrame([(["A"], ["B"], 2.0, 0.5)], RULE)
    assert recommend.suggest_products(owned, rules.limit(0)).count() == 0
    assert recommend.suggest_products(owned.limit(0), rules).count() == 0
    assert [tuple(r) for r in recommend.suggest_products(owned, rules).collect()] == [(1, "B", 1, 2.0, 0.5)]


def test_purchases_are_read_once(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(text):
        read.add(1)
        return text

    bought = [(1, "A"), (1, "B"), (2, "A"), (2, "C"), (3, "D")]
    owned = spark.createDataFrame(bought, "customer_id long, item string").coalesce(1)
    rules = spark.createDataFrame([(["A"], ["C"], 2.0, 0.5), (["A", "B"], ["C"], 3.0, 0.4)], RULE)
    got = recommend.suggest_products(owned.withColumn("item", seen.asNondeterministic()("item")), rules)
    assert [tuple(r) for r in got.collect()] == [(1, "C", 2, 3.0, 0.5)]
    assert read.value == len(bought)


def test_lines_are_cleaned_once(spark, small_tables, monkeypatch):
    cleaned = []
    clean_lines = mine.clean_lines
    monkeypatch.setattr(mine, "clean_lines", lambda *args: cleaned.append(args) or clean_lines(*args))
    mine.recommend_products(spark, small_tables)
    assert len(cleaned) == 1
