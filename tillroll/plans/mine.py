"""Mine stage jobs: baskets, frequent itemsets and association rules.

Global mining uses every basket.  Segment mining splits baskets by the
customer's RFM segment (standing in for a cluster label) and mines each
segment with its own support and lift from ``segment_params``; a segment
that yields itemsets but no rule is mined once more at a lower support.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets as bk
from tillroll.operators import recommend
from tillroll.operators import rules as rl
from tillroll.plans.cluster import final_table
from tillroll.plans.inputs import clean_lines, customers, segment_actions, segment_params
from tillroll.plans.sql_common import RFM_CTE, with_ctes
from tillroll.session import materialize, warehouse_dir
from tillroll.sources.tables import write_found, write_table

GLOBAL_MIN_SUPPORT = 0.02
GLOBAL_MIN_LIFT = 1.5
SEGMENT_RULE_COLUMNS = ("segment", *rl.RULE_COLUMNS, "used_fallback")


def basket_table(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Baskets of the clean lines; a job that has these already gives them as ``clean``.

    Every clean line's customer is in the customer table, which is built from
    the same lines, so restricting to scored customers needs no join.
    """
    return bk.baskets(clean_lines(spark, tables_dir) if clean is None else clean)


def labelled_lines(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Clean lines with the customer's segment; unlabelled lines are dropped."""
    clean = clean_lines(spark, tables_dir) if clean is None else clean
    return bk.attach_segments(clean, customers(spark, tables_dir), "segment")


def baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return basket_table(spark, tables_dir)


def basket_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bk.basket_items(basket_table(spark, tables_dir))


def basket_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scope 'All' and each of the four segments, empty segments with zeros."""
    labelled = materialize(labelled_lines(spark, tables_dir).select("segment", "invoice_no", "description"))
    stats = bk.basket_stats(labelled.withColumnRenamed("segment", "scope"), "scope", "All")
    scopes = spark.createDataFrame(
        [("All", 0), ("Champions", 1), ("Loyal Customers", 2), ("At Risk", 3), ("Lost Customers", 4)],
        "scope string, _order long",
    )
    out = scopes.join(stats, "scope", "left").orderBy("_order")
    return out.select(
        "scope",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ("lines", "invoices", "items", "baskets", "basket_vocabulary")
        ],
    )


def global_itemsets(
    spark: SparkSession, tables_dir: str, min_support: float = GLOBAL_MIN_SUPPORT, clean: DataFrame | None = None
):
    """(itemsets, N): the frequent itemsets of all baskets, stored once, and the basket count."""
    bsk = materialize(basket_table(spark, tables_dir, clean))
    n = bsk.count()
    return materialize(rl.frequent_itemsets(bsk, min_support, n)), n


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    itemsets, _ = global_itemsets(spark, tables_dir)
    return itemsets


def global_rules(spark: SparkSession, tables_dir: str, clean: DataFrame | None = None) -> DataFrame:
    itemsets, n = global_itemsets(spark, tables_dir, clean=clean)
    return rl.association_rules(itemsets, n, GLOBAL_MIN_LIFT).select(*rl.RULE_COLUMNS)


def mine_global_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the global rule table (itemsets as arrays); nothing is written when there is no rule."""
    root = out_dir or warehouse_dir(spark)
    return write_found(global_rules(spark, tables_dir), f"{root}/rules_global").select(*rl.RULE_COLUMNS)


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products that each customer has not bought yet and the global rules suggest."""
    clean = clean_lines(spark, tables_dir)
    return recommend.suggest_products(recommend.purchases(clean), global_rules(spark, tables_dir, clean))


def segment_mining(
    spark: SparkSession, tables_dir: str, clean: DataFrame | None = None
) -> tuple[DataFrame, list[dict]]:
    """Rules of every segment, and per segment the first-pass itemset count, rule count and retry flag.

    The loop runs over the rows of ``segment_params`` (one per segment); each
    pass is a distributed FP-growth over that segment's stored baskets.
    """
    params = segment_params(spark, tables_dir).orderBy("segment_order").collect()
    return segment_mining_of(spark, labelled_lines(spark, tables_dir, clean), params)


def segment_mining_of(spark: SparkSession, labelled: DataFrame, params: list) -> tuple[DataFrame, list[dict]]:
    """Segment mining over lines carrying a ``segment`` column, one pass per row of ``params``."""
    seg_baskets = materialize(bk.baskets(labelled, 2, ["segment"]))
    sizes = {r["segment"]: r["n"] for r in seg_baskets.groupBy("segment").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts: list[DataFrame] = []
    report: list[dict] = []
    for p in params:
        seg = p["segment"]
        n = sizes.get(seg, 0)
        bsk = seg_baskets.filter(F.col("segment") == F.lit(seg))
        itemsets = materialize(rl.frequent_itemsets(bsk, p["min_support"], n))
        n_itemsets = itemsets.count()
        if not n_itemsets:
            report.append({"segment": seg, "itemsets": 0, "rules": 0, "used_fallback": False})
            continue
        rules = materialize(rl.association_rules(itemsets, n, p["min_lift"]).select(*rl.RULE_COLUMNS))
        n_rules = rules.count()
        used_fallback = n_rules == 0
        if used_fallback:
            retry = materialize(rl.frequent_itemsets(bsk, p["min_support"] * p["fallback_factor"], n))
            rules = materialize(rl.association_rules(retry, n, p["fallback_min_lift"]).select(*rl.RULE_COLUMNS))
            n_rules = rules.count()
        report.append({"segment": seg, "itemsets": n_itemsets, "rules": n_rules, "used_fallback": used_fallback})
        parts.append(
            rules.select(F.lit(seg).alias("segment"), *rl.RULE_COLUMNS, F.lit(used_fallback).alias("used_fallback"))
        )
    out = parts[0] if parts else _empty_segment_rules(spark)
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, report


def _empty_segment_rules(spark: SparkSession) -> DataFrame:
    schema = (
        "segment string, antecedent array<string>, consequent array<string>, "
        + ", ".join(f"{m} double" for m in rl.RULE_MEASURES)
        + ", antecedent_label string, consequent_label string, used_fallback boolean"
    )
    return spark.createDataFrame([], schema)


def mine_segment_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rules partitioned by segment; a segment without rules gets no partition."""
    rules, _ = segment_mining(spark, tables_dir)
    root = out_dir or warehouse_dir(spark)
    return write_table(rules, f"{root}/rules_by_segment", ("segment",)).select(*SEGMENT_RULE_COLUMNS)


def rules_summary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five strongest rules of each segment as one table."""
    rules, _ = segment_mining(spark, tables_dir)
    root = out_dir or warehouse_dir(spark)
    return write_table(rl.rules_summary(rules, 5), f"{root}/rules_summary")


def segment_rules_summary_by_cluster(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The five strongest rules of each named k-means cluster.

    Customers are split by cluster name instead of RFM segment.  The names,
    all rules (partitioned by name) and the summary are written as tables.
    """
    root = f"{out_dir or warehouse_dir(spark)}/rules_by_cluster"
    names = write_table(final_table(spark, tables_dir).select("customer_id", "cluster_label"), f"{root}/customers")
    labelled = bk.attach_segments(clean_lines(spark, tables_dir), names.withColumnRenamed("cluster_label", "segment"), "segment")
    found, _ = segment_mining_of(spark, labelled, segment_params(spark, tables_dir).orderBy("segment_order").collect())
    rules = write_table(found.withColumnRenamed("segment", "cluster_label"), f"{root}/rules", ("cluster_label",))
    best = rl.top_rules_by_segment(rules, 5, "cluster_label").select(
        "cluster_label", "rank", "antecedent", "consequent", "antecedent_label", "consequent_label",
        "support", "confidence", "lift", "used_fallback",
    )
    return write_table(best, f"{root}/summary")


def top_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.top_rules(global_rules(spark, tables_dir), 15)


def pair_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.pair_rules(global_rules(spark, tables_dir))


def lift_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.lift_matrix(rl.pair_rules(global_rules(spark, tables_dir)), 10)


def rule_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.rule_graph(global_rules(spark, tables_dir), 20)


def top_rule_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rl.top_rule_items(global_rules(spark, tables_dir), 3)


def rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Itemsets (first pass) and rules, globally and per segment of ``segment_params``."""
    clean = clean_lines(spark, tables_dir)
    itemsets, n = global_itemsets(spark, tables_dir, clean=clean)
    n_itemsets = itemsets.count()
    n_rules = rl.association_rules(itemsets, n, GLOBAL_MIN_LIFT).count() if n_itemsets else 0
    _, report = segment_mining(spark, tables_dir, clean)
    rows = [("All", n_itemsets, n_rules, False)] + [
        (r["segment"], r["itemsets"], r["rules"], r["used_fallback"]) for r in report
    ]
    return spark.createDataFrame(rows, "scope string, itemsets long, rules long, used_fallback boolean")


def cross_sell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment of ``segment_actions``: the strongest rule, or the default offer."""
    rules, _ = segment_mining(spark, tables_dir)
    best = rl.top_rules_by_segment(rules, 1).select("segment", "antecedent_label", "consequent_label", "lift")
    actions = segment_actions(spark, tables_dir)
    joined = actions.join(best, "segment", "left")
    has_rule = F.col("lift").isNotNull()
    return joined.select(
        "segment",
        has_rule.alias("has_rule"),
        "antecedent_label",
        "consequent_label",
        "lift",
        F.when(has_rule, F.lit(None).cast("string")).otherwise(F.col("default_offer")).alias("default_offer"),
    )


# Reference SQL.  Items are normalised as in the Spark code; itemsets are
# found level by level up to five items, which covers these tables (their
# longest frequent itemset at support 0.02 is far shorter).
_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_ITEM = f"upper(regexp_replace(description, '^{_WS}+|{_WS}+$', '', 'g'))"


def _baskets_cte(min_support: float) -> str:
    ms = f"CAST({min_support!r} AS DOUBLE)"
    level = []
    for k in range(3, 6):
        level.append(
            f"""c{k} AS (SELECT DISTINCT list_append(x.s, y.s[1]) AS s FROM f{k - 1} x JOIN f1 y ON y.s[1] > x.s[{k - 1}]),
f{k} AS (SELECT c{k}.s, count(*) AS c FROM c{k} JOIN bsk ON list_has_all(bsk.items, c{k}.s) GROUP BY c{k}.s
        HAVING count(*) / (SELECT n FROM nb) >= {ms})"""
        )
    levels = ",\n".join(level)
    return (
        RFM_CTE
        + f""",
named AS (SELECT invoice_no, customer_id, {_ITEM} AS item FROM clean WHERE description IS NOT NULL),
bsk AS (SELECT invoice_no, list_sort(list(DISTINCT item)) AS items FROM named GROUP BY invoice_no
        HAVING count(DISTINCT item) >= 2),
nb AS (SELECT count(*) AS n FROM bsk),
bitems AS (SELECT invoice_no, unnest(items) AS item FROM bsk),
f1 AS (SELECT [item] AS s, count(*) AS c FROM bitems GROUP BY item HAVING count(*) / (SELECT n FROM nb) >= {ms}),
fi AS (SELECT s[1] AS item FROM f1),
f2 AS (SELECT [a.item, b.item] AS s, count(*) AS c FROM bitems a JOIN bitems b
         ON a.invoice_no = b.invoice_no AND a.item < b.item
       WHERE a.item IN (SELECT item FROM fi) AND b.item IN (SELECT item FROM fi)
       GROUP BY 1 HAVING count(*) / (SELECT n FROM nb) >= {ms}),
{levels},
itemsets AS (SELECT * FROM f1 UNION ALL SELECT * FROM f2 UNION ALL SELECT * FROM f3
             UNION ALL SELECT * FROM f4 UNION ALL SELECT * FROM f5)
"""
    )


def _label(col: str) -> str:
    return (
        f"array_to_string(list_transform(list_sort({col}), lambda x: CASE WHEN length(x) > 30 "
        "THEN substring(x, 1, 30) || '..' ELSE x END), ' & ')"
    )


GLOBAL_RULES_CTE = (
    _baskets_cte(GLOBAL_MIN_SUPPORT)
    + f""",
splits AS (
    SELECT list_filter(s, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS antecedent,
           list_filter(s, lambda x, i: ((m >> (i - 1)) & 1) = 0) AS consequent, c AS n_ac
    FROM (SELECT s, c, unnest(range(1, (1 << len(s)) - 1)) AS m FROM itemsets WHERE len(s) >= 2)
),
counted AS (
    SELECT sp.*, ia.c AS n_a, ic.c AS n_c, (SELECT n FROM nb) AS n
    FROM splits sp JOIN itemsets ia ON ia.s = sp.antecedent JOIN itemsets ic ON ic.s = sp.consequent
),
measured AS (
    SELECT antecedent, consequent, n_a / n AS a, n_c / n AS cs, n_ac / n AS s, n_ac / n_a AS conf,
           (n_ac * CAST(n AS DOUBLE)) / (CAST(n_a AS DOUBLE) * n_c) AS lift
    FROM counted
),
rules AS (
    SELECT antecedent, consequent, a AS antecedent_support, cs AS consequent_support, s AS support,
           conf AS confidence, lift, 1.0 AS representativity, s - a * cs AS leverage,
           CASE WHEN conf = 1 THEN CAST('inf' AS DOUBLE) ELSE (1 - cs) / (1 - conf) END AS conviction,
           CASE WHEN greatest(s * (1 - a), a * (cs - s)) = 0 THEN 0.0
                ELSE (s - a * cs) / greatest(s * (1 - a), a * (cs - s)) END AS zhangs_metric,
           s / (a + cs - s) AS jaccard,
           CASE WHEN cs = 1 THEN 0.0 ELSE (conf - cs) / (1 - cs) END AS certainty,
           (s / a + s / cs) / 2 AS kulczynski,
           {_label("antecedent")} AS antecedent_label, {_label("consequent")} AS consequent_label
    FROM measured WHERE lift >= CAST({GLOBAL_MIN_LIFT!r} AS DOUBLE)
)
"""
)

BASKETS_SQL = with_ctes(
    _baskets_cte(GLOBAL_MIN_SUPPORT),
    "SELECT invoice_no, items, CAST(len(items) AS BIGINT) AS n_items FROM bsk",
)

BASKET_ITEMS_SQL = with_ctes(
    _baskets_cte(GLOBAL_MIN_SUPPORT),
    """
, vocab AS (SELECT item, CAST(row_number() OVER (ORDER BY item) - 1 AS BIGINT) AS item_index
            FROM (SELECT DISTINCT item FROM bitems))
SELECT b.invoice_no, b.item, v.item_index FROM bitems b JOIN vocab v USING (item)
""",
)

BASKET_STATS_SQL = with_ctes(
    _baskets_cte(GLOBAL_MIN_SUPPORT),
    """
, lab AS (SELECT n.*, r.segment FROM named n JOIN rfm r USING (customer_id)),
scoped AS (SELECT 'All' AS scope, * FROM lab UNION ALL SELECT segment AS scope, * FROM lab),
sb AS (SELECT scope, invoice_no, list(DISTINCT item) AS items FROM scoped GROUP BY scope, invoice_no
       HAVING count(DISTINCT item) >= 2),
l AS (SELECT scope, count(*) AS lines, count(DISTINCT invoice_no) AS invoices, count(DISTINCT item) AS items
      FROM scoped GROUP BY scope),
b AS (SELECT scope, count(*) AS baskets FROM sb GROUP BY scope),
v AS (SELECT scope, count(DISTINCT item) AS basket_vocabulary FROM (SELECT scope, unnest(items) AS item FROM sb)
      GROUP BY scope),
scopes AS (SELECT * FROM (VALUES ('All'), ('Champions'), ('Loyal Customers'), ('At Risk'), ('Lost Customers')) t(scope))
SELECT scope, CAST(coalesce(lines, 0) AS BIGINT) AS lines, CAST(coalesce(invoices, 0) AS BIGINT) AS invoices,
       CAST(coalesce(items, 0) AS BIGINT) AS items, CAST(coalesce(baskets, 0) AS BIGINT) AS baskets,
       CAST(coalesce(basket_vocabulary, 0) AS BIGINT) AS basket_vocabulary
FROM scopes LEFT JOIN l USING (scope) LEFT JOIN b USING (scope) LEFT JOIN v USING (scope)
""",
)

FREQUENT_ITEMSETS_SQL = with_ctes(
    _baskets_cte(GLOBAL_MIN_SUPPORT),
    """
SELECT s AS itemset, CAST(len(s) AS BIGINT) AS size, CAST(c AS BIGINT) AS basket_count,
       c / (SELECT n FROM nb) AS support
FROM itemsets
""",
)

MINE_GLOBAL_RULES_SQL = with_ctes(GLOBAL_RULES_CTE, "SELECT * FROM rules")

TOP_RULES_SQL = with_ctes(
    GLOBAL_RULES_CTE,
    """
, top AS (SELECT * FROM rules ORDER BY lift DESC, antecedent, consequent LIMIT 15)
SELECT CAST(row_number() OVER (ORDER BY lift DESC, antecedent, consequent) AS BIGINT) AS rank,
       antecedent, consequent, antecedent_label, consequent_label, support, confidence, lift,
       (lift - min(lift) OVER ()) / (max(lift) OVER () - min(lift) OVER () + 1e-9) AS lift_scaled
FROM top
""",
)

PAIR_RULES_SQL = with_ctes(
    GLOBAL_RULES_CTE,
    """
SELECT antecedent[1] AS antecedent_item, consequent[1] AS consequent_item, support, confidence, lift
FROM rules WHERE len(antecedent) = 1 AND len(consequent) = 1
""",
)

LIFT_MATRIX_SQL = with_ctes(
    GLOBAL_RULES_CTE,
    """
, pairs AS (SELECT antecedent[1] AS a, consequent[1] AS c, lift FROM rules
            WHERE len(antecedent) = 1 AND len(consequent) = 1),
ra AS (SELECT a FROM pairs GROUP BY a ORDER BY avg(lift) DESC, a LIMIT 10),
rc AS (SELECT c FROM pairs GROUP BY c ORDER BY avg(lift) DESC, c LIMIT 10),
best AS (SELECT a, c, max(lift) AS lift FROM pairs GROUP BY a, c)
SELECT ra.a AS antecedent_item, rc.c AS consequent_item, best.lift
FROM ra CROSS JOIN rc LEFT JOIN best ON best.a = ra.a AND best.c = rc.c
""",
)

RULE_GRAPH_SQL = with_ctes(
    GLOBAL_RULES_CTE,
    """
SELECT antecedent AS src, consequent AS dst, antecedent_label AS src_label, consequent_label AS dst_label,
       lift, confidence
FROM (SELECT * FROM rules ORDER BY lift DESC, antecedent, consequent LIMIT 20)
""",
)

TOP_RULE_ITEMS_SQL = with_ctes(
    GLOBAL_RULES_CTE,
    """
, items AS (SELECT unnest(list_distinct(list_concat(antecedent, consequent))) AS item FROM rules),
counts AS (SELECT item, CAST(count(*) AS BIGINT) AS rules FROM items GROUP BY item
           ORDER BY rules DESC, item LIMIT 3)
SELECT CAST(row_number() OVER (ORDER BY rules DESC, item) AS BIGINT) AS rank, item, rules FROM counts
""",
)

# Every rule is held against every customer here; the job itself never does that.
RECOMMEND_PRODUCTS_SQL = with_ctes(
    GLOBAL_RULES_CTE,
    """
, owned AS (SELECT customer_id, list(DISTINCT item) AS items FROM named GROUP BY customer_id),
offered AS (
    SELECT o.customer_id, o.items, unnest(r.consequent) AS item, r.lift, r.confidence
    FROM owned o JOIN rules r ON list_has_all(o.items, r.antecedent)
)
SELECT customer_id, item, count(*) AS rules, max(lift) AS lift, max(confidence) AS confidence
FROM offered WHERE NOT list_contains(items, item)
GROUP BY customer_id, item
""",
)
