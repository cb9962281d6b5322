"""DuckDB reference SQL shared by the jobs' own reference queries.

The fragments restate the cleaning and RFM rules in plain SQL over the
input tables (``invoice_lines`` and friends registered as views), so each
job's result can be compared with an independent engine.
"""

# Valid lines, then the quantity fence, then the price fence on the lines that
# passed the quantity fence; adds line_total.
CLEAN_LINES_CTE = """
valid AS (
    SELECT * FROM invoice_lines
    WHERE customer_id IS NOT NULL
      AND NOT coalesce(starts_with(invoice_no, 'C'), false)
      AND quantity > 0
      AND unit_price > 0 AND CAST(unit_price AS VARCHAR) <> 'nan'
),
qfence AS (
    SELECT quantile_cont(CAST(quantity AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(quantity AS DOUBLE), 0.75) AS q3
    FROM valid
),
qkept AS (
    SELECT valid.* FROM valid, qfence
    WHERE quantity BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
),
pfence AS (
    SELECT quantile_cont(unit_price, 0.25) AS q1, quantile_cont(unit_price, 0.75) AS q3
    FROM qkept
),
clean AS (
    SELECT qkept.*, quantity * unit_price AS line_total FROM qkept, pfence
    WHERE unit_price BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
)
"""

# The customer table: metrics, logs, scores, code and segment.
RFM_CTE = (
    CLEAN_LINES_CTE
    + """,
snap AS (SELECT max(invoice_ts) + INTERVAL 1 DAY AS s FROM clean),
metrics AS (
    SELECT customer_id,
           CAST(floor((epoch_us((SELECT s FROM snap)) - epoch_us(max(invoice_ts))) / 86400000000.0) AS BIGINT) AS recency,
           CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
           sum(CAST(round(line_total * 1e6) AS BIGINT)) / 1e6 AS monetary
    FROM clean GROUP BY customer_id
),
redges AS (SELECT quantile_cont(CAST(recency AS DOUBLE), [0.25, 0.5, 0.75]) AS e FROM metrics),
ranked AS (
    SELECT m.*,
           ln(1 + frequency) AS frequency_log,
           ln(1 + monetary) AS monetary_log,
           5 - (1 + CAST(e[1] < recency AS INT) + CAST(e[2] < recency AS INT) + CAST(e[3] < recency AS INT)) AS r_score,
           row_number() OVER (ORDER BY frequency, customer_id) AS f_rank,
           row_number() OVER (ORDER BY monetary, customer_id) AS m_rank,
           count(*) OVER () AS n
    FROM metrics m, redges
),
scored AS (
    SELECT customer_id, recency, frequency, monetary, frequency_log, monetary_log,
           CAST(r_score AS BIGINT) AS r_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(4 * (f_rank - 1) / CAST(n - 1 AS DOUBLE))) END AS BIGINT) AS f_score,
           CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ceil(4 * (m_rank - 1) / CAST(n - 1 AS DOUBLE))) END AS BIGINT) AS m_score
    FROM ranked
),
rfm AS (
    SELECT *, r_score + f_score + m_score AS rfm_score,
           CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
           CASE WHEN r_score + f_score + m_score >= 10 THEN 'Champions'
                WHEN r_score + f_score + m_score >= 7 THEN 'Loyal Customers'
                WHEN r_score + f_score + m_score >= 5 THEN 'At Risk'
                ELSE 'Lost Customers' END AS segment
    FROM scored
),
seg_domain AS (
    SELECT * FROM (VALUES ('Champions', 1), ('Loyal Customers', 2), ('At Risk', 3), ('Lost Customers', 4))
        AS t(segment, segment_order)
)
"""
)


def with_ctes(ctes: str, body: str) -> str:
    """``WITH <ctes> <body>``."""
    return "WITH " + ctes.strip() + "\n" + body.strip() + "\n"


def round_even(expr: str, digits: int) -> str:
    """DuckDB spelling of rounding the binary value half to even."""
    scale = 10**digits
    return f"(round_even(CAST({expr} AS DOUBLE) * {scale}, 0) / {scale})"
