"""Ingest jobs: typed lines from sheet exports, with a quarantine of unreadable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.session import warehouse_dir
from tillroll.sources.sheets import parse_exports
from tillroll.sources.tables import read_table, write_table


def ingest_sheet_exports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write typed export lines and the quarantine; both overwrite, so a rerun never duplicates."""
    root = out_dir or warehouse_dir(spark)
    rows = read_table(spark, tables_dir, "export_rows")
    typed, quarantine = parse_exports(rows)
    write_table(quarantine, f"{root}/export_quarantine")
    return write_table(typed, f"{root}/export_lines")


_WS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"


def _trim(col: str) -> str:
    return f"regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g')"


# Reference SQL: the typed rows, parsed by the same rules in DuckDB.
INGEST_SHEET_EXPORTS_SQL = f"""
WITH t AS (
    SELECT *, {_trim("quantity")} AS tq, {_trim("invoice_date")} AS td,
           replace({_trim("unit_price")}, ',', '.') AS tp, {_trim("customer_id")} AS tc,
           {_trim("invoice_no")} AS ti
    FROM export_rows
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_matches(tq, '^[+-]?[0-9]+(\\.0+)?$')
             THEN TRY_CAST(regexp_extract(tq, '^([+-]?[0-9]+)', 1) AS BIGINT) END AS q,
        CASE WHEN regexp_matches(tp, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') THEN TRY_CAST(tp AS DOUBLE) END AS p,
        CASE WHEN regexp_matches(td, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$')
                  THEN try_strptime(td, '%m/%d/%Y %H:%M')
             WHEN regexp_matches(td, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
                  THEN try_strptime(td, '%Y-%m-%d %H:%M:%S')
             WHEN regexp_matches(td, '^[0-9]+(\\.[0-9]+)?$')
                  THEN TIMESTAMP '1899-12-30 00:00:00'
                       + to_seconds(CAST(round_even(CAST(td AS DOUBLE) * 86400, 0) AS BIGINT))
        END AS ts
    FROM t
)
SELECT file_name, row_num, ti AS invoice_no, {_trim("stock_code")} AS stock_code,
       CASE WHEN coalesce({_trim("description")}, '') = '' THEN NULL ELSE description END AS description,
       q AS quantity, ts AS invoice_ts, p AS unit_price,
       CASE WHEN regexp_matches(tc, '^[0-9]+(\\.0+)?$')
            THEN TRY_CAST(regexp_extract(tc, '^([0-9]+)', 1) AS BIGINT) END AS customer_id,
       CASE WHEN coalesce({_trim("country")}, '') = '' THEN NULL ELSE country END AS country
FROM parsed
WHERE coalesce(ti, '') <> 'InvoiceNo' AND q IS NOT NULL AND ts IS NOT NULL AND p IS NOT NULL
"""
