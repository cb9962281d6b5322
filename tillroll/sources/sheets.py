"""Typed invoice lines from the text cells of sheet exports, with a quarantine.

Every cell of an export arrives as text.  Parsing is pure column arithmetic
(regular expressions and ``try_*`` constructors), so a bad cell yields null
instead of failing the job, and each row is either typed or quarantined with
the reason of its first failing field.

Accepted forms:

* quantity: an integer, or a decimal with a zero fraction ('6.0');
* unit_price: a decimal with a point, or with a decimal comma;
* invoice_date: 'M/D/YYYY H:MM', 'YYYY-MM-DD HH:MM:SS', or a spreadsheet
  day serial (days since 1899-12-30, the fraction being the time of day,
  rounded to the nearest second); impossible dates fail;
* customer_id: empty for none, else digits with or without '.0'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import WHITE_SPACE_CLASS

HEADER_INVOICE = "InvoiceNo"
SERIAL_EPOCH = "1899-12-30 00:00:00"
LAST_SERIAL = 2_958_466  # 10000-01-01, the first day past the four-digit years

TYPED_COLUMNS = (
    "file_name", "row_num", "invoice_no", "stock_code", "description", "quantity",
    "invoice_ts", "unit_price", "customer_id", "country",
)


def _trimmed(col: str) -> Column:
    return F.regexp_replace(F.col(col), f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def parse_quantity(col: str = "quantity") -> Column:
    t = _trimmed(col)
    ok = t.rlike(r"^[+-]?[0-9]+(\.0+)?$")
    return F.when(ok, F.regexp_extract(t, r"^([+-]?[0-9]+)", 1).try_cast("long"))


def parse_price(col: str = "unit_price") -> Column:
    t = F.regexp_replace(_trimmed(col), ",", ".")
    ok = t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(ok, t.try_cast("double"))


def parse_invoice_date(col: str = "invoice_date") -> Column:
    t = _trimmed(col)
    us = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$"
    iso = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
    serial = r"^[0-9]+(\.[0-9]+)?$"

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(t, pattern, i).cast("int")

    from_us = F.try_make_timestamp_ntz(
        part(us, 3), part(us, 1), part(us, 2), part(us, 4), part(us, 5), F.lit(0).cast("decimal(16,6)")
    )
    from_iso = F.try_make_timestamp_ntz(
        part(iso, 1), part(iso, 2), part(iso, 3), part(iso, 4), part(iso, 5), part(iso, 6).cast("decimal(16,6)")
    )
    days = t.try_cast("double")
    seconds = F.when(days < LAST_SERIAL, F.rint(days * F.lit(86400.0))).cast("long")
    from_serial = F.timestamp_add("SECOND", seconds, F.lit(SERIAL_EPOCH).cast("timestamp_ntz"))
    return (
        F.when(t.rlike(us), from_us)
        .when(t.rlike(iso), from_iso)
        .when(t.rlike(serial), from_serial)
    )


def parse_customer(col: str = "customer_id") -> Column:
    t = _trimmed(col)
    ok = t.rlike(r"^[0-9]+(\.0+)?$")
    return F.when(ok, F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("long"))


def _text_or_null(col: str) -> Column:
    return F.when(F.coalesce(_trimmed(col), F.lit("")) == "", F.lit(None).cast("string")).otherwise(F.col(col))


def parse_exports(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed lines, quarantine): each export row lands in exactly one of them.

    The quarantine keeps the row unchanged plus ``reason``: header,
    bad_quantity, bad_date or bad_price (the first that applies).
    """
    parsed = rows.select(
        "*",
        parse_quantity().alias("_quantity"),
        parse_invoice_date().alias("_invoice_ts"),
        parse_price().alias("_unit_price"),
    )
    reason = (
        F.when(F.coalesce(_trimmed("invoice_no"), F.lit("")) == HEADER_INVOICE, F.lit("header"))
        .when(F.col("_quantity").isNull(), F.lit("bad_quantity"))
        .when(F.col("_invoice_ts").isNull(), F.lit("bad_date"))
        .when(F.col("_unit_price").isNull(), F.lit("bad_price"))
    )
    tagged = parsed.withColumn("reason", reason)
    typed = tagged.filter(F.col("reason").isNull()).select(
        "file_name",
        "row_num",
        _trimmed("invoice_no").alias("invoice_no"),
        _trimmed("stock_code").alias("stock_code"),
        _text_or_null("description").alias("description"),
        F.col("_quantity").alias("quantity"),
        F.col("_invoice_ts").alias("invoice_ts"),
        F.col("_unit_price").alias("unit_price"),
        parse_customer().alias("customer_id"),
        _text_or_null("country").alias("country"),
    )
    quarantine = tagged.filter(F.col("reason").isNotNull()).drop("_quantity", "_invoice_ts", "_unit_price")
    return typed, quarantine
