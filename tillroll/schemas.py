"""Declared schemas and fixed vocabularies shared by the jobs."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

EXPORT_ROWS = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("row_num", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.StringType()),
        T.StructField("invoice_date", T.StringType()),
        T.StructField("unit_price", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

SEGMENT_PARAMS = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("segment_order", T.LongType()),
        T.StructField("min_support", T.DoubleType()),
        T.StructField("min_lift", T.DoubleType()),
        T.StructField("fallback_factor", T.DoubleType()),
        T.StructField("fallback_min_lift", T.DoubleType()),
    ]
)

SEGMENT_ACTIONS = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("default_offer", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "invoice_lines": INVOICE_LINES,
    "export_rows": EXPORT_ROWS,
    "segment_params": SEGMENT_PARAMS,
    "segment_actions": SEGMENT_ACTIONS,
}

# The four customer segment names in business order, best first.  RFM
# segments and named k-means clusters share them.
SEGMENTS = ("Champions", "Loyal Customers", "At Risk", "Lost Customers")

# The RFM score cuts: a summed score of at least 10, 7 and 5 gives the first
# three segments, anything lower the last.
SEGMENT_CUTS = (10, 7, 5)

# The home market of the sales reports.
HOME_MARKET = "United Kingdom"
