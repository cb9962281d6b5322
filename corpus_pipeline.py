"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all documents that its predecessor kept and writes what it
keeps; the next stage reads that table.  ``documents`` needs doc_id, text, lang
and source; other columns, whatever their names, stay as they are until packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, near_duplicates, packing, quality_rules, secret_scan, word_tokens
from tillroll.llm.queries import PACK_END_ID, SEQUENCE_TOKENS
from tillroll.llm.storage import stored
from tillroll.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the fixed or the adaptive quality rules."""
    measured = stored(docs.select(F.struct("*").alias("doc"), quality_rules.text_counts(F.col("text")).alias("counts")))
    limits = stored(quality_rules.fences(measured, "doc.lang", "doc.source"))
    return quality_rules.judge(measured, limits, "doc.lang", "doc.source").filter("kept").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    found = near_duplicates.near_duplicates(docs)
    return docs.join(found.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mask and count ``n_chars`` anew; no document goes."""
    found = secret_scan.with_secrets(docs.select(F.struct("*").alias("doc")), "doc.text")
    masked = found.select("doc", secret_scan.masked(F.col("doc.text"), F.col("secrets.all")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean")}
    return masked.select(*[new.get(f.name, F.col(f"doc.`{f.name}`")).cast(f.dataType).alias(f.name) for f in docs.schema])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' token ids into pieces and place them in training sequences."""
    tokenizer = word_tokens.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packing.pack(docs, tokenizer, PACK_END_ID, SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
