"""The steps over a folder of tables, each returning one digest row per document or piece.

The tokenizer folder is an argument that defaults to the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    exact_dedup,
    fill_in_middle,
    near_duplicates,
    packing,
    phrase_index,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    sharding,
    token_files,
    word_tokens,
)
from tillroll.llm.storage import new_folder, stored
from tillroll.sources.tables import read_table

FILE_END_ID = 2
PACK_END_ID = 1
SEQUENCE_TOKENS = 2048
SHARDS = 40
FOLDS = 5
GOOD_SCORE = 0.3


def _tokenizer(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Byte-level ids of every text and the bytes they decode to, as digests."""
    model = byte_bpe.model_from_ranks(byte_bpe.read_ranks(_tokenizer(tokenizers, "byte_bpe_50k.tiktoken")))
    ids = read_table(spark, tables_dir, "documents").select("doc_id", byte_bpe.encode(F.col("text"), model).alias("ids"))
    return ids.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), model), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every text and whether it passes the fixed and the adaptive rules."""
    docs = read_table(spark, tables_dir, "documents")
    measured = stored(docs.select("doc_id", "lang", "source", quality_rules.text_counts(F.col("text")).alias("counts")))
    judged = quality_rules.judge(measured, quality_rules.fences(measured))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *[f"counts.{c}" for c in counts], quality_rules.base_failed(F.col("counts")).alias("base_failed"), "kept")


def _ids_crc32(ids: str) -> Column:
    return F.crc32(ids).cast("long")


def token_stream(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all texts as token-id files and read every document back from them."""
    path = new_folder(spark)
    tokenizer = word_tokens.read_tokenizer(_tokenizer(tokenizers, "word_bpe_49k.json"))
    token_files.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer, FILE_END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", _ids_crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The surviving copy, group size and content digest of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.mark_copies(docs).select("doc_id", "copies.*")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every text holds secrets: counts of the known forms and all spans."""
    found = secret_scan.with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets.base", lambda s: s["kind"] == secret_scan.KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.listed(F.col("secrets.base")), 256).alias("base_sha256"),
        secret_scan.listed(F.col("secrets.all")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    tokenizer = word_tokens.read_tokenizer(_tokenizer(tokenizers, "word_bpe_49k.json"))
    return packing.pack(read_table(spark, tables_dir, "documents"), tokenizer, PACK_END_ID, SEQUENCE_TOKENS)


def shard_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, now and with one shard more."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every text, learnt without the held-out fifth of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_classifier.fit(docs, read_table(spark, tables_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"))


def passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage of 50 words or more that occurs in another document too."""
    return repeated_passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat phrases of benchmark items, and which items these are."""
    words = phrase_index.item_words(read_table(spark, tables_dir, "benchmark"))
    index = phrase_index.build_index(read_table(spark, tables_dir, "documents"), words)
    marked = phrase_index.mark_contaminated(index, phrase_index.phrase_matches(index, words), phrase_index.near_matches(index, words))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near",
    )


def middle_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text as a fill-in-the-middle example, and the text restored from it, as digests."""
    docs = fill_in_middle.add_fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", F.col("fim.n_units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars", F.sha2("fim.output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored(F.col("fim.output"), F.col("fim.form")), 256).alias("restored_sha256"),
    )
