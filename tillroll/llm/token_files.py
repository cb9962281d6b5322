"""Token-id files: entropy-coded blocks in ascending document order.

A folder holds two Parquet tables.  ``frequencies`` has the one frequency
table shared by all blocks.  ``blocks`` has independent blocks of whole
documents: part and position, document ids and lengths, the coded ids with
their checkpoints, and a checksum.  Parts are ranges of ascending document
ids, blocks follow each other inside a part, so the files read in order give
one long stream of ids; any block can be decoded alone.

Null and empty texts consist of the end token alone; null document ids come
first.  Repeated ids keep all their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import rans
from tillroll.llm.storage import stored
from tillroll.llm.word_tokens import encoder
from tillroll.session import shuffle_partitions

BLOCK_TOKENS = 1 << 18  # a block closes at the first document end past this

_PLACE = "part int, first_token long, tokens long, doc_ids array<long>, doc_tokens array<long>"
_BLOCKS = f"{_PLACE}, positions array<long>, states binary, words binary, crc32 long"
_PLACE_FIELDS = [
    ("part", pa.int32()), ("first_token", pa.int64()), ("tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))
]
_PLAIN_SCHEMA = pa.schema([*_PLACE_FIELDS, ("ids", pa.binary())])
_BLOCK_SCHEMA = pa.schema(
    [*_PLACE_FIELDS, ("positions", pa.list_(pa.int64())), ("states", pa.binary()), ("words", pa.binary()), ("crc32", pa.int64())]
)


def _planes(ids: np.ndarray) -> bytes:
    """The first bytes of all ids, then their second bytes and so on, which general compression likes better."""
    return ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.frombuffer(raw, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _plain_blocks(source: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Blocks of whole documents in ascending order with their ids uncoded, each text encoded once."""

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer_json)
        part, first, size, held, doc_ids = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            row = {"part": part, "first_token": first, "tokens": size, "doc_ids": doc_ids, "doc_tokens": [len(h) // 4 for h in held],
                   "ids": _planes(np.frombuffer(b"".join(held), "<u4"))}
            return pa.RecordBatch.from_pylist([row], _PLAIN_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                held.append(words.encode(text.as_py()) + end_id.to_bytes(4, "little"))
                doc_ids.append(doc_id.as_py())
                size += len(held[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, size, held, doc_ids = first + size, 0, [], []
        if held:
            yield block()

    ordered = source.repartitionByRange(shuffle_partitions(source.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(encode_part, f"{_PLACE}, ids binary")


def _token_counts(blocks: DataFrame, end_id: int) -> np.ndarray:
    """How often each id occurs in all blocks; one partial count per task and id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for raw in batch.column(0):
                found = np.bincount(_from_planes(raw.as_py()), minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.record_batch({"id": seen, "n": total[seen]})

    # At most one row per vocabulary entry reaches the driver.
    rows = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(max((r["id"] for r in rows), default=end_id) + 1, np.int64)
    for r in rows:
        out[r["id"]] = r["n"]
    return out


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts, each followed by ``end_id``, and write them under ``path``, a new folder.

    The ids are stored uncoded in between, in the checkpoint folder, as the
    shared frequency table needs the counts of all of them.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    plain = stored(_plain_blocks(source, tokenizer_json, end_id), compression="zstd")
    freq = rans.scaled_frequencies(_token_counts(plain, end_id))
    spark.createDataFrame([(freq.astype(int).tolist(),)], "frequencies array<long>").coalesce(1).write.parquet(f"{path}/frequencies")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Table.of(freq)
        for batch in batches:
            for i, raw in enumerate(batch.column("ids")):
                b = rans.encode(_from_planes(raw.as_py()), table)
                coded = {"positions": b.positions, "states": b.states, "words": b.words, "crc32": b.crc32}
                row = batch.slice(i, 1).drop_columns(["ids"]).to_pylist()[0] | coded
                yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

    plain.mapInArrow(code, _BLOCKS).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document: its place in the whole stream and its ids."""
    freq = np.asarray(spark.read.parquet(f"{path}/frequencies").first()["frequencies"], np.uint64)
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Table.of(freq)
        for batch in batches:
            for r in batch.to_pylist():
                ids = rans.decode(rans.Block(r["tokens"], r["words"], r["states"], r["positions"], r["crc32"]), table)
                ends = np.cumsum(r["doc_tokens"])
                starts = ends - r["doc_tokens"]
                yield pa.record_batch(
                    {"part": pa.array([r["part"]] * len(ends), pa.int32()), "doc_id": pa.array(r["doc_ids"], pa.int64()),
                     "start": r["first_token"] + starts, "n_tokens": ends - starts,
                     "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())}
                )

    sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    # One row per written part, so the broadcast is bounded by the number of files.
    docs = blocks.mapInArrow(decode_blocks, "part int, doc_id long, start long, n_tokens long, ids binary")
    return docs.join(F.broadcast(parts), "part").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
