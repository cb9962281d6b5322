"""Packing documents into fixed-length training sequences by harmonic classes.

A document's tokens are cut into pieces.  A piece of class k is at most
capacity / k long, and a sequence of that class holds exactly k pieces, so a
worker fills its sequences on its own, one pass, without looking at any other
class or worker.  Cuts fall on the class lengths, which leaves little padding:
a remainder is cut once more only where keeping it whole would pad more than
``slack`` of its place.  Pieces too short for the classes fill sequences one
after the other.

Each worker ends with fewer than k open pieces per class.  These are packed
again by ever fewer workers, and the last one, which holds a bounded number
of pieces, places them by falling length where they fit.

Null and empty texts consist of the end token alone.  Repeated rows are
packed like any others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.word_tokens import encoder

CLASSES = 32  # pieces of at most capacity / CLASSES share sequences without a fixed count
FAN_IN = 32  # workers whose open pieces meet in one worker of the next pass

_PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
_PLACED = "sequence_id long, offset long"


def cut_lengths(tokens: int, capacity: int, slack: float) -> list[int]:
    """Lengths of the pieces of a document of ``tokens`` tokens, in order."""
    out = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        k = capacity // rest
        if k >= CLASSES or rest >= (1 - slack) * (capacity // k):
            out.append(rest)
            break
        out.append(capacity // (k + 1))
        rest -= out[-1]
    return out


class _Packer:
    """The open sequences of one worker."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[dict]] = {}

    def add(self, piece: dict) -> list[dict]:
        """The pieces of the sequence that ``piece`` completes, placed; else nothing."""
        k = min(self.capacity // piece["length"], CLASSES)
        waiting = self.open.setdefault(k, [])
        if k < CLASSES:
            waiting.append(piece)
            return self._close(k) if len(waiting) == k else []
        done = self._close(k) if sum(p["length"] for p in waiting) + piece["length"] > self.capacity else []
        self.open.setdefault(k, []).append(piece)
        return done

    def _close(self, k: int) -> list[dict]:
        return self.place(self.open.pop(k))

    def place(self, pieces: list[dict]) -> list[dict]:
        at = 0
        for p in pieces:
            p["sequence_id"], p["offset"] = self.next_id, at
            at += p["length"]
        self.next_id += 1
        return pieces

    def leftovers(self) -> list[dict]:
        return [p | {"sequence_id": None, "offset": None} for waiting in self.open.values() for p in waiting]

    def fit_leftovers(self) -> list[dict]:
        """First fit by falling length."""
        bins: list[tuple[int, list[dict]]] = []
        for p in sorted(self.leftovers(), key=lambda p: -p["length"]):
            i = next((i for i, (used, _) in enumerate(bins) if used + p["length"] <= self.capacity), len(bins))
            used, held = bins[i] if i < len(bins) else (0, [])
            bins[i : i + 1] = [(used + p["length"], [*held, p])]
        return [p for _, held in bins for p in self.place(held)]


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    held: list[dict] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def pack(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 2048,
    slack: float = 0.02,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece: where it lies in its document and where in which sequence.

    ``with_ids`` adds the piece's token ids as an array.
    """
    fields = [pa.field(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
    fields += [pa.field("ids", pa.list_(pa.int32()))] * with_ids
    schema = pa.schema([*fields, pa.field("sequence_id", pa.int64()), pa.field("offset", pa.int64())])
    ddl = f"{_PIECE}, {'ids array<int>, ' * with_ids}{_PLACED}"

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        words = encoder(tokenizer_json)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = words.encode(text.as_py()) + end_id.to_bytes(4, "little")
                start = 0
                for n in cut_lengths(len(ids) // 4, capacity, slack):
                    part = ids[4 * start : 4 * (start + n)]
                    row = {"doc_id": doc_id.as_py(), "start": start, "length": n, "ids_crc32": zlib.crc32(part), "doc_tokens": len(ids) // 4}
                    if with_ids:
                        row["ids"] = np.frombuffer(part, "<i4")
                    yield row
                    start += n

    def packed(rows: Iterator[dict], level: int, last: bool) -> Iterator[dict]:
        packer = _Packer(capacity, level << 56 | TaskContext.get().partitionId() << 32)
        for row in rows:
            yield from packer.add(row)
        yield from packer.fit_leftovers() if last else packer.leftovers()

    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    workers = max(1, source.rdd.getNumPartitions())
    table = stored(source.mapInArrow(lambda b: _batches(packed(pieces(b), 0, False), schema), ddl))
    done, level = [], 0
    while True:
        done.append(table.filter("sequence_id IS NOT NULL"))
        if level and workers == 1:
            break
        level, workers = level + 1, -(-workers // FAN_IN)
        open_pieces = table.filter("sequence_id IS NULL").repartition(workers)

        def again(batches: Iterator[pa.RecordBatch], level: int = level, last: bool = workers == 1) -> Iterator[pa.RecordBatch]:
            return _batches(packed((r for b in batches for r in b.to_pylist()), level, last), schema)

        table = stored(open_pieces.mapInArrow(again, ddl))
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out
