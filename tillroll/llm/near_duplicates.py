"""Near duplicates: texts whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

Texts with equal sets are one node.  Two linked sets share shingles among the
rarest fifth of each, so nodes meet in the groups of their rare shingles; all
groups with the same smallest node are one.  Of slightly more than that fifth
a linked set shares a certain number with other nodes, which rules out most
texts that merely quote a passage.  Every group is searched by a
T-occurrence search: each set is a query against the inverted lists of the
group, short lists are merged by counting, the longest ones are only probed by
binary search for the sets that can still reach the required overlap.

Work inside a group follows the links, not the pairs: sets that are already
connected are not compared again, and a set in the largest component is never
a query.  A group too large for one task is searched in chunks that share its
smallest node; afterwards the sets outside its main component are searched
against all its chunks, in blocks, so a task holds one block and one chunk at
most.  No link between two components is lost.

How often a shingle occurs only decides the order of the rare ones; counts
come from all texts, and the commonest ``MAX_COMMON`` are broadcast.

Null and empty texts have no shingles and no links.  Texts under five words
are one shingle.  Repeated rows are copies of each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.shingles import distinct, shingle_sequence
from tillroll.llm.storage import stored
from tillroll.session import shuffle_partitions

PERCENT = 80
MAX_COMMON = 100_000
COUNT_BLOCK = 4_000_000  # shingles counted at a time in a task
EXTRA_PERCENT = 8  # of a set, looked at beyond the rarest fifth
MAX_BROADCAST_SETS = 500_000  # nodes whose places are broadcast to the texts; more are joined by shuffle
CHUNK_SHINGLES = 1_000_000  # of a group, in one task
LONG_LISTS = 0.05  # weight of a binary search against a merge step


def required_overlap(size: int) -> int:
    """Least overlap of a set of ``size`` with any set linked to it."""
    return -(-PERCENT * size // 100)


def _common_shingles(docs: DataFrame) -> DataFrame:
    """(g, n): hash and count of the commonest shingles; those never repeated within a task do not count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            values = np.sort(np.concatenate(held)) if held else np.empty(0, np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, int)
            n = np.diff(np.append(starts, len(values)))
            return pa.record_batch({"g": values[starts][n > 1].view(np.int64), "n": n[n > 1].astype(np.int64)})

        size = 0
        for batch in batches:
            for text in batch.column(0):
                held.append(distinct(shingle_sequence(text.as_py())))
                size += len(held[-1])
                if size > COUNT_BLOCK:
                    yield repeated()
                    held, size = [], 0
        yield repeated()

    counts = docs.select("text").mapInArrow(count, "g long, n long").groupBy("g").agg(F.sum("n").alias("n"))
    return stored(counts.orderBy(F.desc("n"), "g").limit(MAX_COMMON))


def rare_shingles(values: np.ndarray, common: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set: more than a linked set can lack."""
    count = min(len(values), len(values) - required_overlap(len(values)) + 1 + EXTRA_PERCENT * len(values) // 100)
    if len(common):
        at = np.minimum(np.searchsorted(common, values), len(common) - 1)
        level = np.where(common[at] == values, levels[at], 0)
        if level.any():
            return values[np.lexsort((values, level))[:count]]
    return values[:count]


def _signature(values: np.ndarray) -> int:
    """One signed 64-bit value per set."""
    from xxhash import xxh3_64_intdigest

    return int(np.uint64(xxh3_64_intdigest(values.tobytes())).astype(np.int64)) if len(values) else 0


def _described(docs: DataFrame, common_shingles: DataFrame) -> DataFrame:
    """(doc_id, node, n, rare) of every document."""
    rows = sorted((r["g"] & (2**64 - 1), r["n"].bit_length()) for r in common_shingles.collect())  # at most MAX_COMMON
    common, levels = np.array([g for g, _ in rows], np.uint64), np.array([level for _, level in rows], np.int64)
    schema = pa.schema([("doc_id", pa.int64()), ("node", pa.int64()), ("n", pa.int64()), ("rare", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [distinct(shingle_sequence(t.as_py())) for t in batch.column(1)]
            rare = [rare_shingles(s, common, levels).view(np.int64) if len(s) else [] for s in sets]
            yield pa.record_batch([batch.column(0), [_signature(s) for s in sets], [len(s) for s in sets], rare], schema=schema)

    return stored(docs.mapInArrow(describe, "doc_id long, node long, n long, rare array<long>"))


class _Links:
    """Union-find over the sets of one group."""

    def __init__(self, n: int):
        self.root, self.found = np.arange(n), []

    def join(self, a: int, b: int) -> None:
        ra, rb = self.root[a], self.root[b]
        if ra != rb:
            self.root[self.root == max(ra, rb)] = min(ra, rb)
            self.found.append((a, int(b)))


def linked_sets(sets: list[np.ndarray], queries: np.ndarray | None = None, targets: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets of the group which are connected by links.

    ``queries`` marks the sets that are to be searched; without it, all sets
    outside the largest component are.  ``targets`` marks those to search in.
    """
    n, links = len(sets), _Links(len(sets))
    sizes = np.array([len(s) for s in sets])
    if n == 2:
        both = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if 100 * both >= PERCENT * (sizes.sum() - both) else []
    targets = np.ones(n, bool) if targets is None else targets
    if not targets.any():
        return []
    values = np.concatenate(sets)
    listed = np.repeat(targets, sizes)
    order = np.flatnonzero(listed)
    order = order[np.argsort(values[order], kind="stable")]
    owners = np.repeat(np.arange(n), sizes)[order]  # ascending inside every list
    ordered = values[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    ends = np.append(starts[1:], len(ordered))
    lists = np.empty(len(values), np.int64)  # -1: in no target
    lists[order] = np.repeat(np.arange(len(starts)), ends - starts)
    at = np.minimum(np.searchsorted(ordered[starts], values[~listed]), len(starts) - 1)
    lists[~listed] = np.where(ordered[starts][at] == values[~listed], at, -1)
    own = np.concatenate([[0], np.cumsum(sizes)])
    waiting = np.ones(n, bool) if queries is None else queries.copy()
    while True:
        open_sets = waiting
        if queries is None and links.found:
            open_sets = waiting & (links.root != np.bincount(links.root).argmax())
        if not open_sets.any():
            return links.found
        q = int(np.argmax(open_sets))
        waiting[q] = False
        mine = lists[own[q] : own[q + 1]]
        mine = mine[mine >= 0]
        length = ends[mine] - starts[mine]
        shared = length > int(targets[q])  # by others than the set itself
        mine, length = mine[shared], length[shared]
        need = required_overlap(sizes[q])
        if len(mine) < need:
            continue
        mine = mine[np.argsort(length, kind="stable")]
        long = min(need - 1, int(need / (LONG_LISTS * math.log2(length.max() + 1) + 1)))
        short = mine[: len(mine) - long]
        overlap = np.bincount(np.concatenate([owners[starts[i] : ends[i]] for i in short]), minlength=n)
        overlap[links.root == links.root[q]] = 0
        near = np.flatnonzero(overlap >= need - long)
        overlap = overlap[near]
        for left, i in zip(range(long, 0, -1), mine[len(mine) - long :]):
            can = overlap >= need - left
            near, overlap = near[can], overlap[can]
            if not len(near):
                break
            members = owners[starts[i] : ends[i]]
            at = np.minimum(np.searchsorted(members, near), len(members) - 1)
            overlap = overlap + (members[at] == near)
        for s in near[100 * overlap >= PERCENT * (sizes[q] + sizes[near] - overlap)]:
            links.join(q, s)


def _search(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """Links (a, b) between nodes; ``targets`` (doc_id, node, places) says where each set is searched."""
    place = "struct<g:long,block:long,chunk:long,query:boolean,target:boolean>"
    targets = stored(targets)
    if targets.count() <= MAX_BROADCAST_SETS:
        targets = F.broadcast(targets)
    texts = docs.join(targets, "doc_id").select("node", "text", "places")
    schema = pa.schema(
        [("g", pa.int64()), ("block", pa.int64()), ("chunk", pa.int64()), ("query", pa.bool_()), ("target", pa.bool_()), ("node", pa.int64()), ("shingles", pa.binary())]
    )
    assert targets.schema["places"].dataType.simpleString() == f"array<{place.replace('long', 'bigint')}>"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                values = distinct(shingle_sequence(text)).tobytes()
                for i in range(0, len(places), 256):
                    yield pa.RecordBatch.from_pylist([{"node": node, "shingles": values, **p} for p in places[i : i + 256]], schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, nodes, sets, marks, listed = None, [], [], [], []

        def found() -> pa.RecordBatch:
            queries = None if all(marks) else np.array(marks)
            pairs = linked_sets(sets, queries, np.array(listed)) if len(sets) > 1 else []
            return pa.record_batch({"a": pa.array([nodes[i] for i, _ in pairs], pa.int64()), "b": pa.array([nodes[j] for _, j in pairs], pa.int64())})

        for batch in batches:
            for g, block, chunk, query, target, node, shingles in zip(*batch.columns):
                if (here := (g.as_py(), block.as_py(), chunk.as_py())) != key:
                    yield found()
                    key, nodes, sets, marks, listed = here, [], [], [], []
                nodes.append(node.as_py())
                sets.append(np.frombuffer(shingles.as_py(), np.uint64))
                marks.append(query.as_py())
                listed.append(target.as_py())
        yield found()

    rows = texts.mapInArrow(spread, "g long, block long, chunk long, query boolean, target boolean, node long, shingles binary")
    grouped = rows.repartition(shuffle_partitions(docs.sparkSession), "g", "block", "chunk").sortWithinPartitions("g", "block", "chunk", "node")
    return stored(grouped.mapInArrow(search, "a long, b long"))


def _places(members: DataFrame) -> DataFrame:
    """Gather where each set goes; a set has no more groups than rare shingles."""
    return members.groupBy("doc_id", "node").agg(F.collect_list(F.struct("g", "block", "chunk", "query", "target")).alias("places"))


def _group_members(described: DataFrame, common_shingles: DataFrame) -> DataFrame:
    """(g, node) for every node that can have links, in the groups of its rare shingles.

    Two linked sets have at least ``need`` of their rare shingles in common:
    one, and the extra ones of the smaller set.  A node without as many shared
    ones has no links.  Each of the two can leave out groups that hold fewer
    than half of them in all, and the two still meet.
    """
    need = F.floor(F.ceil(F.col("n") * PERCENT / 100) * EXTRA_PERCENT / 100) + 1
    postings = described.filter("n > 0").select(F.explode("rare").alias("rare"), "node", need.alias("need"))
    ends = (F.min("node").alias("least"), F.max("node").alias("most"))
    # Common shingles: one row each, so their documents need not meet in a task.
    common = F.broadcast(postings.join(F.broadcast(common_shingles.select(F.col("g").alias("rare"))), "rare").groupBy("rare").agg(*ends))
    one = Window.partitionBy("rare")
    others = postings.join(common, "rare", "left_anti").select("rare", "node", "need", F.min("node").over(one).alias("least"), F.max("node").over(one).alias("most"))
    shared = postings.join(common, "rare").unionByName(others).filter("least < most")
    # Equal texts bring the same pairs, which the set takes once; it is no longer than the node's rare shingles.
    by_node = shared.groupBy("node").agg(F.collect_set(F.struct("rare", "least")).alias("found"), F.max("need").alias("need"))
    able = by_node.filter(F.size("found") >= F.col("need"))
    per_group = able.select("node", "need", F.explode("found.least").alias("g")).groupBy("node", "g").agg(
        F.count(F.lit(1)).alias("held"), F.max("need").alias("need")
    )
    smallest_first = Window.partitionBy("node").orderBy("held", "g")
    return per_group.withColumn("so_far", F.sum("held").over(smallest_first)).filter("2 * so_far > need - 1").select("g", "node")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest id reachable by links, itself included."""
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    common_shingles = _common_shingles(source)
    described = _described(source, common_shingles)
    nodes = described.filter("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    members = stored(_group_members(described, common_shingles).join(nodes, "node"))
    sizes = stored(
        members.groupBy("g")
        .agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("center"), F.ceil(F.sum("n") / CHUNK_SHINGLES).cast("long").alias("chunks"))
        .filter("size > 1")
    )
    own_chunk = F.pmod(F.xxhash64("node"), F.col("chunks"))
    # The smallest node of a group is in all its chunks and ties them together.
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    first = members.join(sizes, "g").withColumn(
        "chunk", F.explode(F.when(F.col("node") == F.col("center"), everywhere).otherwise(F.array(own_chunk)))
    )
    links = _search(source, _places(first.withColumns({"block": F.lit(0).cast("long"), "query": F.lit(True), "target": F.lit(True)})))
    roots = connected_components(links)

    # Groups in several chunks: sets outside the main component meet all chunks.
    split = members.join(sizes.filter("chunks > 1"), "g").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    if split.take(1):
        split = stored(split)
        counts = split.groupBy("g", "root").agg(F.count(F.lit(1)).alias("n_root"))
        main = counts.groupBy("g").agg(F.max(F.struct("n_root", "root")).alias("m")).select("g", F.col("m.root").alias("main"))
        marked = split.join(main, "g").withColumn("query", F.col("root") != F.col("main"))
        blocks = marked.filter("query").groupBy("g").agg(F.ceil(F.sum("n") / CHUNK_SHINGLES).cast("long").alias("blocks"))
        both = marked.join(blocks, "g")
        all_blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
        own_block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        asked = both.filter("query").withColumns({"block": own_block, "target": F.lit(False)}).withColumn("chunk", F.explode(everywhere))
        held = both.withColumns({"chunk": own_chunk, "query": F.lit(False), "target": F.lit(True)}).withColumn("block", F.explode(all_blocks))
        second = asked.unionByName(held)
        if second.take(1):
            links = links.unionByName(_search(source, _places(second)))
            roots = connected_components(links)

    least = nodes.join(roots, "node").groupBy("root").agg(F.min("doc_id").alias("least"))
    of_node = nodes.join(roots, "node", "left").join(least, "root", "left").select("node", F.coalesce("least", "doc_id").alias("component_id"))
    return described.select("doc_id", "node", "n").join(of_node, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
