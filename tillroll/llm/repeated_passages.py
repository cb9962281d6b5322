"""Passages that occur, in nearly the same words, in more than one document.

For every hash function a text falls into compact windows: all stretches of a
window that hold its smallest shingle hash share that min-hash.  The windows
come from the Cartesian tree over the hashes, cut off below the shortest
passage, so there are about two per passage length.  Documents with equal
values first meet through the smallest and the largest id that has the value.
Where the windows of enough hash functions overlap by a whole passage, the
document is compared with those documents shingle by shingle, and stretches
with a Jaccard similarity of 0.8 or more are reported on both sides.

Those two documents may hold only a phrase of the passage.  So wherever a
stretch agrees with others in two functions and no passage was found there,
the document is searched against all that agree in the same two, until it has
a partner or none is left.  Groups with the same smallest document are searched
as one, in blocks of bounded size.

Null texts, empty ones and those shorter than a passage have none.  A document
never matches itself; repeated rows of one id count as one document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shingles import distinct, mixed, shingle_sequence
from tillroll.llm.storage import stored
from tillroll.session import shuffle_partitions

WIDTH = 5
MIN_WORDS = 50
FUNCTIONS = 5
ENOUGH = 2  # hash functions that must agree: 99 % of passages at the limit, all exact ones
BLOCK = 1 << 20  # shingles whose windows are found together
MIN_SIMILARITY = 0.8
GROUP_SHINGLES = 1_000_000  # of a group, in one chunk
QUERIES = 8  # open stretches of a group for which another task is worth a copy of the group
MORE_TASKS = 16  # such copies of a group at most; larger groups are cut by their shingles anyway
#: Shingles that must match for each one that does not, at the ends of a stretch; the wider stretch is tried first.
_BALANCES = (2, 4)
DENSE = (8, 6)  # the same for a stretch and its other side, where both together just reach the similarity
#: Sum of the reciprocal densities of both sides.  A similarity of 0.8 is 2.25; lengths that differ are allowed for.
MOST_APART = 2.3

_PASSAGE = "doc_id long, start_word long, n_words long, match_doc_id long, match_start_word long, match_n_words long, similarity double"


def _stretch_minima(keyed: np.ndarray, bounds: np.ndarray, shortest: int) -> np.ndarray:
    """Places, each once and ascending, of the smallest value of every ``shortest`` neighbours inside one text."""
    least, width = keyed, 1
    while width < shortest:
        step = min(width, shortest - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    ends = np.repeat(bounds, np.diff(bounds, prepend=0))[: len(least)]
    least = least[np.arange(shortest, shortest + len(least)) <= ends]
    return least[np.append(True, least[1:] != least[:-1])] if len(least) else least


def compact_windows(values: np.ndarray, bounds: np.ndarray, shortest: int) -> np.ndarray:
    """Rows center, first, last of all Cartesian-tree nodes that span ``shortest`` values or more.

    ``bounds`` are the ends of the texts laid end to end in ``values``.  The
    centers of such nodes are the minima of all stretches of that length, and
    so are the smaller values at which a node ends, so the trees are grown over
    these few values alone; all trees grow together, one level at a time.
    """
    bounds = np.asarray(bounds, np.int64)
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    minima = _stretch_minima(values & ~low | np.arange(len(values), dtype=np.uint64), bounds, shortest)
    places = (minima & low).astype(np.int64)
    ranked = np.append(minima & ~low | np.arange(len(minima), dtype=np.uint64), np.uint64(2**64 - 1))  # a value brings its rank
    first, end = np.append(0, bounds[:-1])[: len(bounds)], bounds
    lo, hi = np.searchsorted(places, first), np.searchsorted(places, end)
    out = []
    while True:
        filled = lo < hi
        lo, hi, first, end = lo[filled], hi[filled], first[filled], end[filled]
        if not len(lo):
            return np.concatenate(out, axis=1) if out else np.empty((3, 0), np.int64)
        root = (np.minimum.reduceat(ranked, np.stack([lo, hi], 1).ravel())[::2] & low).astype(np.int64)
        center = places[root]
        out.append(np.stack([center, first, end - 1]))
        lo, hi = np.stack([lo, root + 1], 1).ravel(), np.stack([root, hi], 1).ravel()
        first, end = np.stack([first, center + 1], 1).ravel(), np.stack([center, end], 1).ravel()


def _windows(docs: DataFrame, shortest: int) -> DataFrame:
    """(doc_id, value, f, center, lo, hi): the windows of all hash functions; functions have values of their own."""
    seeds = mixed(np.arange(1, FUNCTIONS + 1, dtype=np.uint64))

    def found(doc_ids: list[int], held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        shingles, ends = np.concatenate(held), np.cumsum([len(h) for h in held])
        for f, seed in enumerate(seeds):
            values = mixed(shingles ^ seed)
            center, lo, hi = compact_windows(values, ends, shortest)
            doc = np.searchsorted(ends, center, side="right")
            before = np.concatenate([[0], ends])[doc]
            yield pa.record_batch(
                {"doc_id": np.asarray(doc_ids)[doc], "value": values[center].view(np.int64), "f": np.full(len(doc), f, np.int32),
                 "center": (center - before).astype(np.int32), "lo": (lo - before).astype(np.int32), "hi": (hi - before).astype(np.int32)}
            )

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, held, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                shingles = shingle_sequence(text.as_py(), WIDTH)
                if len(shingles) < shortest or not doc_id.is_valid:
                    continue
                doc_ids.append(doc_id.as_py())
                held.append(shingles)
                size += len(shingles)
                if size >= BLOCK:
                    yield from found(doc_ids, held)
                    doc_ids, held, size = [], [], 0
        if held:
            yield from found(doc_ids, held)

    return docs.mapInArrow(windows, "doc_id long, value long, f int, center int, lo int, hi int")


def _cover(windows: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(other, lo, hi): as few documents as explain all windows, commonest first, and where to compare them.

    ``windows`` has the columns lo, hi, least, most.
    """
    while len(windows):
        ids, counts = np.unique(windows[:, 2:], return_counts=True)
        other = ids[counts.argmax()]
        mine = (windows[:, 2:] == other).any(1)
        yield int(other), int(windows[mine, 0].min()), int(windows[mine, 1].max())
        windows = windows[~mine]


def _candidates(per_doc: DataFrame, shortest: int) -> DataFrame:
    """(doc_id, places) with places (other, lo, hi): where windows of enough functions overlap by a passage."""

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, hit in zip(*batch.columns):
                flat = hit.values
                f, lo, hi, least, most = (np.asarray(flat.field(n)) for n in ("f", "lo", "hi", "least", "most"))
                stop = hi - shortest + 2  # starts of whole passages inside a window
                agree = np.zeros(stop.max() + 1, np.int32)
                for one in np.unique(f):
                    edge = np.zeros(len(agree), np.int32)
                    np.add.at(edge, lo[f == one], 1)
                    np.add.at(edge, stop[f == one], -1)
                    agree += np.cumsum(edge) > 0
                enough = np.concatenate([[0], np.cumsum(agree >= ENOUGH)])
                good = enough[stop] > enough[lo]
                own = doc_id.as_py()
                least, most = np.where(least == own, most, least), np.where(most == own, least, most)
                # An edit ends a window early, so the stretch to compare reaches two passages further.
                wider = np.stack([np.maximum(lo - 2 * shortest, 0), hi + 2 * shortest, least, most], 1)
                places = list(_cover(wider[good]))
                if places:
                    rows.append({"doc_id": own, "places": [dict(zip(("other", "lo", "hi"), p)) for p in places]})
            yield pa.RecordBatch.from_pylist(rows, schema)

    place = pa.struct([(n, pa.int64()) for n in ("other", "lo", "hi")])
    schema = pa.schema([("doc_id", pa.int64()), ("places", pa.list_(place))])
    return per_doc.select("doc_id", "hits").mapInArrow(overlap, "doc_id long, places array<struct<other:long,lo:long,hi:long>>")


def _agreements(per_doc: DataFrame, found: DataFrame, shortest: int) -> DataFrame:
    """(key, doc_id, lo, hi, open): stretches whose smallest hashes under two functions also occur elsewhere.

    ``key`` stands for the two hashes.  A stretch is open if no passage in ``found`` holds both shingles.
    """
    names = ("key", "doc_id", "lo", "hi", "open")

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, hit, spans in zip(*batch.columns):
                f, center, value, lo, hi = (np.asarray(hit.values.field(n)) for n in ("f", "center", "value", "lo", "hi"))
                value = value.view(np.uint64)
                known = np.array([(s["start_word"], s["start_word"] + s["n_words"] - WIDTH + 1) for s in spans.as_py() or []]).reshape(-1, 2)
                first, stop = np.maximum(lo, center - shortest + 1), np.minimum(center, hi - shortest + 1) + 1
                at = []  # per function, the window that holds the smallest hash of the stretch at each start
                for one in np.unique(f):
                    mine = np.flatnonzero(f == one)
                    size = (stop - first)[mine]
                    at.append(np.full(stop.max() + 1, -1))
                    at[-1][np.arange(size.sum()) + np.repeat(first[mine] - np.cumsum(size) + size, size)] = np.repeat(mine, size)
                for i, one in enumerate(at):
                    for two in at[i + 1 :]:
                        new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
                        start = np.flatnonzero(new)
                        end = np.append(start[1:], len(one))
                        both = (one[start] >= 0) & (two[start] >= 0)
                        start, end = start[both], end[both]
                        if not len(start):
                            continue
                        a, b = one[start], two[start]
                        left, right = np.minimum(center[a], center[b]), np.maximum(center[a], center[b])
                        is_open = np.ones(len(a), bool)
                        for x, y in known:
                            is_open &= (left < x) | (right >= y)
                        key = mixed(value[a] ^ mixed(value[b])).view(np.int64)
                        ends = (end + shortest - 2).astype(np.int64)
                        yield pa.record_batch([key, np.full(len(a), doc_id.as_py()), start.astype(np.int64), ends, is_open], names)

    of_doc = found.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "n_words")).alias("spans"))
    return per_doc.join(of_doc, "doc_id", "left").select("doc_id", "hits", "spans").mapInArrow(
        agree, "key long, doc_id long, lo long, hi long, open boolean"
    )


def _within(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which ``values`` occur in ``others``; much faster than isin() for short arrays."""
    if not len(others):
        return np.zeros(len(values), bool)
    others = np.sort(others)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def _density(hit: np.ndarray, shortest: int) -> float:
    """The greatest share of matching shingles in a passage of the shortest length."""
    total = np.append(0, np.cumsum(hit))
    return float((total[shortest:] - total[:-shortest]).max()) / shortest if len(hit) >= shortest else 0.0


def partners_in_group(stretches: list[np.ndarray], queries: np.ndarray, targets: np.ndarray, docs: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """(query, target) pairs that share passages, as few as explain all that a query shares with any target."""
    of = np.flatnonzero(targets)
    held = [distinct(stretches[i]) for i in of]
    owners, values = np.repeat(np.arange(len(of)), [len(h) for h in held]), np.concatenate([*held, np.empty(0, np.uint64)])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    least, out = -(-shortest * 4 // 5), []  # shingles that a passage has in common at least
    for q in np.flatnonzero(queries):
        own = stretches[q]
        left, open_targets = np.ones(len(own), bool), docs[of] != docs[q]
        lo, hi = np.searchsorted(values, own), np.searchsorted(values, own, side="right")
        size = hi - lo
        place, owner = np.repeat(np.arange(len(own)), size), owners[np.arange(size.sum()) + np.repeat(lo - np.cumsum(size) + size, size)]
        while len(of):
            shared = np.bincount(owner[left[place]], minlength=len(of)) * open_targets
            t = int(shared.argmax())
            if shared[t] < least:
                break
            open_targets[t] = False
            hit = np.zeros(len(own), bool)
            hit[place[owner == t]] = True
            mine, other = _density(hit & left, shortest), stretches[of[t]]
            if not mine or 1 / mine + 1 / max(_density(_within(other, own), shortest), 0.01) > MOST_APART:
                continue
            new = False
            for a, b, *_ in shared_passages(own, other, shortest):
                new |= bool(left[a:b].any())
                left[a:b] = False
            if new:
                out.append((int(q), int(of[t])))
    return out


def _more_places(source: DataFrame, agreements: DataFrame, shortest: int) -> DataFrame:
    """(doc_id, places) like the first candidates, for open stretches and confirmed partners."""
    agreements = stored(agreements)
    wanted = agreements.filter("open").select("key").distinct()
    each = stored(
        agreements.join(wanted, "key", "left_semi").groupBy("key", "doc_id").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.max("open").alias("open"))
    )
    # Texts that share a passage agree in many keys; those with the same smallest document are one group, so a pair meets about once.
    groups = each.groupBy("key").agg(F.min("doc_id").alias("g"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("key", "g")
    members = stored(each.join(groups, "key").groupBy("g", "doc_id").agg(
        F.greatest(F.min("lo") - shortest, F.lit(0)).alias("lo"), (F.max("hi") + shortest).alias("hi"), F.max("open").alias("open")
    ))
    chunks = F.ceil(F.sum(F.col("hi") - F.col("lo")) / GROUP_SHINGLES).cast("long")
    tasks = F.ceil(F.least(F.count_if("open") / QUERIES, F.lit(MORE_TASKS))).cast("long")
    member = members.join(members.groupBy("g").agg(chunks.alias("chunks"), F.greatest(chunks, tasks).alias("blocks")), "g")

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(parts))

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    # Every block of open stretches meets every chunk of the group; a task holds one of each.
    as_target = member.select("g", "doc_id", "lo", "hi", every("blocks").alias("i"), own("chunks").alias("j"), F.lit(False).alias("query"))
    as_query = member.filter("open").select("g", "doc_id", "lo", "hi", own("blocks").alias("i"), every("chunks").alias("j"), F.lit(True).alias("query"))
    places = as_target.unionByName(as_query).groupBy("doc_id").agg(F.collect_list(F.struct("g", "i", "j", "query", "lo", "hi")).alias("places"))
    fields = [("g", pa.int64()), ("i", pa.int64()), ("j", pa.int64()), ("query", pa.bool_()), ("lo", pa.int64()), ("hi", pa.int64())]
    schema = pa.schema([("doc_id", pa.int64()), *fields, ("shingles", pa.binary())])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = shingle_sequence(text, WIDTH)
                for i in range(0, len(found), 256):
                    rows = [{"doc_id": doc_id, "shingles": shingles[p["lo"] : p["hi"] + 1].tobytes(), **p} for p in found[i : i + 256]]
                    yield pa.RecordBatch.from_pylist(rows, schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held = None, []

        def confirmed() -> pa.RecordBatch:
            pairs = []
            if any(h[1] for h in held):
                docs, query = np.array([h[0] for h in held]), np.array([h[1] for h in held])
                pairs = partners_in_group([h[4] for h in held], query, ~query, docs, shortest)
            rows = [(held[q][0], held[t][0], held[q][2], held[q][3]) for q, t in pairs]
            return pa.record_batch([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)], ["doc_id", "other", "lo", "hi"])

        for batch in batches:
            for doc_id, g, i, j, query, lo, hi, shingles in zip(*batch.columns):
                if (here := (g.as_py(), i.as_py(), j.as_py())) != key:
                    yield confirmed()
                    key, held = here, []
                held.append((doc_id.as_py(), query.as_py(), lo.as_py(), hi.as_py(), np.frombuffer(shingles.as_py(), np.uint64)))
        yield confirmed()

    rows = source.join(places, "doc_id").select("doc_id", "text", "places").mapInArrow(
        spread, "doc_id long, g long, i long, j long, query boolean, lo long, hi long, shingles binary"
    )
    grouped = rows.repartition(shuffle_partitions(source.sparkSession), "g", "i", "j").sortWithinPartitions("g", "i", "j", "doc_id")
    pairs = grouped.mapInArrow(search, "doc_id long, other long, lo long, hi long").groupBy("doc_id", "other").agg(
        F.greatest(F.min("lo") - shortest, F.lit(0)).alias("lo"), (F.max("hi") + shortest).alias("hi")
    )
    return pairs.groupBy("doc_id").agg(F.collect_list(F.struct("other", "lo", "hi")).alias("places"))


def _best_span(hit: np.ndarray, balance: int) -> tuple[int, int]:
    """The stretch with the most matching shingles over ``balance`` times the others."""
    total = np.concatenate([[0], np.cumsum(np.where(hit, 1, -balance))])
    gain = total - np.minimum.accumulate(total)
    end = int(gain.argmax())
    return int(total[: end + 1].argmin()) if end else 0, end


def _longest_span(hit: np.ndarray, balance: int) -> tuple[int, int]:
    """The longest stretch with at least ``balance`` matching shingles for each other one."""
    total = np.concatenate([[0], np.cumsum(np.where(hit, 1, -balance))])
    start = np.searchsorted(-np.minimum.accumulate(total), -total)  # the first place that is no higher
    end = int((np.arange(len(total)) - start).argmax())
    return int(start[end]), end


def _halves(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int]]:
    """The parts of ``own`` before and after its widest break: unmatched shingles, or a jump in ``other``."""
    order = np.argsort(other, kind="stable")
    place = order[np.minimum(np.searchsorted(other, own, sorter=order), len(other) - 1)]
    hits = np.flatnonzero(other[place] == own)
    if len(hits) < 2:
        return []
    step, place = np.diff(hits), place[hits]
    # A shingle may occur in several places, so neighbours follow each other if either one's place says so.
    ahead, back = np.minimum(place[:-1] + step, len(other) - 1), np.maximum(place[1:] - step, 0)
    follows = (other[ahead] == own[hits[1:]]) | (other[back] == own[hits[:-1]])
    size = step - 1 + np.where(follows, 0, np.abs(np.diff(place) - step))
    k = int(size.argmax())
    return [(int(hits[0]), int(hits[k]) + 1), (int(hits[k + 1]), int(hits[-1]) + 1)] if size[k] else []


def shared_passages(own: np.ndarray, other: np.ndarray, shortest: int) -> list[tuple[int, int, int, int, float]]:
    """(first, end, other first, other end, similarity) of the passages that two shingle sequences share.

    Passages side by side in one sequence can lie apart in the other, so a
    stretch that is not similar as a whole is halved at its widest break until
    its parts are similar or too short.
    """
    out, hit = [], _within(own, other)

    def similar(a: int, b: int, balance: int, span: Callable[[np.ndarray, int], tuple[int, int]] = _best_span) -> bool:
        if _density(hit[a:b], shortest) < 0.75:
            return False
        theirs = _within(other, own[a:b])
        c, d = span(theirs, balance)
        matching = np.flatnonzero(theirs[c:d])
        if min(b - a, d - c) < shortest:
            return False
        c = min(c + int(matching[0]), len(other) - shortest)
        d = max(c + int(matching[-1] - matching[0]) + 1, c + shortest)
        mine, theirs = distinct(own[a:b]), distinct(other[c:d])
        both = int(_within(mine, theirs).sum())
        similarity = both / (len(mine) + len(theirs) - both)
        if similarity >= MIN_SIMILARITY:
            out.append((a, b, c, d, similarity))
        return similarity >= MIN_SIMILARITY

    while hit.sum() * 5 >= shortest * 4:
        for balance in _BALANCES:
            a, b = _best_span(hit, balance)
            if similar(a, b, balance):
                break
        else:
            # Texts that differ everywhere can still be close enough over one passage.
            dense = _longest_span(hit, DENSE[0])
            if dense[1] - dense[0] >= shortest and similar(*dense, DENSE[1], _longest_span):
                hit[dense[0] : dense[1]] = False
                continue
            parts = [(a, b)] if b - a >= shortest else []
            while parts:
                first, end = parts.pop()
                for lo, hi in _halves(own[first:end], other):
                    lo, hi = first + lo, first + hi
                    if hi - lo >= shortest and not any(similar(lo, hi, balance) for balance in _BALANCES):
                        parts.append((lo, hi))
        hit[a:b] = False
    return out


def _compared(source: DataFrame, pairs: DataFrame, shortest: int) -> DataFrame:
    """The passages that documents share with those named in their places, as seen from the former."""

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                shingles = shingle_sequence(text, WIDTH)
                yield pa.record_batch(
                    {"doc_id": pa.array([doc_id] * len(places), pa.int64()), "other": pa.array([p["other"] for p in places], pa.int64()),
                     "lo": pa.array([p["lo"] for p in places], pa.int64()),
                     "shingles": pa.array([shingles[p["lo"] : p["hi"] + 1].tobytes() for p in places], pa.binary())}
                )

    names = [part.split()[0] for part in _PASSAGE.split(", ")]
    kinds = [pa.int64()] * 6 + [pa.float64()]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, theirs = None, np.empty(0, np.uint64)
        for batch in batches:
            rows = []
            for doc_id, other, lo, shingles, other_text in zip(*batch.columns):
                if other.as_py() != last:
                    last, theirs = other.as_py(), shingle_sequence(other_text.as_py(), WIDTH)
                start = lo.as_py()
                for a, b, c, d, same in shared_passages(np.frombuffer(shingles.as_py(), np.uint64), theirs, shortest):
                    rows.append((doc_id.as_py(), start + a, b - a + WIDTH - 1, last, c, d - c + WIDTH - 1, same))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 7, kinds)], names)

    own = source.join(pairs, "doc_id").select("doc_id", "text", "places").mapInArrow(stretches, "doc_id long, other long, lo long, shingles binary")
    wanted = pairs.select(F.explode("places.other").alias("doc_id")).distinct()
    others = source.join(wanted, "doc_id").select(F.col("doc_id").alias("other"), F.col("text").alias("other_text"))
    return stored(own.join(others, "other").select("doc_id", "other", "lo", "shingles", "other_text").mapInArrow(compare, _PASSAGE))


def _both_sides(found: DataFrame) -> DataFrame:
    """(doc_id, start_word, n_words, match_doc_id, similarity) of the passages in ``found`` and of their other sides."""
    # The documents that others were compared with repeat the passage too; one partner each is enough.
    back = found.groupBy(
        F.col("match_doc_id").alias("doc_id"), F.col("match_start_word").alias("start_word"), F.col("match_n_words").alias("n_words")
    ).agg(F.min("doc_id").alias("match_doc_id"), F.max("similarity").alias("similarity"))
    return found.select("doc_id", "start_word", "n_words", "match_doc_id", "similarity").unionByName(back).dropDuplicates(
        ["doc_id", "start_word", "n_words", "match_doc_id"]
    )


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per passage of a document that another document repeats, with its place there."""
    shortest = min_words - WIDTH + 1
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    windows = _windows(source, shortest)
    shared = windows.groupBy("value").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    hit = F.struct("f", "center", "value", "lo", "hi", "least", "most")
    per_doc = stored(windows.join(shared, "value").groupBy("doc_id").agg(F.collect_list(hit).alias("hits")))
    first = _compared(source, stored(_candidates(per_doc, shortest)), shortest)
    more = _more_places(source, _agreements(per_doc, _both_sides(first), shortest), shortest)
    return _both_sides(first.unionByName(_compared(source, stored(more), shortest)))
