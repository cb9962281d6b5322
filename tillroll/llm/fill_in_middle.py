"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A text is cut between units (lines with their ends) at two places drawn from its
id, so a rerun cuts alike.  The pieces are joined with markers, prefix first
(``psm``) or suffix first (``spm``).  Some texts stay ``plain``: empty ones, those
that hold a marker already, and the share that ``rate`` leaves out.  ``restored``
gives back the exact text.

Null texts count as empty, null ids as an empty id; rows with equal ids draw
equal numbers.  Other columns are kept; one named like the result is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
FORMS = ("plain", "psm", "spm")
SEED = 7
RATE = 100  # percent of texts that are cut
SUFFIX_FIRST = 50  # percent of these that start with the suffix
SLICE_BYTES = 32 << 20  # text handled at a time, unless one text is longer

_RESULT = pa.struct(
    [("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.large_string())]
)


def draws(doc_id: Column, seed: int = SEED) -> Column:
    """Four 32-bit numbers that only depend on id and seed."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def units(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The lines of all texts with their ends, and the text and the place in it of each line."""
    parts = pc.split_pattern(texts, "\n")
    flat, parent = pc.list_flatten(parts), pc.list_parent_indices(parts).to_numpy()
    sizes = pc.list_value_length(parts).to_numpy()
    ordinal = np.arange(len(flat)) - (np.cumsum(sizes) - sizes)[parent]
    last = pa.array(ordinal == sizes[parent] - 1)
    lines = pc.binary_join_element_wise(flat, pc.if_else(last, *[pa.scalar(end, flat.type) for end in ("", "\n")]), pa.scalar("", flat.type))
    real = pc.not_equal(lines, pa.scalar("", flat.type))  # what follows a final line end is no line
    mask = real.to_numpy(zero_copy_only=False)
    return lines.filter(real), parent[mask], ordinal[mask]


def pieces(texts: pa.Array, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The number of lines of every text, and its prefix, middle and suffix; the numbers choose the two cuts."""
    lines, parent, ordinal = units(texts)
    n = np.bincount(parent, minlength=len(texts))
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    role = (ordinal >= cuts[0][parent]).astype(np.int8) + (ordinal >= cuts[1][parent])
    joined = []
    for r in range(3):
        mine = role == r
        ends = np.cumsum(np.bincount(parent[mine], minlength=len(texts)))
        lists = pa.LargeListArray.from_arrays(pa.array(np.append(0, ends), pa.int64()), lines.filter(pa.array(mine)))
        joined.append(pc.binary_join(lists, pa.scalar("", lines.type)))
    return n, joined


def rearranged(texts: pa.Array, numbers: np.ndarray, rate: int, suffix_first: int) -> pa.Array:
    """The result struct for texts of one type and their four numbers each."""
    n, (prefix, middle, suffix) = pieces(texts, numbers[:, 0], numbers[:, 1])
    plain = pc.equal(pc.binary_length(texts), 0)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, marker))
    plain = pc.or_(plain, pa.array(numbers[:, 2] % 100 >= rate))
    form = pc.if_else(plain, 0, pa.array(np.where(numbers[:, 3] % 100 < suffix_first, 2, 1)))
    marker = {m: pa.scalar(m, texts.type) for m in (PREFIX, SUFFIX, MIDDLE, "")}
    psm = pc.binary_join_element_wise(marker[PREFIX], prefix, marker[SUFFIX], suffix, marker[MIDDLE], middle, marker[""])
    spm = pc.binary_join_element_wise(marker[SUFFIX], suffix, marker[PREFIX], prefix, marker[MIDDLE], middle, marker[""])
    chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(p).cast(pa.int64())) for p in (prefix, middle)]
    columns = [pa.array(n, pa.int64()), pa.array(FORMS).take(form), *chars, pc.choose(form, texts, psm, spm)]
    return pa.StructArray.from_arrays(columns, fields=list(_RESULT))


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of at most ``SLICE_BYTES``, or of one longer text."""
    ends, start = np.cumsum(pc.binary_length(texts).to_numpy()), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield start, stop
        start = stop


def add_fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out: str = "fim", seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST
) -> DataFrame:
    """Add struct ``out``: n_units, form, prefix_chars, middle_chars (null if plain) and output."""

    @F.arrow_udf("struct<n_units:long,form:string,prefix_chars:long,middle_chars:long,output:string>")
    def example(texts: pa.Array, numbers: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_string())
        drawn = pc.list_flatten(numbers).to_numpy().reshape(-1, 4)
        done = [rearranged(texts.slice(a, b - a), drawn[a:b], rate, suffix_first) for a, b in _slices(texts)]
        return pa.concat_arrays(done) if done else pa.array([], _RESULT)

    return docs.withColumn(out, example(F.coalesce(F.col(text_col), F.lit("")), draws(F.col(id_col), seed)))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)), -1)
    joined = F.when(form == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2))).otherwise(F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1)))
    return F.when(form == "plain", output).otherwise(joined)
