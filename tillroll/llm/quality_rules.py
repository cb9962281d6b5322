"""Quality rules whose thresholds adapt to each language and source.

Every text is measured once: words, symbols, repeated lines, repeated
five-word windows, word length and capital letters.  Quantile sketches of the
measures are built per language and source and merged per language; a text is
rejected when a measure lies far outside what its own group shows.  The fences
of a group are averages of its own and those of its language, and these of
their own and those of all texts; ``PRIOR`` texts weigh as much as the wider
fence, so a verdict never turns on one text more in a group.  No fence is wider
than that of the other sources, so a bad source cannot set its own limit.

Texts with under ``MIN_WORDS`` words or mostly repeated windows always fail.
Null and empty texts have no words and fail.  Null languages and sources form
groups of their own.  Columns of the input are never read by name except
text, language and source, so extra columns do not matter.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
PRIOR = 500  # texts of a group that weigh as much as the wider fence
MAX_BROADCAST_GROUPS = 20_000
SKETCH_K = 400
FOLDS = 16  # sources of a language are dealt to so many folds; a source is held against the other folds
SYMBOLS = b"#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_marks")
#: Rate -> least distance above the group's median at which a text is rejected.
RATES = {"symbols": 0.05, "dup_lines": 0.5, "repeats": 0.2, "capitals": 0.25, "marks": 0.1, "word_length": 4.0}
SPREAD = 6.0  # distances between the median and the upper quartile

_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?"


def count_text(text: str) -> dict[str, int]:
    """The counts of one text; words are runs of anything but ASCII white space."""
    raw = text.encode()
    words = raw.split()
    windows = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found, covered = Counter(windows), 0
        for i, w in enumerate(windows):
            if found[w] > 1:
                repeated += i + 5 - max(i, covered)
                covered = i + 5
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return {
        "n_words": len(words),
        "word_chars": len(text) - (len(raw) - sum(map(len, words))),
        "n_symbols": len(raw) - len(raw.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "n_lines": len(lines),
        "n_capitals": len(raw) - len(raw.translate(None, _CAPITALS)),
        "n_marks": len(raw) - len(raw.translate(None, _MARKS)),
    }


_COUNT_TYPE = pa.struct([(c, pa.int64()) for c in COUNTS])


def text_counts(text: Column) -> Column:
    """Struct column with the counts of ``text``."""

    @F.arrow_udf("struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array([count_text(t.as_py()) for t in texts], _COUNT_TYPE)

    return counted(F.coalesce(text, F.lit("")))


def base_failed(c: Column) -> Column:
    """Whether the fixed rules reject a text with counts ``c``."""
    return (c["n_words"] < MIN_WORDS) | (c["n_repeat_words"] * 100 > c["n_words"] * MAX_REPEAT_PERCENT)


def _rates(c: Column) -> dict[str, Column]:
    words, chars, lines = (F.greatest(c[n], F.lit(1)).cast("double") for n in ("n_words", "word_chars", "n_lines"))
    return {
        "symbols": c["n_symbols"] / chars,
        "dup_lines": c["n_dup_lines"] / lines,
        "repeats": c["n_repeat_words"] / words,
        "capitals": c["n_capitals"] / chars,
        "marks": c["n_marks"] / chars,
        "word_length": c["word_chars"] / words,
    }


def fences(measured: DataFrame, lang: str = "lang", source: str = "source", counts: str = "counts") -> DataFrame:
    """Upper fence of every rate per language and source, from mergeable quantile sketches.

    Texts that the fixed rules reject do not shape the fences.
    """
    rated = measured.filter(~base_failed(F.col(counts))).select(
        F.col(lang).alias("lang"), F.col(source).alias("source"), *[v.alias(r) for r, v in _rates(F.col(counts)).items()]
    )
    by_group = rated.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(r, SKETCH_K).alias(r) for r in RATES]
    )
    # Only the names are numbered in one task per language, not the sketches.
    folds = by_group.select("lang", "source").withColumn("fold", F.row_number().over(Window.partitionBy("lang").orderBy("source")) % FOLDS)
    by_group = stored(_same(by_group, folds, "lang", "source"))

    def merged(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in RATES])

    def upper(df: DataFrame, mark: str, *keys: str) -> DataFrame:
        """The fence of every rate and the number of texts behind it."""
        fences = []
        for rate, least in RATES.items():
            mid, high = (F.kll_sketch_get_quantile_double(rate, F.lit(q)) for q in (0.5, 0.75))
            fences.append((mid + F.greatest(F.lit(least), (high - mid) * SPREAD)).alias(rate + mark))
        return df.select(*keys, F.col("n").alias("n" + mark), *fences)

    by_fold = stored(merged(by_group, "lang", "fold"))
    others = by_fold.select(F.col("lang").alias("other_lang"), F.col("fold").alias("other"), *[F.col(c) for c in ("n", *RATES)])
    apart = by_fold.select("lang", "fold").join(others, F.col("lang").eqNullSafe(F.col("other_lang")) & (F.col("fold") != F.col("other")))
    anywhere = by_fold.select("fold").distinct().join(merged(by_fold, "fold").withColumnRenamed("fold", "other"), F.col("fold") != F.col("other"))
    joined = _same(upper(by_group, "", "lang", "source", "fold"), upper(merged(by_fold, "lang"), "_lang", "lang"), "lang")
    joined = joined.join(F.broadcast(upper(merged(by_fold), "_all")), F.lit(True))
    joined = _same(joined, upper(merged(apart, "lang", "fold"), "_apart", "lang", "fold"), "lang", "fold", how="left")
    joined = joined.join(upper(merged(anywhere, "fold"), "_anywhere", "fold"), "fold", "left")

    def blend(rate: str, mark: str, wider: Column) -> Column:
        n = F.col("n" + mark)
        return F.coalesce((n * F.col(rate + mark) + PRIOR * F.coalesce(wider, F.col(rate + mark))) / (n + PRIOR), wider)

    def fence(rate: str) -> Column:
        own = blend(rate, "", blend(rate, "_lang", F.col(rate + "_all")))
        # Without any other source there is nothing to hold the group against; least() skips the null.
        return F.least(own, blend(rate, "_apart", F.col(rate + "_anywhere")))

    return joined.select("lang", "source", F.struct(*[fence(r).alias(r) for r in RATES]).alias("fences"))


def _same(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on equal keys, where null equals null."""
    right = right.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns])
    on = F.lit(True)
    for k in keys:
        on = on & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return left.join(right, on, how).drop(*[f"_{k}" for k in keys])


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source", counts: str = "counts", out: str = "kept") -> DataFrame:
    """Add ``out``: whether a text passes the fixed rules and the fences of its group."""
    small = limits.select(F.col("lang").alias("_fence_lang"), F.col("source").alias("_fence_source"), F.col("fences").alias("_fences"))
    # Languages times sources is a small table as a rule; beyond the bound Spark chooses the join.
    if len(limits.select(F.lit(1)).take(MAX_BROADCAST_GROUPS + 1)) <= MAX_BROADCAST_GROUPS:
        small = F.broadcast(small)
    same = measured[lang].eqNullSafe(F.col("_fence_lang")) & measured[source].eqNullSafe(F.col("_fence_source"))
    inside = F.lit(True)
    for rate, value in _rates(F.col(counts)).items():
        inside = inside & (value <= F.col("_fences")[rate])
    verdict = ~base_failed(F.col(counts)) & F.coalesce(inside, F.lit(True))
    return measured.join(small, same, "left").withColumn(out, verdict).drop("_fence_lang", "_fence_source", "_fences")
