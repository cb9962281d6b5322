"""Secrets in texts: known forms, and strings that are too random to be words.

Known forms are assignments to password-like names, access key ids and long
hexadecimal strings.  Beyond them, every long run of key characters is a
candidate: a window slides over it, the counts of its characters change by one
in and one out, and the greatest Shannon entropy of a window is held against
the limit of the run's character class.  Long words and joined ones reach the
same entropy as random letters, so where a class could hold words, windows made
mostly of letter pairs that are frequent in words do not count.  Candidates
on the allow-list and those inside a known form add nothing; one that reaches
beyond a known form is listed beside it.

Offsets are code points, ends exclusive.  Null and empty texts have no spans.
Columns named like the result or ``_secret_base`` and ``_secret_random`` are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans at the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN_NAME = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
PATTERNS = {
    "assign": _ASSIGN_NAME + r"([A-Za-z0-9+/_.=-]+)",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
    "entropy": r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}",
}
MIN_ASSIGNED = 6
WINDOW = 20
#: Character class of a candidate -> least bits per character in some window, and whether the class could hold words.
#: 99.5 % of random strings of ``WINDOW`` characters of the class reach the limit.
ENTROPY_LIMITS = {
    "^[0-9+/_-]+=*$": (2.42, False),
    "^[0-9A-Fa-f]+=*$": (2.82, False),
    "^(?=.*[0-9])[A-Z0-9]+=*$": (3.34, False),
    "^(?=.*[0-9])[a-z0-9+/_-]+=*$": (3.34, True),
    "^([a-z+/_-]+|[A-Z+/_-]+)=*$": (3.17, True),
    "^[A-Za-z+/_-]+=*$": (3.52, True),
    "": (3.58, True),
}
SURE_BITS = 3.8  # with a digit in the string, enough even for windows that look like words
#: Frequent letter pairs of English, French, German and Spanish words; a sixth of random pairs are among them.
WORD_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea ra ce li ch ll be ma si "
    "om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie wh ee wi em ad ol rt po we na ei au sc ue qu ux "
    "eu do ht ke hr da ah ig ff"
).split()
MAX_WORD_PAIRS = 8  # of the 19 in a window
#: Ids and placeholders that look random but protect nothing.  They are taken out of a candidate; what is left is judged.
ALLOWED = (
    "(?<![0-9A-Za-z])[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}(?![0-9A-Za-z])",
    "(?<![0-9A-Za-z+])[0-9A-Za-z+]*(?i:example|sample|dummy|placeholder|changeme)[0-9A-Za-z+]*",
    "(?<![0-9A-Za-z])[0-9]{1,4}([-_/][0-9]{1,4})+(?![0-9A-Za-z])",
)
MASK = "[SECRET]"

_SPAN = "struct<start:int,kind:int,end:int>"


def _found(text: Column, kind: str, keep: Callable[[Column], Column]) -> Column:
    """Spans of one pattern: lengths of matches and of the texts between them add up to offsets."""
    pattern = PATTERNS[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    both = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(m.alias("m"), F.length(g).alias("gap")))

    def add(acc: Column, x: Column) -> Column:
        start = acc["at"] + x["gap"]
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep(x["m"]), F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    summed = F.aggregate(both, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), summed).otherwise(none)


def window_entropy(run: Column, skip_words: bool = False) -> Column:
    """Greatest entropy, in bits per character, of ``WINDOW`` neighbouring characters of ``run``.

    With ``skip_words``, windows with more than ``MAX_WORD_PAIRS`` frequent letter pairs do not count; in a run without
    digits, a separator is taken for the joint between words.
    """
    chars = F.split(run, "")
    kinds = F.array_distinct(chars)
    frequent = F.array(*[F.lit(p) for p in WORD_PAIRS])

    def paired(i: Column) -> Column:
        """1 if the character at ``i`` and the one before it are a pair as in words."""
        before, here = F.get(chars, i - 1), F.get(chars, i)
        joint = ~run.rlike("[0-9]") & (before.isin(*"+/_-") | here.isin(*"+/_-"))
        return F.coalesce((joint | F.array_contains(frequent, F.lower(F.concat(before, here)))).cast("int"), F.lit(0))

    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(F.lit(0.0))

    def slide(acc: Column, i: Column) -> Column:
        new = F.array_position(kinds, F.get(chars, i)).cast("int") - 1
        old = F.coalesce(F.array_position(kinds, F.get(chars, i - WINDOW)).cast("int"), F.lit(0)) - 1
        n_new, n_old = F.get(acc["counts"], new), F.get(acc["counts"], old)
        change = F.when(new == old, F.lit(0.0)).otherwise(
            weight(n_new + 1) - weight(n_new) + F.coalesce(weight(n_old - 1) - weight(n_old), F.lit(0.0))
        )
        counts = F.transform(acc["counts"], lambda n, j: n + (j == new).cast("int") - (j == old).cast("int"))
        total = acc["total"] + change
        pairs = acc["pairs"] + paired(i) - paired(i - WINDOW + 1) if skip_words else acc["pairs"]
        counted = (i >= WINDOW - 1) & (pairs <= MAX_WORD_PAIRS)
        bits = F.when(counted, F.log2(F.lit(float(WINDOW))) - total / WINDOW).otherwise(F.lit(0.0))
        return F.struct(counts.alias("counts"), total.alias("total"), pairs.alias("pairs"), F.greatest(acc["best"], bits).alias("best"))

    start = F.struct(
        F.transform(kinds, lambda _: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0).alias("pairs"), F.lit(0.0).alias("best")
    )
    return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, slide, lambda acc: acc["best"])


def _random(run: Column) -> Column:
    run = F.regexp_replace(run, "|".join(ALLOWED), "")
    limit, wordy = F.lit(None).cast("double"), F.lit(None).cast("boolean")
    for pattern, (bits, words) in ENTROPY_LIMITS.items():
        limit = F.coalesce(limit, F.when(run.rlike(pattern), F.lit(bits)))
        wordy = F.coalesce(wordy, F.when(run.rlike(pattern), F.lit(words)))
    plain = F.when(wordy, F.when(run.rlike("[0-9]"), F.lit(SURE_BITS))).otherwise(limit)
    return F.coalesce(window_entropy(run) >= plain, F.lit(False)) | (wordy & (window_entropy(run, skip_words=True) >= limit))


def with_secrets(docs: DataFrame, text_col: str = "text", out: str = "secrets") -> DataFrame:
    """Add struct ``out`` with two arrays of (start, kind, end): ``base`` for known forms, ``all`` with random strings."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    long_enough = lambda m: F.length(F.regexp_replace(m, "^" + _ASSIGN_NAME, "")) >= MIN_ASSIGNED
    base = F.array_sort(
        F.concat(_found(text, "assign", long_enough), _found(text, "access", lambda m: F.lit(True)), _found(text, "hex", lambda m: F.lit(True)))
    )
    found = docs.withColumn("_secret_base", base).withColumn("_secret_random", _found(text, "entropy", _random))
    beyond = F.filter(
        "_secret_random", lambda r: ~F.exists("_secret_base", lambda b: (b["start"] <= r["start"]) & (r["end"] <= b["end"]))
    )
    both = F.array_sort(F.concat("_secret_base", beyond))
    return found.withColumn(out, F.struct(F.col("_secret_base").alias("base"), both.alias("all"))).drop("_secret_base", "_secret_random")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``MASK``; overlapping spans become one."""

    def cut(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        added = F.when(s["start"] >= acc["at"], F.concat(acc["out"], before, F.lit(MASK))).otherwise(acc["out"])
        return F.struct(added.alias("out"), F.greatest(acc["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    replaced = F.aggregate(spans, start, cut, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
