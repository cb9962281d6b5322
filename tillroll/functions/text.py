"""Text column helpers for product names and rule labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space by Unicode rules: tab, line feed, vertical tab, form feed,
# carriage return, the information separators U+001C to U+001F, next line
# U+0085, and every space separator (no-break spaces included).  ``trim``
# removes only the plain space.
WHITE_SPACE_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
# The same characters one by one: trimming them is much faster than a regular expression.
WHITE_SPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f\x85 \xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def normalize_item(col: Column | str) -> Column:
    """Strip Unicode white space at both ends, then upper-case by Unicode rules."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.btrim(c, F.lit(WHITE_SPACE)))


def cut_text(col: Column | str, width: int, suffix: str = "") -> Column:
    """The first ``width`` characters, plus ``suffix`` when the text was longer."""
    c = F.col(col) if isinstance(col, str) else col
    cut = F.substring(c, 1, width)
    if not suffix:
        return cut
    return F.when(F.length(c) > width, F.concat(cut, F.lit(suffix))).otherwise(c)


def itemset_label(col: Column | str, width: int = 30, sep: str = " & ") -> Column:
    """Sorted items, each cut to ``width`` characters plus '..', joined with ``sep``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_join(
        F.transform(F.array_sort(c), lambda x: cut_text(x, width, "..")), sep
    )
