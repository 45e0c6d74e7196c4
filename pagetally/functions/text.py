"""String expressions for dump lines and counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate tokens: the Unicode White_Space set
# (U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C-U+001F, which is
# what Python's str.split() splits on.  Zero-width space is not in the set.
WHITESPACE_CLASS = (
    r"\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
SEPARATOR_PATTERN = f"[{WHITESPACE_CLASS}]+"

# The same characters as a plain string, for trimming both ends of a line.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
              0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)

# Title words that mark non-article pages; matched case-sensitively anywhere
# in the title, with no colon required.
EXCLUDED_WORDS = ("Special", "User", "File")

# A count is an optional minus sign and decimal digits; the range check is
# done by the cast.
INT64_PATTERN = r"^-?[0-9]+$"


def tokens(line: Column) -> Column:
    """Maximal runs of non-whitespace characters of ``line``, in order.

    Most lines are printable ASCII with single spaces between their tokens.  They
    are split at the spaces, with no pattern, in a fraction of the time.  Any other
    line is trimmed of whitespace at both ends by a character-set trim, then split
    on runs of whitespace: about twice as fast as extracting every match of the
    token pattern.  A blank line gives an empty list.
    """
    gaps = line.startswith(" ") | line.endswith(" ") | line.contains("  ")
    plain = (line != "") & ~gaps & ~line.rlike("[^ -~]")
    trimmed = F.trim(line, F.lit(WHITESPACE_CHARS))
    return (
        F.when(plain, F.split(line, " "))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, SEPARATOR_PATTERN))
    )


def is_int64(text: Column) -> Column:
    """True when ``text`` is an optional '-' and digits within signed 64 bits.

    Null input gives false, so a missing count counts as invalid.
    """
    return F.coalesce(text.rlike(INT64_PATTERN) & text.try_cast("long").isNotNull(), F.lit(False))


def contains_any(text: Column, words: tuple[str, ...] | list[str] = EXCLUDED_WORDS) -> Column:
    """True when ``text`` contains any of ``words`` as a case-sensitive substring."""
    if not words:
        return F.lit(False)
    return reduce(lambda a, b: a | b, (text.contains(w) for w in words))


def language_of(project: Column) -> Column:
    """Project code up to its first dot, so ``en.b`` and ``en`` both give ``en``."""
    return F.substring_index(project, ".", 1)
