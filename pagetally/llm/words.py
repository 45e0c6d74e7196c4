"""Words and ids that the text operators share."""

from __future__ import annotations

import zlib

from pyspark.sql import Column, functions as F

#: A word is a run of characters other than the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def lower_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text with A-Z lower-cased; none for null.

    ``bytes`` methods know ASCII only, so they lower-case just A-Z and split at
    just the six white-space characters of `WORD_PATTERN`.
    """
    return text.encode("utf-8", "replace").lower().split() if text else []


def word_count(text: Column) -> Column:
    """Number of words of a text column, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a fixed fold for held-out rows."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def id_fold(doc_id: int | None, divisor: int) -> int:
    """`id_remainder` of one id; null falls in fold 0, so it is never learnt from."""
    return 0 if doc_id is None else zlib.crc32(str(doc_id).encode()) % divisor
