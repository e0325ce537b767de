"""Column expressions for ``;``-joined tag lists and digit-string counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ";"


def tag_pieces(tags: Column) -> Column:
    """Every piece of the list split on each ``;``, trailing empties kept."""
    return F.split(tags, TAG_SEPARATOR, -1)


def kept_pieces(tags: Column) -> Column:
    """Pieces that are not exactly ``''``; a piece of spaces is kept.

    The blank test runs before trimming, so ``'a; ;b'`` keeps ``' '``.
    """
    return F.filter(tag_pieces(tags), lambda p: p != F.lit(""))


def normalize_tag(piece: Column) -> Column:
    """Trim U+0020 spaces at both ends (tabs stay), then lower-case."""
    return F.lower(F.trim(piece))


def digits_to_bigint(text: Column) -> Column:
    """A digit string read as a 64-bit integer; anything else (or overflow) is null."""
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
