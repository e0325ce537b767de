"""Column expressions for turning free text into terms.

A term is what is left of the lower-cased text once every character other
than an ASCII letter, digit or space is deleted (not replaced), split on
single spaces with empty strings dropped.  Deleting rather than spacing means
``'Café'`` gives ``caf`` and a line break fuses the words around it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept by the tokenizer: ASCII letters, digits and the space.
DELETE_PATTERN = "[^0-9a-zA-Z ]+"


def clean_text(text: Column, delete_pattern: str = DELETE_PATTERN) -> Column:
    """Lower-case, then delete every character matched by ``delete_pattern``."""
    return F.regexp_replace(F.lower(text), delete_pattern, "")


def words(cleaned: Column) -> Column:
    """Array of terms of a text that :func:`clean_text` has cleaned already."""
    return F.filter(F.split(cleaned, " ", -1), lambda t: t != F.lit(""))


def tokens(text: Column, delete_pattern: str = DELETE_PATTERN) -> Column:
    """Array of terms in text order; null text gives null (no rows once exploded)."""
    return words(clean_text(text, delete_pattern))


def term_counts(cleaned: Column) -> Column:
    """The terms of a cleaned text, each once, with their counts: array of ``(term, term_freq)``.

    Equal terms of the sorted text stand side by side, so a count is the
    distance to the next term.  A text is counted on its own, in time
    proportional to its length (and the sort), without any table of terms.
    """
    def counted(terms: Column) -> Column:
        starts = F.transform(terms, lambda term, i: F.when((i == 0) | (F.get(terms, i - 1) != term), i))
        return _let(F.filter(starts, lambda i: i.isNotNull()), lambda first: F.transform(first, lambda i, k: F.struct(
            F.get(terms, i).alias("term"),
            (F.coalesce(F.get(first, k + 1), F.size(terms)) - i).cast("bigint").alias("term_freq"))))

    return _let(F.sort_array(words(cleaned)), counted)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def distinct_tokens(text: Column, delete_pattern: str = DELETE_PATTERN) -> Column:
    """The set of terms of a text, each once."""
    return F.array_distinct(tokens(text, delete_pattern))
