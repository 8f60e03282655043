"""Column expressions that normalize free text for comparison."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def letters_only(text: Column | str) -> Column:
    """Remove everything except ASCII letters and uppercase the result."""
    return F.upper(F.regexp_replace(text, "[^A-Za-z]+", ""))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, replace each sequence of non-letters with a single space, and trim.

    Null input returns an empty string.
    """
    return F.trim(
        F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"\P{L}+", " ")
    )


def trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of space-padded ``text``, for fuzzy matching."""
    padded = F.concat(F.lit(" "), text, F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=(...))")))
