"""Comment text cleaning and word extraction as chained built-in regex expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes equal to Python's Unicode-aware \w and \s.
WORD = r"\p{L}\p{N}_"
SPACE = r"\t-\r\x{1C}-\x{20}\x{85}\p{Z}"

# Cleaning rules, applied in this order (pattern, replacement):
CLEANING_RULES = [
    # markdown link -> its text (the URL run is greedy, so adjacent links merge)
    (r"\[([^\]]+)\]\(https?://[^" + SPACE + r"]+\)", "$1"),
    # bare URLs
    (r"https?://[^" + SPACE + r"]+", ""),
    # quote marks, optionally escaped, with the white space after them
    (r"\\?>[" + SPACE + r"]*", ""),
    # forum user names (no word boundary)
    (r"u/[" + WORD + r"]+", ""),
    # zero-width characters
    (r"[\x{200B}-\x{200D}\x{2060}]", ""),
    # @mentions (also hits e-mail addresses)
    (r"@[" + WORD + r"]+", ""),
    # collapse white space
    (r"[" + SPACE + r"]+", " "),
]


def clean_text(body: Column) -> Column:
    """Strip links, quote marks, user mentions, zero-width characters and extra white space.

    NULL counts as ''. The result never contains runs of white space or outer spaces.
    """
    out = F.coalesce(body, F.lit(""))
    for pattern, replacement in CLEANING_RULES:
        out = F.regexp_replace(out, F.lit(pattern), F.lit(replacement))
    return F.trim(out)


def words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), 0)


def letter_words(text: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters (with combining marks)."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0)


def has_letter(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).rlike(r"\p{L}")
