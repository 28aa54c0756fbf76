"""Name and code clean-up."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of cased letters (upper, lower, title case) and the runs between them.
_CASED_RUNS = r"(\p{LC}+|\P{LC}+)"


def title_case(col: Column) -> Column:
    """Upper-case the first letter of every run of cased letters, lower-case the rest.

    Digits, apostrophes, hyphens, full stops and spaces are kept as they are and
    break runs, so "o'neil" gives "O'Neil" and 'x2y' gives 'X2Y'.  Uncased
    scripts pass through unchanged.
    """
    pieces = F.regexp_extract_all(col, F.lit(_CASED_RUNS), 1)
    titled = F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(titled)


def first_token(col: Column) -> Column:
    """First whitespace-separated token, lower-cased; NULL for a NULL or blank name."""
    token = F.lower(F.regexp_extract(col, r"(?U)\S+", 0))
    return F.when(token != "", token)


def normalize_branch_text(col: Column) -> Column:
    """Trim a branch number written as text and drop one trailing '.0'.

    ' 12 ', '12.0' and '12' all give '12'; blank text gives NULL; other text
    such as 'HQ' is kept.
    """
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    cleaned = F.regexp_replace(trimmed, r"\.0$", "")
    return F.when(trimmed != "", cleaned)


def branch_key(col: Column) -> Column:
    """A numeric or text branch number as decimal text without a fractional part."""
    return normalize_branch_text(col.cast("string"))
