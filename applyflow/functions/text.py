"""String and number expressions that keep the stored table's semantics."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it, written as a Java regex class.
# (?U) makes \s Unicode-aware (no-break space included); \x1c-\x1f are the
# separators Python also counts as white space.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
_STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"


def strip(col: Column) -> Column:
    """Remove leading and trailing white space, as Python's ``str.strip``."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def blank_if_null(col: Column) -> Column:
    """NULL becomes ''."""
    return F.coalesce(col, F.lit(""))


def null_if_blank(col: Column) -> Column:
    """'' becomes NULL; NULL stays NULL."""
    return F.nullif(col, F.lit(""))


def fold_ascii(col: Column) -> Column:
    """Lower-case the ASCII letters A-Z only, leaving every other character."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def contains_pattern(term: str) -> str:
    """A Spark LIKE pattern that finds ``term`` anywhere, with stored-table rules.

    In the term, '%' is any run of characters and '_' exactly one; every other
    character stands for itself, a backslash included. ASCII letters are folded
    to lower case, so the pattern is matched against ``fold_ascii`` of a column.
    """
    folded = term.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))
    return "%" + folded.replace("\\", "\\\\") + "%"


def matches_term(col: Column, term: str) -> Column:
    """True when ``col`` contains ``term`` under ``contains_pattern`` rules."""
    return fold_ascii(col).like(contains_pattern(term))


def round_half_even(col: Column) -> Column:
    """Round a double to an integer, halves to even, as Python's ``round(x)``."""
    return F.bround(col, 0).cast("int")


def round_one_decimal(col: Column) -> Column:
    """Round a double to one decimal as Python's ``round(x, 1)`` does.

    Python rounds the exact binary value half to even, so 0.35 (held just
    below) gives 0.3; Java's DecimalFormat, behind ``format_number`` with a
    pattern, does the same.
    """
    # The pattern form of format_number exists in SQL only.
    return F.call_function("format_number", col, F.lit("0.0")).cast("double")


def percent_rounded(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half to even; 0 when ``whole`` is 0."""
    ratio = F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0)
    return F.coalesce(round_half_even(ratio), F.lit(0))
