"""String normalization for user input and formatting for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lintel.functions.basics import ColumnOrName, column


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def has_content(text: ColumnOrName) -> Column:
    """Return true if the text contains a non-whitespace character, and null for null input."""
    return column(text).rlike(r"(?U)\S")


def normalize_label(text: ColumnOrName) -> Column:
    """Strip and lowercase a class label for comparison."""
    return F.lower(strip(text))


def title_case(text: ColumnOrName) -> Column:
    """Capitalize every run of letters, including after hyphens and apostrophes.

    `initcap` only splits words on spaces, so a temporary space is inserted after each non-letter.
    """
    spaced = F.regexp_replace(text, r"(\P{L})", "$1 ")
    return F.regexp_replace(F.initcap(spaced), r"(\P{L}) ", "$1")


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount with comma thousands separators, rounded half-even to a whole number."""
    return F.format_number(amount, 0)


def format_price_range(
    price: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Format a price with its interval, such as '1,250,000 MAD [560,000 à 1,940,000]'."""
    return F.concat(
        format_amount(price),
        F.lit(" MAD ["),
        format_amount(low),
        F.lit(" à "),
        format_amount(high),
        F.lit("]"),
    )
