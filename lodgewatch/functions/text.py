"""Zip code extraction, word tokenisation and ASCII-only text normalisation."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for missing values in the silver tables.
MISSING_TEXT = "None"


def extract_zip(address: Column | str, state: str = "CA") -> Column:
    """Extract the first five-digit zip code that follows the state code and one whitespace character, or null."""
    return F.nullif(
        F.regexp_extract(address, rf"{re.escape(state)}\s(\d{{5}})", 1), F.lit("")
    )


def null_to_text(text: Column | str, placeholder: str = MISSING_TEXT) -> Column:
    """Replace nulls with a placeholder string."""
    return F.coalesce(text, F.lit(placeholder))


def strip_ascii(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(string.whitespace))


def upper_ascii(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract words (maximal runs of letters and combining marks), preserving case."""
    return F.regexp_extract_all(text, F.lit(rf"[\p{{L}}\p{{M}}]{{{min_length},}}+"), 0)
