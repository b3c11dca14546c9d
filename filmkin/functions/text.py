"""Helpers for splitting, casting and formatting lines of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex patterns for the input file formats. 18 digits always fit in a 64-bit id.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
ID = "[0-9]{1,18}"
GENRE_ID_PATTERN = "[0-9]{1,9}"
EPOCH_SECONDS_PATTERN = "[0-9]{1,10}"
DECIMAL_PATTERN = r"[+-]?[0-9]{1,18}(?:\.[0-9]+)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only Unicode whitespace."""
    return matches(line, f"{WHITESPACE_PATTERN}*+")


def split_on_whitespace(line: Column) -> Column:
    """Split on runs of Unicode whitespace, ignoring leading and trailing whitespace."""
    return F.regexp_extract_all(line, F.lit(f"[^{WHITESPACE_PATTERN}]+"), 0)


def split_on_pipes(line: Column) -> Column:
    """Split a pipe-delimited line, keeping empty fields and treating quotes as literals."""
    return F.split(line, r"\|")


def cast_field(field: Column, pattern: str, data_type: str) -> Column:
    """Cast the field to ``data_type`` if it matches the pattern; otherwise return null."""
    return F.when(matches(field, pattern), field.try_cast(data_type))


def decode_latin1(raw_bytes: Column) -> Column:
    """Decode bytes as Latin-1, which maps every byte to a character."""
    return F.decode(raw_bytes, "ISO-8859-1")


def strip_non_ascii(text: Column | str) -> Column:
    """Remove all characters above code point 127."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def format_report_line(
    movie_id: Column | str, title: Column | str, genres: Column | str
) -> Column:
    """Format a labelled, tab-separated line for the content report."""
    return F.format_string(
        "Movie ID: %d\tTitle: %s\tGenres: %s", movie_id, title, genres
    )
