"""String normalisation, extraction and list formatting."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def normalise_code(column: str) -> Column:
    """Trim and uppercase a code, such as a market or channel code."""
    return F.upper(F.trim(column))


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def extract_or_null(column: str, pattern: str) -> Column:
    """Extract the first capture group of the first regex match, or null if it is empty or nothing matches."""
    return null_if_empty(F.regexp_extract(column, pattern, 1))


def translate(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is not found."""
    if not mapping:
        return F.lit(None)
    return F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))[
        key
    ]


def format_sorted_list(values: Column) -> Column:
    """Sort an array by code point and join it into a string, returning null for an empty array."""
    return F.when(
        F.size(values) > 0, F.array_join(F.sort_array(values), LIST_SEPARATOR)
    )


def collect_distinct_codes(column: str, allowed_codes: Iterable[str]) -> Column:
    """Aggregate the ``allowed_codes`` present in a group into a sorted, comma-separated string.

    Using one flag per code keeps the aggregation buffer at a fixed size, unlike ``collect_set``.
    """
    present_codes = (
        F.when(F.bool_or(F.col(column) == code), code) for code in sorted(allowed_codes)
    )
    return F.concat_ws(LIST_SEPARATOR, *present_codes)
