"""String column expressions. Case conversions leave non-ASCII characters unchanged."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column) -> Column:
    return F.when(_is_ascii(text), F.upper(text)).otherwise(
        F.translate(text, ascii_lowercase, ascii_uppercase)
    )


def ascii_lower(text: Column) -> Column:
    return F.when(_is_ascii(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def hash_prefixed_keys(*columns: str) -> list[Column | str]:
    """Prepend a hash of the columns, for use as window partition keys or sort-based aggregation keys.

    The grouping is unchanged, but a hash sorts much faster than ids that share a common prefix.
    """
    return [F.xxhash64(*columns), *columns]


def _is_ascii(text: Column) -> Column:
    """Check for ASCII-only text, where Spark's byte-wise case conversion is several times faster than ``translate``."""
    return F.octet_length(text) == F.length(text)
