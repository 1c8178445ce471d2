"""Parse CSV text (RFC 4180) stored in string columns.

Spark's CSV reader silently repairs malformed quoting and cannot report which record of a file failed,
so records and fields are split with regular expressions. All quantifiers are possessive, so matching
takes linear time and constant stack space on fields of any length.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import null_if_empty

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED = f'"{_QUOTED_CONTENT}"'
_UNQUOTED = r'[^",]*+'
_FIELD = f"(?:{_QUOTED}|{_UNQUOTED})"
_VALID_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_TEXT = f'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED})"?+,'

# Only a field that starts with a quote can span lines, so a stray quote corrupts only its own record.
_LONE_CR = r"\r(?!\n)"
_LENIENT_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|{_LONE_CR})*+"
_RECORD = rf"(?=[^\r\n]|{_LONE_CR}){_LENIENT_FIELD}(?:,{_LENIENT_FIELD})*+"

_NUMBER = r"\A *+[+-]?+[0-9]++(?:\.[0-9]++)?+ *+\z"

# Per column type, the fields that are guaranteed to parse: any string, or too few digits to overflow.
_SIMPLE_FIELD_PATTERNS = {
    "string": _FIELD,
    "int": "[0-9]{0,9}+",
    "bigint": "[0-9]{0,18}+",
}


def split_records(text: Column) -> Column:
    """Split a file's text into records, dropping the byte order mark, line terminators and empty lines."""
    return F.regexp_extract_all(_strip_bom(text), F.lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record that ``split_records`` would produce, or null if there is none."""
    return null_if_empty(F.regexp_extract(_strip_bom(text), _RECORD, 0))


def split_fields(record: Column) -> Column:
    """Split a record into fields without enclosing quotes, for ``unescape_field``. Null if the quoting is malformed."""
    fields = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_TEXT), 1)
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        record.rlike(_VALID_RECORD), fields
    )


def unescape_field(field: Column) -> Column:
    """Unescape doubled quotes in a field from ``split_fields``. An empty field becomes null."""
    return F.replace(null_if_empty(field), F.lit('""'), F.lit('"'))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse a plain decimal number as the given integer type, truncating any fractional part.

    Returns null for anything else, such as ``true``, ``1e3``, ``1,250`` or a number that overflows the type.
    """
    return F.when(
        text.rlike(_NUMBER), F.substring_index(text, ".", 1).try_cast(data_type)
    )


def is_simple_record(record: Column, data_types: Iterable[str]) -> Column:
    """Fast-path check for one simple field per column type. Accepts most valid records and no invalid ones."""
    return record.rlike(
        rf"\A{','.join(_SIMPLE_FIELD_PATTERNS[data_type] for data_type in data_types)}\z"
    )


def _strip_bom(text: Column) -> Column:
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
