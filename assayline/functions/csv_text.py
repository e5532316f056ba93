"""Parse CSV exports stored in a string column.

Fields are comma-separated and may be double-quoted, but cannot span lines. LF and CRLF line endings and a leading byte
order mark are supported. Blank lines (empty or spaces only) are skipped. The first non-blank line is the header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from assayline.functions.text import DATE_PATTERN, NUMBER_PATTERN

_LINE_END = r"\r?(?:\n|\z)"
_FIELD_END = rf"(?=,|{_LINE_END})"
_QUOTED = rf'"(?:[^"\n]++|"")*+"{_FIELD_END}'
_FIELD = rf"(?>{_QUOTED}|[^,\n]*+)"
_BEFORE_HEADER = r"\A\uFEFF?+(?: *+\r?\n)*+"


def header_fields(body: Column) -> Column:
    """Return the unquoted header fields as an array, or null if every line is blank."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    header = F.regexp_extract(body, rf"{_BEFORE_HEADER}([^\n]*?){_LINE_END}", 1)
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), header), F.lit(f",({_FIELD})"), 1
    )
    return F.when(F.trim(header) != "", F.transform(fields, unquote))


def date_column(body: Column, position: int) -> Column:
    """Parse the field at zero-based ``position`` of each data line as a date. Invalid values become null."""
    return _extract_typed_column(body, position, DATE_PATTERN, "date")


def number_column(body: Column, position: int) -> Column:
    """Parse the field at zero-based ``position`` of each data line as a double. Invalid values become null."""
    return _extract_typed_column(body, position, NUMBER_PATTERN, "double")


def parse_csv_rows(body: Column, schema: str) -> Column:
    """Parse the leading fields of each data line into a struct, using a DDL schema of date and double columns."""
    fields = StructType.fromDDL(schema)
    parsers = {"date": date_column, "double": number_column}
    columns = [
        parsers[field.dataType.simpleString()](body, position)
        for position, field in enumerate(fields)
    ]
    return F.arrays_zip(*columns).cast(ArrayType(fields))


def _extract_typed_column(
    body: Column, position: int, value_pattern: str, data_type: str
) -> Column:
    """Extract and cast a CSV column in one regex scan that matches at each newline followed by a non-blank line."""
    field_pattern = f"{_FIELD}," * position + rf'("?+)({value_pattern})\1{_FIELD_END}'
    line_pattern = rf"\n(?! *+{_LINE_END})(?:{field_pattern})?+"
    raw_values = F.regexp_extract_all(
        F.regexp_replace(body, _BEFORE_HEADER, ""), F.lit(line_pattern), 2
    )
    return F.transform(
        raw_values, lambda text: F.when(text != "", text.try_cast(data_type))
    )
