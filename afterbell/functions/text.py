"""Strict parsers for CSV fields and JSON objects. Malformed input yields null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    xxhash64,
)

from afterbell.functions import ColumnOrName, as_column

# Possessive quantifiers keep matching linear in the length of the line.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|(?!")[^,]*+'
_STRICT_FIELD_PATTERN = rf'{_QUOTED_FIELD_PATTERN}|[^,"]*+'
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_csv_fields(line: ColumnOrName, allow_stray_quotes: bool = False) -> Column:
    """Split a CSV line into an array of untrimmed fields; null if its quoting is malformed.

    Unlike `from_csv`, this preserves the field count, so lines with too few or too many fields
    can be detected. A stray quote is a quote character inside an unquoted field.
    """
    line = as_column(line)
    field = _FIELD_PATTERN if allow_stray_quotes else _STRICT_FIELD_PATTERN
    terminated_line = concat(line, lit(","))
    unquoted_fields = transform(
        regexp_extract_all(terminated_line, lit(f"({field}),")), _unquote
    )
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:(?:{field}),)++\z"), unquoted_fields
    )


def are_decimals(columns: Sequence[Column]) -> Column:
    """Check that all values are plain decimal numbers, with optional sign and exponent. Stricter than a cast."""
    return concat_ws(",", *columns, lit("")).rlike(
        rf"\A(?:{_DECIMAL_PATTERN},){{{len(columns)}}}\z"
    )


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD string; null unless it is a valid calendar date."""
    text = as_column(text)
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def blank_to_null(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def parse_json_strings(text: ColumnOrName, keys: Sequence[str]) -> Column:
    """Parse top-level `keys` into a struct of strings; null unless the text is exactly one valid JSON object.

    Spark stops parsing after the first value and would accept trailing content. To detect this, the
    text is parsed as the first element of an array whose next element must hold a checksum of the text.
    """
    text = as_column(text)
    checksum = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"items":['), text, lit(',{"_seal":'), checksum, lit("}]}")
    )
    fields_ddl = ", ".join(f"`{key}` string" for key in (*keys, "_seal"))
    parsed = from_json(
        wrapped_json,
        f"items array<struct<{fields_ddl}>>, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(result: Column) -> Column:
        is_valid = result["fault"].isNull() & (
            get(result["items"], 1)["_seal"] == checksum
        )
        return when(is_valid, get(result["items"], 0).dropFields("_seal"))

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return transform(array(parsed), extract_if_valid)[0]
