"""Strict parsers for numbers, CSV records and JSON in untrusted text. Malformed input returns null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    floor,
    from_json,
    get,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Spark's casts also accept 'NaN', 'inf', '1d' and hexadecimal floats, so validate the format before casting.
_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d++ *\z"

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'
_CSV_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}[^,]*+|[^",][^,]*+|)'


def _parse_double(text: Column) -> Column:
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def _finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < float("inf"), value)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def decimal_number(text: Column) -> Column:
    """Parse a finite double, allowing an optional sign, fraction, exponent and surrounding spaces."""
    return _finite_or_null(_parse_double(text))


def parse_decimal_array(texts: Column) -> Column:
    """Parse every element of an array as ``decimal_number`` does."""
    return transform(transform(texts, _parse_double), _finite_or_null)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed string of digits as a 64-bit integer."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_whole_number(text: Column, integer_type: str) -> Column:
    """Parse a decimal string such as '12' or '12.0' as ``integer_type``, if the conversion is lossless."""
    decimal_value = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("decimal(38,18)"))
    return when(
        decimal_value == floor(decimal_value), decimal_value.try_cast(integer_type)
    )


def csv_fields(line: Column) -> Column:
    """Split one CSV record into unquoted fields, or return null if it has an unclosed quote.

    ``from_csv`` is unsuitable because it reports neither unclosed quotes nor the number of fields.
    """

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "$1"),
            lit('""'),
            lit('"'),
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    fields = regexp_extract_all(terminated_line, lit(rf"\G({_CSV_FIELD_PATTERN}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_CSV_FIELD_PATTERN},)*+\z"),
        transform(fields, unquote),
    )


def parse_json_object(text: Column, fields: Sequence[StructField] = ()) -> Column:
    """Parse JSON in one pass into a struct of the requested ``fields`` and an ``unfit`` flag for type mismatches.

    Returns null unless the text is exactly one JSON object in standard syntax. Spark's parser ignores anything after
    the first value, so the text is wrapped as the first element of an array. It must be followed by a sentinel
    element holding the text's own digest, which the input cannot forge.
    """
    element_type = StructType([*fields, StructField("_digest", StringType())])
    schema = StructType(
        [
            StructField("list", ArrayType(element_type)),
            StructField("unread", StringType()),
        ]
    )
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "unread",
    }
    wrapped = concat(
        lit('{"list":['), text, lit(',{"_digest":"'), md5(text), lit('"}]}')
    )

    def validate(parsed: Column) -> Column:
        is_complete = (size(parsed["list"]) == 2) & (
            get(parsed["list"], 1)["_digest"] == md5(text)
        )
        is_corrupt = parsed["unread"].isNotNull()
        # Spark flags both type mismatches and syntax errors as corrupt. Reparse only those rows to tell them apart.
        is_well_formed = ~is_corrupt | is_json_object(text) if fields else ~is_corrupt
        return when(
            is_complete & is_well_formed,
            struct(get(parsed["list"], 0).alias("fields"), is_corrupt.alias("unfit")),
        )

    return when(
        text.rlike(r"\A\s*\{"),
        transform(array(from_json(wrapped, schema, options)), validate)[0],
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object in standard syntax."""
    return parse_json_object(text).isNotNull()
