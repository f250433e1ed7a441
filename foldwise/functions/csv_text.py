"""Column expressions for parsing a CSV line according to RFC 4180.

Spark's CSV reader silently repairs malformed quoting. These expressions report it instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that are parsed as null.
NULL_VALUES = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers prevent backtracking, keeping matching linear in the field length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?\d++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_VALID_LINE_PATTERN), F.transform(fields, _unquote)
    )


def parse_field_value(field: Column) -> Column:
    """Return the field's text, or null if it is one of ``NULL_VALUES``."""
    return F.when(~field.isin(*NULL_VALUES), field)


def is_decimal(text: Column) -> Column:
    return text.rlike(_DECIMAL_PATTERN)


def is_infinity(text: Column) -> Column:
    return text.rlike(r"(?i)\A *+[+-]?inf(?:inity)? *+\z")


def is_integer(text: Column) -> Column:
    """Check whether the text is a 64-bit integer with no decimal point or exponent."""
    return text.rlike(_INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def infer_field_type(value: Column) -> Column:
    """Infer the narrowest type that can hold a field's value: bigint, double or string.

    The type names sort from narrowest to widest, so ``max`` over a column gives the column's type.
    Nulls are inferred as double, because integer columns with missing values are read as floats.
    """
    return (
        F.when(value.isNull(), "double")
        .when(~is_decimal(value), "string")
        .when(is_integer(value), "bigint")
        .otherwise("double")
    )
