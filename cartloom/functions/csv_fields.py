"""Column expressions for strict CSV parsing.

Spark's `from_csv` silently repairs malformed lines by closing unterminated quotes and trimming numbers. Ingestion must
detect these lines to quarantine them, so they are parsed with regular expressions instead. Fields are comma-delimited
and may be enclosed in double quotes, with embedded quotes escaped by doubling. Any other quote or backslash is
literal, and whitespace is preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, LongType, StringType

# Strings treated as missing values, whether quoted or not.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "NULL", "null")

# Candidate types for schema inference, narrowest first.
_INFERRED_TYPES = ["bigint", "double", "string"]

# Possessive quantifiers keep matching linear-time and non-recursive, regardless of field length.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'
_INTEGER_PATTERN = r"\A-?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unterminated quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        is_well_formed, F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED_PATTERN}\z"), unescaped
    ).otherwise(field)


def is_missing(text: Column) -> Column:
    return text.isin(*MISSING_MARKERS)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if it is missing, invalid or out of range."""
    if isinstance(data_type, StringType):
        return F.when(~is_missing(text), text)
    value = text.try_cast(data_type)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(_INTEGER_PATTERN), value)
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def type_rank(text: Column) -> Column:
    """Return the rank of the narrowest type that fits the field, or null if missing. A column uses its maximum rank."""
    return (
        F.when(text.isNull() | is_missing(text), None)
        .when(
            parse_value(text, LongType()).isNotNull(), _INFERRED_TYPES.index("bigint")
        )
        .when(text.rlike(_DECIMAL_PATTERN), _INFERRED_TYPES.index("double"))
        .otherwise(_INFERRED_TYPES.index("string"))
    )


def type_name(rank: Column) -> Column:
    """Map a `type_rank` to its type name, defaulting to 'double' for a column with no values."""
    return F.coalesce(F.get(F.lit(_INFERRED_TYPES), rank), F.lit("double"))
