"""Parse fields and numbers from CSV text whose schema can vary from row to row."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from flightlake.schema import quoted

# An optional minus sign, ASCII digits and an optional decimal fraction.
_NUMBER_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'


def split_fields(column: str) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote extends to the end of the line.

    Unlike `from_csv`, this needs no schema and preserves the field count. Lines without quotes,
    the common case, use a plain split as a fast path.
    """
    line = quoted(column)
    return expr(f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
            ELSE transform(
                regexp_extract_all(',' || {line}, r'{_FIELD_PATTERN}', 1),
                field -> CASE WHEN NOT startswith(field, '"') THEN field
                         ELSE replace(regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', 1), '""', '"')
                              || regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', 2) END)
            END""")


def whole_number_sql(column: str, kind: str = "int") -> str:
    """Return the SQL for `try_cast_integer`. Spark optimizes it away for columns of type `kind`."""
    value = quoted(column)
    return f"""CASE WHEN typeof({value}) <> 'string' THEN try_cast({value} AS {kind})
        WHEN {value} RLIKE r'{_NUMBER_PATTERN}'
        THEN try_cast(substring_index({value}, '.', 1) AS {kind}) END"""


def try_cast_integer(column: str, kind: str = "int") -> Column:
    """Cast a string or number to `kind`, truncating toward zero; null if invalid or out of range."""
    return expr(whole_number_sql(column, kind))


# Ordered from narrowest to widest: each type can hold every value of the preceding ones.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def infer_type_index(column: str) -> Column:
    """Return the index in `WIDENING_TYPES` of the narrowest type that can hold the value."""
    text = quoted(column)
    return expr(f"""CASE WHEN NOT {text} RLIKE r'{_NUMBER_PATTERN}' THEN 3
                 WHEN contains({text}, '.') THEN 2
                 WHEN try_cast({text} AS int) IS NOT NULL THEN 0
                 WHEN try_cast({text} AS bigint) IS NOT NULL THEN 1
                 ELSE 2 END""")
