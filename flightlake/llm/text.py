"""Column expressions for word tokenization and case normalization."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    translate,
    when,
)

# Two sets of word delimiters, for use inside regex character classes. Both treat every non-ASCII
# character as part of a word. Characters are listed individually because Java matches those with a
# lookup table, but tests ranges one by one.
WHITESPACE_CHARS = "".join(rf"\x{ord(char):02X}" for char in whitespace)
SEPARATOR_CHARS = "".join(rf"\x{n:02X}" for n in range(128) if not chr(n).isalnum())


def null_to_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A-Z, so that results do not depend on the Unicode version."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def words(text: Column, separators: str) -> Column:
    """Split text into non-empty words on the characters in `separators`."""
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def normalised_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters and dropping ASCII punctuation."""
    return words(lower_ascii(text), SEPARATOR_CHARS)
