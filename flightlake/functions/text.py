"""Case handling for codes and column names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import length, octet_length, translate, upper, when


def upper_case(text: Column) -> Column:
    """Convert text to upper case like `F.upper`, with a fast path for ASCII.

    `F.upper` takes seconds to load its Unicode tables in each new JVM. Codes are nearly always
    ASCII, so the tables are only loaded for text that needs them.
    """
    is_ascii = octet_length(text) == length(text)
    ascii_upper = translate(text, ascii_lowercase, ascii_uppercase)
    return when(is_ascii, ascii_upper).otherwise(upper(text))
