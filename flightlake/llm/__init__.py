"""Text corpus preprocessing for LLM training: scoring, filtering, tokenization and packing.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Reporting operators
return `doc_id` plus their own output columns; operators that filter or edit documents preserve the
input schema. Extra input columns therefore never collide with an operator's columns, regardless of
their names. The rest of the library does not import this package.
"""
