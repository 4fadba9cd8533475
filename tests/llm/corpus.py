"""Synthetic test documents, covering typical inputs and edge cases."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("text", pa.string()), ("source", pa.string())]
)

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = (
    *(
        "document",
        "key",
        "words",
        "score",
        "label",
        "host",
        "salt",
        "kept",
        "fingerprint",
    ),
    *(
        "count",
        "spans",
        "start",
        "length",
        "offset",
        "piece",
        "shard",
        "rule",
        "with.dot",
    ),
)

_VOCABULARY = list(
    map("".join, product("bdklmnst", ("a", "e", "io", "ü"), ("", "n", "rk")))
)


def generate_text(seed, n_words=60):
    """Generate sentences of synthetic words; texts from different seeds share no long passage."""
    words = random.Random(seed).choices(_VOCABULARY, k=n_words)
    sentences = (
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )
    return " ".join(sentences)


LONG_TEXT = generate_text("long", 30_000)

EDGE_CASE_ROWS = [
    (9001, None, None),
    (9002, "", "odd"),
    (9003, " \t\r\n\x0b\x0c ", "odd"),
    (9004, "ÉCOLE École\u00a0İ ΟΔΟΣ 語\x00😀  x\u2003y\n\n<|endoftext|> it's", None),
    (9005, LONG_TEXT, "odd"),
    (9006, "q" * 5000, "odd"),
    (9007, generate_text("repeated"), "odd"),
    (9007, generate_text("repeated"), "odd"),
    (9007, generate_text("same id"), "odd"),
    (None, generate_text("no id"), "odd"),
    (None, None, None),
    (-(2**62), generate_text("negative id"), "odd"),
]


def make_documents_table(rows):
    """Build an Arrow table from (doc_id, text) or (doc_id, text, source) tuples."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows):
    """Build a multi-partition DataFrame from `make_documents_table`, plus `CONFLICTING_COLUMNS`."""
    df = spark.createDataFrame(make_documents_table(rows)).coalesce(2)
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def labels(spark, label_col, label_rows):
    """Build a DataFrame from (doc_id, label) pairs, naming the second column `label_col`."""
    schema = pa.schema([("doc_id", pa.int64()), (label_col, pa.int32())])
    rows = [dict(zip(schema.names, row)) for row in label_rows]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def collect_multiset(df, *columns):
    """Collect a DataFrame, or only the given columns, as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def lower_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
