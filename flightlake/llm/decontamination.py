"""Detect and remove benchmark contamination in training documents.

Texts are compared as word n-grams, ignoring case and punctuation. Every n-gram of `window` words
in a benchmark item is searched for; shorter items are matched in full. Documents are prefiltered
against a broadcast set of 64-bit hashes, so only candidate matches are compared exactly and shuffled.

For all three operators, a null or empty document or item text has no words and no matches. Texts
are never truncated. Duplicate documents and documents with null ids each get their own result.
Duplicate items count once, and an item with a null id still matches but is omitted from `item_ids`.
Extra columns never affect matching, regardless of their names, and empty input yields no rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    inline_outer,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flightlake.llm.frames import document_key, with_columns_evaluated_once
from flightlake.llm.text import SEPARATOR_CHARS, normalised_words, null_to_empty
from flightlake.sources.scratch import Stored, store

NGRAM_SIZE = 13
MIN_HIT_PERCENT = 5

# Split long texts into overlapping segments so that exploded rows never carry a whole text.
_SEGMENT_WORDS = 512

_BLOOM_FILTER_WORDS = 1 << 22

_WORD_PATTERN = f"[^{SEPARATOR_CHARS}]+"
_SEPARATOR_PATTERN = f"[{SEPARATOR_CHARS}]*"


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` per input row.

    `n_hit` counts the words covered by any matching benchmark n-gram. `spans` lists their
    contiguous ranges as zero-based `first_word` and `last_word`. A document is contaminated if it
    has matches that cover at least `min_hit_percent` percent of its words.
    """
    df = documents_df.select(
        document_key().alias("key"), "doc_id", _word_count().alias("n_words")
    )
    return df.join(
        _find_benchmark_matches(documents_df, benchmark_df, window).drop("n_words"),
        "key",
        "left",
    ).select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce(_is_contaminated(min_hit_percent), lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    window: int = NGRAM_SIZE,
    min_hit_percent: int = MIN_HIT_PERCENT,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated, leaving the rest unchanged."""
    contaminated_df = _find_benchmark_matches(
        documents_df, benchmark_df, window
    ).filter(_is_contaminated(min_hit_percent))
    df = documents_df.select(document_key().alias("key"), struct("*").alias("document"))
    return df.join(contaminated_df.select("key"), "key", "left_anti").select(
        "document.*"
    )


def remove_benchmark_spans(
    documents_df: DataFrame, benchmark_df: DataFrame, *, window: int = NGRAM_SIZE
) -> DataFrame:
    """Remove each matched word and its trailing separators from `text`, keeping all rows.

    The remaining text keeps its case and punctuation. Other columns are unchanged, including any
    precomputed text length.
    """
    df = documents_df.select(document_key().alias("key"), struct("*").alias("document"))
    df = df.join(
        _find_benchmark_matches(documents_df, benchmark_df, window).select(
            "key", "spans"
        ),
        "key",
        "left",
    )
    text = col("document.text")
    has_match = isnotnull("spans")
    tokens = regexp_extract_all(text, lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0)
    unmatched_tokens = expr("""flatten(zip_with(
        array_prepend(transform(spans, span -> span.last_word + 1), 0),
        array_append(spans.first_word, size(pieces)),
        (start, stop) -> slice(pieces, start + 1, stop - start)))""")
    cleaned_text = concat(
        regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0),
        array_join(unmatched_tokens, ""),
    )
    cleaned_document = col("document").withField(
        "text", when(has_match, cleaned_text).otherwise(text)
    )
    df = with_columns_evaluated_once(df, pieces=when(has_match, tokens))
    return df.select(cleaned_document.alias("document")).select("document.*")


def _word_count() -> Column:
    return regexp_count(null_to_empty(), lit(_WORD_PATTERN)).cast("bigint")


def _is_contaminated(min_hit_percent: int) -> Column:
    return 100 * col("n_hit") >= min_hit_percent * col("n_words")


def _extract_ngrams(
    texts_df: DataFrame, ngram_sizes: Column, max_ngram_size: int
) -> DataFrame:
    """Explode each `key` and `text` into word n-grams of each size, with `hash` and `phrase`."""
    segment_offsets = expr(f"sequence(0, size(words), {_SEGMENT_WORDS})")
    segment_length = _SEGMENT_WORDS + max_ngram_size - 1
    segments = transform(
        segment_offsets,
        lambda offset: struct(
            offset.alias("at"),
            F.slice("words", offset + 1, segment_length).alias("part"),
        ),
    )
    df = with_columns_evaluated_once(texts_df, words=normalised_words(null_to_empty()))
    df = df.select("key", size("words").alias("n_words"), segments.alias("segments"))
    df = df.select("key", "n_words", inline_outer("segments"))
    return (
        with_columns_evaluated_once(
            df, hashes=transform("part", lambda word: xxhash64(word))
        )
        .withColumn("length", explode(ngram_sizes))
        .filter("length BETWEEN 1 AND size(part)")
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_SEGMENT_WORDS}, size(part) - length + 1))) AS i",
        )
        .selectExpr(
            "key",
            "bigint(n_words) AS n_words",
            "at + i - 1 AS start",
            "length",
            "xxhash64(slice(hashes, i, length)) AS hash",
            "array_join(slice(part, i, length), ' ') AS phrase",
        )
    )


def _prefilter_by_hash(ngrams_df: DataFrame, benchmark_hashes: Stored) -> DataFrame:
    """Filter to the n-grams that may match the benchmark, without shuffling them.

    If the hashes are too large to broadcast, use a fixed-size blocked Bloom filter in which each
    hash sets three bits of one 64-bit word. This allows false positives but no false negatives.
    """
    if benchmark_hashes.is_small:
        return ngrams_df.join(benchmark_hashes.lookup, "hash", "left_semi")
    word_index = pmod(shiftright("hash", 18), lit(_BLOOM_FILTER_WORDS)).alias("word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter_df = benchmark_hashes.rows.groupBy(word_index).agg(
        expr(f"bit_or({bitmask}) AS known")
    )
    probed_df = ngrams_df.select("*", word_index).join(
        broadcast(bloom_filter_df), "word"
    )
    return probed_df.filter(f"({bitmask}) & ~known = 0")


def _find_benchmark_matches(
    documents_df: DataFrame, benchmark_df: DataFrame, window: int
) -> DataFrame:
    """Return a materialized lookup table with one row per document `key` that has matches."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items_df = benchmark_df.selectExpr("item_id AS key", "text")
    ngram_index = store(
        _extract_ngrams(items_df, array(least("n_words", lit(window))), window)
        .groupBy("hash", "phrase", "length")
        .agg(sort_array(collect_set("key")).alias("item_ids")),
        "benchmark-windows",
        lengths="collect_set(length)",
    )
    ngram_sizes = lit(sorted(ngram_index.metrics["lengths"] or [])).cast("array<int>")
    ngrams_df = _extract_ngrams(
        documents_df.select(document_key().alias("key"), "text"), ngram_sizes, window
    )
    candidates_df = _prefilter_by_hash(
        ngrams_df, store(ngram_index.rows.select("hash"), "benchmark-hashes")
    )
    per_document_df = (
        candidates_df.join(
            ngram_index.as_lookup(ngram_index.rows.select("phrase", "item_ids")),
            "phrase",
        )
        .groupBy("key", "n_words")
        .agg(
            collect_set(struct("start", "length")).alias("places"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
    )
    positions_sql = (
        "flatten(transform(places, p -> sequence(p.start, p.start + p.length - 1)))"
    )
    matches_df = with_columns_evaluated_once(
        per_document_df, hit=expr(f"sort_array(array_distinct({positions_sql}))")
    )
    spans_sql = """zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (first, last) -> struct(first AS first_word, last AS last_word))"""
    matches_df = matches_df.selectExpr(
        "key",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        f"{spans_sql} AS spans",
        "item_ids",
    )
    return store(matches_df, "benchmark-hits").lookup
