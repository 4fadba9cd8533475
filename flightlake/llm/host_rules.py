"""Document-level quality rules, and rejection of hosts with a high rule failure rate."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    expr,
    length,
    lit,
    octet_length,
    regexp_count,
    size,
    split,
    sqrt,
    struct,
)

from flightlake.llm.frames import join_salted, compute_salt, with_columns_evaluated_once
from flightlake.llm.text import WHITESPACE_CHARS, null_to_empty, words
from flightlake.sources.scratch import Stored, store

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the document and host quality rules.

    A document with fewer than `min_words` words, or with over `max_repeat_percent` of its words in
    repeated n-grams of `window` words, is rejected outright. The symbol, line and word-length
    rules also flag valid texts, such as code or scripts without spaces, so they only count towards
    the host's failure rate. A host is rejected if that rate exceeds `max_host_failure_rate` by
    `host_margin` posterior standard deviations.
    """

    min_words: int = 10
    window: int = 5
    max_repeat_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5
    host_margin: float = 1.645


def evaluate_documents(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return `doc_id`, the `METRIC_COLUMNS`, rule results and host statistics for each input row.

    `base_failed` marks an outright rejection (see `RuleThresholds`), and `rule_failed` marks a
    failure of any rule. Failures are counted per `host`, and each rate is shrunk towards a beta
    prior fitted to all hosts, so a host with two failing pages is not penalised like one with two
    thousand. The results are `host_failure_rate` and `host_rejected`. A document is `kept` unless
    it or its host is rejected.

    A null or empty text has no words and fails. Texts are not truncated. A row with a null host
    is evaluated on the document-level rules only. Duplicate rows and rows with null ids are each
    counted and returned. Other columns are ignored regardless of name, and empty input returns
    no rows.
    """
    evaluated_df = _evaluate_documents(documents, struct("doc_id"), host, thresholds)
    host_columns = ("host", "host_failure_rate", "host_rejected")
    return evaluated_df.select(
        "document.*",
        *METRIC_COLUMNS,
        "base_failed",
        "kept",
        "rule_failed",
        *host_columns,
    )


def filter_passing_documents(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: RuleThresholds = RuleThresholds(),
) -> DataFrame:
    """Return the input rows that `evaluate_documents` marks as `kept`, unchanged."""
    return (
        _evaluate_documents(documents, struct("*"), host, thresholds)
        .filter("kept")
        .select("document.*")
    )


def _evaluate_documents(
    documents: DataFrame,
    passthrough: Column,
    host: Column | str,
    thresholds: RuleThresholds,
) -> DataFrame:
    host = col(host) if isinstance(host, str) else host
    prepared_df = documents.select(
        passthrough.alias("document"),
        host.cast("string").alias("host"),
        compute_salt("doc_id", octet_length(null_to_empty())).alias("salt"),
        null_to_empty().alias("text"),
    )
    checked_df = _apply_rules(
        _add_text_metrics(prepared_df, thresholds.window), thresholds
    ).select("document", "host", "salt", *METRIC_COLUMNS, "base_failed", "rule_failed")
    checked_df = store(checked_df, "checked-documents").rows
    return (
        join_salted(checked_df, _compute_host_verdicts(checked_df, thresholds), "host")
        .fillna({"host_rejected": False})
        .withColumn("kept", expr("NOT (base_failed OR host_rejected)"))
    )


def _add_text_metrics(df: DataFrame, ngram_size: int) -> DataFrame:
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    df = with_columns_evaluated_once(df, words=words(col("text"), WHITESPACE_CHARS))
    df = with_columns_evaluated_once(
        df, lines=non_blank_lines, windows=_sorted_ngrams(ngram_size)
    )
    is_repeated_sql = (
        "w.text = get(windows, i - 1).text OR w.text = get(windows, i + 1).text"
    )
    df = with_columns_evaluated_once(
        df,
        n_words=size("words").cast("bigint"),
        word_chars=length(concat_ws("", "words")).cast("bigint"),
        n_symbols=regexp_count("text", lit(_SYMBOL_PATTERN)).cast("bigint"),
        n_lines=size("lines"),
        n_dup_lines=expr("bigint(size(lines) - size(array_distinct(lines)))"),
        starts=expr(f"sort_array(filter(windows, (w, i) -> {is_repeated_sql}).start)"),
    )
    # Count each repeated n-gram only up to the start of the next, so overlaps are counted once.
    span_lengths_sql = f"transform(starts, (start, i) -> least({ngram_size}, get(starts, i + 1) - start))"
    return with_columns_evaluated_once(
        df, n_repeat_words=expr(f"aggregate({span_lengths_sql}, 0L, (a, b) -> a + b)")
    )


def _sorted_ngrams(ngram_size: int) -> Column:
    """Return word n-grams and their `start`, sorted by text, or an empty array if all hashes differ."""
    ngram_words_sql = ", ".join(f"words[i + {offset}]" for offset in range(ngram_size))
    starts_sql = f"sequence(0, size(words) - {ngram_size})"
    return expr(f"""
        CASE WHEN size(words) <= {ngram_size} THEN array()
             WHEN size(array_distinct(transform({starts_sql}, i -> xxhash64(concat({ngram_words_sql})))))
                  > size(words) - {ngram_size} THEN array()
             ELSE sort_array(
                 transform({starts_sql}, i -> struct(concat_ws(' ', {ngram_words_sql}) AS text, i AS start)))
        END""")


def _apply_rules(metrics_df: DataFrame, thresholds: RuleThresholds) -> DataFrame:
    n_words = col("n_words")
    min_mean_length, max_mean_length = thresholds.mean_word_length
    hard_failure = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    soft_failure = (
        (col("n_symbols") > thresholds.max_symbols_per_word * n_words)
        | (col("n_dup_lines") > thresholds.max_duplicate_line_share * col("n_lines"))
        | ~col("word_chars").between(
            min_mean_length * n_words, max_mean_length * n_words
        )
    )
    return metrics_df.withColumns(
        {"base_failed": hard_failure, "rule_failed": hard_failure | soft_failure}
    )


def _compute_host_verdicts(checked_df: DataFrame, thresholds: RuleThresholds) -> Stored:
    host_stats = store(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("total"),
            count_if("rule_failed").alias("failed"),
            collect_set("salt").alias("salts"),
        ),
        "host-failures",
        mean="avg(failed / total)",
        variance="var_pop(failed / total)",
        noise="avg(1 / total)",
    )
    alpha, beta = (
        fit_beta_prior(**host_stats.metrics) if host_stats.row_count else (1.0, 1.0)
    )
    posterior_strength = col("total") + alpha + beta
    rate = (col("failed") + alpha) / posterior_strength
    rate_lower_bound = rate - thresholds.host_margin * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    verdicts_df = host_stats.rows.select(
        "host",
        "salts",
        F.round(rate, 9).alias("host_failure_rate"),
        (rate_lower_bound > thresholds.max_host_failure_rate).alias("host_rejected"),
    )
    return store(verdicts_df, "host-verdicts")


def fit_beta_prior(mean: float, variance: float, noise: float) -> tuple[float, float]:
    """Fit a beta prior to the hosts' true failure rates by the method of moments.

    `mean` and `variance` describe the observed rates, with hosts weighted equally so that a very
    large host does not dominate the prior. `noise` is the mean of 1 / document count: the fraction
    of the maximum possible variance expected from sampling noise alone.
    """
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    max_variance = mean * (1 - mean)
    excess_variance = variance - noise * max_variance
    strength = (
        (max_variance - variance) / excess_variance
        if excess_variance > 1e-12
        else max_strength
    )
    strength = min(max(strength, min_strength), max_strength)
    return mean * strength, (1 - mean) * strength
