"""Detect license notices with ordered signature rules, in a single scan with no shuffle."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_join,
    arrays_overlap,
    col,
    exists,
    expr,
    flatten,
    greatest,
    lit,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from flightlake.llm.frames import typed_literal, with_columns_evaluated_once
from flightlake.llm.license_rules import RULES, LicenseRule
from flightlake.llm.text import normalised_words, null_to_empty

_RULE_TYPE = """array<struct<
    rule int, label string, keywords array<string>, pattern string, priority int, confidence double
>>"""


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = RULES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `detections`, `labels` and `score` for each input row.

    A rule's pattern only runs on texts that contain one of its keywords. Each match produces a
    detection with `first_word` and `last_word` (0-based), `rule` (the index in `rules`) and that
    rule's `label`, `priority` and `confidence`. A detection is `suppressed` if it overlaps one of
    higher priority or is contained in one of equal priority; ties on identical spans go to the
    earlier rule. `labels` holds the sorted, distinct labels of the unsuppressed detections, and
    `score` is the highest confidence among them. Detections with a null label count for neither.

    A null or empty text has no words, no detections and a score of 0. Texts are never truncated.
    Rows are processed independently, so duplicate rows and null ids each get a result.
    Extra columns are ignored regardless of name, and empty input returns no rows.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    df = with_columns_evaluated_once(
        documents.select("doc_id", "text"), words=normalised_words(null_to_empty())
    )
    df = with_columns_evaluated_once(
        df, seen=array_intersect("words", typed_literal(keywords, "array<string>"))
    )
    df = with_columns_evaluated_once(
        df, line=when(size("seen") > 0, array_join("words", " "))
    )
    raw_detections = sort_array(
        flatten(transform(_filter_matching_rules(rules), _extract_detections))
    )
    df = with_columns_evaluated_once(
        df, n_words=size("words").cast("bigint"), found=raw_detections
    )
    df = with_columns_evaluated_once(df, reach=_max_overlap_distance())
    df = with_columns_evaluated_once(
        df, detections=transform("found", _flag_suppressed)
    )
    active_detections_sql = (
        "filter(detections, d -> NOT d.suppressed AND d.label IS NOT NULL)"
    )
    return df.selectExpr(
        "doc_id",
        "n_words",
        "detections",
        f"sort_array(array_distinct({active_detections_sql}.label)) AS labels",
        f"coalesce(array_max({active_detections_sql}.confidence), 0D) AS score",
    )


def _filter_matching_rules(rules: Sequence[LicenseRule]) -> Column:
    """Return the rules that pass the keyword prefilter and match the row's `line`."""
    rule_records = [
        asdict(rule)
        | {"rule": position, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"}
        for position, rule in enumerate(rules)
    ]
    candidates = when(size("seen") > 0, typed_literal(rule_records, _RULE_TYPE))
    return F.filter(
        candidates.otherwise(typed_literal([], _RULE_TYPE)),
        lambda rule: arrays_overlap(rule.keywords, "seen")
        & regexp_like("line", rule.pattern),
    )


def _extract_detections(rule: Column) -> Column:
    """Return one detection for each match of `rule`.

    Word offsets are found by wrapping matches in angle brackets, which cannot occur in a word.
    """
    marked_words = split(regexp_replace("line", rule.pattern, lit("<$0>")), " ")

    def find_marker_indices(marker: str) -> Column:
        return array_compact(
            transform(marked_words, lambda w, i: when(w.contains(marker), i))
        )

    return zip_with(
        find_marker_indices("<"),
        find_marker_indices(">"),
        lambda first, last: struct(
            first.cast("bigint").alias("first_word"),
            last.cast("bigint").alias("last_word"),
            *(
                rule[field].alias(field)
                for field in ("rule", "label", "priority", "confidence")
            ),
        ),
    )


def _max_overlap_distance() -> Column:
    """Return an upper bound on the index distance between overlapping detections in `found`.

    Each rule starts at most one detection per word, so comparing only within this window is exact.
    It also keeps the cost linear for a text that repeats a notice thousands of times.
    """
    max_span_sql = "array_max(transform(found, d -> d.last_word - d.first_word + 1))"
    return expr(
        f"int(least(size(found), size(array_distinct(found.rule)) * {max_span_sql}))"
    )


def _flag_suppressed(own: Column, position: Column) -> Column:
    """Add the `suppressed` field to `own`, the detection at index `position` of `found`."""

    def is_suppressed_by(other: Column) -> Column:
        overlaps = (other.first_word <= own.last_word) & (
            own.first_word <= other.last_word
        )
        contains = (other.first_word <= own.first_word) & (
            own.last_word <= other.last_word
        )
        is_longer = other.last_word - other.first_word > own.last_word - own.first_word
        return when(other.priority > own.priority, overlaps).otherwise(
            (other.priority == own.priority)
            & contains
            & (is_longer | (other.rule < own.rule))
        )

    max_distance = col("reach")
    neighbours = F.slice(
        "found", greatest(position - max_distance, lit(0)) + 1, 2 * max_distance + 1
    )
    return own.withField("suppressed", exists(neighbours, is_suppressed_by))
