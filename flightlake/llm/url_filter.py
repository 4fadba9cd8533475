"""Filter pages by host and path allowlists and blocklists, without joining pages to the lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
)

from flightlake.llm.bloom_cascade import MAX_BYTES, build_cascade
from flightlake.llm.frames import typed_literal, with_columns_evaluated_once
from flightlake.llm.text import lower_ascii, null_to_empty

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: str = "url") -> Column:
    """Extract the host: the text after the first `://` up to `/`, `?` or `#`.

    ASCII letters are lowercased. Returns an empty string if there is no match.
    """
    return lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def url_path(url: str = "url") -> Column:
    """Extract the path: the text after the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule` and its `verdict` for each page.

    `rules` has a `host`, a `path` and a `verdict` ("allow" or "block"). A rule matches its host and
    all subdomains when its path is a prefix of the URL's path. The longest match takes precedence,
    with ties going to "block" and then to the lexicographically last rule. If no rule matches,
    `rule` is null and `default` applies.

    Each URL is expanded into the few candidate rules that could match it. The candidates of all
    pages form the universe of a Bloom filter cascade of at most `max_bytes`, which gives an exact
    membership test against `rules`. Pages are never shuffled, so host skew adds no cost.

    A null URL, or one without `://`, has an empty host and path and matches no rule. Duplicate
    pages and pages with null ids each produce a result. Rules without a host or a valid verdict
    are ignored, rules without a path match every path, and duplicate rules count once.
    Extra columns are ignored regardless of name, and empty input produces no rows.
    """
    evaluated_df = _apply_url_rules(pages, struct("page_id"), rules, default, max_bytes)
    return evaluated_df.select("page.*", "host", "path", "rule", "verdict")


def filter_allowed_pages(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Return the rows, unchanged, whose `url` gets the verdict "allow" from `evaluate_urls`."""
    evaluated_df = _apply_url_rules(pages, struct("*"), rules, default, max_bytes)
    return evaluated_df.filter("verdict = 'allow'").select("page.*")


def _apply_url_rules(
    pages: DataFrame,
    passthrough_struct: Column,
    rules: DataFrame,
    default: str,
    max_bytes: int,
) -> DataFrame:
    rules = _normalize_rules(rules)
    rule_shapes_df = rules.selectExpr(
        "verdict", "size(split(host, '[.]')) AS labels", "len(path) AS chars"
    )
    candidates = _build_candidate_rules(
        [shape.asDict() for shape in rule_shapes_df.distinct().collect()]
    )
    parsed_df = pages.select(passthrough_struct.alias("page"), "url")
    parsed_df = with_columns_evaluated_once(parsed_df, host=url_host(), path=url_path())
    cascade = build_cascade(
        rules.select(
            struct("verdict", concat("host", "path").alias("rule")).alias("key")
        ),
        parsed_df.select(explode(candidates).alias("key")),
        max_bytes,
    )
    ranked_matches = transform(
        F.filter(candidates, lambda key: cascade.contains(key)),
        lambda key: struct(length(key.rule), key.alias("key")),
    )
    return with_columns_evaluated_once(
        parsed_df, best=array_max(ranked_matches).key
    ).select("*", "best.rule", coalesce("best.verdict", lit(default)).alias("verdict"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    return rules.select(
        "verdict",
        lower_ascii(null_to_empty("host")).alias("host"),
        regexp_replace(null_to_empty("path"), "^(?=[^/])", "/").alias("path"),
    ).filter("host <> '' AND verdict IN ('allow', 'block')")


def _build_candidate_rules(rule_shapes: list[dict]) -> Column:
    """Build a URL's candidate rules, one per shape (verdict, host label count, path length)."""
    applicable_shapes = F.filter(
        typed_literal(
            rule_shapes, "array<struct<verdict string, labels int, chars int>>"
        ),
        lambda shape: shape.chars <= length("path"),
    )

    def build_candidate(shape: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -shape.labels)
        rule = concat(domain, left("path", shape.chars))
        return struct(shape.verdict.alias("verdict"), rule.alias("rule"))

    return transform(applicable_shapes, build_candidate)
