"""License detection rules in priority order, built from single signatures and versioned families.

Patterns match against normalized text: lower-case words separated by single spaces. For example,
"GPL-2.0" becomes "gpl 2 0" and a URL becomes "gnu org licenses gpl". Labels follow the SPDX
identifier where one exists.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from flightlake.llm.license_signatures import (
    NEGATION_SIGNATURES,
    LICENSE_PATTERN,
    URL_SIGNATURES,
    MENTION_SIGNATURES,
    NAME_SIGNATURES,
    TEXT_SIGNATURES,
)


@dataclass(frozen=True)
class LicenseRule:
    """A regex rule, evaluated only on texts that contain at least one of its `keywords` as a word.

    The pattern must match whole words. A rule without a label marks a false positive: wording
    that only resembles a license.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


# Evidence tiers as (priority, confidence), highest priority first.
_NEGATION_TIER = (6, 0.0)
_SPDX_TAG_TIER = (5, 1.0)
_URL_TIER = (4, 0.95)
_LICENSE_TEXT_TIER = (3, 0.95)
_VERSION_TIER = (2, 0.9)
_NAME_TIER = (1, 0.75)
_MENTION_TIER = (0, 0.5)

_VERSION_PREFIX_PATTERN = "(?:version |v ?)?"
_OR_LATER_PATTERN = "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"


def _build_rule(
    tier: tuple[int, float], label: str | None, keywords: str, pattern: str
) -> LicenseRule:
    return LicenseRule(label, tuple(keywords.split()), pattern, *tier)


# Three literal phrases that cover most license notices.
CORE_PHRASE_RULES = (
    _build_rule(_MENTION_TIER, "cc-by", "cc", "cc by"),
    _build_rule(_MENTION_TIER, "gpl", "general", "general public license"),
    _build_rule(_MENTION_TIER, "reserved", "reserved", "all rights reserved"),
)

# Versioned license families as (abbreviation, full-name keywords, full-name pattern, versions).
_GNU_FAMILIES = (
    (
        "agpl",
        "affero",
        f"(?:gnu )?affero (?:general public {LICENSE_PATTERN}|gpl)",
        "1.0 3.0",
    ),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) (?:general public {LICENSE_PATTERN}|gpl)",
        "2.0 2.1 3.0",
    ),
    ("gpl", "general", f"(?:gnu )?general public {LICENSE_PATTERN}", "1.0 2.0 3.0"),
    (
        "gfdl",
        "documentation",
        f"(?:gnu )?free documentation {LICENSE_PATTERN}",
        "1.1 1.2 1.3",
    ),
)
_OTHER_FAMILIES = (
    ("afl", "academic", f"academic free {LICENSE_PATTERN}", "1.1 1.2 2.0 2.1 3.0"),
    ("apache", "apache", f"apache (?:software )?{LICENSE_PATTERN}", "1.0 1.1 2.0"),
    ("apsl", "apple", f"apple public source {LICENSE_PATTERN}", "1.0 1.1 1.2 2.0"),
    ("artistic", "artistic", f"(?:perl|the) artistic {LICENSE_PATTERN}", "1.0 2.0"),
    (
        "cddl",
        "distribution",
        f"common development and distribution {LICENSE_PATTERN}",
        "1.0 1.1",
    ),
    (
        "cecill",
        "cecill",
        f"cecill free software {LICENSE_PATTERN}(?: agreement)?",
        "1.1 2.0 2.1",
    ),
    ("ecl", "educational", f"educational community {LICENSE_PATTERN}", "1.0 2.0"),
    ("epl", "eclipse", f"eclipse public {LICENSE_PATTERN}", "1.0 2.0"),
    ("eupl", "european", f"european union public {LICENSE_PATTERN}", "1.0 1.1 1.2"),
    ("lppl", "latex", f"latex project public {LICENSE_PATTERN}", "1.2 1.3c"),
    ("mpl", "mozilla", f"mozilla public {LICENSE_PATTERN}", "1.0 1.1 2.0"),
    ("odbl", "database", f"open database {LICENSE_PATTERN}", "1.0"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE_PATTERN}", "1.0 1.1"),
    ("ogl", "government", f"open government {LICENSE_PATTERN}", "1.0 2.0 3.0"),
    ("osl", "software", f"open software {LICENSE_PATTERN}", "1.0 2.0 2.1 3.0"),
    ("zpl", "zope", f"zope public {LICENSE_PATTERN}", "2.0 2.1"),
)

# Creative Commons: the full-name pattern of each condition, the valid variants, and the versions.
_CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_VARIANTS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _normalize_label(label: str) -> str:
    return label.replace("-", " ").replace(".", " ")


def _build_spdx_rule(label: str, suffix: str = "") -> LicenseRule:
    return _build_rule(
        _SPDX_TAG_TIER,
        label,
        "spdx",
        f"spdx license identifier {_normalize_label(label)}{suffix}",
    )


def _build_family_rules(
    abbreviation: str, keywords: str, name_pattern: str, versions: str, *, gnu: bool
) -> Iterator[LicenseRule]:
    """Yield rules for a license's name and for each version (full name, abbreviation or SPDX tag)."""
    yield _build_rule(_NAME_TIER, abbreviation, keywords, name_pattern)
    if gnu:
        yield _build_rule(
            _MENTION_TIER,
            abbreviation,
            abbreviation,
            f"(?:gnu|under(?: the)?) {abbreviation}|{abbreviation} {LICENSE_PATTERN}d?",
        )
    for version in versions.split():
        major, minor = version.split(".")
        version_pattern = (
            f"{major}(?: 0|(?! [1-9](?![^ ])))" if minor == "0" else f"{major} {minor}"
        )
        prefilter_keywords = (
            f"{keywords} {abbreviation} {abbreviation}{major} {abbreviation}v{major}"
        )
        publisher_pattern = (
            "(?: as published by the free software foundation)?(?: either)?"
            if gnu
            else ""
        )
        versioned_name_pattern = f"(?:(?:{name_pattern}(?: {abbreviation})?{publisher_pattern}|{abbreviation}) {_VERSION_PREFIX_PATTERN}|{abbreviation}v?){version_pattern}"
        label = f"{abbreviation}-{version}"
        yield _build_rule(
            _VERSION_TIER,
            label,
            prefilter_keywords,
            f"{versioned_name_pattern}|version {version_pattern} of the {name_pattern}",
        )
        yield _build_spdx_rule(label, "(?: only)?")
        if gnu:
            yield _build_rule(
                _VERSION_TIER,
                f"{label}-or-later",
                prefilter_keywords,
                versioned_name_pattern + _OR_LATER_PATTERN,
            )
            yield _build_spdx_rule(f"{label}-or-later")


def _build_creative_commons_rules(variant: str) -> Iterator[LicenseRule]:
    """Yield the unversioned and per-version rules for one Creative Commons variant."""
    conditions_pattern = " ".join(
        _CC_CONDITIONS[condition] for condition in variant.split("-")
    )
    name_pattern = (
        f"(?:cc|creative commons) (?:{_normalize_label(variant)}|{conditions_pattern})"
    )
    yield _build_rule(_NAME_TIER, f"cc-{variant}", "cc creative", name_pattern)
    for version in _CC_VERSIONS:
        label = f"cc-{variant}-{version}"
        url_pattern = f"creativecommons org licenses {_normalize_label(variant)} {_normalize_label(version)}"
        versioned_name_pattern = f"{name_pattern} (?:{LICENSE_PATTERN} )?{_VERSION_PREFIX_PATTERN}{_normalize_label(version)}"
        yield _build_rule(_VERSION_TIER, label, "cc creative", versioned_name_pattern)
        yield _build_rule(_URL_TIER, label, "creativecommons", url_pattern)
        yield _build_spdx_rule(label)


def _build_all_rules() -> Iterator[LicenseRule]:
    yield from CORE_PHRASE_RULES
    for tier, signatures in (
        (_NEGATION_TIER, NEGATION_SIGNATURES),
        (_URL_TIER, URL_SIGNATURES),
        (_LICENSE_TEXT_TIER, TEXT_SIGNATURES),
        (_NAME_TIER, NAME_SIGNATURES),
        (_MENTION_TIER, MENTION_SIGNATURES),
    ):
        yield from (_build_rule(tier, *signature) for signature in signatures)
    yield from (_build_spdx_rule(label) for label, _, _ in NAME_SIGNATURES)
    for family in _GNU_FAMILIES + _OTHER_FAMILIES:
        yield from _build_family_rules(*family, gnu=family in _GNU_FAMILIES)
    for variant in _CC_VARIANTS:
        yield from _build_creative_commons_rules(variant)


RULES = tuple(sorted(_build_all_rules(), key=lambda rule: -rule.priority))
