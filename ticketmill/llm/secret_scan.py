"""Find and redact credentials. All text processing uses built-in Spark functions.

Each rule's pattern is compiled to a trigram query against an inverted index, and the regex runs
only on the resulting candidates. A rule with no required trigram falls back to a full scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    col,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from ticketmill.functions.columns import quoted
from ticketmill.llm.corpus import sanitize_text
from ticketmill.llm.trigram_index import build_index, with_candidates
from ticketmill.llm.trigram_queries import build_trigram_query
from ticketmill.operators.sizes import repartition_if_small

FINDINGS_SCHEMA = "array<struct<start: int, rule: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as leftmost, non-overlapping matches of a Java regex ``pattern``.

    The secret is capture group ``group``, which must end where the match ends. Secrets shorter than
    ``min_length`` characters are ignored. The reported span is that group or, with ``whole_match``,
    the entire match, such as a variable name and its value. The pattern must not match the empty
    string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"PRIVATE KEY-----\s+([A-Za-z0-9+/=\s]+[A-Za-z0-9+/=])", 1, 32
    ),
    SecretRule("github", r"\bgh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abp]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 6),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Scan ``docs`` for credentials and return ``doc_id`` and a ``secrets`` array for each row.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points.
    Secrets are sorted by start, then by the order of ``rules``; different kinds may overlap.
    ``index`` is an optional precomputed :func:`build_index` result for the same documents.

    Null or empty text has no secrets. Long texts are not truncated. Every input row produces one
    output row, even if its id is null or duplicated. Empty input returns no rows.
    """
    kinds = lit([rule.kind for rule in rules])

    def with_kind(finding: Column) -> Column:
        span_fields = [finding[name].alias(name) for name in ("start", "end")]
        return struct(kinds[finding["rule"]].alias("kind"), *span_fields)

    scanned = _scan_documents(docs.select("doc_id", "text"), rules, index)
    return scanned.select(
        "row.doc_id", transform("findings", with_kind).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: DataFrame | None = None,
    placeholder: str = "[REDACTED]",
    length_column: str = "n_chars",
) -> DataFrame:
    """Replace each contiguous span of secrets with ``placeholder``, keeping all rows and columns.

    ``length_column`` is recomputed if present. Rows in which :func:`find_secrets` finds nothing,
    including those with null text, are returned unchanged.
    """

    def with_text(text: Column) -> Column:
        row = col("row").withField("text", text)
        if length_type := dict(docs.dtypes).get(length_column):
            return row.withField(
                quoted(length_column), F.length(text).cast(length_type)
            )
        return row

    redacted = _let(
        _redact_findings(col("row.text"), col("findings"), placeholder), with_text
    )
    row = when(F.size("findings") > 0, redacted).otherwise(col("row"))
    return _scan_documents(docs, rules, index).select(inline(array(row)))


def _scan_documents(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its sorted ``findings``."""
    if not rules:
        raise ValueError("at least one rule is needed")
    df = repartition_if_small(docs, "doc_id").select("doc_id", struct("*").alias("row"))
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    df = with_candidates(df, index or build_index(docs), queries)
    text = sanitize_text("row.text")
    rule_findings = [
        when(
            col("candidate")[i] & text.rlike(rule.pattern),
            _find_rule_matches(text, rule, i),
        )
        for i, rule in enumerate(rules)
    ]
    findings = flatten(array_compact(array(*rule_findings))).cast(FINDINGS_SCHEMA)
    return df.select("row", sort_array(findings).alias("findings"))


def _find_rule_matches(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's findings. Spark exposes no match offsets, so they are summed from lengths."""

    def get_lengths(strings: Column) -> Column:
        return transform(strings, lambda s: F.length(s))

    def get_match_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_finding(end: Column, length: Column) -> Column:
        start = (end - length).alias("start")
        return struct(start, lit(rule_index).alias("rule"), end.alias("end"))

    def null_if_too_short(finding: Column, secret_length: Column) -> Column:
        return when(secret_length >= rule.min_length, finding)

    gap_lengths = get_lengths(split(text, rule.pattern))
    end_deltas = array_compact(
        zip_with(gap_lengths, get_match_lengths(0), lambda gap, match: gap + match)
    )
    span_lengths = get_match_lengths(0 if rule.whole_match else rule.group)
    findings = zip_with(_running_totals(end_deltas), span_lengths, build_finding)
    return array_compact(
        zip_with(findings, get_match_lengths(rule.group), null_if_too_short)
    )


def _running_totals(sizes: Column) -> Column:
    """Compute the running totals of positive ``sizes`` in time linear in their sum.

    Appending to an array in a fold would copy it for every element. Instead, each size is expanded
    to that many flags with only the last one set. The totals are the 1-based positions of the set
    flags.
    """

    def expand_to_flags(size: Column) -> Column:
        return array_append(array_repeat(lit(False), size - 1), True)

    flags = flatten(transform(sizes, expand_to_flags))
    return array_compact(transform(flags, lambda flag, i: when(flag, i + 1)))


def _redact_findings(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace the findings in ``text``, using one placeholder for adjacent or overlapping spans.

    With starts and ends sorted independently, the text to keep lies exactly between each end and
    the next start.
    """

    def build_span(start: Column, end: Column) -> Column:
        return struct(start.alias("start"), end.alias("end"))

    def join_clean_spans(characters: Column) -> Column:
        starts = array_prepend(sort_array(findings["end"]), 0)
        ends = array_append(findings["start"], F.size(characters))
        clean_spans = F.filter(
            zip_with(starts, ends, build_span),
            lambda gap, i: (gap["end"] > gap["start"])
            | (i == 0)
            | (i == F.size(findings)),
        )
        segments = transform(
            clean_spans,
            lambda gap: F.slice(
                characters, gap["start"] + 1, gap["end"] - gap["start"]
            ),
        )
        return array_join(
            transform(segments, lambda segment: array_join(segment, "")), placeholder
        )

    return _let(split(make_valid_utf8(text), ""), join_clean_spans)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), body)[0]
