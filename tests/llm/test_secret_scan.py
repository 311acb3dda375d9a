"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.expectations import assert_same_rows, to_sorted_tuples
from tests.llm.texts import documents
from ticketmill.llm import queries
from ticketmill.llm.corpus import read_table
from ticketmill.llm.secret_scan import (
    GENERIC_RULES,
    RULES,
    find_secrets,
    redact_secrets,
)
from ticketmill.llm.trigram_index import build_index, with_candidates
from ticketmill.llm.trigram_queries import MATCH_ALL, AllOf, build_trigram_query

KEYWORDS = "password|passwd|secret|token|api_?key"
REFERENCE_RULES = {
    "assign": (rf"""(?ai:{KEYWORDS})["']? *[:=] *["']?([\w+/.=-]+)""", 12),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def brute_force_secrets(text, span_group=1):
    findings = [
        (kind, *match.span(span_group))
        for kind, (pattern, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


def test_scan_matches_brute_force_without_python_udfs(spark, sample, capsys):
    expected = []
    for doc_id, text in to_sorted_tuples(
        read_table(spark, sample, "documents").select("doc_id", "text")
    ):
        findings = brute_force_secrets(text, span_group=0)
        counts = Counter(kind for kind, *_ in findings)
        spans = ",".join(":".join(map(str, finding)) for finding in findings)
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected.append(
            (doc_id, *[counts[kind] for kind in REFERENCE_RULES], digest, spans)
        )
    scanned = queries.secret_scan(spark, sample)
    assert to_sorted_tuples(scanned) == expected
    scanned.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = {
        "é😀 token=abcdefghijkl": (1, 0, 0, "assign:3:21"),
        "password = 'abcdefghijk'": (0, 0, 0, ""),
        'token=x {"API_KEY": "0123456789abcdef"}': (1, 0, 1, "assign:10:37,hex:21:37"),
        "secret:AKIA0123456789ABCD": (1, 1, 0, "assign:0:25,access:7:25"),
        "0123456789abcdeapikey=abcdefghijkl": (1, 0, 1, "hex:0:16,assign:15:34"),
        None: (0, 0, 0, ""),
    }
    documents(spark, list(cases)).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_sorted_tuples(queries.secret_scan(spark, str(tmp_path))) == [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_random_fragments_match_brute_force(spark, as_if_huge):
    fragments = [
        "password",
        "ToKeN",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
        "😀é",
    ]
    fragments += [
        "AKIA",
        "ABCDEFG",
        "01234567",
        "89abcdef",
        "x/y+z",
        " ",
        "\n",
        "=" * 6,
        "İ",
    ]
    rng = random.Random(0)
    ids = range(-500, 5800, 7)
    texts = {n: "".join(rng.choices(fragments, k=rng.randrange(60))) for n in ids}
    expected = [(doc_id, brute_force_secrets(text)) for doc_id, text in texts.items()]
    assert {kind for _, findings in expected for kind, *_ in findings} == set(
        REFERENCE_RULES
    )
    assert (
        to_sorted_tuples(find_secrets(documents(spark, texts), GENERIC_RULES))
        == expected
    )


def test_redaction_merges_overlaps_and_detects_common_formats(spark):
    cases = {
        "é😀 token=0123456789abcdefXYZ, ok": "é😀 token=#, ok",
        "0123456789abcdefAKIAAAAAAAAAAAAAAA": "#",
        f"a ghp_{'x' * 36} b xoxb-{'y' * 20} c sk_live_{'z' * 24}": "a # b # c #",
        "see postgres://user:madeup-word@host/db": "see postgres://user:#@host/db",
        f"eyJ{'h' * 9}.eyJ{'p' * 9}.{'s' * 20} end": "# end",
        f"PRIVATE KEY-----\n{'Q' * 40}\nQQ==\n-----END": "PRIVATE KEY-----\n#\n-----END",
        "token=short": "token=short",
    }
    redacted = redact_secrets(documents(spark, list(cases)), placeholder="#")
    assert to_sorted_tuples(redacted) == list(enumerate(cases.values()))


def test_handles_long_text_with_many_secrets(spark):
    docs = documents(spark, ["é 0123456789abcdef " * 40_000])
    assert find_secrets(docs).first().secrets[-1] == (
        "hex",
        19 * 39_999 + 2,
        19 * 39_999 + 18,
    )
    assert redact_secrets(docs, placeholder="#").first().text == "é # " * 40_000


def test_handles_edge_cases_and_empty_input(spark, odd, no_documents):
    assert [row.secrets for row in find_secrets(odd).collect()] == [[]] * odd.count()
    assert_same_rows(redact_secrets(odd), odd)
    assert find_secrets(no_documents).isEmpty()
    rows = [
        (None, "token=abcdefghijkl"),
        (None, "x"),
        (1, "x"),
        (1, " token=abcdefghijkl"),
    ]
    findings = find_secrets(spark.createDataFrame(rows, "doc_id LONG, text STRING"))
    spans = [("assign", 6, 18)]
    shifted_spans = [("assign", 7, 19)]
    assert to_sorted_tuples(findings) == [
        (None, []),
        (None, spans),
        (1, []),
        (1, shifted_spans),
    ]


def test_persisted_index_selects_candidates(spark, tmp_path):
    docs = documents(
        spark, ["a TOKEN", "tok oke", "tok oke ken é", "token=abcdefghijkl"]
    )
    build_index(docs).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    flags = with_candidates(
        docs, index, [build_trigram_query("token"), build_trigram_query(r"\d+")]
    )
    assert [row[2] for row in to_sorted_tuples(flags)] == [
        [True, True],
        [False, True],
        *[[True, True]] * 2,
    ]
    assert find_secrets(docs, index=index).where("size(secrets) > 0").count() == 1
    assert (
        find_secrets(docs, index=index.where("false"))
        .where("size(secrets) > 0")
        .isEmpty()
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    for pattern in ["abc|x", "(abc)?d", r"\p{L}abc", "[a-c&&[^b]]xyz", "a.c"]:
        assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["abc", "B", "cd", "[ab]", "[^a]", ".", "é", r"\d"]),
    lambda parts: st.one_of(
        st.builds("{}{}".format, parts, parts),
        st.builds("(?:{}|{})".format, parts, parts),
        st.builds(
            "({}){}".format,
            parts,
            st.sampled_from(["?", "{0,2}", "{1,3}", "{2}", "{4}"]),
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=200, deadline=None, database=None)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )
