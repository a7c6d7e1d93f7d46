"""Tests for the trigram index and secret scanning. All credentials here are fake."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starforge.llm.secret_scan import BASE_RULES, FORMAT_RULES, Rule, find_secrets
from starforge.llm.trigram_index import build_index, search
from starforge.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, required_trigrams
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose

RULES = BASE_RULES + FORMAT_RULES
SECRETS = [
    "😀 PassWord = 'hunter22' and ApiKey:abcdef",
    "token=short and token=token: abcdefgh",
    "secret=" + "0123456789abcdef" * 2,
    "AKIA" + "Z" * 16 + " but not AKIA" + "Z" * 15,
    "paſſword=notfolded",
    prose(1, 30_000) + " passwd: at_the_very_end",
    "-----BEGIN " + "TEST PRIVATE KEY-----\nQUJD",
    "ghp_" + "Q" * 36 + " xoxb-" + "7" * 12 + " Bearer " + "W" * 20,
    ".".join(["eyJ" + "Q" * 9] * 3) + " db://user:invented@host",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(SECRETS, 100),
    (None, SECRETS[0]),
    (100, SECRETS[0]),
]


def encode_ngram(text):
    return int.from_bytes(text.encode())


def holds(query, text):
    if isinstance(query, int):
        return query.to_bytes(3) in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        holds(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(frozenset([encode_ngram("aki"), encode_ngram("kia")]))),
        ("ab[cd]|ABC", AnyOf(frozenset([encode_ngram("abc"), encode_ngram("abd")]))),
        ("abcd?.*x", encode_ngram("abc")),
        ("[0-9a-f]{24,}", MATCH_ALL),
        ("abc|x", MATCH_ALL),
        ("(abc)*", MATCH_ALL),
        ("(?iu:key)", MATCH_ALL),
    ],
)
def test_derives_trigram_query_from_regex(pattern, query):
    assert required_trigrams(pattern) == query


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "ab", "aba", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:AB)"]
    ),
    lambda part: (
        st.lists(part, min_size=2, max_size=3).map("".join)
        | st.builds("({}|{})".format, part, part)
        | st.builds(
            "({}){}".format,
            part,
            st.sampled_from(["?", "*", "+", "{2}", "{2,4}", "{4}"]),
        )
    ),
    max_leaves=5,
)


@settings(deadline=None, max_examples=500)
@given(PATTERNS, st.lists(st.text("aabbBé ", max_size=9), min_size=10, max_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = required_trigrams(pattern)
    assert all(
        holds(query, m[0])
        for text in texts
        for m in re.finditer(pattern, text, re.ASCII)
    )


def test_index_search_returns_exactly_the_documents_with_required_trigrams(spark):
    queries = dict(
        enumerate(map(required_trigrams, ["passw(or)?d", "AKIA|中文", "nowhere"]))
    )
    actual = search(build_index(documents(spark, ROWS)), queries).collect()
    expected = [
        n for n in queries for _, text in set(ROWS) if holds(queries[n], text or "")
    ]
    assert sorted(query_id for row in actual for query_id in row.queries) == expected


def test_secret_scan_matches_brute_force(spark):
    def find_expected_spans(text):
        matches = sorted(
            (s, n, e) for n, rule in enumerate(RULES) for s, e in rule.spans(text or "")
        )
        return tuple((RULES[n].kind, start, end) for start, n, end in matches)

    actual = [
        (d, tuple(map(tuple, s)))
        for d, s in find_secrets(documents(spark, ROWS)).collect()
    ]
    assert Counter(actual) == Counter(
        (doc_id, find_expected_spans(text)) for doc_id, text in ROWS
    )
    assert {span[0] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }
    assert [dict(actual)[doc_id] for doc_id in range(100, 105)] == [
        (("assign", 2, 22), ("assign", 28, 41)),
        (),
        (("assign", 0, 39), ("hex", 7, 39)),
        (("access", 0, 20),),
        (),
    ]


def test_prebuilt_index_supports_new_rules(spark):
    docs = documents(spark, ROWS)
    result_df = find_secrets(docs, [Rule("ending", r"very_\w+")], build_index(docs))
    assert [row.doc_id for row in result_df.filter("size(spans) > 0").collect()] == [
        105
    ]


@pytest.mark.parametrize("rules", [RULES, BASE_RULES[2:]])
@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_secret_scan_handles_corpus_without_trigrams(spark, rows, rules):
    assert find_secrets(documents(spark, rows), rules).collect() == [
        (d, []) for d, _ in rows
    ]
