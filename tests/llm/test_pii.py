"""Tests for detecting and redacting plain and obfuscated PII. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tillflow.llm.pii import PII_KINDS, detect_pii, redact, redact_pii, find_pii_spans
from tillflow.llm.queries import personal_data_spans

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.-+ ()7é７\u200b",
    "b.c",
    "@x.y",
    "1.",
    "0255.",
    "256",
    "1.2.3.4",
    "4111 1111",
    "11111111",
    "+1555",
]
FRAGMENTS += [
    " dot ",
    " at ",
    "[at]",
    "one ",
    " arroba ",
    " punto ",
    " dos un six",
    "&#64;",
    "&#1;",
    "%40",
]


def is_valid(kind, candidate):
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
    luhn = sum(
        int(part)
        for i, digit in enumerate(reversed(digits))
        for part in str(digit << i % 2)
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def find_reference_spans(text):
    matches = (
        (kind, match)
        for kind in PII_KINDS
        for match in re.finditer(REFERENCE_PATTERNS[kind], text)
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_plain_pii_spans_match_reference_patterns(text):
    spans = find_pii_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "ann(AT)example.org"),
        ("email", "ann dot lee at mail dot example dot org"),
        ("email", "ann_at_example_dot_org"),
        ("email", "ann @ example.org"),
        ("email", "\u0430nn@\u0435x\u0430mple.\u043erg"),
        ("email", "ann＠example．org"),
        ("email", "a\u200bnn@exam\u00adple.org"),
        ("email", "\ufb01n [\u0430t] example d\u043et org"),
        ("email", "&#97;nn&commat;example&#x2E;or&#103;"),
        ("email", "ann%40example%2eorg"),
        ("email", "ann&#xFF20;example.org"),
        ("email", "ann punto lee arroba example punto org"),
        ("email", "ann arobase example point org"),
        ("email", "ann Klammeraffe example.org"),
        ("ip", "192[.]0[.]2[.]44"),
        ("ip", "un neuf deux point zéro point deux point six"),
        ("ip", "one nine two dot zero dot two dot four four"),
        ("ip", "\U0001d7cf\U0001d7d7\U0001d7d0.0.2.\u0664"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("card", "four one one one 1111-1111 One-One-One-One"),
        ("card", "vier-eins-eins-eins 1111 1111 Eins Eins Eins Eins"),
        ("phone", "más uno dos cero dos cinco cinco cinco cero uno cuatro tres"),
        ("phone", "plus eins (202) fünf fünf fünf null eins vier drei"),
        ("phone", "plus one (202) five five five zero one four three"),
        ("phone", "＋1\u00a0202\u2011555\u20110143"),
    ],
)
def test_obfuscated_pii_maps_to_exact_source_offsets(kind, disguise):
    text = f"\U0001f9f8 \ufb03\u200b seven [dot] words; {disguise}, and nine more"
    assert [
        (span.kind, text[span.start : span.end])
        for span in find_pii_spans(text)
        if span.disguised
    ] == [(kind, disguise)]


@pytest.mark.parametrize(
    "text",
    [
        "We met at noon. Then one or two left",
        "Look at example.org",
        "a dot on the map at last",
        "someone often phones",
        "tired @ this point we left",
        "un deux trois, c'est un point de vue",
        "una arroba de vino a punto de caer",
        "R&amp;D grew by 40%2 years ago &#9999999;",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_pii_spans(text) == []


def test_span_excludes_trailing_common_word():
    assert find_pii_spans("+1 202 555 0143 un soir, ann@example.org point final") == [
        ("phone", 0, 15, False),
        ("email", 25, 40, False),
    ]


def test_keeps_plain_span_inside_wider_obfuscated_span():
    text = "to j\u043ehn@example.org now"
    assert find_pii_spans(text) == [("email", 3, 19, True), ("email", 5, 19, False)]
    assert redact(text, find_pii_spans(text)) == "to [EMAIL] now"


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "1 ",
        "a.",
        "a@",
        "+1",
        " at a",
        "one ",
        "\u0430",
        "9" * 5000 + ".",
        "dos punto ",
        "&#49;",
    ],
)
def test_long_repetitive_input_avoids_catastrophic_backtracking(unit):
    text = unit * (200_000 // len(unit)) + ", ann@example.org"
    assert find_pii_spans(text)[-1] == ("email", len(text) - 15, len(text), False)


def test_redaction_changes_only_texts_with_pii(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "é 192.0.2.1 or ann [at] example.org.")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    redacted = redact_pii(docs)
    assert_same_rows(
        redacted.select("doc_id", "text"),
        [*enumerate(EDGE_CASE_TEXTS), *[(None, "é [IP] or [EMAIL].")] * 2],
    )
    assert collect_sorted_rows(redacted.drop("text")) == collect_sorted_rows(
        docs.drop("text")
    )
    assert sorted(len(row.spans) for row in detect_pii(docs).collect()) == [0] * len(
        EDGE_CASE_TEXTS
    ) + [2, 2]
    assert detect_pii(docs.limit(0)).isEmpty() and redact_pii(docs.limit(0)).isEmpty()


def test_query_matches_reference_patterns(spark, sample):
    expected = []
    for doc_id, text in read_sample_rows(sample, "documents", "doc_id", "text"):
        spans = find_reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_KINDS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(personal_data_spans(spark, sample), expected)
