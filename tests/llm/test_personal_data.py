"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhall.llm import personal_data, queries
from tallyhall.llm.deobfuscation import (
    TRANSDUCERS,
    Transducer,
    normalise,
    normalise_all,
)
from tallyhall.llm.personal_data import PII_KINDS, find_spans, with_personal_data
from tests.llm.corpus import sort_rows, make_edge_case_rows, table

OBFUSCATED_PII_CASES = [
    ("email", "ann.lee [at] example [dot] org"),
    ("email", "ann(AT)mail(.)example.com"),
    ("email", "ann dot lee at example dot co dot uk"),
    ("email", "ann.lee at example.com"),
    ("email", "ann AT example.com"),
    ("email", "аnn@ехаmрlе.соm"),
    ("email", "ａｎｎ＠ｅｘａｍｐｌｅ．ｏｒｇ"),
    ("email", "a​nn@exam­ple.org"),
    ("email", "ann&#64;example&#46;org"),
    ("email", "&#97;nn&#x40;example&period;org"),
    ("email", "ann  [at]\n example  [dot]  org"),
    ("email", "a n n @ e x a m p l e . o r g"),
    ("email", "ann@ example.org"),
    ("email", "ann @example.org"),
    ("email", "ann at gmail.example.com"),
    ("email", "jörg.weiß@example.org"),
    ("email", "zoë [at] bücher.example.org"),
    ("ip", "one 9 two dot zero dot 2 dot one seven"),
    ("phone", "+ 44 20 7946 0958"),
    ("phone", "(+) 44 20 7946 0958"),
    ("email", "a\u0332nn@exa\u0301mple.org"),
    ("ip", "one hundred ninety two dot zero dot two dot seventeen"),
    ("ip", "ten dot twenty dot two hundred five dot thirty-one"),
    ("card", "4111.1111/1111_1111"),
    (
        "phone",
        "plus forty-four twenty seventy-nine forty-six zero nine fifty double eight",
    ),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one seven"),
    ("ip", "192 point 0 point 2 point 17"),
    ("ip", "192.0.2.1O5"),
    ("card", "four triple one 1111 1111 one one one one"),
    ("card", "𝟒𝟏𝟏𝟏 ١١١١ １１１１ 1111"),
    ("phone", "plus one five five five, zero one oh, double four two seven"),
    ("phone", "+49 fünf fünf fünf null eins null vier vier"),
    ("phone", "+1 555 dash 010 dash 4427"),
]


def passes_luhn(digits):
    return (
        sum(
            int(d)
            for d in digits[::-2] + "".join(str(2 * int(d)) for d in digits[-2::-2])
        )
        % 10
        == 0
    )


def reference_pii_spans(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 13 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


BASE_FRAGMENTS = [
    *"@@..-_+ (a1é",
    "a@b.c",
    "255",
    "256",
    "0007",
    "1.2.3",
    "+1 555 0104",
    "4111111111111111",
    " at ",
    " two ",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(BASE_FRAGMENTS), max_size=16).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = find_spans(text)
    assert [span[:3] for span in spans if not span[3]] == reference_pii_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, _ in spans)


def test_obfuscated_pii_spans_map_to_original_offsets(spark):
    prefix = "😀 ﬁ​ seven (dot) notes: "
    suffix = "; thanks"
    rows = [
        (doc_id, prefix + text + suffix)
        for doc_id, (_, text) in enumerate(OBFUSCATED_PII_CASES)
    ]
    results = with_personal_data(table(spark, rows)).orderBy("doc_id").collect()
    for row, (kind, text) in zip(results, OBFUSCATED_PII_CASES, strict=True):
        assert (kind, len(prefix), len(prefix + text), True) in map(
            tuple, row.spans
        ), text
        assert row.redacted == f"{prefix}<{kind.upper()}>{suffix}"


def test_prefilter_keeps_all_obfuscated_cases(spark):
    results = with_personal_data(
        table(spark, [(0, text) for _, text in OBFUSCATED_PII_CASES])
    ).collect()
    assert all(
        row.spans and list(map(tuple, row.spans)) == find_spans(row.text)
        for row in results
    )


def test_detects_nested_obfuscation_and_unusual_characters(spark):
    texts = [
        "ann &#91;at&#93; example &#91;dot&#93; org",
        "ｔｅｎ ｄｏｔ ｔｗｏ ｄｏｔ ｔｗｏ ｄｏｔ ｓｉｘ",
        "ann1[at]\vexample.org",
        "ann@example.u\N{LATIN SMALL LETTER LONG S}",
        "ann@example.u\N{KELVIN SIGN}",
    ]
    results = with_personal_data(table(spark, list(enumerate(texts)))).collect()
    assert len(results) == len(texts)
    for row in results:
        assert (0, len(row.text), True) in [span[1:] for span in row.spans], row.text


def detect_batch_spans(texts):
    results = personal_data._find_spans_in_batches(
        pa.array(texts, pa.string())
    ).to_pylist()
    return [[tuple(span.values()) for span in spans] for spans in results]


EXTENDED_FRAGMENTS = [
    *BASE_FRAGMENTS,
    *"\v\n[])0lOſß’\N{KELVIN SIGN}\N{ZERO WIDTH SPACE}",
    *"un|UNO|oh|null|ten|zéro|double |, |at|dot| dot |plus | dash |&#64;|&#xd800;|%40|a b @ c . d e".split(
        "|"
    ),
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EXTENDED_FRAGMENTS), max_size=16).map("".join),
        max_size=8,
    )
)
def test_prefiltered_batch_matches_per_text_detection(texts):
    texts = [f"{text}; 1" for text in texts]
    batch = pa.array(texts, pa.string())
    for text, normalised in zip(
        texts, normalise_all(batch)[0].to_pylist(), strict=True
    ):
        assert (normalised or text) == normalise(text)[0]
    assert personal_data._find_spans(batch, personal_data._prefilter(batch)) == list(
        map(find_spans, texts)
    )


def test_redacts_minimum_length_pii_among_null_empty_and_duplicate_rows(spark):
    min_length_cases = {
        "a@b.c": "<EMAIL>",
        "1.2.3.4": "<IP>",
        "4222222222222": "<CARD>",
        "+123456789": "<PHONE>",
    }
    cases = {
        None: "",
        "": "",
        "Page 3": "Page 3",
        **min_length_cases,
        "a [at] b.org": "<EMAIL>",
        "two": "two",
    }
    rows = [(doc_id, text) for doc_id in (None, 1, 1) for text in cases]
    actual = (
        with_personal_data(table(spark, rows, partitions=1))
        .select("doc_id", "text", "redacted")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, text, cases[text]) for doc_id, text in rows
    )


@pytest.fixture
def searched(monkeypatch):
    """Record the input text of every transducer and detector call."""
    texts = []
    original_apply = Transducer.apply
    original_detect = personal_data._detect
    monkeypatch.setattr(
        Transducer,
        "apply",
        lambda self, text: texts.append(text) or original_apply(self, text),
    )
    monkeypatch.setattr(
        personal_data,
        "_detect",
        lambda text: texts.append(text) or original_detect(text),
    )
    return texts


def test_skips_unneeded_transducers_and_detectors(searched):
    texts = [
        "Built in 1984 for 2.50 a foot.",
        "Write to ann@example.org.",
        "Two of them came.",
    ]
    assert detect_batch_spans(texts) == [[], [("email", 9, 24, False)], []]
    assert sorted(searched) == sorted(texts[1:])


def test_text_with_pii_is_normalised_only_once(searched):
    text = "ann [at] example.org"
    assert detect_batch_spans([text]) == [[("email", 0, len(text), True)]]
    assert searched == [
        text,
        text,
        "ann@example.org",
    ]  # One transducer call, then detection on raw and normalised text.


def test_ambiguous_number_words_trigger_search_only_within_a_number(searched):
    assert detect_batch_spans(
        ["Un chat et un chien.", "Oh, solo uno de ellos es null."]
    ) == [[], []]
    assert searched == []
    cases = {
        "un, UN": "11",
        "double oh": "00",
        "uno 2 3 null": "1230",
        "oh dot oh": "0.0",
        "un deux": "12",
    }
    assert normalise_all(pa.array(list(cases)))[0].to_pylist() == list(cases.values())


def test_prefilters_avoid_large_bounded_quantifiers_but_match_long_addresses():
    assert not any(
        re.search(r",\d\d+}", transducer.screen) for transducer in TRANSDUCERS
    )
    texts = [
        " ".join("a" * 64 + "@example.org"),
        "é" + "a" * 63 + "@example.org",
        "éa" * 50 + "@example.org",
    ]
    assert normalise_all(pa.array(texts))[0].to_pylist() == [
        normalise(text)[0] for text in texts
    ]


def test_candidates_are_searched_in_bounded_batches_and_preserve_row_order(monkeypatch):
    batch_sizes = []

    def normalise_all_spy(candidates):
        batch_sizes.append(candidates.nbytes)
        return normalise_all(candidates)

    monkeypatch.setattr(personal_data, "normalise_all", normalise_all_spy)
    texts = [
        "word " * (2000 + i) + ("end" if i % 3 else "10.0.0.1") for i in range(600)
    ]
    expected = [
        [] if text.endswith("end") else [("ip", len(text) - 8, len(text), False)]
        for text in texts
    ]
    assert detect_batch_spans(texts) == expected
    assert (
        len(batch_sizes) == 3
        and max(batch_sizes) < 1.1 * personal_data._SEARCH_BATCH_BYTES
    )


def test_distinguishes_number_words_with_common_prefix():
    text = "Six; SIXTEEN; sixty; seis; sechs; dos; double dos; tres; triple trois; zéro; zero; fünf; sixth; doubles"
    assert (
        normalise(text)[0] == "6; 16; 60; 6; 6; 2; 22; 3; 333; 0; 0; 5; sixth; doubles"
    )


@pytest.mark.parametrize(
    "cue", ["Write to ", "E-mail: ", "Please contact ", "My email is "]
)
def test_context_cue_distinguishes_email_from_website(cue):
    text = f"{cue}ann at example.com"
    assert find_spans(text) == [("email", len(cue), len(text), True)]


@pytest.mark.parametrize(
    "text",
    [
        "It is sold at example.com today.",
        "Look at the dot on the map. At one point two of the three met at noon.",
        "Twenty of the one hundred came at ten, and forty-two more at nineteen thirty.",
        "Apples: 3@ 1.50 each.",
        "Contact us at example.com or meet in the café at example.org.",
        "Addresses end in @example.com. Thanks @ann.lee for that.",
        "The sum 7 + 123456789 is even.",
        "Un point de vue, un point final.",
        "Это обычный русский текст.",
    ],
)
def test_no_false_positives_in_prose(text):
    assert find_spans(text) == []


def test_handles_edge_case_rows_long_runs_and_column_collisions(spark):
    long_runs = [
        "a" * 300_000 + "@",
        "9" * 300_000,
        "a@" * 100_000,
        "+1" + " " * 300_000,
        "9" * 9000 + ".1.1.1",
    ]
    rows = make_edge_case_rows() + list(
        enumerate(
            [*long_runs, "a " * 100_000, "twenty one " * 30_000, "é" * 100_000 + "@"]
        )
    )
    result_df = with_personal_data(table(spark, rows).withColumn("spans", F.lit("old")))
    expected = [(doc_id, [], text or "") for doc_id, text in rows]
    assert sort_rows(
        result_df.select("doc_id", "spans", "redacted").collect()
    ) == sort_rows(expected)
    assert with_personal_data(table(spark, [])).collect() == []


def test_corpus_report_matches_brute_force(spark, medium_dataset):
    expected = []
    for doc in queries.read_table(spark, medium_dataset, "documents").collect():
        spans = reference_pii_spans(doc.text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in PII_KINDS]
        expected.append(
            (
                doc.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sort_rows(
        queries.personal_data_report(spark, medium_dataset).collect()
    ) == sort_rows(expected)
