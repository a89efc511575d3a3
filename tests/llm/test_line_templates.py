"""Tests for detecting and removing recurring line templates. All names and log lines are synthetic."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tallyhall.core import joins
from tallyhall.llm import queries
from tallyhall.llm.line_templates import (
    TemplateTree,
    drop_recurring_lines,
    find_recurring_lines,
)
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

NAMES = "Ana Bo Cy Di Ed Flo Gus Hal".split()


def reference_remove_templates(rows):
    def mask_tokens(line):
        return tuple(
            "<*>" if re.search("[0-9@]|://", token) else token
            for token in split_words(line)
        )

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[:2], position, token)
            for position, token in enumerate(tokens)
        ]

    texts_by_tokens = defaultdict(set)
    support = Counter()
    templates = {}
    texts_by_template = defaultdict(set)
    for _, text in rows:
        for line in (text or "").split("\n"):
            texts_by_tokens[mask_tokens(line)].add(text)
    for tokens in texts_by_tokens:
        support.update(
            dict.fromkeys(get_token_keys(tokens), len(texts_by_tokens[tokens]))
        )
    for tokens in (tokens for tokens in texts_by_tokens if tokens):
        counts = [support[key] for key in get_token_keys(tokens)]
        typical_support = sorted(counts)[-math.ceil(len(tokens) * 7 / 10)]
        template = tuple(
            token if n >= 5 and 2 * n > typical_support else "<*>"
            for token, n in zip(tokens, counts)
        )
        if typical_support >= 5 and set(template) != {"<*>"}:
            templates[tokens] = template
            texts_by_template[template] |= texts_by_tokens[tokens]
    recurring = {
        template
        for template in texts_by_template
        if len(texts_by_template[template]) >= (20 if len(template) <= 2 else 5)
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line for line in lines if templates.get(mask_tokens(line)) not in recurring
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def make_page(doc_id):
    name = NAMES[doc_id]
    lines = [
        f"Posted by {name} in the forum {name}land on 2026-01-0{doc_id}",
        generate_text(doc_id),
        "",
        "Yes.",
        f"Posted by {generate_text(doc_id + 100, 7)}",
        " All  rights\treserved here.\r" if doc_id % 2 else "All rights reserved here.",
        f"{doc_id} 17 42",
    ]
    return "\n".join(lines), "\n".join(lines[1:5] + lines[6:])


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_drops_template_lines_and_preserves_other_content(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = [(doc_id, make_page(doc_id)[0]) for doc_id in range(8)] + [
        (None, "All rights reserved here.")
    ]
    docs_df = table(spark, rows + make_edge_case_rows()).withColumns(
        {name: F.lit(name) for name in ("row", "lines", "dropped")}
    )
    result_df = drop_recurring_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_dropped_lines"]
    expected = (
        [(n, make_page(n)[1], 2) for n in range(8)]
        + [(None, "", 1)]
        + [(*row, 0) for row in make_edge_case_rows()]
    )
    assert sort_rows(
        result_df.select("doc_id", "text", "n_dropped_lines").collect()
    ) == sort_rows(expected)


@pytest.mark.parametrize("keep_first", [False, True])
def test_drops_short_footers_shared_by_many_documents(spark, keep_first):
    footers = "\nAdvertisement\nRead more\nPage {}\n版权所有，不得转载"
    bodies = [
        f"{generate_text(doc_id)}\n\n \t\n{doc_id}\n{doc_id} 7" for doc_id in range(30)
    ]
    rows = [
        (doc_id, body + footers.format(doc_id)) for doc_id, body in enumerate(bodies)
    ]
    expected = [
        (*rows[0], 0) if keep_first and n == 0 else (n, body, 4)
        for n, body in enumerate(bodies)
    ]
    assert sort_rows(
        drop_recurring_lines(table(spark, rows), keep_first=keep_first).collect()
    ) == sort_rows(expected)


def test_short_lines_require_higher_document_frequency(spark):
    doc_counts = {
        "Share": 20,
        "Read more": 20,
        "Yes.": 19,
        "Thank you.": 19,
        "Back to top": 5,
        "See you soon": 4,
    }
    texts = [
        f"{generate_text(line + str(i))}\n{line}"
        for line, count in doc_counts.items()
        for i in range(count)
    ]
    recurring_df = find_recurring_lines(
        table(spark, list(enumerate(texts + ["Copied"] * 30)))
    )
    assert dict(recurring_df.select("template", "documents").collect()) == {
        "Share": 20,
        "Read more": 20,
        "Back to top": 5,
    }


def test_variable_fields_become_wildcards(spark):
    recurring_df = find_recurring_lines(
        table(spark, [(doc_id, make_page(doc_id)[0]) for doc_id in range(8)])
    )
    first_df = recurring_df.filter("is_first").select(
        "document.doc_id", "line_no", "template", "documents"
    )
    assert sort_rows(first_df.collect()) == [
        (0, 0, "Posted by <*> in the forum <*> on <*>", 8),
        (0, 5, "All rights reserved here.", 8),
    ]


def test_ignores_duplicate_texts_and_in_document_repeats_and_keeps_first_occurrence(
    spark,
):
    rows = [(doc_id, make_page(doc_id)[0]) for doc_id in range(5)]
    rows += [(doc_id, generate_text("copy")) for doc_id in range(10, 20)] + [
        (20, "again and again\n" * 9)
    ]
    modified_df = drop_recurring_lines(table(spark, rows), keep_first=True).filter(
        "n_dropped_lines > 0"
    )
    assert sorted(row.doc_id for row in modified_df.collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    ("leaf_bytes", "broadcast_limit"), [(0, -1), (400, joins.BROADCAST_LIMIT_BYTES)]
)
def test_oversized_leaves_produce_same_templates(
    spark, monkeypatch, leaf_bytes, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = [(doc_id, make_page(doc_id)[0]) for doc_id in range(8)]
    result_df = drop_recurring_lines(
        table(spark, rows), TemplateTree(leaf_bytes=leaf_bytes)
    )
    assert sort_rows(result_df.collect()) == sort_rows(reference_remove_templates(rows))


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(table(spark, [])).collect() == []


def test_corpus_results_match_reference_implementation(spark, medium_dataset):
    rows = (
        queries.read_table(spark, medium_dataset, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.texts_without_templates(spark, medium_dataset).collect()
    assert sort_rows(actual) == sort_rows(reference_remove_templates(rows)) and any(
        row.n_dropped_lines for row in actual
    )
