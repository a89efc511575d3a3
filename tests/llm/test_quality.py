from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tallyhall.llm import queries
from tallyhall.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tallyhall.llm.quality import learn_quality_rules, with_quality
from tests.llm.corpus import (
    sort_rows,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum((text or "").count(symbol) for symbol in "#*$%&|<>")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_handle_edge_case_rows_and_column_collisions(spark):
    half_repeated = " ".join(f"w{n}" for n in [*range(45), *range(15)])
    rows = [
        *make_edge_case_rows(),
        *enumerate(
            ["a a a a", "a b\n\n \n \na b\na b \na b", "x y", "z x y z", half_repeated]
        ),
    ]
    docs = table(spark, rows).withColumns(
        {"kept": F.lit("old"), "statistics": F.lit(1)}
    )
    result_df = with_quality(docs, []).select(
        "doc_id", "statistics.*", "base_failed", "kept"
    )
    expected = [
        (
            doc_id,
            *reference_quality_metrics(text),
            not reference_quality_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert sort_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept").collect()
    ) == sort_rows(expected)


def test_sequential_covering_learns_conjunction_and_second_rule_from_noisy_labels():
    rng = np.random.default_rng(0)
    features = {name: rng.random(6000) for name in "abcd"}
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.3) | (
        features["c"] > 0.95
    )
    rules = learn_rules(features, true_labels ^ (rng.random(6000) < 0.03))
    predictions = np.any(
        [
            np.all([condition.holds(features) for condition in rule.conditions], axis=0)
            for rule in rules
        ],
        axis=0,
    )
    assert (predictions == true_labels).mean() > 0.99 and len(rules) <= 5


def test_uninformative_features_produce_no_rules():
    rng = np.random.default_rng(1)
    assert (
        learn_rules(
            {"a": rng.integers(0, 20, 3000).astype(float)}, rng.random(3000) < 0.1
        )
        == []
    )
    assert learn_rules({"a": np.ones(10)}, np.arange(10) < 5) == []


def test_reports_first_matching_rule(spark):
    rules = [
        Rule((Condition("id", True, 1.5),), 9, 0),
        Rule((Condition("id", True, 0.5),), 9, 0),
    ]
    result_df = spark.range(3).select(first_matching_rule(rules, F.struct("id")))
    assert [row[0] for row in result_df.collect()] == [None, "id > 0.5", "id > 1.5"]


def test_rule_learning_handles_null_duplicate_and_conflicting_labels(spark):
    # Inject symbols into every fourth text to create synthetic low-quality documents.
    rows = [
        (n, generate_text(n).replace(" ", "## ") if n % 4 == 0 else generate_text(n))
        for n in range(80)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)] + [
        (0, 0),
        (1, 0),
        (None, 0),
        (2, None),
        (901, 0),
        (777, 0),
    ]
    docs = table(spark, rows + make_edge_case_rows())
    rules = learn_quality_rules(
        docs.withColumn("is_bad", F.lit(1)), table(spark, labels, LABEL_SCHEMA)
    )
    rejected_df = with_quality(table(spark, rows), rules).filter("NOT kept")
    assert sorted(row.doc_id for row in rejected_df.collect()) == list(range(0, 80, 4))


def test_empty_input_returns_no_rules_and_no_rows(spark):
    assert learn_quality_rules(table(spark, []), table(spark, [], LABEL_SCHEMA)) == []
    assert with_quality(table(spark, []), []).collect() == []


def test_rules_generalize_to_held_out_labels(spark, medium_dataset):
    docs, labels = (
        queries.read_table(spark, medium_dataset, name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.filter("doc_id % 3 > 0"))
    held_out_df = (
        with_quality(docs, rules)
        .filter("NOT base_failed")
        .join(labels.filter("doc_id % 3 = 0"), "doc_id")
    )
    confusion_matrix = Counter((row.quality, row.kept) for row in held_out_df.collect())
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, False] > confusion_matrix[0, True]
    )


def test_corpus_metrics_match_reference(spark, medium_dataset):
    docs = queries.read_table(spark, medium_dataset, "documents").collect()
    results = queries.quality_verdicts(spark, medium_dataset).collect()
    assert sort_rows(row[:7] for row in results) == sort_rows(
        (doc.doc_id, *reference_quality_metrics(doc.text)) for doc in docs
    )
    assert not any(row.kept and row.base_failed for row in results)
