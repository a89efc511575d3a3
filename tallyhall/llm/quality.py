"""Quality filtering: two fixed checks, followed by a decision list trained on labelled text statistics.

Only training uses a sample. Inference is a single map over the texts, followed by a ``CASE`` expression.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.functions.basics import evaluate_once
from tallyhall.llm import arrays
from tallyhall.llm.decision_list import Rule, first_matching_rule, learn_rules
from tallyhall.llm.samples import sample_by_hash
from tallyhall.llm.text import NON_SPACE, Words, apply_text_udf

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Bytes counted for each statistic. Subtracting UTF-8 continuation bytes converts byte counts to code points.
_BYTE_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
    "n_spaces": b" \t\n\v\f\r",
    "n_continuations": bytes(range(0x80, 0xC0)),
}
_WORD_COUNT_FIELDS = ("n_words", "n_short_words", "n_distinct_words", "n_repeat_words")
_STATISTIC_FIELDS = (
    *_BYTE_CLASSES,
    "word_chars",
    *_WORD_COUNT_FIELDS,
    "n_lines",
    "n_dup_lines",
)
_SHORT_WORD_BYTES = 3

# Features available to the rules, as (numerator, denominator). Ratios generalise across text lengths.
_FEATURE_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts over the full text, all 0 for null. Fields include:

    ``word_chars``: code points in words. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    ``n_repeat_words``: words covered by a trigram that occurs at least twice in the text.
    """
    return apply_text_udf(
        _count,
        f"struct<{', '.join(f'{name}: long' for name in _STATISTIC_FIELDS)}>",
        text,
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 20_000
) -> list[Rule]:
    """Learn rules that reject documents like those labelled ``quality`` 0, in addition to the fixed checks.

    Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of the id.
    Labels with a null id or quality are ignored, and a document with conflicting labels counts as good.
    Returns no rules unless both classes are present.
    """
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    doc_labels = labels_by_doc.agg((F.max("quality") == 0).alias("is_bad"))
    sampled_labels = sample_by_hash(
        doc_labels, max_training_rows, doc_labels.count(), "doc_id"
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    with_stats = examples.select(
        "doc_id", "is_bad", evaluate_once(text_statistics("text")).alias("counts")
    )
    counts = F.col("counts")
    passed_base_checks = with_stats.filter(_base_rejection_reason(counts).isNull())
    training = passed_base_checks.orderBy(F.xxhash64("doc_id", "counts")).limit(
        max_training_rows
    )
    table = (
        training.select("is_bad", _compute_features(counts).alias("x"))
        .select("is_bad", "x.*")
        .toArrow()
    )
    return learn_rules(
        {name: table[name].to_numpy() for name in _FEATURE_RATIOS},
        table["is_bad"].to_numpy(),
    )


def with_quality(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Add ``statistics``, ``base_failed``, ``rejected_by`` and ``kept``, overwriting columns with those names.

    ``base_failed`` is true if a fixed check failed, which includes null and empty texts.
    ``rejected_by`` describes the first check or rule that fired. Each row's full text is evaluated
    independently, so duplicate rows get the same result and empty input produces empty output.
    """
    with_stats = docs.withColumn("statistics", evaluate_once(text_statistics(text)))
    counts = F.col("statistics")
    reason = F.coalesce(
        _base_rejection_reason(counts),
        first_matching_rule(rules, _compute_features(counts)),
    )
    return with_stats.withColumns(
        {
            "base_failed": _base_rejection_reason(counts).isNotNull(),
            "rejected_by": reason,
            "kept": reason.isNull(),
        }
    )


def _base_rejection_reason(counts: Column) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"]
    )
    return F.when(counts["n_words"] < MIN_WORDS, "too short").when(
        is_repetitive, "repetitive"
    )


def _compute_features(counts: Column) -> Column:
    return F.struct(
        *(
            (counts[numerator] / F.greatest(counts[denominator], F.lit(1))).alias(name)
            for name, (numerator, denominator) in _FEATURE_RATIOS.items()
        )
    )


def _count(texts: pa.Array) -> pa.Array:
    counts = _count_bytes(texts) | _count_words(texts) | _count_lines(texts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in _STATISTIC_FIELDS], _STATISTIC_FIELDS
    )


def _count_bytes(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = arrays.to_ragged_bytes(texts)
    class_lookup = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values(), 1):
        class_lookup[list(byte_values)] = class_id
    class_ids = class_lookup[data]
    counts = {
        name: np.diff(np.searchsorted(np.flatnonzero(class_ids == class_id), bounds))
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }
    return counts | {
        "word_chars": np.diff(bounds) - counts["n_spaces"] - counts["n_continuations"]
    }


def _count_words(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    text_indices = arrays.parent_indices(words.text_bounds)
    codes, vocabulary = words.encode()
    # Re-encode by (text, word) so that trigrams can only match within the same text.
    codes, text_word_keys = arrays.encode(text_indices * len(vocabulary) + codes)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigrams = arrays.encode(codes[starts] * len(text_word_keys) + codes[starts + 1])[0]
    trigrams = arrays.encode(bigrams * len(text_word_keys) + codes[starts + 2])[0]
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    is_short = np.diff(words.bounds) - 1 <= _SHORT_WORD_BYTES
    indices_per_field = (
        text_indices,
        text_indices[is_short],
        text_word_keys.to_numpy() // len(vocabulary),
        text_indices[is_repeated],
    )
    return {
        name: np.bincount(indices, minlength=len(texts))
        for name, indices in zip(_WORD_COUNT_FIELDS, indices_per_field)
    }


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.match_substring_regex(lines.flatten(), NON_SPACE)
    text_indices = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    codes, distinct_lines = arrays.encode(lines.flatten().filter(has_word))
    line_counts = np.bincount(text_indices, minlength=len(texts))
    deduped_text_indices = np.unique(text_indices * len(distinct_lines) + codes) // len(
        distinct_lines
    )
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - np.bincount(deduped_text_indices, minlength=len(texts)),
    }
