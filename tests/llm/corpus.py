"""Synthetic test texts and the edge-case rows that every operator must handle."""

import os
import random
import re

TOKENIZER_PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXT_SCHEMA = "doc_id long, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va é ß".split()


def generate_text(seed, num_words=80):
    """Generate synthetic sentences that share no passage with those from another seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [8, 1, 1])[0] for word in words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows():
    """Return null and blank texts, null and duplicate ids, a duplicate row, unusual whitespace and a very long text."""
    return [
        (901, None),
        (902, ""),
        (903, " \n\t\r\n"),
        (None, generate_text("no id")),
        (None, None),
        (904, generate_text("twice")),
        (904, generate_text("twice")),
        (904, generate_text("same id")),
        (-905, "a\x00b c\xa0d e f\x0bg\x1ch 😀 İ"),
        (906, generate_text("long", 150_000)),
    ]


def table(spark, rows, schema=TEXT_SCHEMA, partitions=3):
    return spark.createDataFrame(rows, schema).coalesce(partitions)


def sort_rows(rows):
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
