"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, plain or obfuscated.

The same detectors run on the original and the deobfuscated text, and matches in the latter are mapped
back to source offsets. The job is map-only. Each batch is first prefiltered with a linear-time regex for
texts that contain a digit, an @ or possible obfuscation. Candidates are filtered again before each transducer
and before the detectors, so Python's much slower regexes only run on texts that are likely to match.
"""

import re
import string
from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tallyhall.llm import arrays
from tallyhall.llm.deobfuscation import (
    BASE_TRANSDUCERS,
    COMMON_DOMAINS,
    SpanMapper,
    normalise,
    normalise_all,
)
from tallyhall.llm.text import apply_text_udf

PII_KINDS = ("email", "ip", "card", "phone")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, disguised: boolean>>"
)
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PREFILTER_PATTERN = "|".join(
    ["(?i)[0-9@]", *(transducer.pattern for transducer in BASE_TRANSDUCERS)]
)

# Arrow-compatible patterns that match a substring of every identifier of the given kind.
_CANDIDATE_PATTERNS = {
    "email": r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
    "ip": r"[0-9](?:\.[0-9]+){3}",
    "card": r"[0-9](?:[ -]?[0-9]){12}",
    "phone": r"\+[0-9](?:[ ().-]*[0-9]){8}",
}
_ANY_CANDIDATE_PATTERN = "|".join(_CANDIDATE_PATTERNS[kind] for kind in PII_KINDS)

# Arrow recompiles the pattern on every call. The prefilter copies no text, so it can use large batches.
# Candidates are copied and their spans held as Python objects, so they are searched in smaller batches.
_PREFILTER_BATCH_BYTES = 8 << 20
_SEARCH_BATCH_BYTES = 1 << 20

# Signals that distinguish an email address from a website in prose: provider, preceding words and local part.
_MAIL_PROVIDERS = frozenset(
    "aol gmail gmx googlemail hotmail icloud outlook proton protonmail yahoo yandex".split()
)
_EMAIL_CONTEXT_PATTERN = re.compile(
    r"\b(?:e-?mail|mail|contact|write)(?: to| is)?:? \Z", re.IGNORECASE
)
_STOP_WORDS = frozenset(
    "a an and as at by for from her him in is it like me of on or the them to us with".split()
)
_ADDEND_PATTERN = re.compile(r"[0-9] \Z")
_CONTEXT_CHARACTERS = 16


def personal_data_spans(text: Column | str) -> Column:
    """Return PII spans as end-exclusive code point offsets, sorted by ``PII_KINDS`` order and then by start.

    A span is ``disguised`` if it was only found after deobfuscation; it may overlap a plain span. Plain spans
    are the leftmost non-overlapping matches of each kind, excluding those that fail validation: IP octets up
    to 255, 13 to 19 card digits that pass the Luhn check, 9 to 15 phone digits.
    """
    return apply_text_udf(
        _find_spans_in_batches, _SPANS_SCHEMA, text, _PREFILTER_BATCH_BYTES
    )


def redacted(text: Column | str) -> Column:
    """Replace each PII span with a placeholder such as ``<EMAIL>``, merging overlapping spans."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact, texts.to_pylist(), _find_spans(texts, _prefilter(texts))),
            pa.string(),
        )

    return apply_text_udf(redact_batch, "string", text)


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans`` and ``redacted`` columns, overwriting any existing columns with those names.

    Null is treated as empty text, which has no spans. Each row's full text is searched independently, so
    duplicate rows are preserved and empty input produces empty output.
    """
    return docs.withColumns(
        {"spans": personal_data_spans(text), "redacted": redacted(text)}
    )


def find_spans(
    text: str, normal_form: tuple[str, SpanMapper] | None = None
) -> list[tuple[str, int, int, bool]]:
    """Return (kind, start, end, disguised) spans. ``normal_form`` is an optional precomputed ``normalise(text)``."""
    plain_spans = set(_detect(text))
    spans = set(plain_spans)
    normalised, to_source_span = normal_form or normalise(text)
    if normalised != text:
        for kind, start, end in _detect(normalised):
            source_start, source_end = to_source_span(start, end)
            before = text[max(source_start - _CONTEXT_CHARACTERS, 0) : source_start]
            if _is_obfuscated_identifier(
                kind, before, text[source_start:source_end], normalised[start:end]
            ):
                spans.add((kind, source_start, source_end))
    sorted_spans = sorted(spans, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))
    return [(*span, span not in plain_spans) for span in sorted_spans]


def _prefilter(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN)


def _find_spans_in_batches(texts: pa.Array) -> pa.Array:
    """Prefilter all texts at once, then search in batches of about ``_SEARCH_BATCH_BYTES`` of candidate text."""
    is_candidate = _prefilter(texts)
    sizes = pc.if_else(is_candidate, pc.binary_length(texts), 0).to_numpy()
    bounds = arrays.run_bounds(sizes.cumsum() // _SEARCH_BATCH_BYTES)
    batches = (
        (texts[start:end], is_candidate[start:end]) for start, end in pairwise(bounds)
    )
    return pa.concat_arrays(
        [pa.array(_find_spans(*batch), pa.list_(_ARROW_SPAN_TYPE)) for batch in batches]
    )


def _find_spans(
    texts: pa.Array, is_candidate: pa.BooleanArray
) -> list[list[tuple[str, int, int, bool]]]:
    spans_by_row = [[] for _ in range(len(texts))]
    row_indices = pc.indices_nonzero(is_candidate).to_pylist()
    candidates = texts.filter(is_candidate)
    normalised, span_mappers = normalise_all(candidates)
    has_match = pc.or_kleene(
        *(
            pc.match_substring_regex(form, _ANY_CANDIDATE_PATTERN)
            for form in (candidates, normalised)
        )
    )
    for i in pc.indices_nonzero(has_match).to_pylist():
        text = candidates[i].as_py()
        normalised_text = normalised[i].as_py()
        spans_by_row[row_indices[i]] = find_spans(
            text,
            (text if normalised_text is None else normalised_text, span_mappers[i]),
        )
    return spans_by_row


def _detect(text: str) -> Iterator[tuple[str, int, int]]:
    # Scan backwards from each @ to keep the search linear on long runs of letters.
    min_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, min_start
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = match.replace(" ", "").replace("-", "")
    if not 13 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def _is_obfuscated_identifier(
    kind: str, before: str, source: str, identifier: str
) -> bool:
    """Check whether the ``source`` text of a normalised match is an identifier rather than prose or arithmetic."""
    if kind == "email":
        return _is_obfuscated_email(before, source, identifier)
    return not (source.startswith("+ ") and _ADDEND_PATTERN.search(before))


def _is_obfuscated_email(before: str, source: str, address: str) -> bool:
    """Distinguish a spelled-out email address from prose such as "sold at example.com" or "look at the dot on it"."""
    local_part, _, domain = address.partition("@")
    if (
        re.search(r"( \w+| \.|\S@) \w| @\w", source)
        and domain.rpartition(".")[2].lower() not in COMMON_DOMAINS
    ):
        return False
    is_plausible_username = (
        local_part.lower() not in _STOP_WORDS and not local_part.endswith(".")
    )
    if re.search(r" @\w", source):
        return is_plausible_username
    if re.fullmatch(r"\S+ at [\w-]+(\.[\w-]+)+", source):
        has_email_context = domain.partition(".")[0].lower() in _MAIL_PROVIDERS or bool(
            _EMAIL_CONTEXT_PATTERN.search(before)
        )
        return (
            not local_part.rstrip(".").isalpha()
            or is_plausible_username
            and has_email_context
        )
    return True


def _redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += (text[cursor:start], f"<{kind.upper()}>")
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
