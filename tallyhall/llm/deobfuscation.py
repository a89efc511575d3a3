"""Transducers that normalise obfuscated characters, digits and separators while tracking source offsets."""

import html
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc

# Maps a span of rewritten text to the corresponding span of the source text.
SpanMapper = Callable[[int, int], tuple[int, int]]

# Cyrillic and Greek letters, dots and dashes, keyed by the ASCII character they resemble.
_HOMOGLYPHS = {
    "A": "АΑ",
    "B": "ВΒ",
    "C": "С",
    "E": "ЕΕ",
    "H": "НΗ",
    "I": "ІΙ",
    "J": "Ј",
    "K": "КΚ",
    "M": "МΜ",
    "N": "Ν",
    "O": "ОΟ",
    "P": "РΡ",
    "S": "Ѕ",
    "T": "ТΤ",
    "X": "ХΧ",
    "Y": "УΥ",
    "Z": "Ζ",
    "a": "аα",
    "c": "с",
    "d": "ԁ",
    "e": "е",
    "h": "һ",
    "i": "іι",
    "j": "ј",
    "l": "ӏ",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "v": "ν",
    "x": "х",
    "y": "у",
    ".": "。｡",
    "-": "‐‑‒–−",
}
_HOMOGLYPH_TO_ASCII = {
    homoglyph: ascii_char
    for ascii_char, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}

# The names of the digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
} | {"oh": "0"}

# The English names of 10 to 19 and of the tens from 20 to 90.
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
_WORD_TO_NUMBER = {
    **_WORD_TO_DIGIT,
    **{name: str(number) for number, name in enumerate(_TEENS, 10)},
    **{name: f"{digit}0" for digit, name in enumerate(_TENS, 2)},
    "hundred": "00",
}
_REPEAT_COUNTS = {"double": 2, "triple": 3}
_AMBIGUOUS_NUMBER_WORDS = ("un", "oh", "null", "uno")


def _build_alternation(words: Iterable[str]) -> str:
    """Build a regex for lowercase words, grouped by first letter because Python tries alternatives sequentially."""
    suffixes_by_letter = {}
    for word in words:
        suffixes_by_letter.setdefault(word[0], []).append(word[1:])
    groups = (
        f"{letter}(?:{'|'.join(suffixes)})"
        for letter, suffixes in suffixes_by_letter.items()
    )
    return f"(?:{'|'.join(groups)})"


_DOT_WORD_PATTERN = "dot|point|punkt|punto"
_OPEN = r"\s{0,3}[\[({<] ?"
_CLOSE = r" ?[\])}>]\s{0,3}"
_NUMBER_WORD_PATTERN = _build_alternation(_WORD_TO_NUMBER)
_SPOKEN_DIGIT_PATTERN = (
    f"(?:{_build_alternation(_REPEAT_COUNTS)} )?{_NUMBER_WORD_PATTERN}"
)
_SEPARATOR_PATTERN = f"(?:,? |-| (?:{_DOT_WORD_PATTERN}) )"
_GAP_PATTERN = f"{_SEPARATOR_PATTERN}(?:[0-9]{_SEPARATOR_PATTERN})*"

# An ambiguous word on its own is left unchanged, so only these patterns indicate a spelled-out number.
_AMBIGUOUS_NUMBER_PATTERN = _build_alternation(_AMBIGUOUS_NUMBER_WORDS)
_UNAMBIGUOUS_NUMBER_PATTERN = _build_alternation(
    name for name in _WORD_TO_NUMBER if name not in _AMBIGUOUS_NUMBER_WORDS
)
_NUMBER_TRIGGER_PATTERN = rf"\b(?:{_UNAMBIGUOUS_NUMBER_PATTERN}|{_build_alternation(_REPEAT_COUNTS)} {_AMBIGUOUS_NUMBER_PATTERN}|{_AMBIGUOUS_NUMBER_PATTERN}{_GAP_PATTERN}{_AMBIGUOUS_NUMBER_PATTERN})\b"

# Non-ASCII Latin letters.
_ACCENTED_CHARS = "À-ÖØ-öø-ž"

# Matches characters that may be invisible or substitute for an ASCII character.
_NON_LATIN1_PATTERN = r"[^\x00-\x7f\xc0-\xff]"

# Top-level domains recognised after a spelled-out or space-padded dot.
COMMON_DOMAINS = (
    "com org net edu gov mil int info biz io co ai app dev eu me "
    "ar au br ca ch cl cn de dk es fi fr ie in it jp mx nl no nz pl pt ru se uk us za"
).split()


@dataclass
class OffsetMap:
    """Source and target offsets of a transducer's length-changing edits."""

    source_starts: array = field(default_factory=lambda: array("q"))
    source_ends: array = field(default_factory=lambda: array("q"))
    target_starts: array = field(default_factory=lambda: array("q"))
    target_ends: array = field(default_factory=lambda: array("q"))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the output back to its source span."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, position: int) -> tuple[int, int]:
        edit_index = bisect_right(self.target_starts, position) - 1
        if edit_index >= 0:
            if position < self.target_ends[edit_index]:
                return self.source_starts[edit_index], self.source_ends[edit_index]
            position += self.source_ends[edit_index] - self.target_ends[edit_index]
        return position, position + 1


@dataclass(frozen=True)
class Transducer:
    """Rewrites a pattern's single capturing group; the rest of the pattern only matches context.

    Patterns are case-insensitive and avoid lookarounds so that Arrow can use them to prefilter whole batches.
    If set, ``trigger`` replaces the pattern in ``screen`` and must match every text that the transducer changes.
    Set it for patterns with large bounded repetitions, for which Arrow is slow to build an automaton.
    """

    pattern: str
    rewrite: Callable[[str], str] | str
    trigger: str | None = None

    @property
    def screen(self) -> str:
        """An Arrow prefilter pattern that matches every text that ``apply`` would change."""
        # Unlike Python's, Arrow's \s does not match the vertical tab.
        return f"(?i:{self.trigger or self.pattern})".replace(r"\s", r"[\s\v]")

    def apply(self, text: str) -> tuple[str, OffsetMap]:
        """Return the rewritten text and its offset map."""
        search = re.compile(self.pattern, re.ASCII | re.IGNORECASE).search
        parts = []
        offset_map = OffsetMap()
        source_pos = 0
        target_pos = 0
        while match := search(text, source_pos):
            start, end = match.span(1)
            replacement = (
                self.rewrite
                if isinstance(self.rewrite, str)
                else self.rewrite(match[1])
            )
            parts += (text[source_pos:start], replacement)
            source_pos, target_pos = end, target_pos + start - source_pos + len(
                replacement
            )
            if len(replacement) != end - start:
                offset_map.source_starts.append(start)
                offset_map.source_ends.append(end)
                offset_map.target_starts.append(target_pos - len(replacement))
                offset_map.target_ends.append(target_pos)
        return "".join(parts) + text[source_pos:], offset_map


def _fold_to_ascii(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Me", "Mn"):
        return ""
    if character.isdigit():
        return str(unicodedata.digit(character))
    folded = _HOMOGLYPH_TO_ASCII.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return folded if len(folded) == 1 and folded.isascii() else character


def _parse_spoken_number(spoken: str) -> str:
    if spoken.lower() in _AMBIGUOUS_NUMBER_WORDS:
        return spoken
    digits, placeholder_zeros = [], 0
    for previous_word, word in pairwise(["", *re.split("[ ,-]+", spoken.lower())]):
        numeral = word if word.isdigit() else _WORD_TO_NUMBER.get(word, ".")
        new_digits = (
            ""
            if word in _REPEAT_COUNTS
            else numeral * _REPEAT_COUNTS.get(previous_word, 1)
        )
        # In "one hundred ninety two", "ninety" and "two" each overwrite the previous word's trailing zeros.
        if 0 < len(new_digits) <= placeholder_zeros and new_digits[0] not in "0.":
            del digits[-len(new_digits) :]
        digits += new_digits
        placeholder_zeros = 2 if word == "hundred" else int(word in _TENS)
    return "".join(digits)


def _replace_digit_lookalikes(number: str) -> str:
    return number.translate(str.maketrans("OoIl", "0011"))


def _strip_accents(word: str) -> str:
    """Convert to ASCII of the same length, using "x" for letters such as "ß" that have no base letter."""
    base_chars = (unicodedata.normalize("NFD", character)[0] for character in word)
    return "".join(
        base_char if base_char.isascii() else "x" for base_char in base_chars
    )


BASE_TRANSDUCERS = (
    Transducer(
        r"(&(?:#[0-9]{1,7}|#x[0-9a-f]{1,6}|commat|period|plus);)", html.unescape
    ),
    # The trigger is case-sensitive; otherwise Arrow would treat the long s and the Kelvin sign as ASCII letters.
    Transducer(
        f"({_NON_LATIN1_PATTERN})",
        _fold_to_ascii,
        trigger=f"(?-i:{_NON_LATIN1_PATTERN})",
    ),
    Transducer(
        rf"\b({_SPOKEN_DIGIT_PATTERN}(?:{_GAP_PATTERN}{_SPOKEN_DIGIT_PATTERN})*)\b",
        _parse_spoken_number,
        trigger=_NUMBER_TRIGGER_PATTERN,
    ),
    Transducer(
        r"\b((?:[oil]+[0-9]|[0-9]+[oil])[0-9oil]*)\b", _replace_digit_lookalikes
    ),
    Transducer(
        r"\b((?:[a-z0-9._-] ){2,64}@(?: [a-z0-9.-]){4,255})\b",
        lambda spaced_email: spaced_email[::2],
        trigger=" @ ",
    ),
    Transducer(
        r"\b([0-9]{4}(?:[./_][0-9]{4}){3})\b",
        lambda digit_groups: re.sub("[./_]", " ", digit_groups),
    ),
    Transducer(r"(\bplus |\+ |\(\+\) ?)[0-9]", "+"),
    Transducer(r"[0-9]( (?:dash|hyphen|-) )[0-9]", "-"),
    Transducer(
        rf"({_OPEN}(?:{_DOT_WORD_PATTERN}|\.){_CLOSE}|_dot_|-dot-| (?:{_DOT_WORD_PATTERN}|\.) )\w",
        ".",
    ),
    Transducer(
        rf"({_OPEN}(?:at|@){_CLOSE}|_at_|-at-| (?:@|arroba|arobase) |@ | @|%40)\w", "@"
    ),
    Transducer(r"( at )[a-z0-9-]+\.[a-z0-9]", "@"),
)

# These run after the base transducers. They only apply next to an @, so they never flag a text on their own.
_EMAIL_TRANSDUCERS = (
    Transducer(
        rf"([{_ACCENTED_CHARS}][\w{_ACCENTED_CHARS}.%+-]{{0,63}})@",
        _strip_accents,
        trigger=rf"[{_ACCENTED_CHARS}][\w.%+-]*@",
    ),
    Transducer(
        rf"@([\w.-]*[{_ACCENTED_CHARS}][\w{_ACCENTED_CHARS}.-]*)", _strip_accents
    ),
)

TRANSDUCERS = BASE_TRANSDUCERS + _EMAIL_TRANSDUCERS
_PREFILTER_PATTERN = "|".join(transducer.screen for transducer in TRANSDUCERS)


def normalise_all(texts: pa.Array) -> tuple[pa.Array, list[SpanMapper]]:
    """Return the normalised texts (null where no transducer's prefilter matches) and a span mapper for each text.

    Each transducer prefilters the output of the previous one, since a rewrite can expose further obfuscation.
    """
    mappers_by_row = [[] for _ in range(len(texts))]
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    row_indices, candidates = pc.indices_nonzero(is_candidate), texts.filter(
        is_candidate
    )
    for transducer in TRANSDUCERS:
        matches = pc.match_substring_regex(candidates, transducer.screen)
        if matches.true_count:
            rewritten, span_mappers = zip(
                *(
                    normalise(text.as_py(), [transducer])
                    for text in candidates.filter(matches)
                )
            )
            candidates = pc.replace_with_mask(
                candidates, matches, pa.array(rewritten, texts.type)
            )
            for row_index, span_mapper in zip(
                row_indices.filter(matches).to_pylist(), span_mappers
            ):
                mappers_by_row[row_index].append(span_mapper)
    normalised = pc.replace_with_mask(
        pa.nulls(len(texts), texts.type), is_candidate, candidates
    )
    return normalised, [
        partial(_map_span_to_source, row_mappers) for row_mappers in mappers_by_row
    ]


def normalise(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> tuple[str, SpanMapper]:
    """Apply the transducers in order; return the result and a function that maps its spans back to the source."""
    span_mappers = []
    for transducer in transducers:
        text, offset_map = transducer.apply(text)
        if offset_map.target_starts:
            span_mappers.append(offset_map.source_span)
    return text, partial(_map_span_to_source, span_mappers)


def _map_span_to_source(
    trail: list[SpanMapper], start: int, end: int
) -> tuple[int, int]:
    for span_mapper in reversed(trail):
        start, end = span_mapper(start, end)
    return start, end
