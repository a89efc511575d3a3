"""Count tokens for a SentencePiece BPE model using vectorised merges over ragged arrays.

Each batch of texts is split into pre-tokens at boundaries that no piece can span, and the merges run once
per distinct word. In each round, every pre-token merges its own lowest-rank pair at the same time. The
remaining symbols are the tokens. The job is a single map over the texts, with no shuffle.
"""

import heapq
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhall.llm import arrays
from tallyhall.llm.text import apply_text_udf

_SPACE_MARKER = "▁"
_SPACE_CODE = ord(" ")
_NUM_CODE_POINTS = 0x110000
_NO_MERGE = (1 << 31) - 1
_MAX_VECTORISED_LENGTH = 128

# Inputs that detect unsupported models: those that normalise, drop spaces, or are not BPE with byte fallback.
_PROBE_TEXTS = (
    "  Unquestionably  interoperable\ttokenisers\n",
    "ﬁn ① é <s> \U0001f9ff 1234567",
    "",
)


@dataclass(frozen=True)
class Vocabulary:
    """The merge table of a BPE model. Symbols are piece ids, or ``unknown`` for out-of-vocabulary characters."""

    unknown: int
    characters: pd.Index
    character_symbols: np.ndarray
    neighbours: pd.Index
    pairs: pd.Index
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a local ``.model`` file. Executors receive the merge table in the task closure.

        Raises ``ValueError`` if this implementation would not reproduce the model's token counts.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        unknown = model.get_piece_size()
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        piece_ids = {
            model.id_to_piece(symbol).replace(_SPACE_MARKER, " "): symbol
            for symbol in range(unknown)
            if not any(is_special(symbol) for is_special in special_checks)
        }
        characters = {
            ord(piece): symbol for piece, symbol in piece_ids.items() if len(piece) == 1
        }
        bigrams = {
            ord(left) * _NUM_CODE_POINTS + ord(right)
            for piece in piece_ids
            for left, right in pairwise(piece)
        }
        merges = {
            piece_ids[piece[:split]] * (unknown + 1) + piece_ids[piece[split:]]: symbol
            for piece, symbol in piece_ids.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_ids and piece[split:] in piece_ids
        }
        ranks = np.unique(
            [-model.get_score(symbol) for symbol in merges.values()],
            return_inverse=True,
        )[1]
        # A failed lookup returns index -1, so the last entry of each array is its default value.
        vocabulary = cls(
            unknown,
            pd.Index(characters),
            np.array([*characters.values(), unknown]),
            pd.Index(sorted(bigrams)),
            pd.Index(merges),
            np.append(ranks, _NO_MERGE),
            np.array([*merges.values(), unknown]),
        )
        if vocabulary.count(pa.array(_PROBE_TEXTS)).to_pylist() != [
            len(model.encode(text)) for text in _PROBE_TEXTS
        ]:
            raise ValueError(
                f"{model_path} is not a BPE model with byte fallback and no normalisation"
            )
        return vocabulary

    def token_count(self, text: Column | str) -> Column:
        """Return the token count, excluding BOS and EOS tokens; 0 for null or empty text."""
        return apply_text_udf(self.count, "long", text, slice_bytes=4 << 20)

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text of a batch."""
        data, bounds = arrays.to_ragged_bytes(texts)
        if _SPACE_MARKER.encode() in data.tobytes():
            normalised = [
                text.replace(_SPACE_MARKER, " ") for text in texts.to_pylist()
            ]
            data, bounds = arrays.to_ragged_bytes(pa.array(normalised))
        # SentencePiece prepends a space (the dummy prefix) to every non-empty text.
        is_non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][is_non_empty], _SPACE_CODE)
        bounds = bounds + arrays.lengths_to_bounds(is_non_empty)

        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == _SPACE_CODE) & (data[:-1] != _SPACE_CODE)
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)
        codes, words = arrays.encode(arrays.from_bytes(data, word_bounds))
        return pa.array(
            _sum_by_segment(self._count_words(words)[codes], word_bounds, bounds)
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        data, bounds = arrays.to_ragged_bytes(words)
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        bounds = np.searchsorted(character_starts, bounds)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        symbols = self.character_symbols[self.characters.get_indexer(code_points)]

        # Two characters that are not adjacent in any piece always end up in different tokens.
        is_split = np.ones(len(code_points) + 1, bool)
        is_split[1:-1] = (
            self.neighbours.get_indexer(
                code_points[:-1] * _NUM_CODE_POINTS + code_points[1:]
            )
            < 0
        )
        is_split[bounds] = True
        splits = np.flatnonzero(is_split)
        lengths = np.diff(splits)

        is_short = lengths <= _MAX_VECTORISED_LENGTH
        token_counts = np.zeros(len(lengths), np.int64)
        token_counts[is_short] = self._merge_in_rounds(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for index in np.flatnonzero(~is_short):
            token_counts[index] = self._merge_long(
                symbols[splits[index] : splits[index + 1]]
            )

        # Byte fallback: an unknown character produces one token per UTF-8 byte.
        extra_bytes = (np.diff(character_starts, append=len(data)) - 1) * (
            symbols == self.unknown
        )
        return _sum_by_segment(token_counts, splits, bounds) + np.diff(
            arrays.lengths_to_bounds(extra_bytes)[bounds]
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the token count of each sequence. Sequences drop out of the arrays once no pair can merge."""
        token_counts = lengths.copy()
        active = np.arange(len(lengths))
        while len(active):
            bounds = arrays.lengths_to_bounds(lengths)
            pair_indices = self.pairs.get_indexer(
                self._pair_key(symbols, np.roll(symbols, -1))
            )
            pair_indices[bounds[1:] - 1] = -1
            # Pack the position into the low bits so that rank ties go to the leftmost pair.
            best = np.minimum.reduceat(
                self.ranks[pair_indices] << 32 | np.arange(len(symbols)), bounds[:-1]
            )
            has_merge = best >> 32 != _NO_MERGE
            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = self.merged[pair_indices[positions]]
            keep_mask = np.repeat(has_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            lengths = lengths[has_merge] - 1
            active = active[has_merge]
            token_counts[active] = lengths
        return token_counts

    def _merge_long(self, sequence: np.ndarray) -> int:
        """Count the tokens of a long sequence with a heap. Same merge order as rounds, without the quadratic cost."""
        symbols = [self.unknown, *sequence.tolist(), self.unknown]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols) - 1))
        heap, num_tokens = [], len(sequence)

        def push_pair(pos: int) -> None:
            key = self._pair_key(symbols[pos], symbols[next_pos[pos]])
            if key in self.pairs:
                pair_index = self.pairs.get_loc(key)
                heapq.heappush(
                    heap,
                    (
                        int(self.ranks[pair_index]),
                        pos,
                        key,
                        int(self.merged[pair_index]),
                    ),
                )

        for pos in range(1, len(sequence)):
            push_pair(pos)
        while heap:
            _, pos, key, merged = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if self._pair_key(symbols[pos], symbols[right_pos]) == key:
                symbols[pos], symbols[right_pos] = merged, self.unknown
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                num_tokens -= 1
                push_pair(prev_pos[pos])
                push_pair(pos)
        return num_tokens

    def _pair_key(self, left, right):
        return left * (self.unknown + 1) + right


def _sum_by_segment(
    counts: np.ndarray, inner_bounds: np.ndarray, outer_bounds: np.ndarray
) -> np.ndarray:
    """Sum the counts of the ``inner_bounds`` segments within each of the coarser ``outer_bounds`` segments."""
    return np.diff(
        arrays.lengths_to_bounds(counts)[np.searchsorted(inner_bounds, outer_bounds)]
    )


def with_token_counts(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` columns, replacing any existing columns with those names.

    Null text is treated as empty and has zero tokens. Special-token strings such as ``<s>`` are treated as
    ordinary text, and texts are never truncated. Rows are counted independently, so duplicate rows are
    preserved and empty input gives empty output.
    """
    return docs.withColumns(
        {
            "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
            "n_tokens": Vocabulary.load(model_path).token_count(text_col),
        }
    )
