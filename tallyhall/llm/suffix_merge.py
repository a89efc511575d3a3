"""Front coding of sorted byte strings, and a loser tree that merges them without decoding.

Follows Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
Strings are stored as the rows of a zero-padded byte matrix. LCP stands for longest common prefix.
"""

import numpy as np

from tallyhall.llm import arrays


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows as byte strings."""
    if not strings.shape[1]:
        return np.arange(len(strings))
    return np.argsort(np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")[:, 0])


def common_prefix_lengths(
    strings: np.ndarray, run_starts: np.ndarray | int = 0
) -> np.ndarray:
    """Return each row's LCP length with the previous row, or with an all-zero row at the start of a run."""
    previous = np.roll(strings, 1, axis=0)
    previous[run_starts] = 0
    return np.column_stack([strings != previous, np.ones(len(strings), bool)]).argmax(
        axis=1
    )


def tail_mask(
    prefix_lengths: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of the bytes that front coding stores: those between the common prefix and the padding."""
    columns = np.arange(width)
    return (columns >= prefix_lengths[:, None]) & (columns < lengths[:, None])


def merge_runs(
    bounds: np.ndarray, prefix_lengths: np.ndarray, tails: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs, returning the merged order and each string's LCP length with its predecessor.

    ``tails`` holds the strings with their first ``prefix_lengths`` bytes zeroed. Each loser in the tree stores
    its LCP with the string that beat it, and the candidate moving up stores its LCP with the last output
    string. Along the candidate's path these are the same string, so the entry with the longer LCP is smaller.
    Bytes are compared only on a tie, and then only the tails; the loser's tail is trimmed to the bytes after
    its new LCP.
    """
    num_strings, width = tails.shape
    num_runs = len(bounds) - 1
    # Two sentinels: an exhausted run loses every comparison, and an empty node wins every comparison.
    exhausted, empty = num_strings, num_strings + 1
    lcp = [*prefix_lengths.tolist(), -1, width + 1]
    tail_values = [*map(int.from_bytes, tails.view(f"V{width}")[:, 0].tolist()), 0, 0]
    low_byte_masks = [(1 << 8 * size) - 1 for size in range(width + 1)]
    next_index = np.arange(1, num_strings + 1)
    next_index[bounds[1:] - 1] = exhausted
    next_index = next_index.tolist()
    leaf_parent = ((arrays.parent_indices(bounds) + num_runs) // 2).tolist()
    losers = [empty] * num_runs

    def replay_to_root(winner: int, node: int) -> int:
        winner_lcp = lcp[winner]
        while node:
            opponent = losers[node]
            if lcp[opponent] > winner_lcp:
                losers[node], winner, winner_lcp = winner, opponent, lcp[opponent]
            elif lcp[opponent] == winner_lcp and opponent < exhausted:
                if tail_values[opponent] < tail_values[winner]:
                    losers[node], winner, opponent = winner, opponent, winner
                tail_length = (
                    (tail_values[winner] ^ tail_values[opponent]).bit_length() + 7
                ) >> 3
                lcp[opponent] = width - tail_length
                tail_values[opponent] &= low_byte_masks[tail_length]
            node >>= 1
        return winner

    order, smallest = [], exhausted
    for head in bounds[:-1].tolist():
        smallest = replay_to_root(head, leaf_parent[head])
    while smallest != exhausted:
        order.append(smallest)
        smallest = replay_to_root(next_index[smallest], leaf_parent[smallest])
    order = np.array(order, np.int64)
    return order, np.array(lcp)[order]
