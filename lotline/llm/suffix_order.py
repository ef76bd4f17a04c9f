"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for the suffixes within a single task.

Multikey quicksort is fast when suffixes differ early but slow on long common prefixes, which are frequent when
searching for repeated substrings. It therefore stops at a shallow depth, and each group that is still tied is sorted
with a blind trie, which reads a suffix only at branching points plus one comparison.
"""

import random
from collections.abc import Sequence

import numpy as np

SHALLOW_DEPTH = 24

# Number of bytes in each quicksort comparison key.
KEY_BYTES = 8


def build_suffix_array(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the LCP array (prefix bytes each sorted suffix shares with its predecessor)."""
    order, stack, rng = [], [(list(range(len(suffixes))), 0)], random.Random(0)
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            order += group
        elif depth >= shallow_depth:
            order += _blind_trie_sort(suffixes, group)
        else:
            key_slice = slice(depth, depth + KEY_BYTES)
            pivot = suffixes[rng.choice(group)][key_slice]
            less, equal, greater = [], [], []
            for index in group:
                value = suffixes[index][key_slice]
                (
                    less if value < pivot else equal if value == pivot else greater
                ).append(index)
            stack += [(greater, depth), (equal, depth + KEY_BYTES), (less, depth)]
    lcp = [
        _common_prefix_length(suffixes[prev_index], suffixes[index])
        for prev_index, index in zip(order, order[1:])
    ]
    return np.array(order, int), np.array([0, *lcp])[: len(order)]


def _blind_trie_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort ``group`` by suffix. Leaves list indices of equal suffixes; internal nodes are ``(depth, {byte: child})``."""
    root = {b"": [group[0]]}
    for index in group[1:]:
        suffix, node = suffixes[index], root[b""]
        while isinstance(node, tuple):
            depth, children = node
            node = children.get(suffix[depth : depth + 1]) or next(
                iter(children.values())
            )
        leaf_suffix = suffixes[node[0]]
        if leaf_suffix == suffix:
            node.append(index)
            continue
        lcp = _common_prefix_length(leaf_suffix, suffix)
        children, symbol = root, b""
        while isinstance(node := children.get(symbol), tuple) and node[0] <= lcp:
            depth, children = node
            symbol = suffix[depth : depth + 1]
        if node is None:
            children[symbol] = [index]
        else:
            children[symbol] = lcp, {
                leaf_suffix[lcp : lcp + 1]: node,
                suffix[lcp : lcp + 1]: [index],
            }
    order, stack = [], [root[b""]]
    while stack:
        if isinstance(node := stack.pop(), tuple):
            stack += [node[1][symbol] for symbol in sorted(node[1], reverse=True)]
        else:
            order += node
    return order


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:size]) ^ int.from_bytes(right[:size])
    return size - (diff_bits.bit_length() + 7) // 8
