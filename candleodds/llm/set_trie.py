"""A trie of sorted sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Probes are batched so that the token-by-probe membership matrix has at most this many one-byte cells.
_MAX_MEMBERSHIP_CELLS = 1 << 25


class _Node(NamedTuple):
    """A compressed path of tokens, with bounds on the sets in its subtree. A leaf's ``member`` is its set index."""

    tokens: np.ndarray
    longest_rest: int
    smallest_size: int
    member: int | None
    children: list[_Node]


class SetTrie:
    """A compressed trie of sets, each given as an array of tokens in ascending order.

    A set's size may exceed its token count, because tokens unique to that set can be omitted.
    """

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._alphabet, codes = np.unique(np.concatenate(sets), return_inverse=True)
        lengths = np.array([len(tokens) for tokens in sets])
        paths = np.split(codes, np.cumsum(lengths)[:-1])
        order = np.array(
            sorted(
                range(len(paths)),
                key=lambda member: paths[member].astype(">u4").tobytes(),
            )
        )
        lcp_array = np.array(
            [_common_prefix_length(paths[i], paths[j]) for i, j in pairwise(order)], int
        )

        self._roots: list[_Node] = []
        stack = [(self._roots, 0, len(order), 0)]
        while stack:
            siblings, start, stop, depth = stack.pop()
            members = order[start:stop]
            prefix_lengths = lcp_array[start : stop - 1]
            end = prefix_lengths.min(initial=lengths[members[0]])
            leaf_member = None if len(prefix_lengths) else members[0]
            node = _Node(
                paths[members[0]][depth:end],
                lengths[members].max() - end,
                sizes[members].min(),
                leaf_member,
                [],
            )
            siblings.append(node)
            if len(prefix_lengths):
                child_bounds = [
                    start,
                    *(start + 1 + np.flatnonzero(prefix_lengths == end)),
                    stop,
                ]
                stack.extend(
                    (node.children, left, right, end)
                    for left, right in pairwise(child_bounds)
                )

    def matches(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (set index, probe indices) for matches with a Jaccard similarity of at least ``threshold``."""
        batch_size = max(1, _MAX_MEMBERSHIP_CELLS // len(self._alphabet))
        for start in range(0, len(probes), batch_size):
            for member, matched in self._walk(
                probes[start : start + batch_size],
                sizes[start : start + batch_size],
                threshold,
            ):
                yield member, start + matched

    def _walk(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse the trie depth-first, tracking each probe's overlap with the prefix shared by a subtree.

        A probe is pruned from a subtree if it could not reach the threshold against the smallest set in
        it, even if all remaining tokens on the shorter side matched.
        """
        alphabet_size = len(self._alphabet)
        tokens = np.concatenate(probes)
        codes = np.minimum(np.searchsorted(self._alphabet, tokens), alphabet_size - 1)
        in_alphabet = self._alphabet[codes] == tokens
        probe_indices = np.repeat(
            np.arange(len(probes)), [len(probe) for probe in probes]
        )[in_alphabet]
        membership = np.zeros((alphabet_size, len(probes)), np.uint8)
        membership[codes[in_alphabet], probe_indices] = 1
        probe_token_keys = probe_indices * alphabet_size + codes[in_alphabet]
        lengths = np.bincount(probe_indices, minlength=len(probes))
        stops = np.cumsum(lengths)

        numerator = threshold.numerator
        denominator = threshold.denominator
        stack = [
            (root, np.arange(len(probes)), np.zeros(len(probes), int), lengths)
            for root in self._roots
        ]
        while stack:
            node, active, overlap, remaining = stack.pop()
            if len(node.tokens):
                overlap = overlap + _count_overlap(membership, node.tokens, active)
            if len(node.tokens) and node.children:
                remaining = stops[active] - np.searchsorted(
                    probe_token_keys, active * alphabet_size + node.tokens[-1], "right"
                )
            max_overlap = overlap + np.minimum(remaining, node.longest_rest)
            is_candidate = max_overlap * (numerator + denominator) >= numerator * (
                sizes[active] + node.smallest_size
            )
            if not is_candidate.any():
                continue
            if node.member is not None:
                yield node.member, active[is_candidate]
            else:
                candidate_state = (
                    active[is_candidate],
                    overlap[is_candidate],
                    remaining[is_candidate],
                )
                stack.extend((child, *candidate_state) for child in node.children)


def _count_overlap(
    membership: np.ndarray, tokens: np.ndarray, probe_indices: np.ndarray
) -> np.ndarray:
    """Count how many of ``tokens`` each probe contains. Summing whole rows is faster unless few probes remain."""
    if 16 * len(probe_indices) < membership.shape[1]:
        return membership[np.ix_(tokens, probe_indices)].sum(axis=0, dtype=np.int32)
    return membership[tokens].sum(axis=0, dtype=np.min_scalar_type(len(tokens)))[
        probe_indices
    ]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
