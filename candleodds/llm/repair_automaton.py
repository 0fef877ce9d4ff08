"""Find minimum-cost edits that give conversations a valid role order, reusing work across common suffixes.

A conversation's *signature* has one symbol per turn: ``s``, ``u``, ``a`` or ``o`` for a system, user,
assistant or other role (upper case if the text is truncated), or ``x`` for a turn that must be deleted.
The optimal edits from any turn onwards depend only on the remaining suffix and the grammar state.
Signatures are therefore merged by suffix into a minimal acyclic automaton with one node per distinct
suffix, and each node is solved once for all four states.
"""

from __future__ import annotations

import math
from os.path import commonprefix
from typing import NamedTuple

FORCED_DELETE = "x"

# Grammar: a conversation is either empty, or an optional system turn followed by user/assistant pairs.
_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_ACCEPTING_STATES = (_START, _AFTER_ASSISTANT)
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)

# Next state after an inserted or reassigned turn. Each state allows either user or assistant, never both.
_STATE_AFTER_EXPECTED_ROLE = (_AFTER_USER, _AFTER_USER, _AFTER_ASSISTANT, _AFTER_USER)


class EditCosts(NamedTuple):
    """The cost of each edit. Keeping a turn is free, but a truncated turn adds ``truncated`` unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class _Node(NamedTuple):
    """The remaining cost (``least`` plus ``excess``) and first edit of the optimal edit script, per grammar state.

    Each edit leads to exactly one node and state, whose optimal script is the remainder of this one.
    Breaking cost ties alphabetically therefore gives the lexicographically smallest optimal script.
    """

    least: int
    excess: tuple[int, ...]
    edits: tuple[str, ...]


class SuffixAutomaton:
    """An automaton built incrementally from reversed signatures in ascending order.

    In that order, any nodes a signature can reuse are on its predecessor's path, so only one path is stored.
    """

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self.nodes = 1
        self._solutions: dict[tuple, _Node] = {}
        self._ending = ""
        self._path = [
            self._with_insertions(
                [
                    (0 if state in _ACCEPTING_STATES else math.inf, "")
                    for state in _STATES
                ]
            )
        ]

    def repair(self, reversed_signature: str) -> tuple[int, str]:
        """Add a reversed signature and return its minimum cost and edit script, with one letter per edit."""
        common_length = len(commonprefix([self._ending, reversed_signature]))
        del self._path[common_length + 1 :]
        for symbol in reversed_signature[common_length:]:
            self._path.append(self._before(self._path[-1], symbol))
        self._ending = reversed_signature
        self.nodes += len(reversed_signature) - common_length
        return self._path[-1].least + self._path[-1].excess[_START], self._audit()

    def _before(self, suffix_node: _Node, symbol: str) -> _Node:
        """Return the node for ``symbol`` followed by ``suffix_node``, memoized on the symbol and relative costs."""
        if (key := (symbol, suffix_node.excess)) not in self._solutions:
            self._solutions[key] = self._with_insertions(
                [self._consume(*key, state) for state in _STATES]
            )
        added_cost, excess, edits = self._solutions[key]
        return _Node(suffix_node.least + added_cost, excess, edits)

    def _consume(
        self, symbol: str, remaining_costs: tuple[int, ...], state: int
    ) -> tuple[int, str]:
        """Return the cost and letter of the cheapest edit that consumes the turn: delete, reassign or keep."""
        options = [(self.costs.delete + remaining_costs[state], "D")]
        if symbol != FORCED_DELETE:
            penalty = self.costs.truncated if symbol.isupper() else 0
            options.append(
                (
                    penalty
                    + self.costs.rerole
                    + remaining_costs[_STATE_AFTER_EXPECTED_ROLE[state]],
                    "R",
                )
            )
            if symbol.lower() in _TRANSITIONS[state]:
                options.append(
                    (
                        penalty + remaining_costs[_TRANSITIONS[state][symbol.lower()]],
                        "K",
                    )
                )
        return min(options)

    def _with_insertions(self, best: list[tuple[float, str]]) -> _Node:
        for _ in _STATES:
            best = [
                min(
                    best[state],
                    (
                        self.costs.insert + best[_STATE_AFTER_EXPECTED_ROLE[state]][0],
                        "I",
                    ),
                )
                for state in _STATES
            ]
        remaining_costs, edits = zip(*best, strict=True)
        return _Node(
            min(remaining_costs),
            tuple(cost - min(remaining_costs) for cost in remaining_costs),
            edits,
        )

    def _audit(self) -> str:
        edit_script = []
        remaining_turns = len(self._ending)
        state = _START
        while edit := self._path[remaining_turns].edits[state]:
            edit_script.append(edit)
            if edit == "K":
                state = _TRANSITIONS[state][self._ending[remaining_turns - 1].lower()]
            elif edit != "D":
                state = _STATE_AFTER_EXPECTED_ROLE[state]
            remaining_turns -= edit != "I"
        return "".join(edit_script)
