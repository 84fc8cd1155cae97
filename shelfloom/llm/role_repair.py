"""Minimum-cost repair of role sequences, using dynamic programming over valid transitions.

A valid conversation has an optional system turn, then alternates between user and assistant, and
ends with the assistant. The automaton's state is the role of the last message. A turn's *symbol* is
the state for its role, ``UNNAMED`` or ``FOREIGN``; ``END`` follows a conversation's last turn.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np

from shelfloom.llm.batches import counts_to_offsets

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
UNNAMED, _, _, _, FOREIGN, END = SYMBOLS = range(6)
VALID_TRANSITIONS = {
    START: (SYSTEM, USER),
    SYSTEM: (USER,),
    USER: (ASSISTANT,),
    ASSISTANT: (USER,),
}

# Cost of an impossible transition. Twice this value still fits in 64 bits.
INFINITE_COST = 1 << 61
TABLE_SHAPE = len(SYMBOLS), len(STATES), len(STATES)


class Transition(NamedTuple):
    """Consumes one turn, after ``inserted`` empty turns or ``merged`` into the previous message."""

    symbol: int
    state: int
    target: int
    cost: int
    inserted: tuple[int, ...] = ()
    merged: bool = False


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each repair operation.

    Merging preserves speaker attribution, so it costs less than inserting or relabelling.
    ``label`` applies to turns with an unknown role.
    """

    merge: int = 2
    insert: int = 3
    relabel: int = 5
    label: int = 1

    def moves(self) -> list[Transition]:
        """Return the cheapest transition per (symbol, state, next state), in row-major order."""
        return [self._move(*key) for key in product(SYMBOLS, STATES, STATES)]

    def _move(self, symbol: int, state: int, target: int) -> Transition:
        key = (symbol, state, target)
        insertions = _find_shortest_insertions(state).get(target)
        if insertions is None or (symbol == END and target != ASSISTANT):
            transition = Transition(*key, INFINITE_COST)
        elif symbol == END:
            missing_roles = () if state == ASSISTANT else (*insertions, ASSISTANT)
            transition = Transition(
                *key, self.insert * len(missing_roles), missing_roles
            )
        else:
            transition = Transition(
                *key,
                self._naming(symbol, target) + self.insert * len(insertions),
                insertions,
            )
        merge = Transition(*key, self._naming(symbol, target) + self.merge, merged=True)
        can_merge = state == target != START and symbol != END
        return merge if can_merge and merge.cost <= transition.cost else transition

    def _naming(self, symbol: int, target: int) -> int:
        if symbol in (UNNAMED, FOREIGN):
            return self.label
        return 0 if symbol == target else self.relabel


def find_min_cost_paths(
    transitions: list[Transition],
    symbols: np.ndarray,
    lengths: np.ndarray,
    endpoints: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost of each sequence and the chosen transition index for each symbol.

    ``symbols`` holds the concatenated sequences, and ``endpoints`` has one row per sequence with
    its start and end states. Sequences are processed in lockstep: a backward pass computes the
    cost-to-go, then a forward pass traces the paths. Ties therefore go to the path with the lower
    state at the first differing position, regardless of later turns.
    """
    cost_table = np.reshape(
        [transition.cost for transition in transitions], TABLE_SHAPE
    )
    order = np.argsort(-lengths, kind="stable")
    offsets, (state, end_states) = counts_to_offsets(lengths)[order], endpoints[
        order
    ].T.astype(np.int64)
    active_counts = [
        *enumerate(np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0))))
    ]

    cost_to_go = np.where(end_states[:, None] == STATES, 0, INFINITE_COST)
    best_next = np.zeros((len(symbols), len(STATES)), np.int8)
    for step, count in reversed(active_counts):
        pos = offsets[:count] + step
        path_costs = cost_table[symbols[pos]] + cost_to_go[:count, None, :]
        best_next[pos], cost_to_go[:count] = path_costs.argmin(axis=2), path_costs.min(
            axis=2, initial=INFINITE_COST
        )

    costs = np.zeros(len(order), np.int64)
    state_pairs = np.zeros((2, len(symbols)), np.int64)
    costs[order] = cost_to_go[np.arange(len(order)), state]
    for step, count in active_counts:
        pos = offsets[:count] + step
        state_pairs[0, pos] = state = state[:count]
        state_pairs[1, pos] = state = best_next[pos, state]
    return costs, np.ravel_multi_index((symbols, *state_pairs), TABLE_SHAPE)


def _find_shortest_insertions(state: int) -> dict[int, tuple[int, ...]]:
    """Map each role reachable from ``state`` to the fewest turns to insert before it."""
    paths: dict[int, tuple[int, ...]] = {}
    queue = [(role, ()) for role in VALID_TRANSITIONS[state]]
    for role, insertions in queue:
        if role not in paths:
            paths[role] = insertions
            queue += [
                (next_role, (*insertions, role))
                for next_role in VALID_TRANSITIONS[role]
            ]
    return paths
