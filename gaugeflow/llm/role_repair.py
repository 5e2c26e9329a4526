"""Minimum-cost repair of role sequences, using dynamic programming over a state machine.

The state is the role of the last turn. Each message takes one step: it either starts a new turn,
after inserting any empty turns needed to reach it, or is merged into the previous turn. In both
cases it may be relabelled. Messages are never dropped or reordered.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

START, END = "<start>", "<end>"

# Valid next states for each state.
ALLOWED_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool", END),
    "tool": ("assistant",),
}

# The roles of consecutive messages; None where a role is unknown.
Roles = Sequence[str | None]


class RepairStep(NamedTuple):
    cost: int
    source: str
    state: str
    inserted: tuple[str, ...] = ()
    merged: bool = False
    relabelled: bool = False


class TurnRules:
    """A state machine of valid role transitions, with a cost for each type of repair.

    By default, consecutive messages with the same role are merged, missing turns are inserted, and
    a message is relabelled only when that avoids two other repairs.
    """

    def __init__(
        self,
        transitions: Mapping[str, Sequence[str]] = ALLOWED_TRANSITIONS,
        merge_cost: int = 3,
        insert_cost: int = 4,
        relabel_cost: int = 5,
    ) -> None:
        self.roles = [state for state in transitions if state != START]
        self.states = [START, *self.roles, END]
        transition_steps = [
            RepairStep(insert_cost * len(inserted), source, state, inserted)
            for source in transitions
            for state, inserted in _find_shortest_paths(transitions, source).items()
        ]
        merge_steps = [
            RepairStep(merge_cost, role, role, merged=True) for role in self.roles
        ]
        message_steps = [
            step for step in transition_steps + merge_steps if step.state != END
        ]

        def relabel_if_needed(step: RepairStep, role: str | None) -> RepairStep:
            relabelled_step = step._replace(
                cost=step.cost + relabel_cost, relabelled=True
            )
            return step if step.state == role else relabelled_step

        self.moves = {
            role: [relabel_if_needed(s, role) for s in message_steps]
            for role in [*self.roles, None]
        }
        self.endings = [step for step in transition_steps if step.state == END]

    def repair(
        self, roles: Roles, entry_state: str = START, exit_state: str = END
    ) -> list[RepairStep]:
        """Return the minimum-cost steps between two states: one per role, plus one to reach END."""
        steps, state = [], exit_state
        for best_steps in reversed(
            self._search(roles, entry_state, exit_state == END)[1]
        ):
            steps.append(best_steps[state])
            state = best_steps[state].source
        return steps[::-1]

    def passage_costs(self, roles: Roles) -> list[list[float]]:
        """Return the minimum repair costs of a segment, indexed by entry state and exit state."""
        cost_matrix = []
        for entry_state in self.states:
            costs = self._search(roles, entry_state, finish=False)[0]
            costs |= _viterbi_step(costs, self.endings)[0]
            cost_matrix.append([costs.get(state, math.inf) for state in self.states])
        return cost_matrix

    def states_between(self, cost_matrices: Sequence[list[list[float]]]) -> list[str]:
        """Return the states before, between and after consecutive segments on the optimal path."""
        costs = np.array([0 if s == START else math.inf for s in self.states])
        backpointers = []
        for cost_matrix in cost_matrices:
            path_costs = costs[:, None] + cost_matrix
            costs = path_costs.min(axis=0)
            backpointers.append(path_costs.argmin(axis=0).tolist())
        path = [self.states.index(END)]
        for predecessors in reversed(backpointers):
            path.append(predecessors[path[-1]])
        return [self.states[state] for state in reversed(path)]

    def _search(
        self, roles: Roles, entry_state: str, finish: bool
    ) -> tuple[dict[str, int], list[dict[str, RepairStep]]]:
        candidate_steps = [self.moves.get(role, self.moves[None]) for role in roles]
        costs, backpointers = {entry_state: 0}, []
        for steps in [*candidate_steps, self.endings] if finish else candidate_steps:
            costs, best_steps = _viterbi_step(costs, steps)
            backpointers.append(best_steps)
        return costs, backpointers


def _viterbi_step(
    costs: dict[str, int], steps: list[RepairStep]
) -> tuple[dict[str, int], dict[str, RepairStep]]:
    """Return each next state's minimum cost and best incoming step. Ties go to the first step."""
    next_costs, best_steps = {}, {}
    for step in steps:
        cost = costs.get(step.source, math.inf) + step.cost
        if cost < next_costs.get(step.state, math.inf):
            next_costs[step.state], best_steps[step.state] = cost, step
    return next_costs, best_steps


def _find_shortest_paths(
    transitions: Mapping[str, Sequence[str]], source: str
) -> dict[str, tuple[str, ...]]:
    """Map each reachable state to the intermediate states on its shortest path from ``source``."""
    paths = dict.fromkeys(transitions[source], ())
    queue = list(paths)
    for state in queue:
        for next_state in transitions.get(state, ()):
            if next_state not in paths:
                paths[next_state] = (*paths[state], state)
                queue.append(next_state)
    return paths
