"""Weighted finite-state transducers that emit one output label per input label.

Weights are multiplied along a path and summed across paths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple


class Arc(NamedTuple):
    """A transition with its output label, destination state and weight."""

    output: Hashable
    state: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A weighted transducer with start state 0. ``finals`` holds each state's final weight."""

    alphabet: tuple[Hashable, ...]
    arcs: list[dict[Hashable, list[Arc]]]
    finals: list[float]

    @classmethod
    def explore(
        cls,
        alphabet: Iterable[Hashable],
        start: Hashable,
        transition: Callable[[Any, Any], Iterable[Arc]],
        final_weight: Callable[[Any], float] = lambda state: 1.0,
    ) -> Transducer:
        """Build a transducer by expanding ``transition(state, label)`` from ``start``."""
        alphabet, states, state_ids = tuple(alphabet), [start], {start: 0}

        def index_arc(arc: Arc) -> Arc:
            if arc.state not in state_ids:
                state_ids[arc.state] = len(states)
                states.append(arc.state)
            return arc._replace(state=state_ids[arc.state])

        arcs: list[dict[Hashable, list[Arc]]] = []
        while len(arcs) < len(states):
            state = states[len(arcs)]
            arcs.append(
                {
                    label: list(map(index_arc, transition(state, label)))
                    for label in alphabet
                }
            )
        return cls(alphabet, arcs, [float(final_weight(state)) for state in states])

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into ``other``."""

        def transition(state: tuple[int, int], label: Hashable) -> Iterable[Arc]:
            for first in self.arcs[state[0]][label]:
                for second in other.arcs[state[1]][first.output]:
                    weight = first.weight * second.weight
                    yield Arc(second.output, (first.state, second.state), weight)

        def final_weight(state: tuple[int, int]) -> float:
            return self.finals[state[0]] * other.finals[state[1]]

        return self.explore(self.alphabet, (0, 0), transition, final_weight)

    def union(self, other: Transducer) -> Transducer:
        """Return a transducer containing the paths of both operands."""
        operands = (self, other)

        def transition(
            states: tuple[tuple[int, int], ...], label: Hashable
        ) -> Iterable[Arc]:
            for operand_idx, state in states:
                for arc in operands[operand_idx].arcs[state][label]:
                    yield arc._replace(state=((operand_idx, arc.state),))

        def final_weight(states: tuple[tuple[int, int], ...]) -> float:
            return sum(
                operands[operand_idx].finals[state] for operand_idx, state in states
            )

        return self.explore(self.alphabet, ((0, 0), (1, 0)), transition, final_weight)

    def total_weight(
        self, inputs: Sequence[tuple[Hashable, float]], marker: Hashable
    ) -> float:
        """Sum the weights of all paths for a label sequence using the forward algorithm.

        Each input is a ``(label, weight)`` pair. The weight applies only to paths that emit
        ``marker`` for that label.
        """
        weights = {0: 1.0}
        for label, input_weight in inputs:
            next_weights: dict[Any, float] = defaultdict(float)
            for state, weight in weights.items():
                for output, target, arc_weight in self.arcs[state][label]:
                    next_weights[target] += (
                        weight
                        * arc_weight
                        * (input_weight if output == marker else 1.0)
                    )
            weights = next_weights
        return sum(weight * self.finals[state] for state, weight in weights.items())
