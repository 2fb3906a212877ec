"""A pattern grammar for abusive clauses, implemented as a cascade of weighted finite-state transducers.

A lexicon maps each word to a symbol. Every transducer then reads the symbols of a clause and
emits one weighted symbol per input. The first three mark context, and the last two emit
``MATCH`` where a threat or an insult ends. The cascade is composed into one automaton, in which the
weights of a transition multiply, so "he said you are not an idiot" has 1/40 the weight of "you are an idiot".
"""

from __future__ import annotations

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np

SYMBOLS = range(10)
OTHER, INSULT, THREAT, TARGET, NEGATOR, REPORTER, PAUSE, STOP, AIMED_INSULT, MATCH = (
    SYMBOLS
)

REPORTED_WEIGHT = 0.25
NEGATED_WEIGHT = 0.1
TARGETED_WEIGHT = 2.0
THREAT_WEIGHT = 2.5

# Number of following words in the scope of a negator, a target and a threat verb.
_NEGATION_WINDOW = 3
_TARGET_WINDOW = 4
_THREAT_WINDOW = 3


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``step(state, symbol)`` returns the next state, the output symbol and its weight."""

    start: Hashable
    step: Callable[[Hashable, int], tuple[Hashable, int, float]]

    def then(self, second: Transducer) -> Transducer:
        """Compose this transducer with ``second``, which consumes its output."""

        def step(states: tuple, symbol: int) -> tuple[tuple, int, float]:
            first_state, intermediate, first_weight = self.step(states[0], symbol)
            second_state, output, second_weight = second.step(states[1], intermediate)
            return (first_state, second_state), output, first_weight * second_weight

        return Transducer((self.start, second.start), step)

    def compiled(self) -> WeightedAutomaton:
        """Build transition and weight tables for all reachable states. ``STOP`` ends a clause and resets the state."""
        states, successors, weights = [self.start], [], []
        for state in states:
            arcs = [
                (self.start, STOP, 1.0) if symbol == STOP else self.step(state, symbol)
                for symbol in SYMBOLS
            ]
            states.extend(
                dict.fromkeys(
                    next_state for next_state, _, _ in arcs if next_state not in states
                )
            )
            successors.append([states.index(next_state) for next_state, _, _ in arcs])
            weights.append(
                [weight if output == MATCH else 0.0 for _, output, weight in arcs]
            )
        return WeightedAutomaton(successors, np.array(weights))


@dataclass(frozen=True)
class WeightedAutomaton:
    """Next-state and match-weight tables, indexed by state and symbol. The weight is 0 where no match ends."""

    successors: list[list[int]]
    weights: np.ndarray

    def matches(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and weights of all matches. Each clause must end with ``STOP``.

        Clauses without an insult or a threat cannot match and are skipped.
        """
        clause_ids = np.cumsum(symbols == STOP, dtype=np.int32) - (symbols == STOP)
        positions = np.flatnonzero(
            np.isin(
                clause_ids,
                clause_ids[(symbols == INSULT) | (symbols == THREAT)],
                kind="table",
            )
        )
        candidate_symbols = symbols[positions]
        states = accumulate(
            candidate_symbols.tolist(),
            lambda state, symbol: self.successors[state][symbol],
            initial=0,
        )
        weights = self.weights[
            np.fromiter(states, np.int64, len(candidate_symbols)), candidate_symbols
        ]
        return positions[weights > 0], weights[weights > 0]


def _reported_speech_step(inside: bool, symbol: int) -> tuple[bool, int, float]:
    return inside or symbol == REPORTER, symbol, REPORTED_WEIGHT if inside else 1.0


def _negation_step(reach: int, symbol: int) -> tuple[int, int, float]:
    # A negated threat verb restarts the window so that the negation also covers its object.
    restarts_window = symbol == NEGATOR or (symbol == THREAT and reach > 0)
    remaining = 0 if symbol == PAUSE else max(reach - 1, 0)
    return (
        _NEGATION_WINDOW if restarts_window else remaining,
        symbol,
        NEGATED_WEIGHT if reach else 1.0,
    )


def _target_step(reach: int, symbol: int) -> tuple[int, int, float]:
    output = AIMED_INSULT if symbol == INSULT and reach else symbol
    return _TARGET_WINDOW if symbol == TARGET else max(reach - 1, 0), output, 1.0


def _threat_step(reach: int, symbol: int) -> tuple[int, int, float]:
    if symbol == TARGET and reach:
        return 0, MATCH, THREAT_WEIGHT
    remaining = 0 if symbol == PAUSE else max(reach - 1, 0)
    return _THREAT_WINDOW if symbol == THREAT else remaining, symbol, 1.0


def _insult_step(state: None, symbol: int) -> tuple[None, int, float]:
    if symbol in (INSULT, AIMED_INSULT):
        return state, MATCH, TARGETED_WEIGHT if symbol == AIMED_INSULT else 1.0
    return state, symbol, 1.0


def build_abuse_automaton() -> WeightedAutomaton:
    """Compose the transducer cascade and compile it into a weighted automaton."""
    cascade = [
        Transducer(False, _reported_speech_step),
        Transducer(0, _negation_step),
        Transducer(0, _target_step),
        Transducer(0, _threat_step),
        Transducer(None, _insult_step),
    ]
    return reduce(Transducer.then, cascade).compiled()
