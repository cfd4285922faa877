"""A weighted finite-state grammar for detecting abusive clauses, composed of five transducers over word roles.

The insult and threat transducers emit a match for each pattern they recognise. The negation and reported-speech
transducers down-weight matches within their scope. The target transducer weights the whole clause, at its end,
according to whether it targets someone. Weights are multiplied along the cascade.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from enum import IntEnum, auto
from functools import reduce
from typing import NamedTuple


class Role(IntEnum):
    """The role of a word or punctuation mark in a clause. ``MATCH`` is only emitted by transducers."""

    WORD = 0
    INSULT = auto()
    INTENSIFIER = auto()
    INTENT = auto()
    VIOLENCE = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    PAUSE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    MATCH = auto()


END_ROLES = (Role.CLAUSE_END, Role.LINE_END)
# Scope of a negation or a statement of intent, in words.
SCOPE_WINDOW = 4
INTENSIFIED = 1.25
AIMED = 2.0
NEGATED = 0.1
REPORTED = 0.2


class Transducer(NamedTuple):
    """A deterministic weighted transducer: ``step`` maps (state, input role) to (next state, output role, weight)."""

    start: Hashable
    step: Callable[[Hashable, Role], tuple[Hashable, Role, float]]


def _insult_transition(is_intensified: bool, role: Role) -> tuple[bool, Role, float]:
    if role == Role.INSULT:
        return True, Role.MATCH, INTENSIFIED if is_intensified else 1.0
    return role == Role.INTENSIFIER, role, 1.0


def _threat_transition(
    state: tuple[int, int], role: Role
) -> tuple[tuple[int, int], Role, float]:
    """Match the sequence intent, violence, target: "I will hurt you", but not "it will kill the process"."""
    intent_scope, violence_scope = state
    if role in END_ROLES:
        return (0, 0), role, 1.0
    if role == Role.TARGET and violence_scope:
        return (0, 0), Role.MATCH, 1.0
    next_intent_scope = (
        SCOPE_WINDOW if role == Role.INTENT else max(intent_scope - 1, 0)
    )
    return (
        (
            next_intent_scope,
            2 if role == Role.VIOLENCE and intent_scope else max(violence_scope - 1, 0),
        ),
        role,
        1.0,
    )


def _target_transition(is_aimed: bool, role: Role) -> tuple[bool, Role, float]:
    if role in END_ROLES:
        return False, role, AIMED if is_aimed else 1.0
    return is_aimed or role == Role.TARGET, role, 1.0


def _negation_transition(reach: int, role: Role) -> tuple[int, Role, float]:
    if role in (*END_ROLES, Role.PAUSE):
        return 0, role, 1.0
    return (
        SCOPE_WINDOW if role == Role.NEGATION else max(reach - 1, 0),
        role,
        NEGATED if reach and role == Role.MATCH else 1.0,
    )


def _reported_speech_transition(
    state: tuple[bool, bool], role: Role
) -> tuple[tuple[bool, bool], Role, float]:
    """Down-weight matches after a reporting verb until its clause or quotation ends. A line end resets the scope."""
    is_reported, is_quoted = state
    if role == Role.LINE_END or role == (Role.QUOTE if is_quoted else Role.CLAUSE_END):
        return (False, False), role, 1.0
    next_state = (
        is_reported or role == Role.REPORT,
        is_quoted or is_reported and role == Role.QUOTE,
    )
    return next_state, role, REPORTED if is_reported and role == Role.MATCH else 1.0


CASCADE = (
    Transducer(False, _target_transition),
    Transducer(False, _insult_transition),
    Transducer((0, 0), _threat_transition),
    Transducer(0, _negation_transition),
    Transducer((False, False), _reported_speech_transition),
)


def compose(first: Transducer, second: Transducer) -> Transducer:
    """Compose two transducers so that the output of ``first`` is the input of ``second``."""

    def step(
        state: tuple[Hashable, Hashable], role: Role
    ) -> tuple[Hashable, Role, float]:
        first_state, intermediate_role, first_weight = first.step(state[0], role)
        second_state, output_role, second_weight = second.step(
            state[1], intermediate_role
        )
        return (first_state, second_state), output_role, first_weight * second_weight

    return Transducer((first.start, second.start), step)


class Grammar:
    """A cascade of transducers compiled into a single transition table of reachable states."""

    def __init__(self, cascade: Iterable[Transducer] = CASCADE) -> None:
        transducer = reduce(compose, cascade)
        states = [transducer.start]
        state_ids = {transducer.start: 0}
        self._arcs: list[list[tuple[int, Role, float]]] = []
        for state in states:
            arcs = [transducer.step(state, role) for role in Role]
            for next_state, _, _ in arcs:
                if state_ids.setdefault(next_state, len(states)) == len(states):
                    states.append(next_state)
            self._arcs.append(
                [
                    (state_ids[next_state], output_role, weight)
                    for next_state, output_role, weight in arcs
                ]
            )

    def clauses(
        self, words: Iterable[tuple[Role, float]]
    ) -> Iterator[tuple[slice, float]]:
        """Yield the span and score of each terminated clause with a match, given a (role, weight) pair per word."""
        state, start, clause_score = 0, 0, 0.0
        for index, (role, word_weight) in enumerate(words):
            state, output_role, weight = self._arcs[state][role]
            if output_role == Role.MATCH:
                clause_score += word_weight * weight
            elif output_role in END_ROLES:
                if clause_score:
                    yield slice(start, index), clause_score * weight
                start, clause_score = index + 1, 0.0
