"""Compile multiple regular expressions into a single minimal byte-level DFA."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _parser as syntax
from typing import Any

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it is safe to use as a text delimiter.
SEPARATOR = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 2**16
LANE_BYTES = 1000

_ANY_BYTE = frozenset(range(SEPARATOR))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}


@dataclass
class Automaton:
    """A table-driven DFA with start state 0.

    `transitions[state, byte]` is the next state. Bit i of `accepts[state]` is set if the state accepts pattern i.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each input byte.

        The input is split into lanes that advance together in vectorized steps, each speculatively
        starting in state 0. A sequential pass then corrects mispredicted lanes until their states
        converge with the speculative ones, which usually happens within one word.
        """
        steps = (
            np.pad(data, (0, -len(data) % LANE_BYTES)).reshape(-1, LANE_BYTES).T.copy()
        )
        table = self.transitions.ravel().astype(np.intp)
        lane_states = np.empty(steps.shape, np.uint16)
        current = np.zeros(steps.shape[1], np.intp)
        for step, values in enumerate(steps):
            lane_states[step] = current = table.take(current << 8 | values)

        states = lane_states.T.ravel()[: len(data)]
        state_view = memoryview(states)
        values = memoryview(data)
        rows = self._rows
        for pos in range(LANE_BYTES, len(data), LANE_BYTES):
            while (
                pos < len(data)
                and (state := rows[state_view[pos - 1]][values[pos]]) != state_view[pos]
            ):
                state_view[pos] = state
                pos += 1
        return states

    def longest_match(self, data: bytes, start: int, stop: int) -> int:
        """Return the end of the longest match in `data[start:stop]` anchored at `start`, or `start` if none exists."""
        rows = self._rows
        accepting = self._accepting
        dead = self._dead
        state, end = 0, start
        for pos in range(start, stop):
            state = rows[state][data[pos]]
            if state in dead:
                break
            if state in accepting:
                end = pos + 1
        return end

    @cached_property
    def _rows(self) -> list[memoryview]:
        return [memoryview(row) for row in self.transitions.astype(np.intc)]

    @cached_property
    def _accepting(self) -> set[int]:
        return set(np.flatnonzero(self.accepts).tolist())

    @cached_property
    def _dead(self) -> set[int]:
        is_sink = (self.transitions == np.arange(len(self.transitions))[:, None]).all(
            axis=1
        )
        return set(np.flatnonzero(is_sink).tolist()) - self._accepting


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that accepts exactly the byte strings that fully match the pattern."""
    return _minimize(_determinize(_Nfa([pattern], backwards=False), restart=False))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile a reverse-scanning DFA that accepts pattern i at each byte where a match of that pattern starts."""
    return _minimize(_determinize(_Nfa(patterns, backwards=True), restart=True))


class _Nfa:
    """An NFA built with Thompson's construction. State i is the accepting state of pattern i.

    Patterns must be ASCII and use Python regex syntax, without anchors, lookarounds, backreferences
    or lazy quantifiers. A dot or a negated character class matches a single byte.
    """

    def __init__(self, patterns: Sequence[str], backwards: bool) -> None:
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(f"One automaton holds at most {MAX_PATTERNS} patterns")
        self.backwards = backwards
        self.moves: dict[int, tuple[frozenset[int], int]] = {}
        self.jumps: list[list[int]] = [[] for _ in patterns]
        parsed = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        self.start = self.closure(
            [
                self._sequence(items, items.state.flags, i)
                for i, items in enumerate(parsed)
            ]
        )
        self.n_patterns = len(patterns)

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        visited, stack = set(), list(states)
        while stack:
            if (state := stack.pop()) not in visited:
                visited.add(state)
                stack += self.jumps[state]
        return frozenset(visited)

    def _state(self, *epsilon_targets: int) -> int:
        self.jumps.append(list(epsilon_targets))
        return len(self.jumps) - 1

    def _sequence(self, items: Sequence, flags: int, next_state: int) -> int:
        for opcode, argument in items if self.backwards else reversed(items):
            next_state = self._item(opcode, argument, flags, next_state)
        return next_state

    def _item(self, opcode: Any, argument: Any, flags: int, next_state: int) -> int:
        if opcode is syntax.BRANCH:
            return self._state(
                *[self._sequence(branch, flags, next_state) for branch in argument[1]]
            )
        if opcode is syntax.SUBPATTERN:
            _, add_flags, del_flags, items = argument
            return self._sequence(items, (flags | add_flags) & ~del_flags, next_state)
        if opcode is syntax.MAX_REPEAT:
            min_repeats, max_repeats, items = argument
            entry = self._state(next_state)
            if max_repeats is syntax.MAXREPEAT:
                self.jumps[entry].append(self._sequence(items, flags, entry))
            else:
                for _ in range(max_repeats - min_repeats):
                    entry = self._state(next_state, self._sequence(items, flags, entry))
            for _ in range(min_repeats):
                entry = self._sequence(items, flags, entry)
            return entry
        entry = self._state()
        self.moves[entry] = (_byte_set(opcode, argument, flags) & _ANY_BYTE, next_state)
        return entry


def _byte_set(opcode: Any, argument: Any, flags: int) -> frozenset[int]:
    if opcode is syntax.LITERAL:
        return _byte_set(syntax.RANGE, (argument, argument), flags)
    if opcode is syntax.RANGE:
        values = bytes(range(argument[0], argument[1] + 1))
        return frozenset(
            values + values.swapcase() if flags & re.IGNORECASE else values
        )
    if opcode is syntax.NOT_LITERAL:
        return _ANY_BYTE - _byte_set(syntax.LITERAL, argument, flags)
    if opcode is syntax.ANY:
        return _ANY_BYTE if flags & re.DOTALL else _ANY_BYTE - {ord("\n")}
    if opcode is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CATEGORIES[argument], bytes(_ANY_BYTE))))
    if opcode is syntax.IN:
        members = frozenset().union(
            *[
                _byte_set(*item, flags)
                for item in argument
                if item[0] is not syntax.NEGATE
            ]
        )
        return _ANY_BYTE - members if argument[0][0] is syntax.NEGATE else members
    raise ValueError(f"A finite automaton cannot express {opcode}")


def _determinize(nfa: _Nfa, restart: bool) -> Automaton:
    """Convert an NFA to a DFA by subset construction. With `restart`, a match may begin at any byte."""
    # Group bytes into equivalence classes so that each transition is computed once per class.
    byte_classes: dict[frozenset[int], list[int]] = {}
    for value in range(256):
        source_states = frozenset(
            state for state, (values, _) in nfa.moves.items() if value in values
        )
        byte_classes.setdefault(source_states, []).append(value)

    subsets = [nfa.start]
    state_ids = {nfa.start: 0}
    rows = []
    while len(rows) < len(subsets):
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"The patterns need more than {MAX_STATES} states; replace counted repeats by +"
            )
        row = np.empty(256, np.int64)
        for source_states, values in byte_classes.items():
            target = nfa.closure(
                nfa.moves[state][1] for state in subsets[len(rows)] & source_states
            )
            target = target | nfa.start if restart else target
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
            row[values] = state_ids[target]
        rows.append(row)
    accepts = [
        sum(1 << i for i in range(nfa.n_patterns) if i in subset) for subset in subsets
    ]
    return Automaton(np.array(rows), np.array(accepts))


def _minimize(automaton: Automaton) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining blocks of states until each holds only equivalent states."""
    distinct_columns = np.unique(automaton.transitions, axis=1)
    blocks, n_blocks = automaton.accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[distinct_columns]])
        _, first_states, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_states) == n_blocks:
            break
        n_blocks = len(first_states)
    representatives = np.sort(first_states)
    state_ids = np.searchsorted(representatives, first_states[blocks]).astype(np.uint16)
    return Automaton(
        state_ids[automaton.transitions[representatives]],
        automaton.accepts[representatives],
    )
