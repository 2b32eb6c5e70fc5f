"""Compile multiple regular expressions into a single minimal DFA over bytes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. No pattern consumes it, so it separates texts.
BOUNDARY = 0xFF
MAX_PATTERNS = 63
MAX_STATES = 50_000
_LANE_BYTES = 256


class Automaton(NamedTuple):
    """A table-driven DFA. Bit i of ``accepts[state]`` is set if the state accepts pattern i."""

    byte_classes: np.ndarray
    steps: np.ndarray
    accepts: np.ndarray
    start: int

    def run(self, data: np.ndarray) -> np.ndarray:
        """Return the state after each byte of ``data``.

        The data is split into lanes that run speculatively in lockstep, each from the start state.
        A lane that should have begun in another state is recomputed until it converges with its
        previous state sequence, which usually takes a few bytes.
        """
        padded = np.pad(self.byte_classes.take(data), (0, -len(data) % _LANE_BYTES))
        classes = np.ascontiguousarray(padded.reshape(-1, _LANE_BYTES).T)
        state_trace = np.empty(classes.shape, self.steps.dtype)
        state = entry_states = np.full(classes.shape[1], self.start, self.steps.dtype)
        for offset, column in enumerate(classes):
            state = state_trace[offset] = self.steps.take(
                state * self.steps.shape[1] + column
            )
        while len(
            lanes := np.flatnonzero(entry_states[1:] != state_trace[-1, :-1]) + 1
        ):
            state = entry_states[lanes] = state_trace[-1, lanes - 1]
            for offset, column in enumerate(classes):
                state = self.steps[state, column[lanes]]
                differs = state != state_trace[offset, lanes]
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                state_trace[offset, lanes] = state
        return state_trace.T.ravel()[: len(data)]


class _Fragment(NamedTuple):
    """A subpattern, with its first and last position sets stored as bitsets."""

    may_be_empty: bool = True
    first: int = 0
    last: int = 0


def _iter_set_bits(bits: int) -> Iterator[int]:
    while bits:
        yield (bits & -bits).bit_length() - 1
        bits &= bits - 1


class _GlushkovNfa:
    """A Glushkov NFA with one state per byte-consuming position, plus start state 0."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.consumes: list[bytes] = [b""]
        self.follows: list[int] = [0]

    def link(self, sources: int, targets: int) -> None:
        for position in _iter_set_bits(sources):
            self.follows[position] |= targets

    def _then(self, left: _Fragment, right: _Fragment) -> _Fragment:
        self.link(left.last, right.first)
        return _Fragment(
            left.may_be_empty and right.may_be_empty,
            left.first | (right.first if left.may_be_empty else 0),
            right.last | (left.last if right.may_be_empty else 0),
        )

    def add(self, nodes: Sequence, flags: int) -> _Fragment:
        """Add a sequence of nodes from the standard library's parse tree."""
        fragment = _Fragment()
        for node in reversed(nodes) if self.backwards else nodes:
            fragment = self._then(fragment, self._add_node(node, flags))
        return fragment

    def _add_node(self, node: tuple, flags: int) -> _Fragment:
        match node:
            case (_parser.LITERAL | _parser.NOT_LITERAL | _parser.IN | _parser.ANY, _):
                node_regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [node]), flags
                )
                self.consumes.append(
                    b"".join(node_regex.findall(bytes(range(BOUNDARY))))
                )
                position_bit = 1 << len(self.follows)
                self.follows.append(0)
                return _Fragment(False, position_bit, position_bit)
            case (_parser.SUBPATTERN, (_, added_flags, removed_flags, nodes)):
                return self.add(nodes, (flags | added_flags) & ~removed_flags)
            case (_parser.BRANCH, (_, branches)):
                nullable, first_sets, last_sets = zip(
                    *(self.add(nodes, flags) for nodes in branches)
                )
                return _Fragment(any(nullable), sum(first_sets), sum(last_sets))
            case (_parser.MAX_REPEAT, (min_repeats, max_repeats, nodes)):
                fragment = _Fragment()
                is_unbounded = max_repeats == _parser.MAXREPEAT
                for i in range(max(min_repeats, 1) if is_unbounded else max_repeats):
                    repetition = self.add(nodes, flags)
                    is_optional = repetition.may_be_empty or i >= min_repeats
                    fragment = self._then(
                        fragment, repetition._replace(may_be_empty=is_optional)
                    )
                if is_unbounded:
                    self.link(repetition.last, repetition.first)
                return fragment
        raise ValueError(f"An automaton cannot express {node[0]}")


def _minimise_dfa(automaton: Automaton) -> Automaton:
    """Merge equivalent states using Moore's partition refinement."""
    byte_classes, transitions, accepts, start = automaton
    blocks = np.unique(accepts, return_inverse=True)[1]
    block_count = 0
    while True:
        signatures = np.column_stack([blocks, blocks[transitions]])
        _, representatives, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(representatives) == block_count:
            merged_transitions = blocks[transitions[representatives]].astype(np.int32)
            return Automaton(
                byte_classes,
                merged_transitions,
                accepts[representatives],
                int(blocks[start]),
            )
        block_count = len(representatives)


def compile_patterns(
    patterns: Sequence[str], anchored: bool = True, backwards: bool = False
) -> Automaton:
    """Combine ``patterns`` into a DFA by subset construction, and minimise the result.

    Patterns use ``re`` syntax for bytes, without anchors, lookaround, backreferences or lazy
    quantifiers, and must not match the empty string. Unless ``anchored`` is set, matches may
    begin anywhere. If ``backwards`` is set, the automaton expects reversed input.
    """
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"An automaton holds at most {MAX_PATTERNS} patterns")
    nfa, last_sets = _GlushkovNfa(backwards), []
    for pattern in patterns:
        tree = _parser.parse(pattern.encode())
        fragment = nfa.add(tree, tree.state.flags)
        if fragment.may_be_empty:
            raise ValueError(f"{pattern} matches the empty text")
        nfa.link(1, fragment.first)
        last_sets.append(fragment.last)
    if not anchored:
        nfa.consumes[0] = bytes(range(256))
        nfa.link(1, 1)

    byte_masks = [
        sum(
            1 << position
            for position, byte_set in enumerate(nfa.consumes)
            if byte in byte_set
        )
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = 0
        for position in _iter_set_bits(subset):
            reachable |= nfa.follows[position]
        targets = [reachable & mask for mask in class_masks]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
        if len(subsets) > MAX_STATES:
            raise ValueError(f"The patterns need more than {MAX_STATES} states")
    accepts = [
        sum(1 << index for index, last in enumerate(last_sets) if subset & last)
        for subset in subsets
    ]
    byte_classes = np.array([class_masks.index(mask) for mask in byte_masks], np.uint8)
    return _minimise_dfa(
        Automaton(byte_classes, np.array(transitions), np.array(accepts, np.int64), 0)
    )
