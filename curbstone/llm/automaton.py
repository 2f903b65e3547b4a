"""Multi-pattern regex matching with a single deterministic finite automaton (DFA).

Patterns are parsed with Python's ``re``, combined into one NFA (Thompson's construction),
converted to a DFA by subset construction and minimized by partition refinement (Moore's algorithm).
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from re import _compiler, _constants, _parser

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so matches cannot span it.
SEPARATOR = b"\xff"
# Start state, with no partial match in progress.
IDLE_STATE = 0

_MAX_STATES = 20_000
_LANE_BYTES = 256
_SINGLE_BYTE_OPCODES = (
    _constants.LITERAL,
    _constants.NOT_LITERAL,
    _constants.IN,
    _constants.ANY,
)
_REPEAT_OPCODES = (_constants.MAX_REPEAT, _constants.MIN_REPEAT)


@dataclass(frozen=True)
class Automaton:
    """A table-driven DFA over bytes.

    ``transitions[state, byte]`` is the next state, and ``accepts[state, pattern]`` flags a match.

    A match is reported at its earliest end position. Trailing quantifiers are not matched
    greedily, because that would double the number of states with each pattern.
    """

    transitions: np.ndarray
    accepts: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[bytes]) -> "Automaton":
        """Compile a minimal DFA. Anchors, lookarounds and backreferences are not supported."""
        transitions, accepts = _NFA(patterns).subsets()
        is_idle = np.arange(len(accepts)) == IDLE_STATE
        block_ids = _dense_rank_rows(np.column_stack([~is_idle, accepts]))
        prev_block_count = 0
        while block_ids.max() + 1 > prev_block_count:
            prev_block_count = block_ids.max() + 1
            block_ids = _dense_rank_rows(
                np.column_stack([block_ids, block_ids[transitions]])
            )
        _, first_states = np.unique(block_ids, return_index=True)
        return cls(
            block_ids[transitions[first_states]].astype(np.int32), accepts[first_states]
        )

    def run(self, data: bytes) -> np.ndarray:
        """Return the DFA state after each byte of `data`.

        The input is split into vectorized lanes, each run speculatively from the idle state.
        Where that guess was wrong, the correct state is propagated until the two runs converge.
        """
        padding = SEPARATOR * (_LANE_BYTES - len(data) % _LANE_BYTES)
        symbols = np.frombuffer(data + padding, np.uint8)
        lanes = np.ascontiguousarray(symbols.reshape(-1, _LANE_BYTES).T)
        table = self.transitions.ravel()
        states = np.empty(lanes.shape, np.int32)
        state = np.int32(IDLE_STATE)
        for step, column in enumerate(lanes):
            states[step] = state = table.take(state << 8 | column)
        states = states.T.ravel()

        offsets = np.arange(_LANE_BYTES, len(symbols), _LANE_BYTES)
        while len(offsets):
            corrected_states = self.transitions[states[offsets - 1], symbols[offsets]]
            is_mismatch = corrected_states != states[offsets]
            states[offsets] = corrected_states
            offsets = offsets[is_mismatch] + 1
        return states[: len(data)]


class _NFA:
    """An NFA with epsilon transitions (`_free`), byte transitions (`_moves`) and start state 0."""

    def __init__(self, patterns: Sequence[bytes]):
        self._free: list[list[int]] = [[]]
        self._moves: list[list[tuple[bytes, int]]] = [[]]
        trees = [_parser.parse(pattern) for pattern in patterns]
        self._finals = [
            self._add(tree, self._state(0), tree.state.flags, True) for tree in trees
        ]
        if self._closure([0]).intersection(self._finals):
            raise ValueError("a pattern matches the empty text")

    def subsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Build the DFA transition and accept tables by subset construction."""
        subsets = [self._closure([0])]
        state_ids = {frozenset(): IDLE_STATE}
        transitions = []
        for subset in subsets:
            targets = [set() for _ in range(256)]
            for state in subset:
                for charset, target in self._moves[state]:
                    for byte in charset:
                        targets[byte].add(target)
            row = list(map(frozenset, targets))
            for next_states in row:
                if next_states not in state_ids:
                    state_ids[next_states] = len(subsets)
                    subsets.append(self._closure([0, *next_states]))
            if len(subsets) > _MAX_STATES:
                raise ValueError(
                    "too many states: replace long counted repetitions by +"
                )
            transitions.append([state_ids[next_states] for next_states in row])
        accepts = [[final in subset for final in self._finals] for subset in subsets]
        return np.array(transitions), np.array(accepts)

    def _state(self, *predecessors: int) -> int:
        self._free.append([])
        self._moves.append([])
        for source in predecessors:
            self._free[source].append(len(self._free) - 1)
        return len(self._free) - 1

    def _add(
        self, tree: _parser.SubPattern, state: int, flags: int, is_trailing: bool
    ) -> int:
        """Add the NFA fragment for `tree` starting at `state`, and return its end state."""
        for position, (opcode, args) in enumerate(tree, 1):
            is_last = is_trailing and position == len(tree)
            if opcode in _SINGLE_BYTE_OPCODES:
                atom = _parser.SubPattern(_parser.State(), [(opcode, args)])
                charset = _compiler.compile(atom, flags).findall(
                    bytes(range(ord(SEPARATOR)))
                )
                source, state = state, self._state()
                self._moves[source].append((b"".join(charset), state))
            elif opcode is _constants.SUBPATTERN and not args[2]:
                _, added_flags, _, child = args
                state = self._add(child, state, flags | added_flags, is_last)
            elif opcode is _constants.BRANCH:
                state = self._state(
                    *[self._add(child, state, flags, is_last) for child in args[1]]
                )
            elif opcode in _REPEAT_OPCODES:
                min_n, max_n, child = args
                state = self._repeat(
                    child, min_n, min_n if is_last else max_n, state, flags
                )
            else:
                raise ValueError(f"an automaton cannot match this use of {opcode}")
        return state

    def _repeat(
        self, tree: _parser.SubPattern, min_n: int, max_n: int, state: int, flags: int
    ) -> int:
        for _ in range(min_n):
            state = self._add(tree, state, flags, False)
        if max_n == _constants.MAXREPEAT:
            loop_state = self._state(state)
            self._free[self._add(tree, loop_state, flags, False)].append(loop_state)
            return self._state(loop_state)
        for _ in range(max_n - min_n):
            state = self._state(state, self._add(tree, state, flags, False))
        return state

    def _closure(self, states: Iterable[int]) -> set[int]:
        visited = set(states)
        stack = list(visited)
        while stack:
            new_states = set(self._free[stack.pop()]) - visited
            visited |= new_states
            stack.extend(new_states)
        return visited


def _dense_rank_rows(table: np.ndarray) -> np.ndarray:
    """Return each row's 0-based dense rank. Sorted order keeps `IDLE_STATE` at 0."""
    return np.unique(table, axis=0, return_inverse=True)[1].ravel()
