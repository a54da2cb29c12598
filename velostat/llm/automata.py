"""Regular expressions over bytes, several at once, as one deterministic automaton.

Patterns know literals, ``\\xHH`` and escaped characters, classes such as
``[A-Za-z_-]``, groups, ``|``, and the repeats ``?``, ``*``, ``+``, ``{m}``,
``{m,}`` and ``{m,n}``.  They are compiled by subset construction, and states
that no continuation tells apart are merged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TOKEN = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|\[(?:\\.|[^\]\\])+\]|.", re.DOTALL)
_MEMBER = re.compile(r"\\x[0-9A-Fa-f]{2}|\\.|.", re.DOTALL)
_TIMES = {"?": (0, 1), "*": (0, None), "+": (1, None)}


def _byte(token: str) -> int:
    return int(token[2:], 16) if len(token) == 4 else ord(token[-1])


class _Parser:
    """Reads a pattern into nested tuples: bytes, all (one after the other), any (one of them) and times."""

    def __init__(self, pattern: str, any_case: bool) -> None:
        self.tokens, self.any_case = _TOKEN.findall(pattern)[::-1], any_case

    def either(self) -> tuple:
        options = [self.sequence()]
        while self.tokens and self.tokens[-1] == "|":
            self.tokens.pop()
            options.append(self.sequence())
        return "any", options

    def sequence(self) -> tuple:
        parts = []
        while self.tokens and self.tokens[-1] not in ("|", ")"):
            token = self.tokens.pop()
            if token == "(":
                part = self.either()
                if not self.tokens or self.tokens.pop() != ")":
                    raise ValueError("a group is not closed")
            else:
                part = "bytes", self.members(token)
            while self.tokens and (self.tokens[-1] in _TIMES or len(self.tokens[-1]) > 2 and self.tokens[-1][0] == "{"):
                part = "times", part, *self.times(self.tokens.pop())
            parts.append(part)
        return "all", parts

    def times(self, token: str) -> tuple[int, int | None]:
        if token in _TIMES:
            return _TIMES[token]
        least, comma, most = token[1:-1].partition(",")
        return int(least), int(most) if most else None if comma else int(least)

    def members(self, token: str) -> frozenset[int]:
        if len(token) > 2 and token[0] == "[":
            members, found = [_MEMBER.findall(token[1:-1]), set()]
            while members:
                low = high = _byte(members.pop(0))
                if len(members) > 1 and members[0] == "-":
                    high = _byte(members[1])
                    del members[:2]
                found.update(range(low, high + 1))
        else:
            found = {_byte(token)}
        if self.any_case:
            found |= {b ^ 32 for b in found if chr(b & ~32) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
        return frozenset(found)


class _Graph:
    """States joined by steps that read a byte and by free ones."""

    def __init__(self) -> None:
        self.steps: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.free) - 1

    def add(self, node: tuple, at: int, backward: bool) -> int:
        """Add the paths of a node from state ``at`` on, and return the state where they end."""
        kind = node[0]
        if kind == "bytes":
            end = self.state()
            self.steps[at].append((node[1], end))
            return end
        if kind == "all":
            for part in reversed(node[1]) if backward else node[1]:
                at = self.add(part, at, backward)
            return at
        end = self.state()
        if kind == "any":
            for option in node[1]:
                self.free[self.add(option, at, backward)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            at = self.add(part, at, backward)
        self.free[at].append(end)
        if most is None:
            self.free[self.add(part, end, backward)].append(end)
        for _ in range((most or least) - least):
            at = self.add(part, at, backward)
            self.free[at].append(end)
        return end

    def reach(self, states: set[int]) -> frozenset[int]:
        """The states and all that free steps lead to."""
        found, open_states = set(states), list(states)
        while open_states:
            for state in self.free[open_states.pop()]:
                if state not in found:
                    found.add(state)
                    open_states.append(state)
        return frozenset(found)


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton whose states are multiples of 256.

    ``moves[state | byte]`` is the next state.  States from ``accepting`` on end a
    match, and ``ended`` tells of which patterns, as bits.  No match can follow in ``dead``.
    """

    moves: list[int]
    start: int
    accepting: int
    dead: int
    ended: dict[int, int]


def compile_patterns(patterns: Sequence[tuple[str, bool]], anywhere: bool = False, backward: bool = False) -> Automaton:
    """One automaton for all patterns, each with whether A-Z and a-z are alike in it.

    With ``anywhere`` matches may begin at every byte, with ``backward`` texts are read from their end.
    """
    graph = _Graph()
    first, ends = graph.state(), {}
    for number, (pattern, any_case) in enumerate(patterns):
        parser = _Parser(pattern, any_case)
        node = parser.either()
        if parser.tokens:
            raise ValueError(f"a group is not opened in {pattern!r}")
        at = graph.state()
        graph.free[first].append(at)
        ends[graph.add(node, at, backward)] = 1 << number

    # Bytes that all steps treat alike are followed once.
    sets = list({members for steps in graph.steps for members, _ in steps})
    alike = {}
    for byte in range(256):
        alike.setdefault(tuple(byte in members for members in sets), []).append(byte)
    kind_of_byte = np.zeros(256, np.int64)
    for number, members in enumerate(alike.values()):
        kind_of_byte[members] = number
    samples = [members[0] for members in alike.values()]

    begin = graph.reach({first})
    numbers, rows, waiting = {begin: 0}, [], [begin]
    for states in waiting:
        row = []
        for byte in samples:
            after = {end for state in states for members, end in graph.steps[state] if byte in members}
            after = graph.reach(after | {first} if anywhere else after)
            if after not in numbers:
                numbers[after] = len(waiting)
                waiting.append(after)
            row.append(numbers[after])
        rows.append(row)
    rows = np.array(rows)
    ended = np.array([sum(ends.get(state, 0) for state in states) for states in waiting])
    if ended[0]:
        raise ValueError("a pattern matches the empty text")

    # States are split by what they end and where they lead until no split is left.
    _, block = np.unique(ended, return_inverse=True)
    while True:
        _, split = np.unique(np.column_stack([block, block[rows]]), axis=0, return_inverse=True)
        split = split.ravel()
        if split.max() == block.max():
            break
        block = split
    # Blocks are numbered so that those that end a match come last.
    _, sample = np.unique(block, return_index=True)
    order = np.argsort(ended[sample] > 0, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    moves, ended = place[block[rows[sample[order]]]], ended[sample[order]]
    stuck = np.flatnonzero((ended == 0) & (moves == np.arange(len(order))[:, None]).all(axis=1))
    return Automaton((moves[:, kind_of_byte] * 256).ravel().tolist(), int(place[block[0]]) * 256, int((ended == 0).sum()) * 256,
                     int(stuck[0]) * 256 if len(stuck) else -1, {i * 256: int(e) for i, e in enumerate(ended) if e})
