"""Regular expressions over bytes, compiled together into one minimal deterministic automaton.

Supported syntax: literals, ``\\xNN``, escaped punctuation, ``[...]`` classes
with ranges, ``(...)`` groups, ``|``, and the repeats ``?``, ``*``, ``+``,
``{n}``, ``{m,n}`` and ``{n,}``.
"""

from __future__ import annotations

from array import array
from dataclasses import dataclass

import numpy as np


class Builder:
    """States of a nondeterministic automaton: byte-set edges and empty moves (Thompson's construction)."""

    def __init__(self):
        self.edges: list[list[tuple[frozenset[int], int]]] = []
        self.moves: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.moves.append([])
        return len(self.edges) - 1

    def add(self, pattern: str, reverse: bool = False) -> tuple[int, int]:
        """First and last state of ``pattern``, or of the pattern that matches its texts backwards."""
        tree, rest = parse_choice(pattern, 0)
        if rest != len(pattern):
            raise ValueError(f"unbalanced pattern: {pattern}")
        return self.build(tree, reverse)

    def build(self, node: tuple, reverse: bool) -> tuple[int, int]:
        first, last = self.state(), self.state()
        kind = node[0]
        if kind == "bytes":
            self.edges[first].append((node[1], last))
        elif kind == "any":
            for part in node[1]:
                a, b = self.build(part, reverse)
                self.moves[first].append(a)
                self.moves[b].append(last)
        elif kind == "all":
            at = first
            for part in reversed(node[1]) if reverse else node[1]:
                a, b = self.build(part, reverse)
                self.moves[at].append(a)
                at = b
            self.moves[at].append(last)
        else:
            _, part, least, most = node
            at = first
            for k in range(max(least, most or 0) or 1):
                a, b = self.build(part, reverse)
                self.moves[at].append(a)
                if k >= least:
                    self.moves[at].append(last)
                at = b
            if most is None:
                self.moves[at].append(a)
            self.moves[at].append(last)
        return first, last


def parse_choice(text: str, at: int) -> tuple[tuple, int]:
    options, parts = [], []
    while at < len(text) and text[at] != ")":
        if text[at] == "|":
            options.append(("all", parts))
            parts, at = [], at + 1
            continue
        part, at = parse_one(text, at)
        parts.append(part)
    return ("any", [*options, ("all", parts)]), at


def parse_one(text: str, at: int) -> tuple[tuple, int]:
    if text[at] == "(":
        node, at = parse_choice(text, at + 1)
        at += 1
    elif text[at] == "[":
        end = at + 1
        members: list[int] = []
        while text[end] != "]":
            low, end = parse_byte(text, end)
            high = low
            if text[end] == "-" and text[end + 1] != "]":
                high, end = parse_byte(text, end + 1)
            members += range(low, high + 1)
        node, at = ("bytes", frozenset(members)), end + 1
    else:
        byte, at = parse_byte(text, at)
        node = "bytes", frozenset([byte])
    if at < len(text) and text[at] in "?*+{":
        least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(text[at], (0, 0))
        if text[at] == "{":
            end = text.index("}", at)
            low, comma, high = text[at + 1:end].partition(",")
            least, most, at = int(low), int(high) if high else None if comma else int(low), end
        node, at = ("repeat", node, least, most), at + 1
    return node, at


def parse_byte(text: str, at: int) -> tuple[int, int]:
    if text[at] != "\\":
        return ord(text[at]), at + 1
    if text[at + 1] == "x":
        return int(text[at + 2:at + 4], 16), at + 4
    return ord(text[at + 1]), at + 2


@dataclass
class Automaton:
    """Transitions by state and byte. States are numbered times 256, those from ``accepting`` on report rules.

    ``reports[state >> 8]`` has a bit for each rule that has a match ending there;
    no match follows the ``dead`` state, which is -1 if there is none.
    """

    steps: array
    reports: list[int]
    start: int
    accepting: int
    dead: int

    def longest(self, data: bytes | memoryview) -> int:
        """Length of the longest match at the start of ``data``; 0 if none."""
        state, steps, length = self.start, self.steps, 0
        for k, byte in enumerate(data, 1):
            state = steps[state + byte]
            if state >= self.accepting:
                length = k
            elif state == self.dead:
                break
        return length


def compile_rules(patterns: list[str], anywhere: bool, reverse: bool = False) -> Automaton:
    """One automaton for all ``patterns``; with ``anywhere`` their matches may start at any byte."""
    nfa = Builder()
    ends = [nfa.add(p, reverse) for p in patterns]
    final = {last: k for k, (_, last) in enumerate(ends)}

    def reach(states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in nfa.moves[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(s for s in found if nfa.edges[s] or s in final)

    # Bytes that no edge tells apart are stepped once.
    sets = list({e[0] for edges in nfa.edges for e in edges})
    kinds: dict[tuple, int] = {}
    kind_of = [kinds.setdefault(tuple(b in s for s in sets), len(kinds)) for b in range(256)]
    sample = [kind_of.index(k) for k in range(len(kinds))]
    first = reach([a for a, _ in ends])
    known, order, table = {first: 0}, [first], []
    for states in order:
        row = []
        for byte in sample:
            to = [t for s in states for members, t in nfa.edges[s] if byte in members]
            target = reach(to) | first if anywhere else reach(to)
            if target not in known:
                known[target] = len(order)
                order.append(target)
            row.append(known[target])
        table.append(row)
    reports = np.array([sum(1 << final[s] for s in states if s in final) for states in order])
    moves = np.array(table)
    group = np.unique(reports, return_inverse=True)[1]
    while True:  # split groups of states until all members step to the same groups
        finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    members = np.unique(group, return_index=True)[1]
    members = members[np.argsort(reports[members] > 0, kind="stable")]
    number = np.empty(len(members), np.int64)
    number[group[members]] = np.arange(len(members))
    steps = number[group[moves[members]]][:, kind_of] * 256
    quiet = int((reports[members] == 0).sum())
    stuck = np.flatnonzero((steps[:quiet] == np.arange(quiet)[:, None] * 256).all(1))
    return Automaton(array("i", steps.ravel().tolist()), reports[members].tolist(), int(number[group[0]]) * 256, quiet * 256,
                     int(stuck[0]) * 256 if len(stuck) else -1)
