"""One deterministic automaton for many byte patterns.

Patterns may use literals, escapes, ``[...]`` classes, groups ``(...)``,
``(?:...)`` and ``(?i:...)`` (ASCII letters in either case), ``|``, and the
repeats ``? * + {n} {n,}``. They are joined into one nondeterministic
automaton, made deterministic by subset construction and minimised. Its
transitions lie in one array over classes of bytes that no pattern tells apart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

# A set of bytes, a sequence, a choice, or a part with its least and greatest (None: any) number of repeats.
Node = tuple


def parse(pattern: str) -> Node:
    """The tree of a pattern: ('set', bytes), ('seq', nodes), ('any', nodes) or ('rep', node, least, most)."""
    at = 0

    def character() -> int:
        nonlocal at
        at += 1
        if pattern[at - 1] != "\\":
            return ord(pattern[at - 1])
        if pattern[at] == "x":
            at += 3
            return int(pattern[at - 2 : at], 16)
        at += 1
        return ord({"n": "\n", "t": "\t", "r": "\r"}.get(pattern[at - 1], pattern[at - 1]))

    def one(either_case: bool) -> Node:
        nonlocal at
        if pattern[at] == "(":
            flags = re.compile(r"\((\?i?:)?").match(pattern, at)
            at = flags.end()
            inner = choice(either_case or flags[1] == "?i:")
            at += 1
            return inner
        members: set[int] = set()
        if pattern[at] == "[":
            at += 1
            while pattern[at] != "]":
                low = high = character()
                if pattern[at] == "-" and pattern[at + 1] != "]":
                    at += 1
                    high = character()
                members |= set(range(low, high + 1))
            at += 1
        else:
            members = {character()}
        if either_case:
            members |= {ord(c) for b in members if b < 128 for c in (chr(b).lower(), chr(b).upper())}
        return ("set", frozenset(members))

    def sequence(either_case: bool) -> Node:
        nonlocal at
        nodes = []
        while at < len(pattern) and pattern[at] not in "|)":
            node = one(either_case)
            if repeat := re.compile(r"[?*+]|\{(\d+)(,?)\}").match(pattern, at):
                at = repeat.end()
                bounds = {"?": (0, 1), "*": (0, None), "+": (1, None)}
                least, most = bounds.get(repeat[0]) or (int(repeat[1]), None if repeat[2] else int(repeat[1]))
                node = ("rep", node, least, most)
            nodes.append(node)
        return ("seq", nodes)

    def choice(either_case: bool) -> Node:
        nonlocal at
        nodes = [sequence(either_case)]
        while at < len(pattern) and pattern[at] == "|":
            at += 1
            nodes.append(sequence(either_case))
        return ("any", nodes)

    return choice(False)


def backwards(node: Node) -> Node:
    """The tree that matches the reverse of what ``node`` matches."""
    kind = node[0]
    if kind == "set":
        return node
    if kind == "rep":
        return ("rep", backwards(node[1]), *node[2:])
    inner = [backwards(x) for x in node[1]]
    return (kind, inner[::-1] if kind == "seq" else inner)


@dataclass(frozen=True)
class Automaton:
    """``moves[state, byte_class[b]]`` is the next state; ``accepts[state]`` has bit k set where pattern k may end.

    State 0 is the start. ``dead`` is the state that no match leaves, or -1.
    """

    moves: np.ndarray
    byte_class: np.ndarray
    accepts: np.ndarray
    dead: int


class _Threads:
    """States joined by moves on a set of bytes and by free moves."""

    def __init__(self) -> None:
        self.on: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.on.append([])
        self.free.append([])
        return len(self.on) - 1

    def add(self, node: Node, start: int) -> int:
        """Append ``node`` after state ``start``; returns the state where it has matched."""
        kind = node[0]
        if kind == "set":
            end = self.state()
            self.on[start].append((node[1], end))
            return end
        if kind == "seq":
            for part in node[1]:
                start = self.add(part, start)
            return start
        if kind == "any":
            end = self.state()
            for part in node[1]:
                branch = self.state()
                self.free[start].append(branch)
                self.free[self.add(part, branch)].append(end)
            return end
        _, part, least, most = node
        for _ in range(least):
            start = self.add(part, start)
        if most is None:
            loop = self.state()
            self.free[start].append(loop)
            self.free[self.add(part, loop)].append(loop)
            return loop
        end = self.state()
        self.free[start].append(end)
        for _ in range(most - least):
            start = self.add(part, start)
            self.free[start].append(end)
        return end

    def closure(self, states: frozenset[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)


def compile_automaton(trees: list[Node], anywhere: bool) -> Automaton:
    """Join patterns; with ``anywhere``, matches may start at any byte, else only at the first."""
    threads = _Threads()
    start = threads.state()
    if anywhere:
        threads.on[start].append((frozenset(range(256)), start))
    ends = {}
    for k, tree in enumerate(trees):
        first = threads.state()
        threads.free[start].append(first)
        ends[threads.add(tree, first)] = k
    sets = list({members for moves in threads.on for members, _ in moves})
    signatures = [tuple(b in members for members in sets) for b in range(256)]
    classes = {signature: k for k, signature in enumerate(dict.fromkeys(signatures))}
    byte_class = np.array([classes[s] for s in signatures], np.uint8)
    examples = [signatures.index(s) for s in classes]

    onward = [[[to for members, to in on if b in members] for b in examples] for on in threads.on]
    subsets = {threads.closure(frozenset([start])): 0}
    moves: list[list[int]] = []
    for subset in (queue := list(subsets)):
        row = []
        known: dict[frozenset[int], frozenset[int]] = {}
        for c in range(len(examples)):
            reached = frozenset(to for x in subset for to in onward[x][c])
            if reached not in known:
                known[reached] = threads.closure(reached)
            reached = known[reached]
            if reached not in subsets:
                subsets[reached] = len(subsets)
                queue.append(reached)
            row.append(subsets[reached])
        moves.append(row)
    accepts = np.array([sum(1 << ends[x] for x in subset if x in ends) for subset in subsets], np.int64)
    return _minimised(np.array(moves), byte_class, accepts)


def _minimised(moves: np.ndarray, byte_class: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no continuation tells apart, splitting blocks until none changes."""
    _, block = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([block, block[moves]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    order = {}  # number blocks by first appearance, so that the start stays 0
    for b in block:
        order.setdefault(int(b), len(order))
    number = np.array([order[int(b)] for b in block])
    first = np.array([np.flatnonzero(number == k)[0] for k in range(len(order))])
    merged, accepted = number[moves[first]], accepts[first]
    stuck = np.flatnonzero((merged == np.arange(len(first))[:, None]).all(axis=1) & (accepted == 0))
    return Automaton(merged.astype(np.int32), byte_class, accepted, int(stuck[0]) if len(stuck) else -1)
