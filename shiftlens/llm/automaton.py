"""Many regular expressions in one automaton over bytes.

Each rule becomes a scanner that finds its matches from left to right, the
leftmost first and each as long as it gets. Subset construction runs all
scanners side by side as one automaton, which is then minimised and laid out as
an array with one entry per state and byte. A scan reads one entry per byte,
however many rules there are. The automaton says where matches end; the
reversed expression, compiled the same way, finds where each began.

Expressions may use literals, escapes (``\\xHH`` or a punctuation mark),
classes, groups, ``(?i:...)`` for either case, ``|``, ``?``, ``*``, ``+`` and
``{m}``, ``{m,}``, ``{m,n}``. A match must grow byte by byte once it is one
(``ab+`` does, ``a(bc)+`` does not); other expressions are refused.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np

SEPARATOR = 0xFF  # never part of UTF-8, so no match spans it
ALL = frozenset(range(SEPARATOR))


class _Parser:
    """Expression to tree: ("bytes", set), ("seq", parts), ("alt", parts), ("rep", part, least, most)."""

    def __init__(self, pattern: str):
        self.pattern, self.at, self.fold = pattern, 0, False

    def peek(self) -> str:
        return self.pattern[self.at : self.at + 1]

    def take(self, n: int = 1) -> str:
        self.at += n
        return self.pattern[self.at - n : self.at]

    def choice(self) -> tuple:
        parts = [self.sequence()]
        while self.peek() == "|":
            self.take()
            parts.append(self.sequence())
        return ("alt", parts) if len(parts) > 1 else parts[0]

    def sequence(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            part = self.atom()
            while (mark := self.peek()) and mark in "?*+{":
                if mark == "{":
                    bounds = self.take(self.pattern.index("}", self.at) + 1 - self.at)[1:-1].split(",")
                    least, most = int(bounds[0]), int(bounds[-1]) if bounds[-1] else None
                else:
                    least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}[self.take()]
                part = ("rep", part, least, most)
            parts.append(part)
        return ("seq", parts)

    def atom(self) -> tuple:
        if self.peek() == "(":
            self.take()
            outer = self.fold
            if self.pattern.startswith("?i:", self.at):
                self.take(3)
                self.fold = True
            elif self.pattern.startswith("?:", self.at):
                self.take(2)
            inside = self.choice()
            self.take()
            self.fold = outer
            return inside
        if self.peek() == "[":
            return ("bytes", self.byte_class())
        return ("bytes", self.cased({self.byte()}))

    def byte(self) -> int:
        char = self.take()
        if char == "\\":
            char = self.take()
            if char == "x":
                return int(self.take(2), 16)
        if not char.isascii() or char.isalnum() and self.pattern[self.at - 2 : self.at - 1] == "\\":
            raise ValueError(f"not supported in {self.pattern!r}: {char!r}")
        return ord(char)

    def byte_class(self) -> frozenset[int]:
        self.take()
        negated = self.peek() == "^" and bool(self.take())
        members: set[int] = set()
        while self.peek() != "]":
            low = high = self.byte()
            if self.peek() == "-" and self.pattern[self.at + 1] != "]":
                self.take()
                high = self.byte()
            members |= set(range(low, high + 1))
        self.take()
        return ALL - self.cased(members) if negated else self.cased(members)

    def cased(self, members: set[int]) -> frozenset[int]:
        if self.fold:
            members = members | {ord(c.swapcase()) for c in map(chr, members) if c.isascii()}
        return frozenset(members)


class _Graph:
    """Thompson graph of a tree: byte edges, free edges, start 0 and one end."""

    def __init__(self, tree: tuple):
        self.free: list[list[int]] = [[]]
        self.edges: list[list[tuple[frozenset[int], int]]] = [[]]
        self.end = self.add(tree, 0)
        self.start = self.closed({0})

    def node(self) -> int:
        self.free.append([])
        self.edges.append([])
        return len(self.free) - 1

    def add(self, tree: tuple, at: int) -> int:
        kind = tree[0]
        if kind == "bytes":
            end = self.node()
            self.edges[at].append((tree[1], end))
            return end
        if kind == "seq":
            for part in tree[1]:
                at = self.add(part, at)
            return at
        if kind == "alt":
            end = self.node()
            for part in tree[1]:
                fork = self.node()
                self.free[at].append(fork)
                self.free[self.add(part, fork)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            at = self.add(part, at)
        end = self.node()
        if most is None:
            loop = self.node()
            self.free[at].append(loop)
            self.free[self.add(part, loop)].append(loop)
            self.free[loop].append(end)
            return end
        self.free[at].append(end)
        for _ in range(most - least):
            at = self.add(part, at)
            self.free[at].append(end)
        return end

    def closed(self, nodes: set[int]) -> frozenset[int]:
        todo, found = list(nodes), set(nodes)
        while todo:
            for n in self.free[todo.pop()]:
                if n not in found:
                    found.add(n)
                    todo.append(n)
        return frozenset(found)

    def step(self, nodes: frozenset[int], byte: int) -> frozenset[int]:
        return self.closed({to for n in nodes for members, to in self.edges[n] if byte in members})


def _reversed(tree: tuple) -> tuple:
    kind = tree[0]
    if kind == "seq":
        return (kind, [_reversed(p) for p in reversed(tree[1])])
    if kind == "alt":
        return (kind, [_reversed(p) for p in tree[1]])
    return tree if kind == "bytes" else (kind, _reversed(tree[1]), *tree[2:])


def _explore(start, step, letters: list[int]) -> tuple[np.ndarray, np.ndarray, list]:
    """Number all states that ``step(state, letter) -> (state, output)`` reaches."""
    states, order = {start: 0}, [start]
    follow, output = [], []
    for state in order:  # grows while it is read
        row = [step(state, letter) for letter in letters]
        for to, _ in row:
            if to not in states:
                states[to] = len(order)
                order.append(to)
        follow.append([states[to] for to, _ in row])
        output.append([out for _, out in row])
    return np.array(follow), np.array(output), order


def _minimised(follow: np.ndarray, output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart; state 0 stays the start."""
    _, part = np.unique(output, axis=0, return_inverse=True)
    part, count = part.ravel(), 0
    while part.max() + 1 != count:
        count = part.max() + 1
        _, part = np.unique(np.column_stack([part, part[follow]]), axis=0, return_inverse=True)
        part = part.ravel()
    _, one, part = np.unique(part, return_index=True, return_inverse=True)
    order = np.argsort(one)  # the start's class has the first index
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return rank[part[follow[one[order]]]], output[one[order]]


def _scanner(graph: _Graph, pattern: str):
    """Steps of a left-to-right search. A state holds the attempts by age, or the one match that grows."""

    def step(state: tuple, byte: int) -> tuple[tuple, int]:
        attempts, matched = state
        ended = 0
        if matched:
            grown = graph.step(attempts[0], byte)
            if grown:
                if graph.end not in grown:
                    raise ValueError(f"a match of {pattern!r} doesn't grow byte by byte")
                return ((grown,), True), 0
            attempts, ended = (), 1
        alive, seen = [], set()
        for nodes in (*attempts, graph.start):
            if nodes := frozenset(graph.step(nodes, byte) - seen):
                if graph.end in nodes:
                    if alive:
                        raise ValueError(f"matches of {pattern!r} overlap")
                    return ((nodes,), True), ended
                alive.append(nodes)
                seen |= nodes
        return (tuple(alive), False), ended

    return step


@dataclass
class Rule:
    """A kind of match: its expression, and how long one group must be at least."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    check: re.Pattern[bytes] = field(init=False)

    def __post_init__(self) -> None:
        self.check = re.compile(self.pattern.encode())

    def keeps(self, found: bytes) -> bool:
        match = self.check.fullmatch(found)
        return match is not None and match.end(self.group) - match.start(self.group) >= self.least


class Automaton:
    """All rules as one transition array."""

    def __init__(self, rules: list[Rule]):
        self.rules = rules
        trees = [_Parser(r.pattern).choice() for r in rules]
        graphs = [_Graph(t) for t in trees]
        backward = [_Graph(_reversed(t)) for t in trees]
        kinds = {members for g in graphs for edges in g.edges for members, _ in edges}
        classes: dict[tuple, int] = {}
        letter_of = np.array([classes.setdefault(tuple(b in k for k in kinds), len(classes)) for b in range(256)])
        letters = [int(np.argmax(letter_of == k)) for k in range(len(classes))]

        single = [_explore(((), False), _scanner(g, r.pattern), letters)[:2] for g, r in zip(graphs, rules)]
        single = [(*_minimised(f, o),) for f, o in single]
        tables = [(f.tolist(), o.tolist()) for f, o in single]
        numbers = {letter: k for k, letter in enumerate(letters)}

        def step(state: tuple[int, ...], letter: int) -> tuple[tuple[int, ...], int]:
            k = numbers[letter]
            ends = sum(t[1][s][k] << n for n, (t, s) in enumerate(zip(tables, state)))
            return tuple(t[0][s][k] for t, s in zip(tables, state)), ends

        follow, ends = _minimised(*_explore((0,) * len(rules), step, letters)[:2])
        self.states = len(follow)
        # An entry is the next state's row; from self.quiet on, it points to a row and the rules whose match just ended.
        self.quiet = 256 * self.states
        loud: dict[tuple[int, int], int] = {}
        rows = [[loud.setdefault((256 * to, out), self.quiet + len(loud)) if out else 256 * to for to, out in zip(f, o)]
                for f, o in zip(follow.tolist(), ends.tolist())]
        self.table = np.array(rows)[:, letter_of].ravel().tolist()
        self.ended = [(to, [n for n in range(len(rules)) if out >> n & 1]) for to, out in loud]
        self.backward = []
        for graph in backward:
            follow, _, order = _explore(graph.start, lambda s, b, g=graph: (g.step(s, b), 0), letters)
            self.backward.append((follow[:, letter_of].tolist(), [graph.end in s for s in order], [not s for s in order]))

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, end, rule number)`` of every match in ``data``, which ends with SEPARATOR."""
        table, quiet, state, found, after = self.table, self.quiet, 0, [], [0] * len(self.rules)
        for at, byte in enumerate(data):
            state = table[state + byte]
            if state >= quiet:
                state, rules = self.ended[state - quiet]
                for n in rules:
                    start = self._start(data, after[n], at, n)
                    after[n] = at
                    if self.rules[n].keeps(data[start:at]):
                        found.append((start, at, n))
        return found

    def _start(self, data: bytes, least: int, end: int, rule: int) -> int:
        follow, accepts, dead = self.backward[rule]
        state, start, at = 0, end, end
        while at > least:
            at -= 1
            state = follow[state][data[at]]
            if dead[state]:
                break
            if accepts[state]:
                start = at
        return start
