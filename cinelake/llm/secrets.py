"""Credentials in texts, found by one automaton for all rules.

The rules' regular expressions are compiled together: subset construction turns
them into a deterministic automaton over bytes, which is then minimised and laid
out as a transition array. One pass over a text runs all rules at once. Where a
rule accepts, two small automata of that rule find where the match begins and ends.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinelake.llm.words import characters_before, pieces


class Rule(NamedTuple):
    """A kind of secret. ``group`` of a match must have ``least`` characters or more.

    Patterns may use literals, classes, groups, ``|``, ``?``, ``*``, ``+`` and ``{m,}`` or ``{m,n}``, all in
    ASCII. Among matches that overlap, the one that is complete first is taken.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN[A-Z\x20]*\x20PRIVATE\x20KEY-----"),
    Rule("repository", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class _Reader:
    """Reads a pattern as nested ``(set | cat | alt | many, ...)`` tuples."""

    def __init__(self, rule: Rule):
        self.text, self.at, self.any_case = rule.pattern, 0, rule.any_case

    def peek(self) -> str:
        return self.text[self.at : self.at + 1]

    def take(self) -> str:
        self.at += 1
        return self.text[self.at - 1]

    def either(self) -> tuple:
        options = [self.row()]
        while self.peek() == "|":
            self.take()
            options.append(self.row())
        return ("alt", options) if len(options) > 1 else options[0]

    def row(self) -> tuple:
        parts = []
        while self.peek() not in ("", "|", ")"):
            parts.append(self.repeated(self.one()))
        return "cat", parts

    def repeated(self, node: tuple) -> tuple:
        if self.peek() in ("?", "*", "+"):
            low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[self.take()]
            return "many", node, low, high
        if self.peek() == "{":
            bounds = self.text[self.at + 1 : self.text.index("}", self.at)]
            self.at += len(bounds) + 2
            low, _, high = bounds.partition(",")
            return "many", node, int(low), (int(high) if high else None) if "," in bounds else int(low)
        return node

    def code(self) -> int:
        c = self.take()
        if c == "\\":
            c = self.take()
            if c == "x":
                self.at += 2
                return int(self.text[self.at - 2 : self.at], 16)
        return ord(c)

    def one(self) -> tuple:
        if self.peek() == "(":
            self.take()
            node = self.either()
            self.take()
            return node
        if self.peek() != "[":
            codes = {self.code()}
        else:
            self.take()
            codes = set()
            while self.peek() != "]":
                low = self.code()
                ranged = self.peek() == "-" and self.text[self.at + 1] != "]"
                codes |= set(range(low, (self.take() and self.code() if ranged else low) + 1))
            self.take()
        if self.any_case:
            codes |= {ord(f(chr(c))) for c in codes for f in (str.lower, str.upper)}
        return "set", frozenset(codes)


class _Graph:
    """A nondeterministic automaton: per state its free moves and its moves by byte."""

    def __init__(self):
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, node: tuple, begin: int, backwards: bool) -> int:
        """Add ``node`` after state ``begin``; return the state where it ends."""
        kind, what, *bounds = node
        if kind == "set":
            end = self.state()
            self.moves[begin].append((what, end))
            return end
        if kind == "cat":
            for part in reversed(what) if backwards else what:
                begin = self.add(part, begin, backwards)
            return begin
        end = self.state()
        if kind == "alt":
            for option in what:
                self.free[self.add(option, begin, backwards)].append(end)
            return end
        low, high = bounds
        for _ in range(low):
            begin = self.add(what, begin, backwards)
        self.free[begin].append(end)
        if high is None:
            again = self.state()
            self.free[begin].append(again)
            back = self.add(what, again, backwards)
            self.free[back] += [again, end]
        for _ in range((high or low) - low):
            begin = self.add(what, begin, backwards)
            self.free[begin].append(end)
        return end

    def reach(self, states: Iterable[int]) -> frozenset:
        found, todo = set(states), list(states)
        while todo:
            for after in self.free[todo.pop()]:
                if after not in found:
                    found.add(after)
                    todo.append(after)
        return frozenset(found)


class Automaton(NamedTuple):
    """``steps[state + byte]`` is the next state; states are multiples of 256 and start at 0.

    States from ``accepting`` on end a match of the rules in ``ends``. ``dead`` leads nowhere (-1: none does).
    """

    steps: list[int]
    accepting: int
    ends: dict[int, tuple[int, ...]]
    dead: int


def compile_rules(rules: Iterable[Rule], anywhere: bool, backwards: bool = False) -> Automaton:
    """One minimal automaton for all ``rules``; ``anywhere`` lets matches begin at every byte."""
    graph = _Graph()
    starts, finals = [], {}
    for number, rule in enumerate(rules):
        starts.append(graph.state())
        finals[graph.add(_Reader(rule).either(), starts[-1], backwards)] = number
    # Bytes that every move treats alike are one class.
    sets = {codes for moves in graph.moves for codes, _ in moves}
    alike = np.array([[b in codes for codes in sets] for b in range(256)])
    _, heads, classes = np.unique(alike, axis=0, return_index=True, return_inverse=True)
    first = graph.reach(starts)
    known, table = {first: 0}, []
    for states in (order := [first]):
        row = []
        for head in heads:
            after = {end for s in states for codes, end in graph.moves[s] if head in codes}
            after = graph.reach([*after, *(first if anywhere else ())])
            if after not in known:
                known[after] = len(order)
                order.append(after)
            row.append(known[after])
        table.append(row)
    table = np.array(table)
    ends = [tuple(sorted({finals[s] for s in states if s in finals})) for states in order]
    # Minimise: split groups of states until all in a group step to the same groups.
    group = np.unique([str(e) for e in ends], return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    member = np.unique(group, return_index=True)[1]
    rank = np.array([(bool(ends[m]), group[m] != group[0]) for m in member])
    place = np.empty(len(member), np.int64)
    place[np.lexsort((rank[:, 1], rank[:, 0]))] = np.arange(len(member))
    steps = np.empty((len(member), 256), np.int64)
    steps[place[group[member]]] = place[group[table[member]]][:, classes.ravel()]
    dead = [int(p) for p, m in zip(place[group[member]], member) if not ends[m] and (steps[p] == p).all()]
    return Automaton(
        (steps * 256).ravel().tolist(), 256 * int((~rank[:, 0]).sum()),
        {256 * int(p): ends[m] for p, m in zip(place[group[member]], member) if ends[m]},
        256 * dead[0] if dead else -1,
    )


class Scanner:
    """Finds the spans of all rules in a text."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.search = compile_rules(rules, anywhere=True)
        self.forward = [compile_rules([r], anywhere=False) for r in rules]
        self.backward = [compile_rules([r], anywhere=False, backwards=True) for r in rules]
        self.checks = [re.compile(r.pattern, re.ASCII | (re.I if r.any_case else 0)) for r in rules]

    @staticmethod
    def _longest(automaton: Automaton, body: Iterable[int]) -> int:
        """Bytes of the longest match from the first byte on; 0 if there is none."""
        steps, accepting, _, dead = automaton
        state = found = 0
        for count, byte in enumerate(body, 1):
            state = steps[state + byte]
            if state >= accepting:
                found = count
            elif state == dead:
                break
        return found

    def spans(self, body: bytes) -> list[tuple[int, int, int]]:
        """``(begin, rule, end)`` in bytes, sorted; matches of one rule do not overlap."""
        steps, accepting, ends, _ = self.search
        done = [0] * len(self.rules)
        found = []
        state = 0
        for at, byte in enumerate(body, 1):
            state = steps[state + byte]
            if state >= accepting:
                for rule in ends[state]:
                    if at <= done[rule]:
                        continue
                    back = self._longest(self.backward[rule], memoryview(body)[done[rule] : at][::-1])
                    if back:
                        begin = at - back
                        end = begin + self._longest(self.forward[rule], memoryview(body)[begin:])
                        done[rule] = end
                        value = self.checks[rule].fullmatch(body[begin:end].decode())[self.rules[rule].group]
                        if len(value) >= self.rules[rule].least:
                            found.append((begin, rule, end))
        return sorted(found)


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...]) -> Scanner:
    """The compiled rules of this Python process, which outlive a task."""
    return Scanner(rules)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Spans of secrets in the whole text of every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id`` and
    ``secrets``, an array of ``kind, start, end`` sorted by start and then in the order
    of ``rules``. Positions count code points from 0, the end excluded. A null or
    empty text has none. Repeated rows repeat in the result.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner(rules).spans
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for piece in pieces(batches):
            rows = []
            for text in piece.column("text").to_pylist():
                body = (text or "").encode()
                spans = find(body)
                if spans and not body.isascii():
                    places = np.array([(begin, end) for begin, _, end in spans])
                    places = characters_before(np.frombuffer(body, np.uint8), places).tolist()
                    spans = [(begin, rule, end) for (begin, end), (_, rule, _) in zip(places, spans)]
                rows.append([{"kind": rules[rule].kind, "start": begin, "end": end} for begin, rule, end in spans])
            yield pa.RecordBatch.from_pydict({"doc_id": piece.column("doc_id"), "secrets": pa.array(rows, pa.list_(span))})

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, secrets array<struct<kind: string, start: int, end: int>>"
    )
