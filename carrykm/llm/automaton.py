"""One deterministic automaton for many regular expressions over bytes.

The expressions are read backwards: run from the last byte of a text to the
first, the automaton is in an accepting state exactly where a match can start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Tree = tuple  # ("byte", mask) | ("seq", [..]) | ("or", [..]) | ("repeat", tree, least, most or None)


def parse(pattern: str, any_case: bool = False) -> Tree:
    """Syntax tree of a pattern: literals, escapes (``\\xHH`` or a quoted
    character), classes with ranges, groups, ``|``, ``? * +`` and ``{m,n}``."""
    at = 0

    def peek() -> str:
        return pattern[at:at + 1]

    def take() -> str:
        nonlocal at
        at += 1
        return pattern[at - 1]

    def character() -> int:
        nonlocal at
        if (c := take()) != "\\":
            return ord(c)
        if (c := take()) != "x":
            if c.isalnum():
                raise ValueError(f"\\{c} is not supported")
            return ord(c)
        at += 2
        return int(pattern[at - 2:at], 16)

    def mask(first: int, last: int) -> int:
        bits = sum(1 << b for b in range(first, last + 1))
        if any_case:
            for b in range(first, last + 1):
                if chr(b).isascii() and chr(b).isalpha():
                    bits |= 1 << (b ^ 32)
        return bits

    def item() -> Tree:
        if peek() == "(":
            take()
            tree = choice()
            take()
            return tree
        if peek() != "[":
            return ("byte", mask(b := character(), b))
        take()
        bits = 0
        while peek() != "]":
            first = last = character()
            if peek() == "-" and pattern[at + 1] != "]":
                take()
                last = character()
            bits |= mask(first, last)
        take()
        return ("byte", bits)

    def sequence() -> Tree:
        items = []
        while peek() and peek() not in "|)":
            tree = item()
            while peek() and peek() in "?*+{":
                if (c := take()) == "{":
                    end = pattern.index("}", at)
                    least, comma, most = pattern[at:end].partition(",")
                    while take() != "}":
                        pass
                    tree = ("repeat", tree, int(least), int(most) if most else None if comma else int(least))
                else:
                    tree = ("repeat", tree, int(c == "+"), 1 if c == "?" else None)
            items.append(tree)
        return ("seq", items)

    def choice() -> Tree:
        options = [sequence()]
        while peek() == "|":
            take()
            options.append(sequence())
        return ("or", options)

    return choice()


class Automaton:
    """Subset construction and minimisation of ``(pattern, any_case)`` rules
    into one transition array. State s stands at row ``256 * s``."""

    def __init__(self, rules: list[tuple[str, bool]]) -> None:
        self.steps: list[tuple[int, int]] = []  # a state's byte mask and its next state
        self.free: list[list[int]] = []  # states reached without a byte
        ends = [self._state() for _ in rules]
        starts = [self._build(parse(*rule), end) for rule, end in zip(rules, ends)]
        masks = {mask for mask, _ in self.steps if mask}
        kinds: dict[tuple[bool, ...], int] = {}
        kind_of = [kinds.setdefault(tuple(bool(mask >> b & 1) for mask in masks), len(kinds)) for b in range(256)]
        byte_of = [kind_of.index(kind) for kind in range(len(kinds))]

        start = self._closure(starts)
        numbers, rows, queue = {start: 0}, [], [start]
        for states in queue:
            row = []
            for b in byte_of:
                reached = self._closure([self.steps[s][1] for s in states if self.steps[s][0] >> b & 1]) | start
                if reached not in numbers:
                    numbers[reached] = len(numbers)
                    queue.append(reached)
                row.append(numbers[reached])
            rows.append(row)
        accepts = np.array([sum(1 << k for k, end in enumerate(ends) if end in states) for states in queue])
        moves, accepts = self._minimise(np.array(rows), accepts)
        order = np.argsort(accepts > 0, kind="stable")  # accepting states last
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.moves = (256 * place[moves[order]][:, kind_of]).astype(np.int32).ravel()
        self.accepts = accepts[order].tolist()
        self.accepting = 256 * int((accepts == 0).sum())
        self.start = 256 * int(place[0])
        del self.steps, self.free

    def _state(self, mask: int = 0, target: int = 0) -> int:
        self.steps.append((mask, target))
        self.free.append([])
        return len(self.steps) - 1

    def _build(self, tree: Tree, end: int) -> int:
        """States that read ``tree`` backwards and then go on to ``end``."""
        kind, what = tree[:2]
        if kind == "byte":
            return self._state(what, end)
        if kind == "seq":
            for part in what:
                end = self._build(part, end)
            return end
        fork = self._state()
        if kind == "or":
            self.free[fork] = [self._build(part, end) for part in what]
            return fork
        _, _, least, most = tree
        if most is None:
            self.free[fork] = [end, self._build(what, fork)]
            end = fork
        else:
            leave = end
            for _ in range(most - least):
                fork = self._state()
                self.free[fork] = [leave, self._build(what, end)]
                end = fork
        for _ in range(least):
            end = self._build(what, end)
        return end

    def _closure(self, states: list[int]) -> frozenset[int]:
        found, queue = set(states), list(states)
        for state in queue:
            new = [s for s in self.free[state] if s not in found]
            found.update(new)
            queue += new
        return frozenset(found)

    @staticmethod
    def _minimise(moves: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge states that no text tells apart. State 0 stays first."""
        _, group = np.unique(accepts, return_inverse=True)
        while True:
            _, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_inverse=True)
            if finer.max() == group.max():
                break
            group = finer.ravel()
        _, first = np.unique(group, return_index=True)
        order = np.argsort(first)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return rank[group][moves[first[order]]], accepts[first[order]]

    def scanner(self) -> "Scanner":
        return Scanner(self)


class Scanner:
    """Runs an automaton over texts."""

    def __init__(self, automaton: Automaton) -> None:
        numbers = list(range(int(automaton.moves.max()) + 1))  # one object for each number
        self.moves = list(map(numbers.__getitem__, automaton.moves.tolist()))
        self.accepts, self.accepting, self.start = automaton.accepts, automaton.accepting, automaton.start

    def starts(self, data: bytes) -> Iterator[tuple[int, int]]:
        """Where matches can start, from first to last, with a bit set of the
        rules that match there."""
        moves, accepting, state, place = self.moves, self.accepting, self.start, len(data)
        found = []
        for byte in reversed(data):
            place -= 1
            state = moves[state + byte]
            if state >= accepting:
                found.append((place, self.accepts[state >> 8]))
        return reversed(found)
