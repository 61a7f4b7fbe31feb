"""Suffix automata, and their form as one table for reading many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np


class SuffixAutomaton:
    """Reads exactly the substrings of what was added, from state 0.

    ``after`` has the transitions of each state, ``link`` the state of its longest suffix that
    occurs elsewhere too, and ``length`` the longest substring that leads to it.
    """

    def __init__(self) -> None:
        self.after: list[dict[int, int]] = [{}]
        self.link, self.length, self.last = [-1], [0], 0

    def add(self, symbols: Iterable[int]) -> None:
        after, link, length, last = self.after, self.link, self.length, self.last
        for c in symbols:
            new = len(after)
            after.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in after[at]:
                after[at][c] = new
                at = link[at]
            if at >= 0:
                to = after[at][c]
                if length[at] + 1 == length[to]:
                    link[new] = to
                else:
                    copy = len(after)
                    after.append(dict(after[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[new] = copy
                    while at >= 0 and after[at].get(c) == to:
                        after[at][c] = copy
                        at = link[at]
            last = new
        self.last = last

    def matches(self, symbols: Sequence[int]) -> list[int]:
        """For each position the length of the longest match that ends there."""
        after, link, length = self.after, self.link, self.length
        state, matched, out = 0, 0, []
        for c in symbols:
            to = after[state].get(c)
            while to is None and state:
                state = link[state]
                matched = length[state]
                to = after[state].get(c)
            if to is None:
                matched = 0
            else:
                state, matched = to, matched + 1
            out.append(matched)
        return out


def phrase_table(symbols: Sequence[int], width: int) -> np.ndarray:
    """For state s and symbol c, the cell s * width + c holds 2 * width * (next state), plus 1 if
    the longest match ended before c and the next phrase starts with it. The symbol width - 1
    stands for nothing and leaves the state as it is.
    """
    read = SuffixAutomaton()
    read.add(symbols)
    after = read.after
    root = np.zeros(width, np.int64)
    for c, to in after[0].items():
        root[c] = to
    table = np.tile(root * 2 * width + 1, (len(after), 1))
    for s, steps in enumerate(after):
        table[s, list(steps)] = [2 * width * to for to in steps.values()]
    table[:, -1] = np.arange(len(after)) * 2 * width
    return table.reshape(-1).astype(np.int32)
