"""A vocabulary as a minimal acyclic transducer from terms to their ordinals.

Terms are added in their order, so everything that the next term cannot change is
frozen at once, and equal ends share their states. Every transition carries how
many terms come before those behind it; the sum along a path is the ordinal of
its term. Many terms are read at once, one byte of each a step.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    keys: np.ndarray  # state and byte of every transition, ascending
    targets: np.ndarray
    skipped: np.ndarray  # terms that come before those behind the transition
    final: np.ndarray  # whether a term ends at the state
    start: int
    size: int  # number of terms

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Ordinal of each term ``data[start:end]``; -1 for terms outside the vocabulary."""
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        at, which = starts.copy(), np.arange(len(starts))
        state, ordinal = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(which):
            key = state << 8 | data[at]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            edge, which, at = edge[known], which[known], at[known] + 1
            state, ordinal = self.targets[edge], ordinal[known] + self.skipped[edge]
            done = at == ends[which]
            accepted = done & self.final[state]
            found[which[accepted]] = ordinal[accepted]
            which, at, state, ordinal = (x[~done] for x in (which, at, state, ordinal))
        return found


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """The transducer of non-empty, distinct ``terms`` in ascending order."""
    states: dict[tuple, int] = {}
    terms_below: list[int] = []

    def freeze(ends_term: bool, edges: list[tuple[int, int]]) -> int:
        state = states.setdefault((ends_term, *edges), len(states))
        if state == len(terms_below):
            terms_below.append(ends_term + sum(terms_below[target] for _, target in edges))
        return state

    # The path of the last term: of each state, whether a term ends there, and its frozen edges.
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""

    def close(depth: int) -> None:
        """Freeze the path below ``depth``."""
        while len(path) > depth + 1:
            state = freeze(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))

    for term in terms:
        common = next((k for k, (a, b) in enumerate(zip(last, term)) if a != b), min(len(last), len(term)))
        close(common)
        path.extend((False, []) for _ in term[common:])
        path[-1] = (True, path[-1][1])
        last = term
    close(0)
    start = freeze(*path[0])

    rows = []
    for (ends_term, *edges), state in states.items():
        before = int(ends_term)
        for byte, target in edges:
            rows.append((state << 8 | byte, target, before))
            before += terms_below[target]
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return Transducer(*table.T.copy(), np.array([key[0] for key in states], bool), start, terms_below[start])
