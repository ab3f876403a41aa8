"""Minimal acyclic transducers: a sorted list of terms that numbers its own entries.

Terms share common beginnings and endings as states. Each transition carries how
many terms come before it, so the sum along a term's path is the term's place in
the sorted list. Many words are followed at once, one byte of each per step.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

#: Bytes that terms consist of: letters, and every byte of a character beyond ASCII.
TERM_BYTE = np.zeros(256, bool)
TERM_BYTE[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: A-Z to a-z, all other bytes to themselves.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: The bit that stands for each byte within its word of 64.
BIT = np.uint64(1) << (np.arange(256, dtype=np.uint64) & np.uint64(63))


def build_transducer(terms: Iterable[bytes]) -> tuple[bytes, bytes, bytes, bytes, bytes]:
    """States and transitions of sorted, distinct, non-empty terms, as arrays to store.

    The states of the latest term stay open; those that the next term doesn't share are
    closed, and equal closed states become one. Returns final (uint8) and degree (uint16)
    per state, then label (uint8), target (int32) and below (int32, the terms of the
    state that come before) per transition. The start is the last state.
    """
    known: dict[tuple, int] = {}
    reached: list[int] = []
    path, previous = [[False, []]], b""

    def close(state: list) -> int:
        key = (state[0], *state[1])
        if key not in known:
            known[key] = len(reached)
            reached.append(state[0] + sum(reached[target] for _, target in state[1]))
        return known[key]

    def close_below(depth: int) -> None:
        while len(path) > depth + 1:
            target = close(path.pop())
            path[-1][1].append((previous[len(path) - 1], target))

    for term in terms:
        shared = next((i for i, (a, b) in enumerate(zip(term, previous)) if a != b), min(len(term), len(previous)))
        close_below(shared)
        path.extend([False, []] for _ in range(len(term) - shared))
        path[-1][0] = True
        previous = term
    close_below(0)
    close(path[0])

    labels, targets, below = [], [], []
    for final, *moves in known:
        before = int(final)
        for label, target in moves:
            labels.append(label)
            targets.append(target)
            below.append(before)
            before += reached[target]
    return (np.array([key[0] for key in known], np.uint8).tobytes(),
            np.array([len(key) - 1 for key in known], np.uint16).tobytes(),
            bytes(labels), np.array(targets, np.int32).tobytes(), np.array(below, np.int32).tobytes())


@dataclass
class Transducer:
    """A stored transducer made ready to follow words.

    ``present`` has a bit for each byte that leads on from a state, in four words per
    state; counting the bits before a byte gives the place of its transition.
    """

    final: np.ndarray
    present: np.ndarray
    first: np.ndarray
    target: np.ndarray
    below: np.ndarray

    @classmethod
    def load(cls, final: bytes, degree: bytes, label: bytes, target: bytes, below: bytes) -> Transducer:
        degrees, labels = np.frombuffer(degree, np.uint16), np.frombuffer(label, np.uint8)
        cell = np.repeat(np.arange(len(degrees)) * 4, degrees) + (labels >> 6)
        present = np.zeros(4 * len(degrees), np.uint64)
        np.bitwise_or.at(present, cell, BIT[labels])
        first = np.cumsum(np.bitwise_count(present), dtype=np.int32) - np.bitwise_count(present)
        return cls(np.frombuffer(final, np.uint8).astype(bool), present, first.astype(np.int32),
                   np.frombuffer(target, np.int32), np.frombuffer(below, np.int32))

    def places(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The place among the terms of each word (``lengths`` bytes of ``data`` from ``starts``), -1 if none."""
        found = np.full(len(starts), -1, np.int64)
        word, at, left = np.arange(len(starts)), starts, lengths
        state, before = np.full(len(starts), len(self.final) - 1, np.int32), np.zeros(len(starts), np.int32)
        while len(word):
            byte = data[at]
            cell = state * 4 + (byte >> 6)
            bits, bit = self.present[cell], BIT[byte]
            leads_on = (bits & bit) != 0
            edge = (self.first[cell] + np.bitwise_count(bits & (bit - np.uint64(1))))[leads_on]
            word, at, left = word[leads_on], at[leads_on] + 1, left[leads_on] - 1
            state, before = self.target[edge], before[leads_on] + self.below[edge]
            ended = left == 0
            if ended.any():
                term = ended & self.final[state]
                found[word[term]] = before[term]
                going = ~ended
                word, at, left, state, before = (part[going] for part in (word, at, left, state, before))
        return found


def find_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, length) of every longest run of term bytes in texts that lie one after another."""
    inside = TERM_BYTE[data]
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = ends[(ends > 0) & (ends < len(data))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1 - starts
