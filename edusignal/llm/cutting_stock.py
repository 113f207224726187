"""Cutting stock by column generation: which piece lengths to put together.

Given how many pieces there are of each length (in whole units), find patterns, each a
number of pieces per length that fit into one sequence, and how often to use each, so
that few sequences hold all pieces. The linear program starts with patterns of one length
only; a knapsack over the prices of its lengths finds the pattern that saves most, until
the bound on what is left to save is small. Fractions are rounded down, and the few
pieces left over go into the fullest sequence that takes them, longest first.
"""

from __future__ import annotations

import numpy as np


def length_classes(lengths: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """The longest length of each of at most ``most`` classes of neighbouring lengths, chosen
    so that planning every piece with the longest length of its class wastes least."""
    if len(lengths) <= most:
        return lengths
    pieces, units = (np.concatenate([[0.0], np.cumsum(x)]) for x in (counts, counts * lengths))
    # waste[i, j]: one class takes the lengths from place i to place j.
    waste = (pieces[None, 1:] - pieces[:-1, None]) * lengths - (units[None, 1:] - units[:-1, None])
    waste[np.tril_indices(len(lengths), -1)] = np.inf
    least, starts = waste[0], []
    for _ in range(most - 1):
        total = np.concatenate([[0.0], least[:-1]])[:, None] + waste
        starts.append(total.argmin(axis=0))
        least = total.min(axis=0)
    ends, last = [], len(lengths) - 1
    for start in [*reversed(starts), np.zeros(len(lengths), dtype=np.int64)]:
        if last >= 0:
            ends.append(last)
            last = int(start[last]) - 1
    return lengths[ends[::-1]]


def best_pattern(prices: np.ndarray, lengths: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The pieces of highest total price that fit into ``room`` units."""
    value, last = np.zeros(room + 1), np.full(room + 1, -1)
    # A length that costs no less than a shorter one can't be worth taking, nor can a free one.
    ahead = np.maximum.accumulate(np.concatenate([[0.0], prices]))[:-1]
    worth = np.flatnonzero(prices > ahead + 1e-12)
    sizes, gains = lengths[worth], prices[worth]
    u = 1
    while len(worth) and u <= room:
        # So many units ahead depend only on what is known already.
        end = min(u + int(sizes[0]), room + 1)
        fit = sizes[: np.searchsorted(sizes, end)]
        before = np.arange(u, end)[:, None] - fit
        sums = np.where(before >= 0, value[np.maximum(before, 0)] + gains[: len(fit)], -1.0)
        if len(fit):
            best = sums.argmax(axis=1)
            value[u:end], last[u:end] = sums[np.arange(end - u), best], worth[best]
        # Where no length ends, the value before it holds on.
        held = np.maximum.accumulate(np.append(value[u - 1], value[u:end]))[1:]
        last[u:end][held > value[u:end] + 1e-12] = -1
        value[u:end] = held
        u = end
    pattern, u = np.zeros(len(lengths), dtype=np.int64), room
    while u > 0:
        if last[u] < 0:
            u -= 1
        else:
            pattern[last[u]] += 1
            u -= lengths[last[u]]
    return float(value[room]), pattern


def solve(lengths: np.ndarray, demand: np.ndarray, room: int, gap: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use each, as fractions, within ``gap`` of the best."""
    m = len(lengths)
    patterns = np.diag(room // lengths).astype(float)
    inverse, amount, bound = np.diag(1 / np.diag(patterns)), demand / np.diag(patterns), 0.0
    while True:
        prices = inverse.sum(axis=0)
        value, new = best_pattern(prices, lengths, room)
        bound = max(bound, float(prices @ demand) / max(value, 1.0))
        if value <= 1 + 1e-9 or amount.sum() <= bound * (1 + gap):
            return patterns.T.astype(np.int64), amount
        step = inverse @ new
        ratio = np.full(m, np.inf)
        np.divide(amount, step, out=ratio, where=step > 1e-10)
        out = int(np.argmin(ratio))
        size = ratio[out]
        amount = np.maximum(amount - size * step, 0)
        amount[out] = size
        row = inverse[out] / step[out]
        inverse -= np.outer(step, row)
        inverse[out] = row
        patterns[:, out] = new


def plan(lengths: np.ndarray, demand: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Whole patterns and how often to use each; together they hold exactly all pieces."""
    patterns, amount = solve(lengths, demand.astype(float), room)
    times = np.floor(amount + 1e-9).astype(np.int64)
    left = demand - times @ patterns
    while (left < 0).any():
        i = int(np.flatnonzero((patterns[:, left < 0].sum(axis=1) > 0) & (times > 0))[0])
        times[i] -= 1
        left = left + patterns[i]
    rows: list[np.ndarray] = []
    free: list[int] = []
    for i in np.argsort(-lengths):
        length, count = int(lengths[i]), int(left[i])
        # The fullest sequence that takes the length takes as many pieces as it can.
        for k in sorted(range(len(free)), key=lambda k: free[k]):
            here = min(count, free[k] // length)
            rows[k][i] += here
            free[k] -= here * length
            count -= here
        while count:
            here = min(count, room // length)
            rows.append(np.zeros(len(lengths), dtype=np.int64))
            rows[-1][i] = here
            free.append(room - here * length)
            count -= here
    used = times > 0
    return np.vstack([patterns[used], *rows]), np.concatenate([times[used], np.ones(len(rows), dtype=np.int64)])
