"""Per-window summary rules on NumPy arrays.

These run inside grouped Pandas UDFs on one bounded group at a time: a block
of consecutive windows of one feed (see ``carrykm.operators.chain``). A window
holds at most ``window_size`` points plus k carried centres, so every array
here is small; Spark does the partitioning, shuffling and state carrying.

Two rules:

* ``summarize_first``: seeds are the first k distinct vectors in input order,
  then one weighted assign-and-move step and a final reassignment. It is
  deterministic and can be checked against SQL.
* ``summarize_parallel``: seeds chosen by scalable k-means++ (k-means||),
  then one weighted Lloyd step and a final reassignment, as the original job's
  MLlib fit did with ``maxIter=1``.

Both return ``(centres, weights, predictions)`` for centres whose assigned
weight is positive. Distances are Euclidean; equal distances go to the lower
centre number.
"""

from __future__ import annotations

import numpy as np


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Matrix of squared distances, rows of ``x`` against rows of ``c``."""
    diff = x[:, None, :] - c[None, :, :]
    return np.einsum("ijk,ijk->ij", diff, diff)


def nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (lowest index on ties) and its squared distance."""
    d2 = squared_distances(x, c)
    lab = np.argmin(d2, axis=1)
    return lab, d2[np.arange(len(x)), lab]


def first_distinct(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of the first ``k`` distinct rows, in input order (0.0 equals -0.0)."""
    if len(x) == 0:
        return np.zeros(0, dtype=np.int64)
    xn = np.ascontiguousarray(x + 0.0)
    keys = xn.view(np.dtype((np.void, xn.dtype.itemsize * xn.shape[1]))).ravel()
    _, first = np.unique(keys, return_index=True)
    return np.sort(first)[:k]


def assign_and_move(x: np.ndarray, w: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """One weighted Lloyd step: each seed moves to the weighted mean of its rows.

    A seed with no rows, or only zero weight, stays where it is.
    """
    lab, _ = nearest(x, seeds)
    m, d = seeds.shape
    tw = np.bincount(lab, weights=w, minlength=m)
    sums = np.zeros((m, d))
    np.add.at(sums, lab, x * w[:, None])
    moved = seeds.copy()
    ok = tw > 0
    moved[ok] = sums[ok] / tw[ok][:, None]
    return moved


def final_weights(x: np.ndarray, w: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Total weight assigned to each centre."""
    lab, _ = nearest(x, centres)
    return np.bincount(lab, weights=w, minlength=len(centres))


def _kept(centres: np.ndarray, weights: np.ndarray):
    keep = np.nonzero(weights > 0)[0]
    return centres[keep], weights[keep], keep.astype(np.int32)


def summarize_first(x: np.ndarray, w: np.ndarray, k: int):
    """Deterministic summary: first-k-distinct seeds, one step, final reassignment."""
    if len(x) == 0 or k <= 0:
        return np.zeros((0, x.shape[1] if x.ndim == 2 else 0)), np.zeros(0), np.zeros(0, dtype=np.int32)
    seeds = x[first_distinct(x, k)]
    centres = assign_and_move(x, w, seeds)
    return _kept(centres, final_weights(x, w, centres))


def lloyd_until_stable(x: np.ndarray, w: np.ndarray, seeds: np.ndarray, tol: float, max_rounds: int):
    """Weighted Lloyd rounds until no centre moves more than ``tol``."""
    centres = seeds
    rounds = 0
    while rounds < max_rounds:
        moved = assign_and_move(x, w, centres)
        rounds += 1
        shift = np.sqrt(((moved - centres) ** 2).sum(axis=1)).max() if len(centres) else 0.0
        centres = moved
        if shift <= tol:
            break
    return centres, rounds


def parallel_seeds(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator, steps: int = 3) -> np.ndarray:
    """k-means|| seeding (Bahmani et al., 2012) on one small weighted window.

    Starts from one positive-weight row, then for ``steps`` rounds keeps each
    row with probability ``min(1, 2 k w d^2 / sum(w d^2))``. The distinct
    candidates, weighted by the rows nearest to them, are reduced to k seeds
    by weighted k-means++. When sampling yields fewer than
    ``min(k, distinct positive-weight rows)`` candidates, further distinct
    positive-weight rows are added in random order, so the count is exact.
    """
    pos = np.nonzero(w > 0)[0]
    if len(pos) == 0 or k <= 0:
        return np.zeros((0, x.shape[1]))
    xp, wp = x[pos], w[pos]
    distinct_idx = first_distinct(xp, len(xp))
    xd = xp[distinct_idx]
    target = min(k, len(xd))

    cand = [xp[rng.integers(len(xp))]]
    cost = squared_distances(xp, np.asarray(cand)).min(axis=1)
    for _ in range(steps):
        total = float((wp * cost).sum())
        if total <= 0:
            break
        keep = rng.random(len(xp)) < 2.0 * k * wp * cost / total
        if not keep.any():
            continue
        new = xp[keep]
        cand.extend(new)
        cost = np.minimum(cost, squared_distances(xp, new).min(axis=1))
    c = np.asarray(cand)
    c = c[first_distinct(c, len(c))]
    if len(c) < target:
        present = {row.tobytes() for row in (c + 0.0)}
        extra = [row for row in (xd + 0.0)[rng.permutation(len(xd))] if row.tobytes() not in present]
        c = np.vstack([c, np.asarray(extra[: target - len(c)])])
    if len(c) <= target:
        return c
    cw = final_weights(xp, wp, c)
    return _weighted_plus_plus(c, cw, target, rng)


def _weighted_plus_plus(c: np.ndarray, cw: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Pick k of the distinct candidates by weighted k-means++.

    The first is drawn in proportion to weight, each next one in proportion to
    weight times squared distance to those already picked. Picked candidates
    have distance 0, so the picks are distinct candidates, hence input rows.
    """
    chosen = [int(rng.choice(len(c), p=cw / cw.sum()))]
    d2 = squared_distances(c, c[chosen]).min(axis=1)
    while len(chosen) < k:
        p = cw * d2
        if p.sum() <= 0:
            rest = [i for i in range(len(c)) if i not in chosen]
            chosen.extend(rest[: k - len(chosen)])
            break
        nxt = int(rng.choice(len(c), p=p / p.sum()))
        chosen.append(nxt)
        d2 = np.minimum(d2, squared_distances(c, c[[nxt]])[:, 0])
    return c[chosen]


def summarize_parallel(x: np.ndarray, w: np.ndarray, k: int, rng: np.random.Generator, steps: int = 3):
    """k-means|| seeds, one weighted Lloyd step, final reassignment."""
    seeds = parallel_seeds(x, w, k, rng, steps)
    if len(seeds) == 0:
        return np.zeros((0, x.shape[1])), np.zeros(0), np.zeros(0, dtype=np.int32)
    centres = assign_and_move(x, w, seeds)
    return _kept(centres, final_weights(x, w, centres))
