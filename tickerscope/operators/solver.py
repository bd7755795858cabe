"""Bounded mean-variance weights for one history, solved with NumPy.

The ranking objective is ``U(w) = mean(s) - 0.5 var(s) + terms without w`` with
``s = w . z``. With ``mu`` and ``cov`` the mean and sample covariance of the
scaled metrics z this is the concave quadratic ``mu.w - 0.5 w'cov w``, maximised
subject to ``sum w = 1`` and ``lo <= w_j <= hi``. The solver needs only ``mu`` and
``cov``, never the rows.

It is the pairwise (maximal violating pair) method of Platt's Sequential Minimal
Optimization (1998): starting from equal weights, move weight from the metric
with the lowest gradient that can still give to the one with the highest that
can still take, by the exact line-search step clipped to the bounds, until the
gradient gap closes.

Often many weight vectors are equally good: a short history leaves most directions
open, and so do metrics that always agree. A second step then picks the one nearest to
equal weights, so a free choice never looks like a preference.
"""

from __future__ import annotations

import numpy as np

GAP_TOLERANCE = 1e-12
MAX_STEPS = 200_000
# A direction in which the utility changes by less than this per unit of weight is free.
FREE_TOLERANCE = 1e-9


def feasible(k: int, lo: float, hi: float) -> bool:
    return k >= 2 and k * lo <= 1.0 + 1e-12 and k * hi >= 1.0 - 1e-12


def solve_weights(mu: np.ndarray, cov: np.ndarray, lo: float, hi: float) -> tuple[np.ndarray, bool]:
    """Maximiser of ``mu.w - 0.5 w'cov w`` on the bounded simplex, and whether it was solved.

    Of several maximisers it is the one nearest to equal weights.
    Infeasible bounds (fewer than two metrics, or too many for the bounds) give
    equal weights and ``False``; a gap still open after ``MAX_STEPS`` gives the
    weights so far and ``False``.
    """
    k = len(mu)
    w = np.full(k, 1.0 / k) if k else np.zeros(0)
    if not feasible(k, lo, hi):
        return w, False
    g = mu - cov @ w
    for step_no in range(MAX_STEPS):
        can_take = w < hi
        can_give = w > lo
        if not can_take.any() or not can_give.any():
            break
        i = int(np.flatnonzero(can_take)[np.argmax(g[can_take])])
        j = int(np.flatnonzero(can_give)[np.argmin(g[can_give])])
        gap = g[i] - g[j]
        if gap <= GAP_TOLERANCE or i == j:
            break
        curvature = cov[i, i] + cov[j, j] - 2.0 * cov[i, j]
        room_i, room_j = hi - w[i], w[j] - lo
        step = gap / curvature if curvature > 0 else np.inf
        if step >= room_i and room_i <= room_j:
            step, w[i], w[j] = room_i, hi, w[j] - room_i
        elif step >= room_j:
            step, w[i], w[j] = room_j, w[i] + room_j, lo
        else:
            w[i] += step
            w[j] -= step
        if step_no % 64 == 63:
            g = mu - cov @ w
        else:
            g -= step * (cov[:, i] - cov[:, j])
    else:
        return w, False
    return nearest_to_equal(mu, cov, w, lo, hi), True


def nearest_to_equal(mu: np.ndarray, cov: np.ndarray, best: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """The weights nearest to equal ones among all that are as good as ``best``.

    Maximisers share their sum, ``mu.w`` and ``cov w``, so they are where a plane meets the
    bounds. Dykstra's alternating projections (1983) find the point there that is nearest
    to the start.
    """
    _, size, basis = np.linalg.svd(np.vstack([np.ones(len(best)), mu, cov]))
    shared = basis[:len(size)][size > FREE_TOLERANCE]
    target = shared @ best
    equal, clipped = np.full(len(best), 1.0 / len(best)), np.zeros(len(best))
    w = equal
    for _ in range(MAX_STEPS):
        on_plane = w + shared.T @ (target - shared @ w)
        new = np.clip(on_plane + clipped, lo, hi)
        clipped += on_plane - new
        settled = max(np.abs(new - w).max(), np.abs(new - on_plane).max()) < GAP_TOLERANCE
        w = new
        if settled:
            break
    else:
        return best
    # Which weights lie on a bound is clear by now; the others then follow exactly.
    exact = np.where(w < lo + FREE_TOLERANCE, lo, np.where(w > hi - FREE_TOLERANCE, hi, w))
    inner = (exact > lo) & (exact < hi)
    rest = target - shared[:, ~inner] @ exact[~inner] - shared[:, inner] @ equal[inner]
    exact[inner] = equal[inner] + np.linalg.pinv(shared[:, inner], rcond=FREE_TOLERANCE) @ rest
    good = np.abs(shared @ exact - target).max() < FREE_TOLERANCE and exact.min() >= lo and exact.max() <= hi
    return exact if good else w


def kkt_gap(mu: np.ndarray, cov: np.ndarray, w: np.ndarray, lo: float, hi: float) -> float:
    """Largest gradient gap between a metric that could take weight and one that could give it."""
    g = mu - cov @ w
    take, give = w < hi - 1e-12, w > lo + 1e-12
    if not take.any() or not give.any():
        return 0.0
    return float(max(0.0, g[take].max() - g[give].min()))
