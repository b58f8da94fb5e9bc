"""Numpy kernels that run inside Spark tasks (``mapInPandas``).

This module imports only numpy and is registered for pickling by value, so
executors receive the kernel code with the task and need no copy of this
package on their path.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

ROW_CHUNK = 256


def distance_sums(zi: np.ndarray, zb: np.ndarray, onehots: list[np.ndarray]) -> list[np.ndarray]:
    """For each labeling, a (rows of zi) x labels matrix of weighted Euclidean distance sums to zb."""
    stacked = np.hstack(onehots)
    edges = np.cumsum([0] + [oh.shape[1] for oh in onehots])
    total = np.zeros((zi.shape[0], stacked.shape[1]))
    for s in range(0, zi.shape[0], ROW_CHUNK):
        part = zi[s:s + ROW_CHUNK]
        d2 = np.zeros((part.shape[0], zb.shape[0]))
        for f in range(zb.shape[1]):
            diff = part[:, f:f + 1] - zb[None, :, f]
            d2 += diff * diff
        np.sqrt(d2, out=d2)
        total[s:s + ROW_CHUNK] = d2 @ stacked
    return [total[:, edges[j]:edges[j + 1]] for j in range(len(onehots))]


def onehots(labels: np.ndarray, w: np.ndarray, n_labels: list[int]) -> list[np.ndarray]:
    """Per labeling, a points x labels matrix holding each point's weight in its label's column."""
    mats = []
    for j, n in enumerate(n_labels):
        m = np.zeros((labels.shape[0], n))
        m[np.arange(labels.shape[0]), labels[:, j]] = w
        mats.append(m)
    return mats


def silhouette_from_sums(sums: np.ndarray, own: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Per-point silhouette from label distance sums, own labels and label weights."""
    rows = np.arange(sums.shape[0])
    w_own = totals[own]
    a = np.where(w_own > 1, sums[rows, own] / np.maximum(w_own - 1, 1), 0.0)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_other = np.where(totals[None, :] > 0, sums / totals[None, :], np.inf)
    mean_other[rows, own] = np.inf
    b = mean_other.min(axis=1)
    m = np.maximum(a, b)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where((w_own > 1) & (m > 0) & np.isfinite(b), (b - a) / m, 0.0)
    return s


def squared_distances(z: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """points x centers matrix of squared Euclidean distances (direct differences)."""
    d2 = np.zeros((z.shape[0], centers.shape[0]))
    for f in range(z.shape[1]):
        diff = z[:, f:f + 1] - centers[None, :, f]
        d2 += diff * diff
    return d2


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of uint64 input."""
    x = x.astype(np.uint64)
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x = x ^ (x >> np.uint64(31))
    return x


def uniform(pid: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from point ids and a salt (run, step, seed)."""
    with np.errstate(over="ignore"):
        h = mix64(pid.astype(np.int64).view(np.uint64) ^ mix64(np.array([salt], dtype=np.uint64))[0])
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lloyd_partials(z: np.ndarray, w: np.ndarray, runs: list[tuple[int, np.ndarray]]):
    """Per (run, cluster) weight, weighted coordinate sums and SSE for one batch.

    ``runs`` holds (run id, centers).  Labels go to the nearest center,
    ties to the lowest index.
    """
    out = []
    for run, centers in runs:
        k = centers.shape[0]
        d2 = squared_distances(z, centers)
        lab = np.argmin(d2, axis=1)
        own = d2[np.arange(z.shape[0]), lab]
        size = np.bincount(lab, weights=w, minlength=k)
        sums = np.stack([np.bincount(lab, weights=w * z[:, f], minlength=k) for f in range(z.shape[1])], axis=1)
        sse = np.bincount(lab, weights=w * own, minlength=k)
        for c in range(k):
            out.append((run, c, size[c], *sums[c], sse[c]))
    return out


def seeding_candidates(pid: np.ndarray, z: np.ndarray, w: np.ndarray,
                       runs: list[tuple[int, np.ndarray, int]]):
    """k-means++ step for each run: this batch's point with the smallest exponential key.

    Key -log(u) / (w * D^2) (D^2 = squared distance to the run's nearest
    chosen center, 1 before the first center): the minimum over all points
    is a draw with probability proportional to w * D^2.
    """
    out = []
    for run, centers, salt in runs:
        if centers.shape[0] == 0:
            score = w.copy()
        else:
            score = w * squared_distances(z, centers).min(axis=1)
        u = uniform(pid, salt)
        with np.errstate(divide="ignore"):
            key = np.where(score > 0, -np.log(u) / score, np.inf)
        i = int(np.argmin(key))
        if np.isfinite(key[i]):
            out.append((run, float(key[i]), int(pid[i]), *[float(v) for v in z[i]]))
    return out


def ward_nearest(ids: list[str], sizes: np.ndarray, vectors: np.ndarray,
                 all_ids: list[str], all_sizes: np.ndarray, all_vectors: np.ndarray):
    """For each group, its Ward-nearest other group.

    Height of A, B: sqrt(2 |A| |B| / (|A| + |B|)) * ||mean A - mean B||; ties go
    to the pair whose smallest members (the ids) are code-point smallest.
    Returns (id, nearest id, height) rows.
    """
    out = []
    order = sorted(range(len(all_ids)), key=lambda j: all_ids[j])
    ranked_ids = [all_ids[j] for j in order]
    ranked_sizes = all_sizes[order]
    ranked_vectors = all_vectors[order]
    for i, gid in enumerate(ids):
        diff = ranked_vectors - vectors[i][None, :]
        dist = np.sqrt((diff * diff).sum(axis=1))
        factor = np.sqrt(2.0 * sizes[i] * ranked_sizes / (sizes[i] + ranked_sizes))
        h = factor * dist
        best = None
        for j in np.argsort(h, kind="stable"):
            other = ranked_ids[j]
            if other == gid:
                continue
            key = (h[j], min(gid, other), max(gid, other))
            if best is None or key < best[0]:
                best = (key, other)
            elif h[j] > best[0][0]:
                break
        if best is not None:
            out.append((gid, best[1], float(best[0][0])))
    return out


def ward_merges(groups: list[dict]) -> list[dict]:
    """All Ward merges of groups that fit one task.

    ``groups`` come in the order of their ids, so that the first of two equally near
    groups is the one the tie rule of ``ward_nearest`` asks for.  Follows nearest
    neighbours until two groups are each other's, merges them and goes on from
    where it came.
    """
    groups = list(groups)
    sizes = np.array([group["size"] for group in groups], dtype=float)
    vectors = np.array([group["vector"] for group in groups], dtype=float)
    gone = np.zeros(len(groups), dtype=bool)
    merges, chain = [], []
    while len(merges) < len(groups) - 1:
        if not chain:
            chain.append(int(np.argmin(gone)))
        at = chain[-1]
        apart = vectors - vectors[at]
        heights = np.sqrt(2.0 * sizes[at] * sizes / (sizes[at] + sizes)) * np.sqrt((apart * apart).sum(axis=1))
        heights[gone] = np.inf
        heights[at] = np.inf
        near = int(np.argmin(heights))
        if len(chain) < 2 or chain[-2] != near:
            chain.append(near)
            continue
        del chain[-2:]
        one, two = sorted((at, near))
        a, b = groups[one], groups[two]
        height = max(float(heights[near]), a["height"], b["height"])
        names = [[a["id"], b["id"]]] + [list(side["last"]) for side in (a, b)
                                        if side["last"] is not None and side["height"] == height]
        groups[one] = {"id": a["id"], "members": sorted([*a["members"], *b["members"]]), "size": a["size"] + b["size"],
                       "height": height, "last": max(names), "left": a["members"], "right": b["members"]}
        merges.append(groups[one])
        vectors[one] = (vectors[one] * sizes[one] + vectors[two] * sizes[two]) / (sizes[one] + sizes[two])
        sizes[one] += sizes[two]
        gone[two] = True
    return merges


def poisson_trends(counts: np.ndarray, times: np.ndarray, season: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Level and slope of every row of ``counts`` that maximise its Poisson likelihood.

    The expected value at time t is exp(level + slope * t + season[t]).  Newton steps
    for all rows at once, kept short enough not to overshoot the exponential.
    Each row needs counts above 0 at two times or more.
    """
    level = np.log(counts.sum(axis=1) / np.exp(season).sum())
    slope = np.zeros(len(counts))
    for _ in range(200):
        expected = np.exp(level[:, None] + slope[:, None] * times + season)
        rest = counts - expected
        g0, g1 = rest.sum(axis=1), rest @ times
        h00, h01, h11 = expected.sum(axis=1), expected @ times, expected @ (times * times)
        det = h00 * h11 - h01 * h01
        up, turn = (h11 * g0 - h01 * g1) / det, (h00 * g1 - h01 * g0) / det
        length = np.abs(up) + np.abs(turn)
        short = np.minimum(1.0, 2.0 / np.maximum(length, 1e-300))
        level, slope = level + short * up, slope + short * turn
        if length.max(initial=0.0) < 1e-10:
            break
    return level, slope


def season_equations(counts: np.ndarray, times: np.ndarray, month: np.ndarray, season: np.ndarray) -> list[tuple]:
    """The rows' part of the Newton equations for 12 shared month effects, as (row, column, value).

    Column 12 is the gradient.  Levels and slopes follow the month effects, which takes
    their share out of the matrix.
    """
    level, slope = poisson_trends(counts, times, season[month])
    expected = np.exp(level[:, None] + slope[:, None] * times + season[month])
    in_month = np.eye(12)[month]
    h00, h01, h11 = expected.sum(axis=1), expected @ times, expected @ (times * times)
    det = h00 * h11 - h01 * h01
    b0, b1 = expected @ in_month, (expected * times) @ in_month
    own = (b0.T * (h11 / det)) @ b0 - (b0.T * (h01 / det)) @ b1 - (b1.T * (h01 / det)) @ b0 + (b1.T * (h00 / det)) @ b1
    matrix = np.column_stack([np.diag(b0.sum(axis=0)) - own, (counts - expected).sum(axis=0) @ in_month])
    return [(i, j, float(matrix[i, j])) for i in range(12) for j in range(13)]
