"""Exact fitting of small linear models by Newton's method over partitioned data.

Each Newton step is one distributed pass: every partition sums its rows'
contributions to the objective, the gradient and the (d x d) Hessian of a
weighted loss at the current weights, and the partial sums are added up in a
tree on the executors, so only one short vector reaches the driver, which
solves the d x d system. The rows are turned once into one numpy block per
partition and kept cached, so each pass is plain array arithmetic. Step lengths are chosen from a batch
of candidates evaluated in one more pass. With d = 6 features this reaches
the optimum itself in tens of steps, where first-order solvers stop near it.

Losses: logistic (labels 0/1) and the hinge (labels 0/1 read as -1/+1),
the latter smoothed over a width that shrinks towards zero, which tracks the
exact hinge optimum.

Input rows: ``x`` (array of d doubles), ``label`` (0.0 or 1.0) and
``weight`` (instance weight, e.g. the number of identical rows).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The per-partition functions below travel to the Python workers by value, so
# executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP_CANDIDATES = np.array([2.0**-k for k in range(0, 20)])
ROWS_PER_PARTITION = 500_000
SUMMED_TOLERANCE = 1e-6
STAGE_TOLERANCE = 1e-7


def _loss_terms(z: np.ndarray, y: np.ndarray, loss: str, width: float):
    """Loss, first and second derivative in the score, per row."""
    if loss == "logistic":
        s = (2 * y - 1) * z
        value = np.maximum(-s, 0) + np.log1p(np.exp(-np.abs(s)))
        p = 0.5 * (1 + np.tanh(0.5 * z))
        return value, p - y, p * (1 - p)
    sign = 2 * y - 1
    gap = 1 - sign * z
    inside = (gap > 0) & (gap < width)
    value = np.where(gap <= 0, 0.0, np.where(inside, gap * gap / (2 * width), gap - width / 2))
    d1 = np.where(gap <= 0, 0.0, np.where(inside, gap / width, 1.0)) * (-sign)
    d2 = np.where(inside, 1.0 / width, 0.0)
    return value, d1, d2


def _candidate_sums(beta, step, dim, loss, width):
    """Per block: objective, gradient and Hessian sums at beta - t * step for every candidate t."""
    size = 1 + dim + dim * dim

    def run(block):
        x, y, w = block
        acc = np.zeros((len(STEP_CANDIDATES), size))
        z0 = x @ beta
        dz = x @ step
        for k, t in enumerate(STEP_CANDIDATES):
            value, d1, d2 = _loss_terms(z0 - t * dz, y, loss, width)
            acc[k, 0] = float(w @ value)
            acc[k, 1 : 1 + dim] = x.T @ (w * d1)
            acc[k, 1 + dim :] = ((x * (w * d2)[:, None]).T @ x).ravel()
        return acc

    return run


def _to_blocks(rows, dim):
    """One (x, label, weight) numpy block per partition."""
    xs, ys, ws = [], [], []
    for r in rows:
        xs.append(r["x"])
        ys.append(r["label"])
        ws.append(r["weight"])
    if xs:
        yield (np.asarray(xs, dtype=float).reshape(-1, dim), np.asarray(ys, dtype=float), np.asarray(ws, dtype=float))


@dataclass
class LinearFit:
    """Fitted weights, with the objective value and the number of Newton steps taken."""

    weights: np.ndarray
    objective: float
    steps: int
    history: list = field(default_factory=list)


def _add(a, b):
    return a + b


class _Problem:
    def __init__(self, blocks, dim: int, loss: str, reg: float, total: float):
        self.blocks = blocks
        self.dim = dim
        self.loss = loss
        self.reg = reg
        self.width = 1.0
        self.total = total

    def along(self, beta, step):
        """(objective, gradient, Hessian) at beta - t * step for every candidate t, in one pass."""
        d = self.dim
        sums = self.blocks.map(_candidate_sums(beta, step, d, self.loss, self.width)).treeReduce(_add, depth=2)
        sums = sums / self.total
        out = []
        for k, t in enumerate(STEP_CANDIDATES):
            b = beta - t * step
            f = sums[k, 0] + 0.5 * self.reg * float(b @ b)
            g = sums[k, 1 : 1 + d] + self.reg * b
            h = sums[k, 1 + d :].reshape(d, d) + self.reg * np.eye(d)
            out.append((f, g, h))
        return out

    def at(self, beta):
        return self.along(beta, np.zeros(self.dim))[0]


def _direction(g, h, dim):
    # A tiny diagonal shift keeps the solve defined when features are collinear.
    shift = 1e-12 * max(1.0, float(np.trace(h)) / dim)
    return np.linalg.solve(h + shift * np.eye(dim), g)


def _newton(problem: _Problem, beta, max_steps: int, tol: float, history: list):
    f, g, h = problem.at(beta)
    steps = 0
    while steps < max_steps:
        history.append(f)
        step = _direction(g, h, problem.dim)
        decrease = float(g @ step)
        if not np.isfinite(decrease):
            break
        if problem.loss == "logistic" and decrease * problem.total <= SUMMED_TOLERANCE:
            # Judged on the sum, so that a few rare rows among very many are fitted too.
            return beta - step, steps + 1
        if problem.loss != "logistic" and decrease <= tol * max(1.0, abs(f)):
            break
        steps += 1
        candidates = problem.along(beta, step)
        chosen = None
        for t, (ft, gt, ht) in zip(STEP_CANDIDATES, candidates):
            if ft <= f - 1e-4 * t * decrease:
                chosen = (t, ft, gt, ht)
                break
        if chosen is None:
            break
        t, f, g, h = chosen
        beta = beta - t * step
    return beta, steps


def fit_linear(
    data: DataFrame,
    dim: int,
    loss: str = "logistic",
    reg: float = 0.0,
    max_steps: int = 100,
    tol: float = 1e-11,
    final_width: float = 1e-7,
    shrink: float = 0.1,
) -> LinearFit:
    """Weights minimising mean weighted loss + reg/2 |w|^2 (no intercept).

    ``loss`` is 'logistic' or 'hinge'. For the hinge, the smoothing width
    falls from 1 to ``final_width`` by ``shrink`` per stage, warm-starting
    each stage; ``max_steps`` bounds the Newton steps over all stages.
    """
    if loss not in ("logistic", "hinge"):
        raise ValueError("loss must be 'logistic' or 'hinge'")
    rows = data.select("x", "label", "weight")
    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.sum("weight").alias("total")).first()
    # Few, large partitions: a Newton pass costs a task per partition.
    parts = max(1, -(-int(stats["n"]) // ROWS_PER_PARTITION))
    blocks = rows.repartition(parts).rdd.mapPartitions(lambda it: _to_blocks(it, dim))
    cached = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        problem = _Problem(cached, dim, loss, reg, float(stats["total"] or 0.0))
        beta = np.zeros(dim)
        history: list = []
        if problem.total == 0 or stats["n"] == 0:
            return LinearFit(beta, float("nan"), 0, history)
        widths = [1.0]
        if loss == "hinge":
            while widths[-1] > final_width:
                widths.append(widths[-1] * shrink)
        steps = 0
        for width in widths:
            problem.width = width
            # A stage before the last only warm-starts the next one.
            stage_tol = tol
            if loss == "hinge" and width > final_width:
                stage_tol = max(STAGE_TOLERANCE, 1e-3 * width)
            beta, used = _newton(problem, beta, max_steps - steps, stage_tol, history)
            steps += used
            if steps >= max_steps:
                break
        if loss == "hinge" and steps >= max_steps:
            raise RuntimeError(f"the fit needs more than {max_steps} steps")
        if loss == "hinge":
            problem.width = 1e-300
        objective = problem.at(beta)[0]
        return LinearFit(beta, objective, steps, history)
    finally:
        cached.unpersist()


def _to_folded_blocks(rows, dim):
    """One (x, label, weight, fold) numpy block per partition."""
    held = [(r["x"], r["label"], r["weight"], r["fold"]) for r in rows]
    if held:
        x, y, w, fold = zip(*held)
        yield np.asarray(x, dtype=float).reshape(-1, dim), np.asarray(y, dtype=float), np.asarray(w, dtype=float), np.asarray(fold)


def _fold_sums(weights, dim):
    """Per block and (penalty, fold): held-out loss, then loss, gradient and Hessian over the other folds."""

    def run(block):
        x, y, w, fold = block
        sums = np.zeros((*weights.shape[:2], 2 + dim + dim * dim))
        for p, f in np.ndindex(weights.shape[:2]):
            value, d1, d2 = _loss_terms(x @ weights[p, f], y, "logistic", 1.0)
            inside = np.where(fold == f, 0.0, w)
            sums[p, f, :2] = (w - inside) @ value, inside @ value
            sums[p, f, 2 : 2 + dim] = x.T @ (inside * d1)
            sums[p, f, 2 + dim :] = ((x * (inside * d2)[:, None]).T @ x).ravel()
        return sums

    return run


def cross_validate_logistic(data: DataFrame, dim: int, penalties, folds: int, max_passes: int = 300) -> tuple[np.ndarray, float]:
    """Mean held-out log loss for each of ``penalties``, and the rows' total weight.

    ``data`` holds ``x, label, weight`` and ``fold`` (0 to ``folds`` - 1). For every
    penalty and fold, weights without intercept minimise the other folds' mean log
    loss + penalty/2 |w|^2. All fits take their Newton steps together: one pass
    gives every fit its sums at its next weights, and a fit whose step went too
    far tries half of it in the next pass.
    """
    sizes = {r["fold"]: r["n"] for r in data.groupBy("fold").agg(F.sum("weight").alias("n")).collect()}
    total = float(sum(sizes.values()))
    reg = np.asarray(penalties, dtype=float)
    if not total:
        return np.full(len(reg), np.nan), 0.0
    others = np.array([total - sizes.get(f, 0.0) for f in range(folds)])
    parts = -(-data.count() // ROWS_PER_PARTITION)
    blocks = data.select("x", "label", "weight", "fold").repartition(parts).rdd.mapPartitions(lambda it: _to_folded_blocks(it, dim))
    cached = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        shape = (len(reg), folds)
        at, step, length = np.zeros((*shape, dim)), np.zeros((*shape, dim)), np.ones(shape)
        loss, gain, held = np.full(shape, np.inf), np.zeros(shape), np.zeros(shape)
        open_ = np.ones(shape, dtype=bool)
        for _ in range(max_passes):
            tried = np.where(open_[..., None], at - length[..., None] * step, at)
            sums = cached.map(_fold_sums(tried, dim)).treeReduce(_add, depth=2)
            for p, f in zip(*np.nonzero(open_)):
                w, n = tried[p, f], max(others[f], 1.0)  # without other rows the penalty alone counts
                now = sums[p, f, 1] / n + 0.5 * reg[p] * float(w @ w)
                if now > loss[p, f] - 1e-4 * length[p, f] * gain[p, f]:
                    length[p, f] /= 2
                    open_[p, f] = length[p, f] > 1e-9  # no step helps any more: at the limit of rounding
                    continue
                at[p, f], loss[p, f], length[p, f], held[p, f] = w, now, 1.0, sums[p, f, 0]
                g = sums[p, f, 2 : 2 + dim] / n + reg[p] * w
                h = sums[p, f, 2 + dim :].reshape(dim, dim) / n + reg[p] * np.eye(dim)
                step[p, f] = np.linalg.solve(h, g)
                gain[p, f] = float(g @ step[p, f])
                open_[p, f] = gain[p, f] > 1e-14
            if not open_.any():
                return held.sum(axis=1) / total, total
        raise RuntimeError(f"cross-validation didn't converge in {max_passes} passes")
    finally:
        cached.unpersist()
