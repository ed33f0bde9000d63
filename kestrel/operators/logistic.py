"""Logistic regression on tables of plain numbers and category codes.

One-hot encoding turns sixteen category columns into hundreds of slots that are nearly all
zero. The fit never builds them: a row's share of the gradient falls on the slots of its own
codes, and its share of the Hessian on pairs of its codes, so both are sums per code and per
pair of codes. The table keeps one column per feature, and each step reads it once.

Every step is a Newton step, penalised or not. Several fits, such as the folds and grid points
of a validation, share the passes over the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.operators.features import code_index

#: Numbers in one piece of the sums that tasks pass on.
PIECE = 1 << 16
#: Most bytes of sums that the driver takes in one pass; more fits than that take turns.
SUM_BYTES = 128 << 20


@dataclass(frozen=True)
class Fit:
    """One fit to make: its penalty, and the fold that it leaves out (None: no fold).

    The penalty is ``strength * (l1_share * |w|_1 + (1 - l1_share) / 2 * |w|_2^2)`` on the
    weights of the features as they are; the intercept is free.
    """

    strength: float = 0.0
    l1_share: float = 0.0
    held_out: int | None = None


@dataclass
class LogisticModel:
    """Weights of a fitted model: one per plain column, and one per code of each category."""

    intercept: float
    numeric: dict[str, float]
    codes: dict[str, np.ndarray]
    loss: float = 0.0
    iterations: int = 0

    @property
    def coefficients(self) -> np.ndarray:
        """All weights in slot order: the plain columns, then one block per category."""
        return np.concatenate([np.array(list(self.numeric.values()), float), *self.codes.values()])

    def margin(self) -> Column:
        """Log-odds of label 1 for a table with the model's columns, without missing numbers."""
        total = F.lit(float(self.intercept))
        for name, weight in self.numeric.items():
            if weight:
                total = total + F.col(name) * F.lit(float(weight))
        for name, weights in self.codes.items():
            if weights.any():
                table = F.array(*[F.lit(float(w)) for w in [*weights, 0.0]])
                total = total + F.get(table, code_index(name, len(weights)))
        return total


@dataclass
class _Layout:
    """Where each feature lies in the sums: the intercept, the plain columns, then codes that occur."""

    mean: np.ndarray
    scale: np.ndarray
    slots: list[np.ndarray]  # of each category: the codes that occur, in order
    widths: list[int]
    rows: int
    positives: float

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum([1 + len(self.mean), *map(len, self.slots)])


def _coded(rows: DataFrame, numeric: Sequence[str], widths: Mapping[str, int], label: str) -> DataFrame:
    """Label, plain numbers, codes and fold of every row, as the tasks read them."""
    fold = F.col("fold").cast("int") if "fold" in rows.columns else F.lit(-1)
    return rows.select(
        F.col(label).cast("double").alias("y"), F.array(*[F.col(c).cast("double") for c in numeric]).alias("x"),
        F.array(*[code_index(c, w) for c, w in widths.items()]).cast("array<int>").alias("codes"), fold.alias("fold"),
    )


def _layout(coded: DataFrame, plain: int, widths: Mapping[str, int]) -> _Layout:
    moments = Summarizer.metrics("mean", "std").summary(array_to_vector("x"))
    whole = coded.groupBy(F.lit(0).alias("all")).agg(F.count("y"), F.sum("y"), moments.alias("x")).first()  # None for an empty table
    _, count, positives, x = whole or (0, 0, 0.0, None)
    seen = coded.select(F.posexplode("codes")).distinct().collect() if widths else []
    slots = [np.array(sorted(code for at, code in seen if at == i and code < width), int) for i, width in enumerate(widths.values())]
    mean, spread = (x.mean.toArray(), x.std.toArray()) if count and plain else (np.zeros(plain), np.zeros(plain))
    scale = np.where(spread > 1e-12 * np.abs(mean), spread, np.inf)  # a constant column gets weight 0
    return _Layout(mean, scale, slots, list(widths.values()), count, positives)


def _sums(coded: DataFrame, at: _Layout, weights: np.ndarray, held_out: Sequence[int | None]) -> np.ndarray:
    """Rows, log-loss, gradient and upper Hessian at each row of ``weights``, summed over the table."""
    starts, slots, size = at.starts, at.slots, weights.shape[1]
    known = [np.full(width + 1, len(own)) for width, own in zip(at.widths, slots)]
    for table, own in zip(known, slots):
        table[own] = np.arange(len(own))
    upper = np.triu_indices(size)
    mean, scale, plain = at.mean, at.scale, 1 + len(at.mean)
    by_code = [np.hstack((weights[:, a:b], np.zeros((len(weights), 1)))) for a, b in zip(starts, starts[1:])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads = np.zeros((len(weights), 2 + size))
        hessians = np.zeros((len(weights), size, size))
        for batch in batches:
            n = len(batch)
            if not n:
                continue
            y, fold = batch.column(0).to_numpy(), batch.column(3).to_numpy()
            x = np.ones((n, plain))
            x[:, 1:] = (batch.column(1).flatten().to_numpy().reshape(n, -1) - mean) / scale
            flat_x = np.ascontiguousarray(x.T)
            codes = batch.column(2).flatten().to_numpy().reshape(n, -1) if slots else np.zeros((n, 0), int)
            place = [table[codes[:, c]] for c, table in enumerate(known)]
            pairs = [
                (a, b, place[a] * (len(slots[b]) + 1) + place[b])
                for a in range(len(slots)) for b in range(a + 1, len(slots)) if len(slots[a]) and len(slots[b])
            ]
            for m, w in enumerate(weights):
                use = np.ones(n) if held_out[m] is None else (fold != held_out[m]).astype(float)
                margin = x @ w[:plain] + sum(table[m][own] for table, own in zip(by_code, place))
                p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
                slope, bend = (p - y) * use, p * (1 - p) * use
                head, hessian = heads[m], hessians[m]
                head[:2] += use.sum(), use @ (np.logaddexp(0, margin) - y * margin)
                head[2 : 2 + plain] += x.T @ slope
                bent = flat_x * bend
                hessian[:plain, :plain] += bent @ x
                for c, own in enumerate(place):
                    k, a, b = len(slots[c]), starts[c], starts[c + 1]
                    if k:
                        head[2 + a : 2 + b] += np.bincount(own, slope, k + 1)[:k]
                        hessian[:plain, a:b] += [np.bincount(own, column, k + 1)[:k] for column in bent]
                        hessian[range(a, b), range(a, b)] += np.bincount(own, bend, k + 1)[:k]
                for a, b, both in pairs:
                    rows, columns = len(slots[a]), len(slots[b])
                    shared = np.bincount(both, bend, (rows + 1) * (columns + 1)).reshape(rows + 1, columns + 1)
                    hessian[starts[a] : starts[a + 1], starts[b] : starts[b + 1]] += shared[:rows, :columns]
        flat = np.hstack((heads, hessians[:, upper[0], upper[1]])).ravel()
        for part, start in enumerate(range(0, len(flat), PIECE)):
            own = flat[start : start + PIECE]
            ends = pa.array([0, len(own)], pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.ListArray.from_arrays(ends, pa.array(own))], ["part", "own"])

    cores = coded.sparkSession.sparkContext.defaultParallelism
    # A few tasks per core, however many files there are, so that the sums don't outgrow the rows.
    parts = coded.coalesce(4 * cores).mapInArrow(run, "part int, own array<double>")
    total = parts.groupBy("part").agg(Summarizer.sum(array_to_vector("own")).alias("total")).collect()
    return np.concatenate([r.total.toArray() for r in sorted(total, key=lambda r: r.part)]).reshape(len(weights), -1)


def _best_weights(gradient: np.ndarray, hessian: np.ndarray, now: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Lowest point of the quadratic at ``now`` plus the penalties.

    With an absolute penalty, coordinates are set in turn; between full turns only those that
    are not zero take part.
    """
    # A little damping keeps slots solvable whose rows are already fitted without doubt.
    bend = hessian + np.diag(l2 + 1e-8)
    pull = hessian @ now + 1e-8 * now - gradient
    if not l1.any():
        return np.linalg.solve(bend, pull)
    weights, diagonal = now.copy(), np.diag(bend)
    moved = bend @ weights
    everything = np.arange(len(now))
    for _ in range(200):
        largest = 0.0
        for turn in range(500):
            chosen = everything if turn == 0 else np.flatnonzero(weights)
            step = 0.0
            for j in chosen:
                z = pull[j] - moved[j] + diagonal[j] * weights[j]
                new = np.sign(z) * max(abs(z) - l1[j], 0.0) / diagonal[j]
                if new != weights[j]:
                    moved += bend[j] * (new - weights[j])
                    step = max(step, abs(new - weights[j]) * np.sqrt(diagonal[j]))
                    weights[j] = new
            largest = max(largest, step) if turn == 0 else largest
            if step < 1e-7:
                break
        if largest < 1e-6:
            break
    return weights


def fit_logistic_models(
    rows: DataFrame, numeric: Sequence[str], widths: Mapping[str, int], fits: Sequence[Fit] = (Fit(),),
    label: str = "label", max_iter: int = 100, tol: float = 1e-7,
) -> list[LogisticModel]:
    """Fit ``label`` (0 or 1) on plain columns and category codes, once for each of ``fits``.

    ``widths`` gives the number of codes of each category column; code k below it has a weight
    of its own, and any other value has none. Columns must not hold null or NaN. Rows carry their
    fold in ``fold`` when a fit leaves one out. A fit ends when a step lowers its mean penalised
    log-loss by less than ``tol``. Without rows all weights are 0.
    """
    coded = _coded(rows, numeric, widths, label)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if rows.rdd.getNumPartitions() < cores:
        coded = coded.repartition(cores)
    coded.persist()
    try:
        return _fit(coded, list(numeric), widths, list(fits), max_iter, tol)
    finally:
        coded.unpersist()


def _fit(
    coded: DataFrame, numeric: list[str], widths: Mapping[str, int], fits: list[Fit], max_iter: int, tol: float
) -> list[LogisticModel]:
    at = _layout(coded, len(numeric), widths)
    starts, size = at.starts, int(at.starts[-1])
    scale = np.concatenate(([1.0], at.scale, np.ones(size - 1 - len(at.scale))))
    l1 = np.array([f.strength * f.l1_share for f in fits])[:, None] / scale
    l2 = np.array([f.strength * (1 - f.l1_share) for f in fits])[:, None] / scale**2
    l1[:, 0] = l2[:, 0] = 0
    weights = np.zeros((len(fits), size))
    if at.rows:
        share = np.clip(at.positives / at.rows, 1e-9, 1 - 1e-9)
        weights[:, 0] = np.log(share / (1 - share))
    upper = np.triu_indices(size)
    tried, loss, aim = weights.copy(), np.full(len(fits), np.inf), np.full(len(fits), np.inf)
    taken, open_fits = np.zeros(len(fits), int), list(range(len(fits))) if at.rows else []
    together = max(1, SUM_BYTES // (8 * (len(upper[0]) + size + 2)))
    while open_fits:
        still = []
        for i in range(0, len(open_fits), together):
            group = open_fits[i : i + together]
            for m, found in zip(group, _sums(coded, at, tried[group], [fits[m].held_out for m in group])):
                taken[m] += 1
                count = max(found[0], 1.0)
                now = found[1] / count
                goal = now + l1[m] @ np.abs(tried[m]) + l2[m] @ tried[m] ** 2 / 2
                if goal > aim[m] + 1e-12:  # too long a step: try half of it
                    tried[m] = (tried[m] + weights[m]) / 2
                    gain = np.abs(tried[m] - weights[m]).max()
                else:
                    gain = aim[m] - goal
                    weights[m], loss[m], aim[m] = tried[m], now, goal
                    hessian = np.zeros((size, size))
                    hessian[upper] = found[2 + size :] / count
                    hessian += np.triu(hessian, 1).T
                    tried[m] = _best_weights(found[2 : 2 + size] / count, hessian, weights[m], l1[m], l2[m])
                if gain >= tol and taken[m] < max_iter:
                    still.append(m)
        open_fits = still

    def model(m: int) -> LogisticModel:
        own = weights[m] / scale
        codes = {}
        for c, (name, width) in enumerate(widths.items()):
            codes[name] = np.zeros(width)
            codes[name][at.slots[c]] = own[starts[c] : starts[c + 1]]
        plain = own[1 : 1 + len(numeric)]
        return LogisticModel(float(own[0] - plain @ at.mean), dict(zip(numeric, plain.tolist())), codes, float(loss[m]) if at.rows else 0.0, int(taken[m]))

    return [model(m) for m in range(len(fits))]


def fit_logistic(rows: DataFrame, numeric: Sequence[str], widths: Mapping[str, int], **options) -> LogisticModel:
    """The unpenalised model of ``fit_logistic_models``."""
    return fit_logistic_models(rows, numeric, widths, **options)[0]
