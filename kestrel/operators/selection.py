"""Cross-validation that compares models of different kinds on the same folds.

A ``Family`` is one kind of model with its parameter grid. It gets all its fits at once, so that
a family may share passes over the rows between them. Held-out rows are scored by the model that
did not see their fold, and one aggregation gives the AUC of every candidate and fold.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from kestrel.operators.evaluation import roc_auc_by_group
from kestrel.operators.logistic import Fit, fit_logistic_models
from kestrel.session import materialize

#: Adds the model's score under the given name to a table.
Scorer = Callable[[DataFrame, str], DataFrame]


@dataclass
class Family:
    """One kind of model: its name, its grid, and how to fit grid points on rows without a fold.

    ``fit`` takes the rows and (grid point, fold to leave out or None) pairs, and returns for
    each pair the fitted model and its scorer.
    """

    name: str
    grid: Sequence[dict]
    fit: Callable[[DataFrame, Sequence[tuple[dict, int | None]]], list[tuple[object, Scorer]]]


@dataclass
class Selection:
    """Mean held-out AUC of each (family, grid point), the place of the best, and it refitted on all rows."""

    candidates: list[tuple[str, dict]]
    mean_auc: list[float | None]
    best: int
    model: object
    score: Scorer


def fold_of(row_num: Column, folds: int = 4) -> Column:
    """Fold 0..folds-1 of a row by its position: sizes differ by at most one in unbroken positions."""
    return F.pmod(row_num, F.lit(folds)).cast("int")


def logistic_family(numeric: Sequence[str], widths: Mapping[str, int], grid: Sequence[dict] = ({},)) -> Family:
    """Logistic models on plain columns and category codes; grid points name ``Fit`` penalties."""

    def fit(rows: DataFrame, wanted: Sequence[tuple[dict, int | None]]) -> list[tuple[object, Scorer]]:
        models = fit_logistic_models(rows, numeric, widths, [Fit(**point, held_out=fold) for point, fold in wanted])
        return [(m, lambda df, out, m=m: df.withColumn(out, m.margin())) for m in models]

    return Family("logistic", grid, fit)


def estimator_family(
    name: str, estimator: Estimator, grid: Sequence[dict] = ({},),
    features: Callable[[DataFrame], DataFrame] = lambda df: df, parallelism: int = 4,
) -> Family:
    """Any Spark ML estimator or pipeline; grid points map its parameters to values.

    ``features`` adds what the estimator reads. Rows rank by the raw margin where the model gives
    one, else by its prediction.
    """

    def scorer(model) -> Scorer:
        def score(df: DataFrame, out: str) -> DataFrame:
            scored = model.transform(features(df))
            value = vector_to_array("rawPrediction")[1] if "rawPrediction" in scored.columns else F.col("prediction")
            return scored.select(*df.columns, value.alias(out))

        return score

    def fit(rows: DataFrame, wanted: Sequence[tuple[dict, int | None]]) -> list[tuple[object, Scorer]]:
        def one(task: tuple[dict, int | None]) -> tuple[object, Scorer]:
            point, fold = task
            model = estimator.fit(features(rows if fold is None else rows.where(F.col("fold") != fold)), point)
            return model, scorer(model)

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(one, wanted))

    return Family(name, grid, fit)


def select_model(rows: DataFrame, families: Sequence[Family], folds: int = 4) -> Selection:
    """Fit every candidate without each fold, and refit the one with the best mean held-out AUC.

    ``rows`` hold the label, ``row_num`` and what the families read; store them first, as each fit
    reads them again. Folds go by ``row_num``. Ties go to the earlier candidate. A candidate's mean
    is null when a fold lacks one of the labels; if all are, the first one is taken.
    """
    rows = rows.withColumn("fold", fold_of(F.col("row_num"), folds))
    candidates = [(family, point) for family in families for point in family.grid]
    scorers = []
    for family in families:
        fitted = family.fit(rows, [(point, fold) for point in family.grid for fold in range(folds)])
        scorers += [[score for _, score in fitted[i : i + folds]] for i in range(0, len(fitted), folds)]

    def held_out(fold: int) -> DataFrame:
        own = rows.where(F.col("fold") == fold)
        for i, models in enumerate(scorers):
            own = models[fold](own, f"_score{i}")
        scores = [F.struct(F.lit(i).alias("candidate"), F.col(f"_score{i}").cast("double").alias("raw1")) for i in range(len(scorers))]
        return own.select("fold", "label", F.inline(F.array(*scores)))

    scored = materialize(reduce(DataFrame.unionByName, map(held_out, range(folds))), "held-out-scores")
    found = {(r.candidate, r.fold): r.auc for r in roc_auc_by_group(scored, ["candidate", "fold"]).collect()}
    means = []
    for i in range(len(candidates)):
        own = [found.get((i, fold)) for fold in range(folds)]
        means.append(None if None in own else sum(own) / folds)
    best = max(range(len(means)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    family, point = candidates[best]
    model, score = family.fit(rows, [(point, None)])[0]
    return Selection([(f.name, p) for f, p in candidates], means, best, model, score)
