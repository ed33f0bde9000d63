"""Model evaluation over scored rows: ROC curves, AUC, confusion counts, error rates.

Every operator takes any table with a score, a 0/1 label and a 0/1 prediction, so a
deterministic score gives each an exact test. Curves need a global descending order of
scores; equal scores are first merged into one row per distinct score (a map-side
combined aggregate, so a score shared by a third of all rows is one partial row per
task), then ordered in blocks with ``kestrel.operators.ordering``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ordering import running_totals, with_quantile_block, with_range_block, with_row_number
from kestrel.session import materialize

#: Number of threshold groups an ROC curve is thinned to by default.
ROC_BINS = 250


def _valid(scored: DataFrame, score: str, label: str) -> DataFrame:
    return scored.where(F.col(label).isin(0.0, 1.0) & F.col(score).isNotNull() & ~F.isnan(score))


def score_table(scored: DataFrame, score: str = "raw1", label: str = "label") -> DataFrame:
    """One row per distinct score with its positives and negatives (labels other than 0/1 left out)."""
    return (
        _valid(scored, score, label)
        .groupBy(F.col(score).alias("score"))
        .agg(
            F.count_if(F.col(label) == 1.0).alias("pos"),
            F.count_if(F.col(label) == 0.0).alias("neg"),
        )
    )


def ranked_scores(per_score: DataFrame, raw_scores: DataFrame | None = None) -> DataFrame:
    """Distinct scores in descending order with running positives and negatives.

    Adds cum_pos, cum_neg (inclusive), cum_d (1-based rank) and the totals P, N, D.
    Block bounds come from ``raw_scores`` (a ``score`` column of the scored rows) when
    given, which avoids computing the aggregate twice.
    """
    blocked = with_quantile_block(per_score, "score", descending=True, bounds_from=raw_scores)
    run = running_totals(
        blocked,
        [F.col("score").desc()],
        {"pos": F.col("pos"), "neg": F.col("neg"), "d": F.lit(1).cast("long")},
        keep=["score", "pos", "neg"],
    )
    return run.withColumnsRenamed(
        {"total_pos": "P", "total_neg": "N", "total_d": "D"}
    )


def _rates(neg: Column, pos: Column, n: Column, p: Column) -> tuple[Column, Column]:
    usable = (n > 0) & (p > 0)
    fpr = F.when(usable, neg.cast("double") / n)
    tpr = F.when(usable, pos.cast("double") / p)
    return fpr, tpr


def roc_curve(
    scored: DataFrame, score: str = "raw1", label: str = "label", bins: int = ROC_BINS
) -> DataFrame:
    """ROC points (point, fpr, tpr) over descending scores.

    With D distinct scores and g = floor(D / bins), runs of g consecutive distinct
    scores form one threshold group when g >= 2 (the last run may be shorter); otherwise
    every distinct score is its own group. ``bins=0`` keeps every threshold. Point 0 is
    (0, 0), point i the rates after groups 1..i, and (1, 1) follows the last group.
    fpr and tpr are null when either class is absent. The result does not depend on
    partitioning.
    """
    per_score = score_table(scored, score, label)
    raw = _valid(scored, score, label).select(F.col(score).alias("score"))
    totals = per_score.agg(
        F.count(F.lit(1)).alias("D"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("P"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("N"),
    )
    run = ranked_scores(per_score, raw)
    g = F.floor(F.col("D") / F.lit(bins)) if bins > 0 else F.lit(1)
    group = F.when(g < 2, F.col("cum_d") - 1).otherwise(F.floor((F.col("cum_d") - 1) / g))
    middle = run.groupBy((group + 1).cast("int").alias("point")).agg(
        F.max("cum_pos").alias("cp"), F.max("cum_neg").alias("cn"),
        F.max("P").alias("P"), F.max("N").alias("N"),
    )
    m_fpr, m_tpr = _rates(F.col("cn"), F.col("cp"), F.col("N"), F.col("P"))
    middle = middle.select("point", m_fpr.alias("fpr"), m_tpr.alias("tpr"))

    tg = F.floor(F.col("D") / F.lit(bins)) if bins > 0 else F.lit(1)
    groups = F.when(tg < 2, F.col("D")).otherwise(F.ceil(F.col("D") / tg))
    z_fpr, z_tpr = _rates(F.lit(0), F.lit(0), F.col("N"), F.col("P"))
    o_fpr, o_tpr = _rates(F.col("N"), F.col("P"), F.col("N"), F.col("P"))
    ends = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("point"), z_fpr.alias("fpr"), z_tpr.alias("tpr")),
                F.struct((groups + 1).cast("int").alias("point"), o_fpr.alias("fpr"), o_tpr.alias("tpr")),
            )
        ).alias("e")
    ).select("e.*")
    return middle.unionByName(ends)


def trapezoid_area(points: DataFrame) -> DataFrame:
    """Area under (fpr, tpr) points taken in point order; null when the points are null.

    The points table is bounded by the number of threshold groups, so the ordered window
    over it is small.
    """
    w = Window.orderBy("point")
    step = (F.col("fpr") - F.lag("fpr").over(w)) * (F.col("tpr") + F.lag("tpr").over(w)) / 2
    return points.select(step.alias("a")).agg(F.sum("a").alias("auc"))


def roc_auc(
    scored: DataFrame, score: str = "raw1", label: str = "label", bins: int = ROC_BINS
) -> DataFrame:
    """Trapezoid area under the thinned ROC curve; null when a class is absent."""
    return trapezoid_area(roc_curve(scored, score, label, bins))


def roc_auc_exact(scored: DataFrame, score: str = "raw1", label: str = "label") -> DataFrame:
    """Share of (positive, negative) pairs ordered correctly, ties counting one half."""
    raw = _valid(scored, score, label).select(F.col(score).alias("score"))
    run = ranked_scores(score_table(scored, score, label), raw)
    above = F.col("cum_pos") - F.col("pos") / 2.0
    return run.agg(
        F.try_divide(
            F.sum(F.col("neg") * above),
            F.max("P").cast("double") * F.max("N").cast("double"),
        ).alias("auc")
    ).select(F.when(F.col("auc").isNotNull() & ~F.isnan("auc"), F.col("auc")).alias("auc"))


def roc_auc_by_group(scored: DataFrame, groups: Sequence[str], score: str = "raw1", label: str = "label") -> DataFrame:
    """``roc_auc_exact`` of every group at once, for example of all models and folds of a validation.

    Equal scores of a group are merged first; then each group is cut into blocks of scores, so
    that no task holds a whole group. A group without one of the classes has a null AUC.
    """
    groups = list(groups)
    valid = _valid(scored, score, label).select(*groups, F.col(score).alias("score"), F.col(label).alias("label"))
    per_score = valid.groupBy(*groups, "score").agg(
        F.count_if(F.col("label") == 1.0).alias("pos"), F.count_if(F.col("label") == 0.0).alias("neg")
    )
    blocked = with_quantile_block(per_score, "score", descending=True, bounds_from=valid)
    per_block = blocked.groupBy(*groups, "_block").agg(F.sum("pos").alias("_pos"))
    earlier = Window.partitionBy(*groups).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = per_block.select(*groups, "_block", F.coalesce(F.sum("_pos").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*groups, "_block").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = blocked.withColumn("_above", F.sum("pos").over(within) - F.col("pos") / 2.0).join(before, [*groups, "_block"])
    pairs = F.sum("pos").cast("double") * F.sum("neg").cast("double")
    return ranked.groupBy(*groups).agg(F.try_divide(F.sum(F.col("neg") * (F.col("_above") + F.col("_before"))), pairs).alias("auc"))


def approx_roc_auc(
    scored: DataFrame, score: str = "raw1", label: str = "label", bins: int = 4096
) -> DataFrame:
    """AUC from a score histogram, with no global sort of the rows.

    Scores fall into ``bins`` quantile bins (one sketch pass); pairs within one bin count
    one half, so the error is at most half the share of positive-negative pairs that share
    a bin but not a score, about 1 / (2 * bins) for balanced bins.
    """
    valid = _valid(scored, score, label)
    binned = with_quantile_block(valid, score, blocks=bins, descending=True)
    hist = binned.groupBy("_block").agg(
        F.count_if(F.col(label) == 1.0).alias("pos"),
        F.count_if(F.col(label) == 0.0).alias("neg"),
    )
    w = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    run = hist.select(
        "pos", "neg",
        F.sum("pos").over(w).alias("cum_pos"),
        F.sum("pos").over(everything).alias("P"),
        F.sum("neg").over(everything).alias("N"),
    )
    above = F.col("cum_pos") - F.col("pos") / 2.0
    auc = F.try_divide(
        F.sum(F.col("neg") * above), F.max("P").cast("double") * F.max("N").cast("double")
    )
    return run.agg(auc.alias("auc")).select(
        F.when(~F.isnan("auc"), F.col("auc")).alias("auc")
    )


def gains_table(scored: DataFrame, score: str = "raw1", label: str = "label", key: str = "line_no", bands: int = 10) -> DataFrame:
    """Responders reached by contacting the best-scored customers first, band by band.

    Customers rank by descending score, equal scores by ascending ``key``, a whole number; band b holds
    the b-th of ``bands`` equal parts of the ranks. Equal scores are merged first. Only a score that
    lies across the end of a band has its customers numbered, in ranges of ``key``, so that even
    a score shared by a third of them is spread over many tasks.
    """
    per_score = materialize(ranked_scores(score_table(scored, score, label), _valid(scored, score, label).select(F.col(score).alias("score"))), "ranked-scores")
    everyone = F.col("P") + F.col("N")

    def band(rank: Column) -> Column:  # rounded up in whole numbers
        return F.call_function("div", rank * bands + everyone - 1, everyone).cast("int")

    size = F.col("pos") + F.col("neg")
    last = F.col("cum_pos") + F.col("cum_neg")
    placed = per_score.select("score", "pos", size.alias("size"), "P", "N", (last - size).alias("before"), band(last - size + 1).alias("low"), band(last).alias("high"))
    whole = placed.where("low = high").groupBy(F.col("low").alias("band")).agg(F.sum("size").alias("customers"), F.sum("pos").alias("responders"))
    split = placed.where("low < high")  # fewer than there are bands
    earlier = Window.orderBy("before").rowsBetween(Window.unboundedPreceding, -1)
    split = split.select("score", "before", "P", "N", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_skip"))
    members = _valid(scored, score, label).select(F.col(score).alias("score"), F.col(label).alias("label"), F.col(key).alias("_key")).join(F.broadcast(split), "score")
    numbered = with_row_number(members, "_key", out="_at", group="before")
    apart = numbered.groupBy(band(F.col("before") + F.col("_at") - F.col("_skip")).alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("label") == 1.0).alias("responders")
    )
    rows = whole.unionByName(apart).groupBy("band").agg(F.sum("customers").alias("customers"), F.sum("responders").alias("responders"))
    so_far, all_bands = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy()
    share = F.try_divide(F.sum("responders").over(so_far).cast("double"), F.sum("responders").over(all_bands))
    reached = F.sum("customers").over(so_far).cast("double") / F.sum("customers").over(all_bands)
    return rows.select("band", "customers", "responders", share.alias("cum_share"), (share / reached).alias("lift"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn; rows with values other than 0 and 1 fall in no cell."""
    y, p = F.col(label), F.col(prediction)
    return scored.agg(
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
    )


def hard_label_auc(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """(TPR + TNR) / 2 of the 0/1 predictions; null when a class is absent."""
    cells = confusion_matrix(scored, label, prediction)
    tpr = F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double"))
    tnr = F.try_divide(F.col("tn").cast("double"), (F.col("tn") + F.col("fp")).cast("double"))
    return cells.select(((tpr + tnr) / 2).alias("auc"))


def error_rate(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Share of rows (label and prediction present) whose prediction differs from the label."""
    both = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return both.agg(F.avg((F.col(prediction) != F.col(label)).cast("double")).alias("error"))


def mean_squared_error(scored: DataFrame, label: str = "label", predicted: str = "p1") -> DataFrame:
    """Mean of (label - predicted)^2 over rows where both are present."""
    both = scored.where(F.col(label).isNotNull() & F.col(predicted).isNotNull())
    return both.agg(F.avg(F.pow(F.col(label) - F.col(predicted), 2)).alias("mse"))


def cumulative_hit_curve(
    scored: DataFrame,
    order_key: str = "line_no",
    fraction: float = 0.05,
    label: str = "label",
    prediction: str = "prediction",
    range_width: int | None = None,
) -> DataFrame:
    """Running true and false positives at regular checkpoints in ``order_key`` order.

    With n rows the step is s = floor(fraction * n) + 2; checkpoints are rows s, 2s, ...
    up to n, and rows after the last are ignored. tp_share and fp_share divide by the
    counts at the last checkpoint (null when that count is 0). Scores play no part.
    ``range_width`` blocks a unique whole-number key by fixed ranges instead of sampled
    quantiles.
    """
    y, p = F.col(label), F.col(prediction)
    if range_width is None:
        blocked = with_quantile_block(scored, order_key)
    else:
        blocked = with_range_block(scored, None, order_key, range_width)
    run = running_totals(
        blocked,
        [F.col(order_key)],
        {
            "tp": F.coalesce(((y == 1.0) & (p == 1.0)).cast("long"), F.lit(0).cast("long")),
            "fp": F.coalesce(((y == 0.0) & (p == 1.0)).cast("long"), F.lit(0).cast("long")),
            "n": F.lit(1).cast("long"),
        },
        keep=[order_key],
    )
    step = (F.floor(F.col("total_n") * F.lit(fraction)) + 2).cast("long")
    checkpoints = run.where((F.col("cum_n") % step) == 0).select(
        F.col("cum_n").alias("row_num"), F.col("cum_tp").alias("tp"), F.col("cum_fp").alias("fp")
    )
    last = Window.partitionBy()
    return checkpoints.select(
        "row_num", "tp", "fp",
        F.try_divide(F.col("tp").cast("double"), F.max("tp").over(last).cast("double")).alias("tp_share"),
        F.try_divide(F.col("fp").cast("double"), F.max("fp").over(last).cast("double")).alias("fp_share"),
    )
