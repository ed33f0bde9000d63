"""Customer-response modelling: feature preparation, model fits and the whole job.

Query functions take (spark, data_dir) and read ``prospects`` (line_no + 50 features)
and ``offer_targets`` (line_no, label) from that folder; rows pair by line position.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import evaluation as ev
from kestrel.operators import features as fe
from kestrel.operators import models as md
from kestrel.operators import logistic
from kestrel.operators.data_checks import check_columns
from kestrel.operators.model_store import load_logistic, save_logistic
from kestrel.operators.ordering import with_row_number
from kestrel.operators.segments import describe_segments, leaf_paths, path_rule
from kestrel.operators.selection import estimator_family, logistic_family, select_model
from kestrel.session import literal_rows, materialize, read_table, work_path
from kestrel.sources import sinks
from kestrel.sources.catalog import create_table_as

#: Fixed weights of the scoring example: intercept, then weight per labelled-point slot.
EXAMPLE_INTERCEPT = -2.0
EXAMPLE_WEIGHTS = [0.01, 0.00002] + [0.0] * 18

#: Documented codes of the customer features and of the label: lowest and highest.
CODE_BOOK = {
    "label": (0, 1), "is_employed": (0, 1), "is_retired": (0, 1), "sex": (0, 1), "relationship_to_foreign_capital": (0, 1),
    "education": (0, 6), "marital_status": (0, 4), "company_ownership": (0, 4), "branch_of_employment": (0, 30),
    "position_in_company": (0, 11), "direction_of_activity_inside_company": (0, 9), "family_income": (1, 5),
}


def prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prospects")


def targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offer_targets")


def aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and labels paired by line position (strict about lengths)."""
    return fe.align_features_labels(prospects(spark, data_dir), targets(spark, data_dir))


def learned_widths(spark: SparkSession, data_dir: str) -> dict[str, int]:
    """Category widths over all customers. Alignment keeps every one, so no join is needed."""
    return fe.category_widths(fe.fill_missing(prospects(spark, data_dir).select(*fe.CATEGORICAL_COLUMNS)))


def offer_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, NaN values and undocumented codes of every feature column and of the label."""
    tables = (prospects(spark, data_dir).select(*fe.FEATURE_COLUMNS), targets(spark, data_dir).select("label"))
    features, label = (check_columns(table, CODE_BOOK) for table in tables)
    return features.unionByName(label)


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_num, label and the 50 features."""
    return aligned(spark, data_dir)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned table with null and NaN replaced by 31 in the label and every feature."""
    return fe.fill_missing(aligned(spark, data_dir))


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen one-hot blocks (widths learned over all rows) as arrays."""
    filled = fe.fill_missing(aligned(spark, data_dir))
    widths = learned_widths(spark, data_dir)
    encoded = fe.encode_categories(filled, widths)
    return encoded.select("row_num", *fe.one_hot_arrays(encoded, widths))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_num, label (filled) and the model's feature vector as an array."""
    filled = fe.fill_missing(aligned(spark, data_dir))
    widths = learned_widths(spark, data_dir)
    return fe.assemble(filled, widths).select(
        "row_num", "label", vector_to_array(F.col("features")).alias("features")
    )


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded-hash train/test assignment of every aligned position."""
    rows = aligned(spark, data_dir).select("row_num")
    return rows.select("row_num", fe.keyed_split(F.col("row_num")).alias("split"))


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random 0.9/0.1 train/test assignment with seed 11."""
    rows = aligned(spark, data_dir).select("row_num")
    # Stored, so that later filters on the two parts see one draw.
    return materialize(fe.random_split(rows, (0.9, 0.1), 11), "random-split")


def one_hot_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-width indicators of family income (5) and activity direction (9)."""
    p = prospects(spark, data_dir)
    return p.select(
        "line_no",
        fe.one_hot_fixed(F.col("family_income"), 5).alias("family_income_onehot"),
        fe.one_hot_fixed(F.col("direction_of_activity_inside_company"), 9).alias(
            "direction_of_activity_inside_company_onehot"
        ),
    )


def labeled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 20-slot points from the hand-picked columns."""
    return fe.labeled_points(aligned(spark, data_dir))


# --- encoded training data -------------------------------------------------------


@dataclass
class Prepared:
    """Rows with a label, their split, the widths of their category codes, and how many rows had no label."""

    rows: DataFrame
    widths: dict
    missing_labels: int


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Align, fill with 31, learn widths over all rows, split by hash.

    Rows with a missing label are left out (and counted). The stored rows keep one column per
    feature; models read the codes in them and need no encoded copy.
    """
    labelled = F.col("label").isNotNull() & ~F.isnan("label")
    missing = targets(spark, data_dir).where(~labelled).count()
    widths = learned_widths(spark, data_dir)
    filled = fe.fill_missing(aligned(spark, data_dir).where(labelled), cols=fe.FEATURE_COLUMNS)
    rows = filled.withColumn("split", fe.keyed_split(F.col("row_num")))
    return Prepared(materialize(rows, "training-rows"), widths, missing)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the unpenalised logistic model with intercept on the train rows."""
    prep = prepare(spark, data_dir)
    model = logistic.fit_logistic(prep.rows.where(F.col("split") == "train"), fe.NUMERIC_COLUMNS, prep.widths)
    return md.coefficient_table(spark, model, intercept=True)


def cross_validate_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean held-out AUC over four folds for each grid point (one point, no scaling)."""
    prep = prepare(spark, data_dir)
    family = logistic_family(fe.NUMERIC_COLUMNS, prep.widths)
    found = select_model(prep.rows.where(F.col("split") == "train"), [family])
    rows = [(i, False, auc) for i, auc in enumerate(found.mean_auc)]
    return literal_rows(spark, rows, "grid_point int, standardization boolean, mean_auc double")


#: Penalties that the model selection tries: strength, and the share of the absolute penalty.
PENALTIES = [{"strength": r, "l1_share": a} for r in (0.1, 0.01) for a in (0.1, 0.01)]


def select_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare penalised logistic models and a regression tree on the same folds and mark the best.

    One row per candidate with its mean held-out AUC; the chosen one is refitted on all train rows.
    """
    prep = prepare(spark, data_dir)
    used = fe.used_codes(prep.rows, prep.widths)
    families = [
        logistic_family(fe.NUMERIC_COLUMNS, prep.widths, PENALTIES),
        estimator_family("tree", md.regression_tree(), features=lambda df: fe.assemble_used(df, used)),
    ]
    found = select_model(prep.rows.where(F.col("split") == "train"), families)
    rows = [(i + 1, name, auc, i == found.best) for i, ((name, _), auc) in enumerate(zip(found.candidates, found.mean_auc))]
    return literal_rows(spark, rows, "candidate int, model string, mean_auc double, chosen boolean")


def points_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled 20-slot points with their hash split, written once for the model fits."""
    pts = fe.labeled_points(aligned(spark, data_dir))
    return materialize(pts.withColumn("split", fe.keyed_split(F.col("row_num"))), "points")


def fit_logistic_lbfgs(spark: SparkSession, data_dir: str) -> DataFrame:
    """No-intercept maximum-likelihood logistic weights on the hand-picked points."""
    train = md.as_vectors(points_with_split(spark, data_dir).where(F.col("split") == "train"))
    model = md.fit_logistic(train, fit_intercept=False, standardization=True)
    return md.coefficient_table(spark, model, intercept=False)


def fit_logistic_sgd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-descent logistic weights (1000 steps at most, step 0.01 / sqrt(t))."""
    train = points_with_split(spark, data_dir).where(F.col("split") == "train")
    w, steps = md.fit_logistic_sgd(train)
    rows = [(i, float(v), int(steps)) for i, v in enumerate(w)]
    return literal_rows(spark, rows, "slot int, weight double, iterations int")


def _tree_and_split(spark: SparkSession, data_dir: str):
    pts = md.as_vectors(points_with_split(spark, data_dir))
    train = pts.where(F.col("split") == "train")
    model = md.fit_regression_tree(train)
    return model, train, pts.where(F.col("split") == "test")


def fit_regression_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, leaf count and training MSE of the depth-5 variance tree."""
    model, train, _ = _tree_and_split(spark, data_dir)
    mse = model.transform(train).agg(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]
    return literal_rows(
        spark,
        [(int(model.depth), md.tree_leaves(model), float(mse or 0.0))],
        "depth int, leaves int, train_mse double",
    )


def tree_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaves of the fitted tree reached by test rows, with their counts."""
    model, _, test = _tree_and_split(spark, data_dir)
    return md.tree_segments(model, test)


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled points scored with fixed example weights."""
    pts = fe.labeled_points(aligned(spark, data_dir))
    scored = md.score_with_weights(pts, EXAMPLE_WEIGHTS, EXAMPLE_INTERCEPT)
    return scored.select("row_num", "label", "raw0", "raw1", "p0", "p1", "prediction")


def score_prospects(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Response probability of every prospects line from the fitted model, stored as the
    catalog table ``offer_data.prospect_scores`` (replacing an earlier one) and read back
    by name. ``table_path`` is the folder of the database if it has to be created."""
    prep = prepare(spark, data_dir)
    model = logistic.fit_logistic(prep.rows.where(F.col("split") == "train"), fe.NUMERIC_COLUMNS, prep.widths)
    filled = fe.fill_missing(prospects(spark, data_dir), cols=fe.FEATURE_COLUMNS)
    location = table_path or work_path(spark, "prospect-scores")
    scores = md.score_margin(filled, model.margin()).select("line_no", "p1")
    name = create_table_as(spark, scores, "offer_data", "prospect_scores", location)
    return spark.table(name)


def score_new_customers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit and store the response model, then score customers that the fit never saw.

    Known customers have a label of 0 or 1 and lie in the training split; all others are new. The
    model is stored below the new folder ``folder``. A second session loads it and stores the scores
    as ``offer_data.new_customer_scores``.
    """
    folder = folder or work_path(spark, "response-scoring")
    customers = prospects(spark, data_dir)
    places = with_row_number(customers.select("line_no"), "line_no", range_width=fe.POSITION_BLOCK)
    labels = fe.number_by_position(targets(spark, data_dir).select("line_no", "label"))
    trained = F.col("label").isin(0.0, 1.0) & (fe.keyed_split(F.col("row_num")) == "train")
    keys = materialize(places.join(labels, "row_num").where(trained).select("line_no", "label"), "known-customers")

    known = materialize(fe.fill_missing(customers, cols=fe.FEATURE_COLUMNS).join(keys, "line_no"), "training-rows")
    model = logistic.fit_logistic(known, fe.NUMERIC_COLUMNS, fe.category_widths(known))
    save_logistic(spark, model, f"{folder}/model")
    customers.join(keys, "line_no", "left_anti").write.parquet(f"{folder}/new-customers")

    later = spark.newSession()
    arrived = fe.fill_missing(later.read.parquet(f"{folder}/new-customers"), cols=fe.FEATURE_COLUMNS)
    scores = md.score_margin(arrived, load_logistic(later, f"{folder}/model").margin()).select("line_no", "p1")
    return spark.table(create_table_as(later, scores, "offer_data", "new_customer_scores", f"{folder}/scores"))


def segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each leaf of the response tree as a condition on the stored customer table, with its customers and response rate."""
    rows = aligned(spark, data_dir).where(F.col("label").isin(0.0, 1.0) & (fe.keyed_split(F.col("row_num")) == "train"))
    train = materialize(rows.select("row_num", "label", *[name for name, _ in fe.POINT_COLUMNS]), "tree-rows")
    if train.isEmpty():
        rules = ["TRUE"]
    else:
        model = md.fit_regression_tree(md.as_vectors(fe.labeled_points(train)))
        rules = [path_rule(path, fe.POINT_COLUMNS) for path in leaf_paths(model)]
    return describe_segments(rules, prospects(spark, data_dir), train)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the regression tree and two no-intercept logistic fits on one split."""
    pts = points_with_split(spark, data_dir)
    train = pts.where(F.col("split") == "train")
    test = pts.where(F.col("split") == "test")

    def tree_mse():
        tree = md.fit_regression_tree(md.as_vectors(train))
        scored = tree.transform(md.as_vectors(test))
        return ev.mean_squared_error(scored, predicted="prediction").first()[0]

    # The three fits are independent Spark jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=3) as pool:
        tree_future = pool.submit(tree_mse)
        sgd_future = pool.submit(md.fit_logistic_sgd, train)
        lbfgs_future = pool.submit(
            md.fit_logistic, md.as_vectors(train), fit_intercept=False, standardization=True
        )
        mse, (w_sgd, _), lbfgs = tree_future.result(), sgd_future.result(), lbfgs_future.result()
    rows = [("tree", "mse", mse)]
    for name, weights in (("sgd", w_sgd), ("lbfgs", lbfgs.coefficients.toArray())):
        scored = md.score_with_weights(test, list(weights))
        err = ev.error_rate(scored).first()[0]
        hard = ev.hard_label_auc(scored).first()[0]
        rows += [(name, "error", err), (name, "hard_auc", hard)]
    return literal_rows(
        spark,
        [(m, k, None if v is None else float(v)) for m, k, v in rows],
        "model string, metric string, value double",
    )


@dataclass
class ResponseRun:
    """Outputs of one run of the response-model job."""

    summary: DataFrame
    predictions_path: str
    roc_path: str
    missing_labels: int
    mean_auc: float | None


def run_response_model(spark: SparkSession, data_dir: str, out_dir: str, show: bool = True) -> ResponseRun:
    """Align, clean, encode, split, cross-validate, score the test rows, write predictions
    and the ROC curve as text, and report the AUC."""
    prep = prepare(spark, data_dir)
    rows = prep.rows
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    found = select_model(train, [logistic_family(fe.NUMERIC_COLUMNS, prep.widths)])
    scored = md.score_margin(test, found.model.margin())
    scored = scored.select("row_num", "label", "p0", "p1", "raw0", "raw1", "prediction")
    predictions_path = f"{out_dir}/predictions"
    roc_path = f"{out_dir}/roc"
    sinks.write_predictions(scored, predictions_path, order_by="row_num")
    written = sinks.read_predictions(spark, predictions_path)
    curve = ev.roc_curve(written)
    sinks.write_roc(curve, roc_path)
    auc = ev.trapezoid_area(sinks.read_roc(spark, roc_path))
    counts = written.agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("label") == 1.0).alias("test_positives"),
    )
    a = auc.first()[0]
    c = counts.first()
    summary = literal_rows(
        spark,
        [(a, int(c["test_rows"]), int(c["test_positives"]))],
        "auc double, test_rows bigint, test_positives bigint",
    )
    if show:
        print(f"rows without label: {prep.missing_labels}; cross-validated AUC {found.mean_auc[found.best]}")
        print(f"test AUC {a} over {c['test_rows']} rows")
    return ResponseRun(summary, predictions_path, roc_path, prep.missing_labels, found.mean_auc[found.best])


def response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole response-model job; one row with test AUC and counts."""
    return run_response_model(spark, data_dir, work_path(spark, "response-model")).summary
