"""Evaluation queries over a dump of scored rows (table ``score_dump``: line_no, line).

Each query function takes (spark, data_dir) and returns a DataFrame. The dump is
parsed once per query with JVM-side regular expressions; the score is raw1 (the
positive-class margin), the label and prediction are 0/1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.scores import SCORE_FIELDS, parse_score_line
from kestrel.operators import evaluation as ev
from kestrel.operators.features import POSITION_BLOCK
from kestrel.operators.ordering import with_row_number
from kestrel.session import read_table, work_path
from kestrel.sources import sinks


def parsed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """score_dump with the six parsed values beside line_no (bad lines keep nulls)."""
    dump = read_table(spark, data_dir, "score_dump")
    return dump.select("line_no", *parse_score_line(F.col("line")))


def read_prediction_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scored rows; row_num is the rank of line_no."""
    numbered = with_row_number(parsed_dump(spark, data_dir), "line_no", range_width=POSITION_BLOCK)
    return numbered.select("row_num", *SCORE_FIELDS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve thinned to about 250 threshold groups."""
    return ev.roc_curve(parsed_dump(spark, data_dir))


def roc_curve_all_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve with one point per distinct score."""
    return ev.roc_curve(parsed_dump(spark, data_dir), bins=0)


def response_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responders reached by contacting the best-scored tenth, two tenths and so on of the customers."""
    return ev.gains_table(parsed_dump(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the 250-group ROC curve."""
    return ev.roc_auc(parsed_dump(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC over every threshold."""
    return ev.roc_auc_exact(parsed_dump(spark, data_dir))


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram AUC for tables too large for a global sort."""
    return ev.approx_roc_auc(parsed_dump(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of true/false positives/negatives."""
    return ev.confusion_matrix(parsed_dump(spark, data_dir))


def hard_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the 0/1 predicted classes."""
    return ev.hard_label_auc(parsed_dump(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of misclassified rows."""
    return ev.error_rate(parsed_dump(spark, data_dir))


def mean_squared_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared difference between label and p1."""
    return ev.mean_squared_error(parsed_dump(spark, data_dir))


def cumulative_hit_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running true and false positive shares at checkpoints in file order."""
    return ev.cumulative_hit_curve(parsed_dump(spark, data_dir), range_width=POSITION_BLOCK)


def write_predictions(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Parsed scored rows written as bracketed text lines (replacing earlier output) and read back."""
    path = path or work_path(spark, "predictions")
    rows = parsed_dump(spark, data_dir)
    sinks.write_predictions(rows, path, order_by="line_no")
    return sinks.read_predictions(spark, path).select(*SCORE_FIELDS)


def write_roc(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The 250-group ROC curve written as (fpr,tpr) lines in curve order and read back."""
    path = path or work_path(spark, "roc")
    sinks.write_roc(ev.roc_curve(parsed_dump(spark, data_dir)), path)
    return sinks.read_roc(spark, path)
