"""Feature preparation for the customer-response model.

The feature file has 50 DOUBLE columns; sixteen hold category codes. Labels live in a
separate file tied to the features only by line position, so both sides are numbered
by position and joined on that number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import with_row_number
from kestrel.session import literal_rows

#: The 50 feature columns in file order.
FEATURE_COLUMNS = [
    "age", "is_employed", "is_retired", "sex", "number_of_children",
    "number_of_dependent_people", "education", "marital_status", "branch_of_employment",
    "position_in_company", "company_ownership", "relationship_to_foreign_capital",
    "direction_of_activity_inside_company", "family_income", "personal_income",
    "city_of_registration", "city_of_living", "postal_address_of_city",
    "city_of_branch_loan_was_taken", "state", "is_residence_mailing_address_match",
    "is_registered_postal_address_match", "is_postal_actual_address_match", "portal_address",
    "registration_area", "owner_of_apartment", "number_of_cars",
    "is_owns_car_produced_domestically", "is_owns_house_outside_city", "is_owns_cottage",
    "is_owns_garage", "is_owns_land", "amount_of_last_loan", "term_of_loan", "down_payment",
    "is_driver_license_indivated", "is_state_pension_fund_indivated",
    "number_months_living_residence_address", "duration_work_current_working_place",
    "is_stationary_phone_at_residence_address", "is_stationary_phone_at_registration_address",
    "is_there_a_work_phone", "number_of_loans", "number_of_closed_loans", "number_of_payments",
    "number_payment_delays", "max_order_number_delay", "avg_amount_delayed_payment",
    "max_amount_delayed_payment", "utilized_cards",
]

#: The sixteen category-code columns, one-hot encoded for the logistic model.
CATEGORICAL_COLUMNS = [
    "is_employed", "is_retired", "sex", "education", "marital_status", "branch_of_employment",
    "position_in_company", "company_ownership", "relationship_to_foreign_capital",
    "direction_of_activity_inside_company", "family_income", "city_of_registration",
    "city_of_living", "postal_address_of_city", "city_of_branch_loan_was_taken", "state",
]

NUMERIC_COLUMNS = [c for c in FEATURE_COLUMNS if c not in CATEGORICAL_COLUMNS]

#: The value that replaces missing numbers before encoding.
FILL_VALUE = 31.0

#: Hand-picked columns of the labelled points: (column, indicator width or None).
POINT_COLUMNS = [
    ("age", None), ("personal_income", None), ("city_of_registration", None),
    ("city_of_living", None), ("term_of_loan", None), ("family_income", 5),
    ("number_of_closed_loans", None), ("direction_of_activity_inside_company", 9),
]


class LengthMismatch(ValueError):
    """The feature and label files do not have the same number of lines."""


#: Width of the key ranges numbered together; line positions are whole numbers, so a
#: range holds at most this many rows.
POSITION_BLOCK = 1 << 20


def number_by_position(df: DataFrame, key: str = "line_no") -> DataFrame:
    """Replace the file-order key by ``row_num``, its 1-based rank.

    Positions are unique whole numbers, so fixed-width key ranges bound every numbering
    block without a sampling pass.
    """
    return with_row_number(df, key, range_width=POSITION_BLOCK).drop(key)


def align_features_labels(
    features: DataFrame, labels: DataFrame, key: str = "line_no", strict: bool = True
) -> DataFrame:
    """Pair line n of the feature table with line n of the label table.

    Both are numbered by the rank of ``key``, which is unique on each side. With ``strict``
    unequal lengths raise ``LengthMismatch``; otherwise the shorter side bounds the result.
    Only keys and labels are shuffled for the numbering; the features move once, to their label.
    """
    if strict:
        n_features, n_labels = features.count(), labels.count()
        if n_features != n_labels:
            raise LengthMismatch(
                f"feature table has {n_features} rows, label table has {n_labels}"
            )
    places = with_row_number(features.select(F.col(key).alias("_at")), "_at", range_width=POSITION_BLOCK)
    pairs = number_by_position(labels.select(key, "label"), key).join(places, "row_num")
    rows = features.select(F.col(key).alias("_at"), *FEATURE_COLUMNS)
    return pairs.join(rows, "_at").select("row_num", "label", *FEATURE_COLUMNS)


def fill_missing(df: DataFrame, value: float = FILL_VALUE, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace null and NaN in the numeric columns ``cols`` (all numeric by default)."""
    if cols is None:
        return df.na.fill(value)
    return df.na.fill(value, subset=list(cols))


def _whole_code(c: Column) -> Column:
    return (c >= 0) & (c == F.floor(c)) & ~F.isnan(c)


def width_aggregates(cols: Sequence[str] = CATEGORICAL_COLUMNS) -> list[Column]:
    """Aggregates giving the largest whole non-negative code of each column."""
    return [F.max(F.when(_whole_code(F.col(c)), F.col(c))).alias(c) for c in cols]


def widths_from_row(row, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> dict[str, int]:
    """Widths from a row of ``width_aggregates`` (0 where a column has no valid code)."""
    return {c: int(row[c]) if row[c] is not None else 0 for c in cols}


def category_widths(df: DataFrame, cols: Sequence[str] = CATEGORICAL_COLUMNS) -> dict[str, int]:
    """Largest whole non-negative code of each column (0 when there is none).

    One aggregation pass; only the sixteen maxima reach the driver.
    """
    return widths_from_row(df.agg(*width_aggregates(cols)).first(), cols)


def code_index(name: str, width: int) -> Column:
    """The code in column ``name`` as an index 0..width, where ``width`` (the slot left out)
    stands for the largest code and for every negative, fractional or missing code."""
    code = F.col(name)
    return F.when(_whole_code(code) & (code < width), code).otherwise(F.lit(width)).cast("int")


def one_hot_encoder(spark, widths: Mapping[str, int]):
    """A fitted multi-column ``OneHotEncoderModel`` for the given widths.

    Column c gets widths[c] slots: code k < widths[c] sets slot k, and code widths[c]
    (the last category) is dropped. The model is fitted on one row of widths, so fitting
    reads none of the data.
    """
    cols = [c for c, w in widths.items() if w > 0]
    one = literal_rows(
        spark, [tuple(float(widths[c]) for c in cols)], ", ".join(f"{c}_idx double" for c in cols)
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in cols],
        outputCols=[f"{c}_vectored" for c in cols],
        dropLast=True,
        handleInvalid="error",
    )
    return encoder.fit(one), cols


def encode_categories(df: DataFrame, widths: Mapping[str, int]) -> DataFrame:
    """Add ``<col>_vectored`` one-hot vectors for every categorical column of ``widths``.

    Columns with width 0 get no block.
    """
    if not any(widths.values()):
        return df
    model, cols = one_hot_encoder(df.sparkSession, widths)
    indexed = df.select("*", *[code_index(c, widths[c]).cast("double").alias(f"{c}_idx") for c in cols])
    return model.transform(indexed).drop(*[f"{c}_idx" for c in cols])


def assemble(
    df: DataFrame, widths: Mapping[str, int], out: str = "features", numeric: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Feature vector: the ``numeric`` columns, then the one-hot blocks in the order of
    ``widths`` (sparse where that is smaller)."""
    encoded = encode_categories(df, widths)
    blocks = [f"{c}_vectored" for c, width in widths.items() if width > 0]
    assembler = VectorAssembler(inputCols=[*numeric, *blocks], outputCol=out)
    return assembler.transform(encoded).drop(*blocks)


def used_codes(df: DataFrame, widths: Mapping[str, int]) -> dict[str, list[int]]:
    """The codes below its width that each categorical column of ``df`` really holds, in order."""
    places = F.array(*[code_index(c, width) for c, width in widths.items()])
    found = df.select(F.posexplode(places)).distinct().collect() if widths else []
    return {c: sorted(code for at, code in found if at == i and code < width) for i, (c, width) in enumerate(widths.items())}


def assemble_used(df: DataFrame, used: Mapping[str, Sequence[int]], out: str = "features") -> DataFrame:
    """``assemble`` with one-hot slots for the ``used`` codes only; other codes set no slot.

    A slot that is zero in every row can't split a tree, yet a tree keeps a number per row for it.
    """
    packed = {}
    for name, codes in used.items():
        width = max(codes, default=-1) + 1
        slots = dict(zip(codes, range(len(codes))))
        table = F.array(*[F.lit(float(slots.get(code, len(codes)))) for code in range(width + 1)])
        packed[name] = F.get(table, code_index(name, width))
    own = df.withColumns({f"_plain_{c}": F.col(c) for c in packed}).withColumns(packed) if packed else df
    ready = assemble(own, {c: len(codes) for c, codes in used.items()}, out)
    return ready.withColumns({c: F.col(f"_plain_{c}") for c in packed}).drop(*[f"_plain_{c}" for c in packed]) if packed else ready


def table_features(
    df: DataFrame, label: str = "label", categorical: Sequence[str] = (), value: float = FILL_VALUE
) -> DataFrame:
    """``label`` and the feature vector of any table of numeric columns.

    The columns come from the table's own schema: all but the label and the categoricals in
    table order, then a one-hot block for each name in ``categorical`` that the table has.
    Null and NaN become ``value``.
    """
    names = [c for c in df.columns if c != label]
    filled = df.select(label, *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(value)).alias(c) for c in names])
    coded = [c for c in dict.fromkeys(categorical) if c in names]
    widths = category_widths(filled, coded) if coded else {}
    return assemble(filled, widths, numeric=[c for c in names if c not in coded]).select(label, "features")


def one_hot_arrays(df: DataFrame, widths: Mapping[str, int]) -> list[Column]:
    """The one-hot blocks as ARRAY<DOUBLE> columns named ``<col>_vectored``."""
    out = []
    for c in CATEGORICAL_COLUMNS:
        w = widths.get(c, 0)
        name = f"{c}_vectored"
        if w > 0:
            out.append(vector_to_array(F.col(name)).alias(name))
        else:
            out.append(F.array().cast("array<double>").alias(name))
    return out


def keyed_split(row_num: Column, seed: int = 11, threshold: str = "e6666666") -> Column:
    """'train' when the first eight hex digits of md5('<seed>:<row_num>') sort below
    ``threshold`` (about 90% of rows), else 'test'. Independent of partitioning."""
    digest = F.substring(F.md5(F.concat(F.lit(f"{seed}:"), row_num.cast("string"))), 1, 8)
    return F.when(digest < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))


def random_split(df: DataFrame, weights: tuple[float, float] = (0.9, 0.1), seed: int = 11) -> DataFrame:
    """Add ``split``: each row independently 'train' with probability weights[0]."""
    share = weights[0] / (weights[0] + weights[1])
    return df.withColumn(
        "split", F.when(F.rand(seed) < F.lit(share), F.lit("train")).otherwise(F.lit("test"))
    )


def one_hot_fixed(code: Column, width: int, base: int = 1) -> Column:
    """Indicator array of ``width`` slots: whole code k with base <= k < base + width sets
    slot k - base; null, NaN, fractional and out-of-range codes give all zeros."""
    return F.transform(
        F.sequence(F.lit(base), F.lit(base + width - 1)),
        lambda k: F.when(code == k.cast("double"), F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def labeled_points(
    df: DataFrame, label: str = "label", columns: Sequence[tuple[str, int | None]] = POINT_COLUMNS,
    base: int = 1,
) -> DataFrame:
    """``features`` ARRAY<DOUBLE> from hand-picked columns: numerics with null/NaN as 0,
    categoricals as fixed-width indicators. Rows with a null label are left out."""
    parts = []
    for c, width in columns:
        if width is None:
            parts.append(F.array(F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0))))
        else:
            parts.append(one_hot_fixed(F.col(c), width, base))
    return df.where(F.col(label).isNotNull()).select(
        "row_num", F.col(label).alias("label"), F.concat(*parts).alias("features")
    )
