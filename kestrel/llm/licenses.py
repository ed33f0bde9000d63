"""Licence notices in texts, found by a trained classifier and confirmed by templates.

Lines are read as overlapping windows of about a notice's length, so that a notice counts as much
inside a long line as on a line of its own. A sparse logistic regression over word n-grams assigns
each window to a licence family, to an unknown licence, or to none. Its certainty is calibrated on
held-out windows: a family below its threshold becomes unknown. A family also needs a template that
shares enough of the window's n-grams, and its own name where a licence is named. All work on the
corpus is done by Spark's own functions and models.
"""

from __future__ import annotations

import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from kestrel.llm.license_texts import GRANTS, NAMES, NONE, TEMPLATES, UNKNOWN
from kestrel.llm.text import whole_text

LABELS = ["none", "unknown", *TEMPLATES]
#: Windows of the corpus that a fit takes as examples without a licence, at most.
CORPUS_EXAMPLES = 2000
#: Words in a window, and from one window's start to the next.
WINDOW, STEP = 24, 16
FEATURES = 1 << 14
#: Share of accepted held-out windows that must be right, and of a window's or template's n-grams that both must hold.
PRECISION, SHARED = 0.99, 0.5


def _words(paragraph: str) -> Column:
    return F.array_remove(F.split(F.lower(paragraph), r"[^\p{L}\p{N}]+"), "")


def _ngrams(words: str) -> Column:
    """The words and the pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(F.col(words), F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0))))


def _examples(seed: int, prose: list[str], copies: int = 40) -> list[tuple[str, str]]:
    """Notices as windows show them: cut at either end, with made-up words or ``prose`` around them."""
    rng, out = random.Random(seed), []
    name = lambda: "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(3, 9))).title()
    sources = [(k, t) for k, ts in TEMPLATES.items() for t in ts] + [("unknown", t) for t in UNKNOWN for _ in range(4)] + [("none", t) for t in NONE]
    for label, text in sources:
        for i in range(copies):
            words = text.format(name()).split() if label == "unknown" else text.split()
            if i and len(words) > 12:
                start = rng.randint(0, len(words) // 3)
                words = words[start : start + rng.randint(10, WINDOW)]
            room = max(0, WINDOW - len(words))
            around = rng.choice(prose).split()[:room] if prose and i % 4 else [name() for _ in range(min(room, rng.choice((0, 1, 4, 8))))]
            cut = rng.randint(0, len(around))
            out.append((" ".join([*around[:cut], *words, *around[cut:]]), label))
    return out


def _prepared(rows: DataFrame) -> DataFrame:
    """Add ``words`` and ``ngrams``. The generator keeps later filters above it, which would split the text anew for each use."""
    words = rows.withColumn("words", _words("paragraph"))
    return words.select("*", F.explode(F.array(_ngrams("words"))).alias("ngrams"))


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(k, t) for k, ts in TEMPLATES.items() for t in ts]
    texts = F.array(*[F.struct(F.lit(k).alias("family"), F.lit(t).alias("paragraph")) for k, t in rows])
    return _prepared(spark.range(1).select(F.inline(texts))).select("family", F.array_distinct("ngrams").alias("template"))


def windows(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, a number for the row, the number of each line that is not blank (from 1), and its windows with their numbers."""
    rows = docs.select(F.col(f"`{key}`").alias(key), F.monotonically_increasing_id().alias("row"), whole_text(text).alias("text"))
    lines = rows.select(key, "row", F.posexplode(F.split("text", "\n")).alias("line", "paragraph")).where(F.trim("paragraph") != "")
    words = lines.select(key, "row", (F.col("line") + 1).alias("line"), F.split("paragraph", r"(?<=[^\p{L}\p{N}])(?=[\p{L}\p{N}])").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (WINDOW - STEP)), F.lit(STEP))
    cut = F.transform(starts, lambda at: F.array_join(F.slice("words", at, WINDOW), ""))
    return words.select(key, "row", "line", F.posexplode(cut).alias("window", "paragraph"))


class LicenseModel:
    """The fitted classifier and each family's threshold."""

    def __init__(self, model: PipelineModel, limits: dict[str, float]):
        self.model, self.limits = model, limits

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add ``label`` and ``probability`` to rows with ``paragraph``."""
        chance = vector_to_array("chances")
        scored = self.model.transform(_prepared(rows)).withColumn("probability", F.element_at(chance, F.col("class").cast("int") + 1))
        return scored.withColumn("label", F.element_at(F.array(*map(F.lit, LABELS)), F.col("class").cast("int") + 1))


def train(docs: DataFrame, *, text: str = "text", seed: int = 0, corpus_examples: int = CORPUS_EXAMPLES) -> LicenseModel:
    """Fit on notices in varied surroundings and on corpus windows that share no word pair with any.

    At most ``corpus_examples`` of the latter are used, picked by hash.
    """
    spark = docs.sparkSession
    known = _templates(spark).select(F.explode("template").alias("t")).where("t like '% %'").agg(F.collect_set("t").alias("known"))
    # Only texts with low hashes are sorted, about four times as many as needed, however large the corpus.
    highest = min(2**63 - 1, 2**66 * corpus_examples // max(1, docs.count()) - 2**63)
    plain = docs.select(F.lit(0).alias("doc_id"), F.col(f"`{text}`").alias("text")).where(F.xxhash64("text") <= highest)
    plain = plain.orderBy(F.xxhash64("text")).limit(corpus_examples)
    plain = _prepared(windows(plain)).crossJoin(F.broadcast(known)).where(~F.arrays_overlap("ngrams", "known"))
    plain = plain.orderBy(F.xxhash64("paragraph")).limit(corpus_examples).select("paragraph", F.lit("none").alias("truth")).cache()
    prose = [r.paragraph for r in plain.collect()]

    def labelled(own_seed: int) -> DataFrame:
        return spark.createDataFrame(_examples(own_seed, prose), "paragraph string, truth string").coalesce(1)

    number = F.array_position(F.array(*map(F.lit, LABELS)), F.col("truth")) - 1
    rows = _prepared(labelled(seed).unionByName(plain)).withColumn("target", number.cast("double")).coalesce(4).cache()
    model = Pipeline(stages=[
        HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True),
        LogisticRegression(labelCol="target", probabilityCol="chances", predictionCol="class", rawPredictionCol="margins", maxIter=40, regParam=0.0005, elasticNetParam=0.5, standardization=False),
    ]).fit(rows)
    rows.unpersist()
    plain.unpersist()
    fitted = LicenseModel(model, {})
    held_out = fitted.classify(labelled(seed + 1)).select("label", "truth", "probability").toPandas()
    for label in LABELS[2:]:
        own = held_out[held_out.label == label].sort_values("probability", ascending=False)
        right = (own.truth == own.label).cumsum() / range(1, len(own) + 1)
        fitted.limits[label] = max(0.5, float(own.probability[right >= PRECISION].min())) if (right >= PRECISION).any() else 1.0
    return fitted


def scan_licenses(docs: DataFrame, *, key: str = "doc_id", text: str = "text", model: LicenseModel | None = None) -> DataFrame:
    """One row for each licence family that a line states: ``key``, ``line``, ``family``, ``probability``,
    ``shared`` and ``notice``, the window of the line that states it most surely.

    ``family`` is ``unknown`` where the classifier is unsure or no template of the family
    shares enough n-grams (``shared``, the best share), or another licence is named, unless an overlapping window settles it.
    Null and empty texts have none; repeated rows are each scanned; an empty table gives an empty result.
    """
    model = model or train(docs, text=text)
    found = model.classify(windows(docs, key=key, text=text)).where(F.col("label") != "none")
    templates = _templates(docs.sparkSession).groupBy("family").agg(F.collect_list("template").alias("templates"))
    own = F.array_distinct("ngrams")
    share = lambda t: F.size(F.array_intersect(own, t)) / F.least(F.size(own), F.size(t))
    sure = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for kv in model.limits.items() for x in kv]), F.col("label")), F.lit(2.0))
    joined = found.join(F.broadcast(templates), F.col("label") == F.col("family"), "left").withColumn(
        "shared", F.coalesce(F.array_max(F.transform("templates", share)), F.lit(0.0))
    )
    names = F.element_at(F.create_map(*[x for k, v in NAMES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))]), F.col("label"))
    named = F.coalesce(F.arrays_overlap("words", names), F.lit(True)) | ~F.arrays_overlap("ngrams", F.array(*map(F.lit, GRANTS)))
    confirmed = (F.col("probability") >= sure) & (F.col("shared") >= SHARED) & named
    hits = joined.select(key, "row", "line", "window", F.when(confirmed, F.col("label")).otherwise("unknown").alias("family"), "probability", "shared", F.col("paragraph").alias("notice"))
    near = Window.partitionBy("row", "line").orderBy("window").rangeBetween(-1, 1)
    settled = F.max(F.col("family") != "unknown").over(near)
    best = F.max_by(F.struct(key, "probability", "shared", "notice"), F.struct("probability", "shared", -F.col("window")))
    merged = hits.withColumn("settled", settled).where((F.col("family") != "unknown") | ~F.col("settled")).groupBy("row", "line", "family").agg(best.alias("best"))
    return merged.select(f"best.{key}", "line", "family", "best.probability", "best.shared", "best.notice")
