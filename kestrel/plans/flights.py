"""Flight star-schema queries and the whole flight job.

Query functions take (spark, data_dir) and read ``flights``, ``airports`` and
``carriers`` from that folder. ``flight_star_report`` is the full job: it resolves the
three tables by name from the catalog, answers the four questions and shows each one.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators import flights as fl
from kestrel.operators import evaluation as ev
from kestrel.operators import features as fe
from kestrel.operators.logistic import fit_logistic
from kestrel.operators.models import score_margin
from kestrel.session import literal_rows, materialize, read_table, work_path
from kestrel.sources import sinks
from kestrel.sources.catalog import create_partitioned_table, create_table_as, load_staging_table, replace_partitions


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "carriers"),
    )


def flights_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows per carrier, named from the carrier dimension."""
    flights, _, carriers = _tables(spark, data_dir)
    return fl.flights_per_carrier(flights, carriers)


def flights_served_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """June movements at the airports of New York."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.flights_served_by_city(flights, airports, "New York", 6)


def flights_served_by_city_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """June flight rows touching a New York airport, each counted once."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.flights_served_by_city_once(flights, airports, "New York", 6)


def busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest airports, June through August."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.busiest_airports(flights, airports, (6, 8), 5)


def busiest_us_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest airports in the USA, June through August."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.busiest_airports(flights, airports, (6, 8), 5, country="USA")


def top_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carrier with most flight rows, named (no row when unnamed)."""
    flights, _, carriers = _tables(spark, data_dir)
    return fl.top_carrier(flights, carriers, 1)


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two movement rows per flight."""
    flights, _, _ = _tables(spark, data_dir)
    return fl.airport_movements(flights)


def flights_with_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with their origin airport attributes."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.flights_with_airport(flights, airports)


def movements_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and movements per code, ranked."""
    flights, _, _ = _tables(spark, data_dir)
    return fl.movements_per_airport(flights)


def movements_by_city_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements per city and month."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.movements_by_city_month(flights, airports)


def flights_per_carrier_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows per carrier and month, named where known."""
    flights, _, carriers = _tables(spark, data_dir)
    return fl.flights_per_carrier_month(flights, carriers)


def busiest_airports_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest airports of every month."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.busiest_airports_per_month(flights, airports, 5)


def approx_busiest_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated five busiest summer airports."""
    flights, airports, _ = _tables(spark, data_dir)
    return fl.approx_busiest_airports(flights, airports, (6, 8), 5)


def star_report(
    spark: SparkSession,
    fact: str = "flights",
    airports_table: str = "airports",
    carriers_table: str = "carriers",
    show: bool = True,
) -> DataFrame:
    """Answer the four flight questions over catalog tables resolved by name.

    q1 flights per named carrier, q2 June movements in New York, q3 five busiest summer
    airports, q4 the busiest carrier. The union of the four, tagged by query, is stored and
    returned; each answer is shown from there, so none is computed twice.
    """
    flights = spark.table(fact)
    airports = spark.table(airports_table)
    carriers = spark.table(carriers_table)

    q1 = fl.flights_per_carrier(flights, carriers)
    q2 = fl.flights_served_by_city(flights, airports, "New York", 6)
    q3 = fl.busiest_airports(flights, airports, (6, 8), 5)
    q4 = fl.top_carrier(flights, carriers, 1)
    w1 = Window.orderBy(F.col("cnt").desc(), F.col("code").asc())
    parts = [
        q1.select(F.lit("q1").alias("query"), F.row_number().over(w1).cast("int").alias("rank"),
                  "cnt", "code", "description"),
        q2.select(F.lit("q2").alias("query"), F.lit(1).alias("rank"), "cnt",
                  F.lit(None).cast("string").alias("code"), F.lit(None).cast("string").alias("description")),
        q3.select(F.lit("q3").alias("query"), "rank", "cnt", F.col("iata").alias("code"),
                  F.lit(None).cast("string").alias("description")),
        q4.select(F.lit("q4").alias("query"), F.lit(1).alias("rank"), "cnt", "code", "description"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    out = materialize(out, "flight-answers")
    if show:
        for title in ("q1", "q2", "q3", "q4"):
            print(f"-- {title}")
            out.where(F.col("query") == title).drop("query").orderBy("rank").show(truncate=False)
    return out


def load_flight_tables(
    spark: SparkSession, data_dir: str, database: str = "flight_stats", location: str | None = None
) -> DataFrame:
    """Store flights, carriers and airports as tables of ``database`` (replacing old ones).

    A database created here gets a new folder below the shared folder unless
    ``location`` is given; an existing database keeps its own. Returns one row per
    table with its row count read back by name.
    """
    location = location or work_path(spark, f"warehouse/{database}.db")
    flights, airports, carriers = _tables(spark, data_dir)
    for name, df in (("flights", flights), ("carriers", carriers), ("airports", airports)):
        create_table_as(spark, df, database, name, location)
    rows = [
        spark.table(f"{database}.{name}").select(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for name in ("flights", "carriers", "airports")
    ]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def flight_star_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flight job; the files in ``data_dir`` are named in the catalog, not copied."""
    names = ["star_flights", "star_airports", "star_carriers"]
    for name, table in zip(names, _tables(spark, data_dir)):
        load_staging_table(spark, table, name)
    return star_report(spark, *names)


def replace_flight_months(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Store the flights by month, then let a corrected delivery replace the summer months.

    The delivery holds each summer flight once. Returns flights and repeated rows per stored month.
    ``location`` is the folder of the database ``flight_history`` if it has to be created.
    """
    flights, _, _ = _tables(spark, data_dir)
    location = location or work_path(spark, "warehouse/flight_history.db")
    name = create_partitioned_table(spark, flights, "flight_history", "flights", ["Year", "Month"], location=location)
    replace_partitions(spark, flights.where(F.col("Month").between(6, 8)).distinct(), name)
    return fl.repeats_per_month(spark.table(name))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled connections per airport and the share that broke."""
    flights, _, _ = _tables(spark, data_dir)
    return fl.missed_connections(flights)


def flight_delay_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Learn from January to November which flights arrive 15 or more minutes late, and test on December.

    Writes the test predictions and the ROC curve as text below ``out_dir``. One row: train_rows,
    test_rows, test_late and the exact AUC.
    """
    flights, _, _ = _tables(spark, data_dir)
    out_dir = out_dir or work_path(spark, "delay-model")
    numeric = ["CRSDepTime", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut"]
    late = (F.col("ArrDelay") >= 15).cast("double").alias("label")
    rows = flights.where(F.col("ArrDelay").isNotNull()).select("Month", late, "DayOfWeek", *[F.col(c).cast("double") for c in numeric])
    rows = fe.fill_missing(rows, fe.FILL_VALUE, numeric)
    train, test = rows.where(F.col("Month") <= 11), rows.where(F.col("Month") == 12)
    model = fit_logistic(train, numeric, {"DayOfWeek": 7})  # day 7 is the one without an indicator
    sinks.write_predictions(score_margin(test, model.margin()), f"{out_dir}/predictions")
    written = sinks.read_predictions(spark, f"{out_dir}/predictions")
    sinks.write_roc(ev.roc_curve(written), f"{out_dir}/roc")
    counts = written.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1.0)).first()
    auc = ev.roc_auc_exact(written).first()[0]
    return literal_rows(spark, [(train.count(), *counts, auc)], "train_rows bigint, test_rows bigint, test_late bigint, auc double")


def delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label (15 or more minutes late on arrival) and model features of every flight that arrived."""
    flights, _, _ = _tables(spark, data_dir)
    columns = ["DayOfWeek", "CRSDepTime", "CRSElapsedTime", "DepDelay", "Distance", "TaxiOut"]
    late = (F.col("ArrDelay") >= 15).cast("double").alias("label")
    rows = flights.where(F.col("ArrDelay").isNotNull()).select(late, *columns)
    points = fe.table_features(rows, categorical=["DayOfWeek", "state"])
    return points.select("label", vector_to_array("features").alias("features"))


def delay_knock_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late departures per airport after a late and after a punctual leg of the same aircraft."""
    flights, _, _ = _tables(spark, data_dir)
    return fl.delay_knock_on(flights)


def carrier_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, cancellations and mean delays per carrier and month."""
    flights, _, carriers = _tables(spark, data_dir)
    return fl.carrier_delay_report(flights, carriers)


def route_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five busiest routes of every month."""
    flights, _, _ = _tables(spark, data_dir)
    return fl.route_volumes(flights, 5)
