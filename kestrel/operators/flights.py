"""Flight star-schema operators over the fact ``flights`` and the dimensions
``airports`` (iata, airport, city, state, country, ...) and ``carriers`` (code, description).

Plans aggregate the fact before touching a dimension wherever the answer allows it: a
count per code shrinks the fact to one partial row per code and task, so a hub airport
or a dominant carrier never concentrates raw rows in one task, and the join that
follows is between two small tables. Both ends of a flight come from one scan of the
fact (``explode`` of the two codes) rather than a union of two scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.relational import filter_equals, filter_range

MOVEMENT_COLUMNS = ["Month", "UniqueCarrier", "Origin", "Dest"]


def airport_movements(flights: DataFrame, keep: Sequence[str] = MOVEMENT_COLUMNS) -> DataFrame:
    """Two rows per flight row: role ``origin`` with iata = Origin, role ``dest`` with iata = Dest."""
    ends = F.explode(
        F.array(
            F.struct(F.lit("origin").alias("role"), F.col("Origin").alias("iata")),
            F.struct(F.lit("dest").alias("role"), F.col("Dest").alias("iata")),
        )
    )
    return flights.select(*keep, ends.alias("_end")).select(*keep, "_end.role", "_end.iata")


def movement_counts(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Movements (flight ends) per iata and the extra ``by`` columns, counted map-side first."""
    ends = F.explode(F.array(F.col("Origin"), F.col("Dest"))).alias("iata")
    return (
        flights.select(*by, ends)
        .groupBy(*by, "iata")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )


def known_airports(counts: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep the rows whose ``iata`` is a code of the airport dimension (exact match)."""
    return counts.join(airports.select("iata"), "iata", "left_semi")


def join_airport(
    flights: DataFrame, airports: DataFrame, role: str = "Origin",
    attributes: Sequence[str] = ("airport", "city", "state", "country"),
    keep: Sequence[str] = MOVEMENT_COLUMNS,
) -> DataFrame:
    """Each flight row with the attributes of its airport in ``role`` (Origin or Dest).

    Inner match on the exact code: unknown codes drop out, repeated flights stay. The
    airport side is broadcast when its size check allows.
    """
    dims = airports.select(F.col("iata").alias(role), *attributes)
    return flights.select(*keep).join(dims, role, "inner").select(*keep, *attributes)


def flights_with_airport(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Each flight row with the attributes of its origin airport (inner, exact code)."""
    return join_airport(flights, airports, "Origin")


def count_by_key(df: DataFrame, key: str, out: str = "cnt") -> DataFrame:
    """Rows per key (a null key forms its own group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def flights_per_carrier(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flight rows per carrier code present in both tables, named from the dimension.

    Ordered by count descending, then code.
    """
    counts = count_by_key(flights, "UniqueCarrier").withColumnRenamed("UniqueCarrier", "code")
    named = counts.join(carriers.select("code", "description"), "code", "inner")
    return named.select("cnt", "code", "description").orderBy(F.col("cnt").desc(), "code")


def flights_served_by_city(
    flights: DataFrame, airports: DataFrame, city: str = "New York", month: int = 6
) -> DataFrame:
    """Movements in one month at the airports whose city equals ``city`` exactly.

    A flight between two of the city's airports counts twice; one row, 0 when nothing
    matches.
    """
    city_codes = filter_equals(airports, city=city).select("iata")
    counts = movement_counts(filter_equals(flights, Month=month))
    matched = counts.join(city_codes, "iata", "left_semi")
    return matched.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("cnt"))


def flights_served_by_city_once(
    flights: DataFrame, airports: DataFrame, city: str = "New York", month: int = 6
) -> DataFrame:
    """Flight rows in one month with at least one end at an airport of ``city``."""
    city_codes = filter_equals(airports, city=city).select("iata")
    in_month = filter_equals(flights, Month=month)
    # Count per (Origin, Dest) first, then decide per pair: the pairs table is small.
    pairs = in_month.groupBy("Origin", "Dest").agg(F.count(F.lit(1)).alias("cnt"))
    codes = city_codes.select(F.col("iata").alias("code"), F.lit(True).alias("hit"))
    flagged = (
        pairs.join(codes.withColumnRenamed("hit", "o_hit"), pairs["Origin"] == F.col("code"), "left")
        .drop("code")
        .join(codes.withColumnRenamed("hit", "d_hit"), F.col("Dest") == F.col("code"), "left")
        .drop("code")
    )
    hit = F.coalesce(F.col("o_hit"), F.lit(False)) | F.coalesce(F.col("d_hit"), F.lit(False))
    return flagged.where(hit).agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("cnt"))


def rank_airports(counts: DataFrame, k: int, by: Sequence[str] = ()) -> DataFrame:
    order = [F.col("cnt").desc(), F.col("iata").asc()]
    if not by:
        top = counts.orderBy(*order).limit(k)
        return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    w = Window.partitionBy(*by).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def busiest_airports(
    flights: DataFrame,
    airports: DataFrame,
    months: tuple[int, int] = (6, 8),
    k: int = 5,
    country: str | None = None,
) -> DataFrame:
    """Top ``k`` airports by movements in the month range; ties by iata.

    Unknown codes drop out; with ``country`` only airports of that country count.
    """
    lo, hi = months
    counts = movement_counts(filter_range(flights, "Month", lo, hi))
    dims = airports if country is None else filter_equals(airports, country=country)
    kept = known_airports(counts, dims)
    return rank_airports(kept, k).select("rank", "cnt", "iata")


def busiest_airports_per_month(flights: DataFrame, airports: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` airports by movements in every month, ties by iata."""
    counts = known_airports(movement_counts(flights, by=["Month"]), airports)
    return rank_airports(counts, k, by=["Month"]).select("Month", "rank", "iata", "cnt")


def top_carrier(flights: DataFrame, carriers: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` carriers with most flight rows (ties: smaller code), then named.

    The limit comes before the lookup, so a top code missing from ``carriers`` gives no row.
    """
    counts = count_by_key(flights, "UniqueCarrier").withColumnRenamed("UniqueCarrier", "code")
    top = counts.orderBy(F.col("cnt").desc(), F.col("code").asc()).limit(k)
    return top.join(carriers.select("code", "description"), "code", "inner").select(
        "cnt", "code", "description"
    )


def movements_per_airport(flights: DataFrame) -> DataFrame:
    """Departures, arrivals and movements for every code seen in the fact, ranked.

    rank orders by movements descending then code, 1..N. The ranking window runs over
    the per-code table, whose size is the number of distinct codes.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("Origin").alias("code"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("Dest").alias("code"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )
    )
    per_code = (
        flights.select(ends.alias("_e"))
        .groupBy(F.col("_e.code").alias("code"))
        .agg(
            F.sum("_e.dep").cast("long").alias("departures"),
            F.sum("_e.arr").cast("long").alias("arrivals"),
        )
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )
    w = Window.orderBy(F.col("movements").desc(), F.col("code").asc())
    return per_code.withColumn("rank", F.row_number().over(w).cast("int"))


def movements_by_city_month(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Movements per (city, Month) at known airports; cities grouped exactly as stored."""
    counts = movement_counts(flights, by=["Month"])
    cities = airports.select("iata", "city")
    return (
        counts.join(cities, "iata", "inner")
        .groupBy("city", "Month")
        .agg(F.sum("cnt").cast("long").alias("cnt"))
    )


def flights_per_carrier_month(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Flight rows per (carrier code, Month), named where the dimension knows the code."""
    counts = (
        flights.groupBy(F.col("UniqueCarrier").alias("code"), "Month")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    return counts.join(carriers.select("code", "description"), "code", "left").select(
        "code", "Month", "cnt", "description"
    )


def approx_busiest_airports(
    flights: DataFrame, airports: DataFrame, months: tuple[int, int] = (6, 8), k: int = 5
) -> DataFrame:
    """Top ``k`` summer airports with ``est_cnt`` for very large fact tables.

    Airport codes form a bounded domain, so the map-side partial counts (one row per code
    and task) are already smaller than any sketch with a 1% guarantee; the estimate is
    therefore the exact count, reached without shuffling raw rows.
    """
    lo, hi = months
    counts = known_airports(movement_counts(flights.where(F.col("Month").between(lo, hi))), airports)
    return rank_airports(counts, k).select("iata", F.col("cnt").cast("double").alias("est_cnt"))


def carrier_delay_report(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Per (carrier code, Month): flight rows, cancelled rows and their share, and the mean
    arrival and departure delay over the rows that report one; named where the carrier
    dimension knows the code. One partial aggregate per task before the exchange."""
    per = flights.groupBy(F.col("UniqueCarrier").alias("code"), "Month").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum(F.coalesce(F.col("Cancelled"), F.lit(0))).cast("long").alias("cancelled"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.avg("DepDelay").alias("avg_dep_delay"),
    )
    named = per.join(carriers.select("code", "description"), "code", "left")
    return named.select(
        "code", "Month", "flights", "cancelled",
        (F.col("cancelled") / F.col("flights")).alias("cancel_share"),
        "avg_arr_delay", "avg_dep_delay", "description",
    )


def route_volumes(flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest (Origin, Dest) routes of every month by flight rows; ties by
    Origin then Dest. Ranking runs over the per-route counts, not the flight rows."""
    per = flights.groupBy("Month", "Origin", "Dest").agg(F.count(F.lit(1)).alias("flights"))
    w = Window.partitionBy("Month").orderBy(F.col("flights").desc(), "Origin", "Dest")
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("Month", "rank", "Origin", "Dest", "flights")


def delay_knock_on(flights: DataFrame, late_minutes: int = 15) -> DataFrame:
    """How often flights leave late, by whether the aircraft came in late on its previous leg.

    The previous legs share the aircraft, the date and the latest scheduled departure before a
    leg's own. One row per Origin: legs that have a previous one, those whose aircraft came
    late, and the share that left late among these and among the others (null for no legs). Legs
    without an aircraft, a schedule or a delay are left out. Legs are summed per aircraft,
    date, time and origin first, so a tail number that many rows share stays small.
    """
    day = ["TailNum", "Year", "Month", "DayofMonth"]
    legs = flights.where(F.col("TailNum").rlike(r"[^0\s]")).dropna(subset=["CRSDepTime", "DepDelay", "ArrDelay"])
    summed = legs.groupBy(*day, F.col("CRSDepTime").cast("long").alias("_time"), "Origin").agg(
        F.count(F.lit(1)).alias("_legs"),
        F.count_if(F.col("DepDelay") >= late_minutes).alias("_late"),
        F.max(F.col("ArrDelay") >= late_minutes).alias("_in_late"),
    )
    together = summed.withColumn("_in_late", F.max("_in_late").over(Window.partitionBy(*day, "_time")))
    earlier = Window.partitionBy(*day).orderBy("_time").rangeBetween(Window.unboundedPreceding, -1)
    known = together.withColumn("_came_late", F.last("_in_late").over(earlier)).where(F.col("_came_late").isNotNull())

    def total(column: str, late: bool) -> Column:
        return F.sum(F.when(F.col("_came_late") == late, F.col(column)).otherwise(0))

    def share(late: bool) -> Column:
        return F.try_divide(total("_late", late), total("_legs", late))

    return known.groupBy("Origin").agg(
        F.sum("_legs").alias("legs"), total("_legs", True).alias("after_late"),
        share(True).alias("late_share_after_late"), share(False).alias("late_share_after_punctual"),
    )


def repeats_per_month(flights: DataFrame) -> DataFrame:
    """Rows per month, and how many of them repeat another row in all columns."""
    copies = flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies"))
    return copies.groupBy("Year", "Month").agg(
        F.sum("copies").alias("flights"), F.sum(F.col("copies") - 1).alias("repeated_rows")
    )


def _minute_of_day(hhmm: str) -> Column:
    """Minutes since midnight of a local time such as 1745; null unless it is from 1 to 2400."""
    at = F.col(hhmm)
    return F.when(at.between(1, 2400) & (at % 100 < 60), F.floor(at / 100) * 60 + at % 100)


def missed_connections(
    flights: DataFrame, shortest: int = 45, longest: int = 180, needed: int = 30, slot_minutes: int | None = None
) -> DataFrame:
    """Scheduled connections per airport, and how many of them broke.

    A connection pairs a flight with one that leaves its destination ``shortest`` to ``longest``
    minutes after it is due, on the same date and not back to where it came from. It is missed if
    one of the two has no delay on record (it did not fly), or fewer than ``needed`` minutes stay.
    Only flights of near time slots meet. A slot is as long as the span of waiting times, unless
    ``slot_minutes`` is given, so that a flight which lands meets two of them. Equal onward
    flights are counted before the join, and so repeated rows never multiply with each other.
    """
    date = ["Year", "Month", "DayofMonth"]
    due, leaves = _minute_of_day("CRSArrTime"), _minute_of_day("CRSDepTime")
    slot_minutes = slot_minutes or longest - shortest + 1
    landed = flights.where(due > leaves).select(
        *date, F.col("Dest").alias("airport"), F.col("Origin").alias("came_from"), due.alias("due"), (due + F.col("ArrDelay")).alias("landed")
    )
    onward = flights.where(leaves.isNotNull()).groupBy(
        *date, F.col("Origin").alias("airport"), F.col("Dest").alias("goes_to"), leaves.alias("leaves"), (leaves + F.col("DepDelay")).alias("left")
    ).agg(F.count(F.lit(1)).alias("flights"))
    slots = F.sequence(F.floor((F.col("due") + shortest) / slot_minutes), F.floor((F.col("due") + longest) / slot_minutes))
    pairs = landed.withColumn("slot", F.explode(slots)).join(
        onward.withColumn("slot", F.floor(F.col("leaves") / slot_minutes)), [*date, "airport", "slot"]
    ).where((F.col("leaves") - F.col("due")).between(shortest, longest) & (F.col("came_from") != F.col("goes_to")))
    kept = F.coalesce(F.col("left") - F.col("landed") >= needed, F.lit(False))
    return pairs.groupBy("airport").agg(
        F.sum("flights").alias("connections"), F.sum(F.when(kept, 0).otherwise(F.col("flights"))).alias("missed")
    ).withColumn("missed_share", F.col("missed") / F.col("connections"))
