"""City names and distances: one standard name per city, and how far customers are from sellers."""

from __future__ import annotations

import math
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

EARTH_KM = 6371.0
#: Radius in which sellers are counted.
NEAR_KM = 100.0
#: Half of the earth's circumference: no two places are farther apart.
FARTHEST_KM = math.pi * EARTH_KM


# ------------------------------------------------------------------ city names


@F.arrow_udf(StringType())
def _without_accents(names: pa.Array) -> pa.Array:
    """Canonical decomposition without the combining marks."""
    plain = lambda name: "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return pa.array([None if name is None else plain(name) for name in names.to_pylist()], pa.string())


def short_city(city: Column) -> Column:
    """A city without what follows a slash or stands before its first letter or digit, in lower case with single spaces."""
    name = F.regexp_replace(city, "(?s)/.*", "")
    name = F.lower(F.regexp_replace(name, r"^[^\p{L}\p{Nd}]+", ""))
    return F.trim(F.regexp_replace(name, r"\p{IsWhite_Space}+", " "))


def city_standard_names(places: list[DataFrame]) -> DataFrame:
    """``state, city, row_count, standard_city`` for every spelling of a city in ``places`` (each with ``state, city``).

    Spellings name one city if they agree but for case, accents, white space, leading
    symbols and what follows a slash, within one state.  Its standard name is the short form
    that most rows have, of equal ones the first by code point.  Only the different
    spellings are normalised, not the rows.
    """
    counted = [p.where(F.col("city").isNotNull()).groupBy("state", "city").agg(F.count(F.lit(1)).alias("n")) for p in places]
    spellings = counted[0]
    for more in counted[1:]:
        spellings = spellings.unionByName(more)
    spellings = spellings.groupBy("state", "city").agg(F.sum("n").alias("row_count")).withColumn("short", short_city(F.col("city")))
    spellings = spellings.withColumns({"_state": F.upper(F.trim("state")), "_name": _without_accents("short")})
    rows = F.sum("row_count").over(Window.partitionBy("_state", "_name", "short"))
    best = F.min(F.struct(-F.col("_rows"), "short")).over(Window.partitionBy("_state", "_name"))
    return spellings.withColumn("_rows", rows).select("state", "city", "row_count", best["short"].alias("standard_city"))


# ------------------------------------------------------------------- distances


def distance_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Great-circle distance of two places in degrees; exactly 0 for equal ones."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lng_a, lng_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _within(customers: DataFrame, sellers: DataFrame, km: float) -> DataFrame:
    """Pairs of places at most ``km`` apart, found by the cells of a grid of about that size.

    A customer looks into each cell that its circle can reach.  Towards the poles a circle
    spans more degrees of longitude, and around a pole all of them.
    """
    angle = min(km / EARTH_KM * (1 + 1e-9) + 1e-9, math.pi)
    columns = max(1, math.floor(2 * math.pi / angle))
    height, width = math.degrees(angle), 360 / columns
    lat, lng = F.col("lat"), F.col("lng")
    row = lambda degrees: F.floor((degrees + 90) / height)
    column = lambda degrees: F.floor((degrees + 180) / width)
    reach = math.sin(angle) / F.cos(F.radians(lat)) if angle < math.pi / 2 else F.lit(2.0)
    over_pole = (F.abs(lat) + height >= 90) | (reach >= 1)
    spread = F.when(over_pole, 180.0).otherwise(F.degrees(F.asin(F.least(reach, F.lit(1.0)))))
    columns_met = F.array_distinct(F.transform(F.sequence(column(lng - spread), column(lng + spread)), lambda c: F.pmod(c, F.lit(columns))))
    cells = customers.withColumn("_row", F.explode(F.sequence(row(lat - height), row(lat + height)))).withColumn("_column", F.explode(columns_met))
    placed = sellers.select(
        F.col("lat").alias("_lat"), F.col("lng").alias("_lng"), "sellers", row(lat).alias("_row"), F.pmod(column(lng), F.lit(columns)).alias("_column")
    )
    pairs = cells.join(placed, ["_row", "_column"]).withColumn("km", distance_km(lat, lng, F.col("_lat"), F.col("_lng")))
    return pairs.where(F.col("km") <= km).select("zip_code_prefix", "km", "sellers")


def seller_reach_by_zip(customers: DataFrame, sellers: DataFrame, geo: DataFrame, store) -> DataFrame:
    """Per customer zip prefix: persons, the distance to the nearest seller, and the sellers within 100 km.

    Customers and sellers stand at the mean coordinates of their prefix (``geo``).  Sellers
    without any are left out; customers without any have no figures.  Most prefixes find a
    seller within 100 km.  The others look in circles twice as wide each time, so few of
    them are compared with far sellers.  ``store`` keeps an intermediate table.
    """
    places = geo.select("zip_code_prefix", F.col("lat").cast("double").alias("lat"), F.col("lng").cast("double").alias("lng"))
    persons = customers.where("customer_zip_code_prefix is not null").groupBy(F.col("customer_zip_code_prefix").alias("zip_code_prefix")).agg(
        F.countDistinct("customer_unique_id").alias("persons")
    ).join(places, "zip_code_prefix", "left")
    persons = store(persons)
    supply = store(
        sellers.groupBy(F.col("seller_zip_code_prefix").alias("zip_code_prefix")).agg(F.countDistinct("seller_id").alias("sellers"))
        .where("sellers > 0").join(places, "zip_code_prefix").where("lat is not null and lng is not null")
    )
    located = persons.where("lat is not null and lng is not null").select("zip_code_prefix", "lat", "lng")
    found = store(_within(located, supply, NEAR_KM).groupBy("zip_code_prefix").agg(F.min("km").alias("km"), F.sum("sellers").alias("near")))
    km, supplied = NEAR_KM, not supply.isEmpty()
    while supplied and km < FARTHEST_KM:
        left = located.join(found, "zip_code_prefix", "left_anti")
        if left.isEmpty():
            break
        km = min(2 * km, FARTHEST_KM)
        wider = _within(left, supply, km).groupBy("zip_code_prefix").agg(F.min("km").alias("km"), F.lit(0).cast("long").alias("near"))
        found = store(found.unionByName(wider))
    return persons.join(found, "zip_code_prefix", "left").select(
        "zip_code_prefix", "persons", F.col("km").alias("nearest_seller_km"),
        F.when(F.col("lat").isNotNull() & F.col("lng").isNotNull(), F.coalesce("near", F.lit(0))).alias("sellers_within_100_km"),
    )
