"""Placing customers on the map.

A geocoding service is replaced by two table sources: a gazetteer of ranked
candidates per (city, country), and stored replies of a geocoding service.
Places are matched exactly; no fuzzy matching or Unicode normalization.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesatlas.functions.places import place_city, place_country, place_text


def parse_places(replies: DataFrame) -> DataFrame:
    """Split each 'City, CC' place into its city and country parts."""
    place = F.col("place")
    return replies.select(place, place_city(place).alias("city"), place_country(place).alias("country"))


def flatten_geocode_replies(replies: DataFrame) -> DataFrame:
    """Best candidate's coordinates from each stored reply.

    Replies that are NULL, not JSON, truncated, not an array, empty, or whose
    first candidate lacks numeric coordinates give no row and do not fail.
    """
    # Brackets around the reply make text after its end invalid, or a second element.
    parsed = F.try_parse_json(F.concat(F.lit("["), F.col("reply"), F.lit("]")))
    alone = F.try_variant_get("_parsed", "$[1]", "variant").isNull()

    def coordinate(name: str) -> Column:
        path = f"$[0][0].geometry.location.{name}"
        kind = F.schema_of_variant(F.try_variant_get("_parsed", path, "variant"))
        return F.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL|FLOAT)"), F.try_variant_get("_parsed", path, "double"))

    return (
        replies.withColumn("_parsed", parsed).where(alone)
        .select("place", "fetched_at", coordinate("lat").alias("latitude"), coordinate("lng").alias("longitude"))
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    )


def best_gazetteer_match(gazetteer: DataFrame) -> DataFrame:
    """One candidate per (city, country): smallest rank, then latitude, longitude.

    A min over a struct is an ordinary aggregate with a map-side partial step,
    so no group has to be gathered whole.
    """
    best = F.min(F.struct("match_rank", "latitude", "longitude")).alias("best")
    return gazetteer.groupBy("city", "country").agg(best).select(
        "city", "country", F.col("best.latitude").alias("latitude"), F.col("best.longitude").alias("longitude")
    )


def customer_places(customers: DataFrame) -> DataFrame:
    """Distinct 'city, country' places of customers with both values known."""
    return (
        customers.where(F.col("city").isNotNull() & F.col("country").isNotNull())
        .select(place_text(F.col("city"), F.col("country")).alias("place"))
        .distinct()
    )


def places_from_list(spark: SparkSession, places: list[str]) -> DataFrame:
    """A table of 'City, CC' place texts given as a list."""
    return spark.createDataFrame([(p,) for p in places], "place string")


def geocode(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of each 'City, CC' place from the gazetteer's best candidate.

    Each place is split into city and country as a geocoder would read it and
    matched exactly; unmatched places (and places without a comma) are
    dropped. City and country come from the place text.
    """
    split = places.select(place_city(F.col("place")).alias("city"), place_country(F.col("place")).alias("country"))
    return split.join(best_gazetteer_match(gazetteer), ["city", "country"], "inner").select(
        "city", "country", "latitude", "longitude"
    )


def geocode_places(customers: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Coordinates of every customer place from the gazetteer's best candidate.

    Namesake cities in two countries give two rows.
    """
    return geocode(customer_places(customers), gazetteer)


def enrich_customers(customers: DataFrame, coordinates: DataFrame, texts: DataFrame,
                     on: tuple[str, ...] = ("city",)) -> DataFrame:
    """Customers with coordinates (left join on city) and descriptions (left join).

    Joining on city alone repeats a customer of a namesake city once per
    country with coordinates; pass ``on=("city", "country")`` to avoid that.
    Customer columns, country included, come from the customer row.
    """
    coords = coordinates.select(*on, "latitude", "longitude")
    cond = [customers[c] == coords[c] for c in on]
    located = customers.join(coords, cond, "left").select(
        customers["customer_id"], customers["city"], customers["sales_org"], customers["country"],
        customers["currency"], coords["latitude"], coords["longitude"],
    )
    return located.join(texts.select("customer_id", "cust_descr"), "customer_id", "left").select(
        "customer_id", "city", "sales_org", "country", "currency", "latitude", "longitude", "cust_descr"
    )


def customers_without_coordinates(enriched: DataFrame) -> DataFrame:
    """(city, country) values left without coordinates, with customer counts."""
    return (
        enriched.where(F.col("latitude").isNull())
        .groupBy("city", "country")
        .agg(F.count_distinct("customer_id").alias("customers"))
    )


def _pieces(length: Column, radius: int) -> Column:
    """(number, start, size) of the ``radius + 1`` even pieces of a name of that length."""
    def piece(i: Column) -> Column:
        start = F.floor(i * length / (radius + 1))
        size = F.floor((i + 1) * length / (radius + 1)) - start
        return F.struct(i.alias("number"), start.cast("int").alias("start"), size.cast("int").alias("size"))

    return F.transform(F.sequence(F.lit(0), F.lit(radius)), piece)


def close_names(names: DataFrame, known: DataFrame, radius: int) -> DataFrame:
    """Pairs (country, name, known) of names that may differ by at most ``radius`` edits.

    Cut into ``radius + 1`` pieces, a known name keeps one of them through that
    many edits, moved by at most as many places. So pairs that share no piece
    are never compared, and no pair within the radius is missed.
    """
    length = F.length("known")
    index = (
        known.select("country", "known", length.alias("length"), F.explode(_pieces(length, radius)).alias("_p"))
        .select("country", "known", "length", "_p.number", F.expr("substr(known, _p.start + 1, _p.size)").alias("piece"))
    )
    lengths = F.sequence(F.greatest(F.length("name") - radius, F.lit(0)), F.length("name") + radius)
    starts = F.sequence(F.greatest(F.col("_p.start") - radius, F.lit(0)), F.col("_p.start") + radius)
    parts = (
        names.select("country", "name", F.explode(lengths).alias("length"))
        .select("*", F.explode(_pieces(F.col("length"), radius)).alias("_p"))
        .select("*", F.explode(starts).alias("_start"))
        .select("country", "name", "length", "_p.number", F.expr("substr(name, _start + 1, _p.size)").alias("piece"))
        .distinct()
    )
    return parts.join(index, ["country", "length", "number", "piece"]).select("country", "name", "known").distinct()


def suggest_city_repairs(lost: DataFrame, gazetteer: DataFrame, radius: int = 3, blocks: int = 64,
                         index_from: int = 2_000) -> DataFrame:
    """The closest gazetteer city of the same country for each ``lost (city, country, customers)``.

    Names are compared in lower case without edge blanks, by the number of
    characters to insert, delete or replace. Ties go to the first spelling.
    Places of a country without gazetteer cities get NULL.

    Cities within ``radius`` edits come from an index of name pieces. Only names
    without one, which the gazetteer probably lacks, are compared with every
    name of their country; ``blocks`` spreads a large country over the tasks.
    The index is made where a country has ``index_from`` names or more. The
    result is the same with and without it.
    """
    lost = lost.where(F.col("city").isNotNull() & F.col("country").isNotNull()).withColumn(
        "name", F.lower(F.trim("city")))
    names = lost.select("country", "name").distinct()
    known = (
        gazetteer.where(F.col("city").isNotNull())
        .groupBy("country", F.lower(F.trim("city")).alias("known")).agg(F.min("city").alias("spelling"))
    )
    best = F.min(F.struct(F.levenshtein("name", "known").alias("distance"), "spelling")).alias("best")

    def closest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("country", "name").agg(best)

    largest = known.groupBy("country").count().agg(F.max("count")).first()[0] or 0
    if largest < index_from:
        found = closest(names.join(known, "country"))
    else:
        near = closest(close_names(names, known, radius).where(F.levenshtein("name", "known") <= radius)
                       .join(known, ["country", "known"]))
        far = (
            names.join(near, ["country", "name"], "left_anti")
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
            .join(known.withColumn("block", F.pmod(F.xxhash64("known"), F.lit(blocks)).cast("int")), ["country", "block"])
        )
        found = near.unionByName(closest(far))
    return lost.join(found, ["country", "name"], "left").select(
        "city", "country", "customers", F.col("best.spelling").alias("suggested_city"), "best.distance")
