"""Column expressions for 'City, CC' place texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def place_text(city: Column, country: Column) -> Column:
    """The text sent to a geocoder: 'city, country'."""
    return F.concat(city, F.lit(", "), country)


def place_city(place: Column) -> Column:
    """Text before the first comma, blanks kept; the whole text without comma."""
    return F.substring_index(place, ",", 1)


def place_country(place: Column) -> Column:
    """Text between the first and second comma, or to the end, trimmed.

    NULL when the place has no comma.
    """
    return F.trim(F.get(F.split(place, ",", -1), 1))
