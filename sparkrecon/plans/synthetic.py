"""Seeded synthetic contact rows of any size, for load tests of the layered load.

Rows are generated by Spark itself: ``spark.range(n)`` gives the row numbers, and every
value is a deterministic function of (seed, row number, column) built from
``xxhash64``, so the same seed gives the same rows on any cluster and any number of
partitions, and generation scales with the executors. Names, streets and cities are
assembled from short invented syllable lists; the output uses the landed-file layout
(18 text columns) with the quirks the checks look for: leading zeros, mixed phone
formats, repeated surnames and non-unique identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.plans.layers import CONTACT_COLUMNS

# Invented syllables for names and places.
SYLLABLES = (
    "bra", "chel", "dor", "fen", "gar", "hol", "jun", "kel", "lor", "mab", "nev", "orl",
    "pim", "quen", "ras", "sol", "tam", "ulv", "vek", "wen", "yar", "zol", "ith", "aud",
)
# Endings of invented place names.
PLACE_ENDINGS = ("burgh", "ville", "ton", "chester", "field", "ford", "port", "dale")
# Prefixes of invented place names (empty for none).
PLACE_PREFIXES = ("", "", "North ", "South ", "East ", "West ", "Lake ", "New ")
# Street kinds.
STREET_KINDS = ("Street", "Avenue", "Lane", "Road", "Court", "Way", "Place", "Trail")
# Two-letter codes of the US states.
STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA", "KS", "KY",
    "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND",
    "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)
# Name suffixes; most contacts have none.
SUFFIXES = ("Jr.", "Sr.", "II", "III", "MD", "PhD")
# Email domains reserved for examples.
DOMAINS = ("example.com", "example.org", "example.net")


def _h(seed: int, column_name: str, salt: int = 0) -> Column:
    # Signed 64-bit hash; every use reduces it with pmod, which is never negative.
    return F.xxhash64(F.lit(seed), F.lit(column_name), F.lit(salt), F.col("id"))


def _pick(values, seed: int, column_name: str, salt: int = 0) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.pmod(_h(seed, column_name, salt), F.lit(len(values))) + 1).cast("int"))


def _digits(seed: int, column_name: str, width: int, salt: int = 0) -> Column:
    return F.lpad(F.pmod(_h(seed, column_name, salt), F.lit(10**width)).cast("string"), width, "0")


def _word(seed: int, column_name: str, parts: int = 2) -> Column:
    return F.initcap(F.concat(*[_pick(SYLLABLES, seed, column_name, i) for i in range(parts)]))


def _place(seed: int, column_name: str) -> Column:
    prefix = _pick(PLACE_PREFIXES, seed, column_name, 10)
    return F.concat(prefix, _word(seed, column_name), _pick(PLACE_ENDINGS, seed, column_name, 11))


def _street(seed: int, column_name: str) -> Column:
    return F.concat(_word(seed, column_name), F.lit(" "), _pick(STREET_KINDS, seed, column_name, 12))


def _street_number(seed: int, column_name: str) -> Column:
    n = F.pmod(_h(seed, column_name), F.lit(99999)) + 1
    leading_zero = F.pmod(_h(seed, column_name, 1), F.lit(10)) == 0
    return F.when(leading_zero, F.concat(F.lit("0"), n.cast("string"))).otherwise(n.cast("string"))


def _phone(seed: int) -> Column:
    area, line = _digits(seed, "phone", 3, 1), _digits(seed, "phone", 4, 2)
    ext = _digits(seed, "phone", 4, 3)
    style = F.pmod(_h(seed, "phone", 4), F.lit(4))
    return (
        F.when(style == 0, F.concat(F.lit("+1-"), area, F.lit("-555-"), line))
        .when(style == 1, F.concat(F.lit("("), area, F.lit(") 555-"), line))
        .when(style == 2, F.concat(area, F.lit(".555."), line))
        .otherwise(F.concat(area, F.lit("-555-"), line, F.lit("x"), ext))
    )


def generate_contacts(spark: SparkSession, rows: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``rows`` synthetic contacts in the landed-file layout (18 text columns).

    About a third have no previous address; identifiers are 8 digits and may repeat.
    """
    base = spark.range(0, rows, numPartitions=partitions or spark.sparkContext.defaultParallelism)
    given = _word(seed, "given_name")
    surname = _word(seed, "surname", 3)
    has_prev = F.pmod(_h(seed, "prev"), F.lit(3)) != 0
    year = F.pmod(_h(seed, "birth_year"), F.lit(123)) + 1900
    month = F.pmod(_h(seed, "birth_month"), F.lit(12)) + 1
    values = {
        "identifier": (F.pmod(_h(seed, "identifier"), F.lit(90_000_000)) + 10_000_000).cast("string"),
        "surname": surname,
        "given_name": given,
        "middle_initial": F.upper(F.substring(_pick(SYLLABLES, seed, "middle"), 1, 1)),
        "suffix": F.when(F.pmod(_h(seed, "suffix"), F.lit(10)) == 0, _pick(SUFFIXES, seed, "suffix", 1)),
        "primary_street_number": _street_number(seed, "street_number"),
        "primary_street_name": _street(seed, "street_name"),
        "city": _place(seed, "city"),
        "state": _pick(STATES, seed, "state"),
        "zipcode": _digits(seed, "zipcode", 5),
        "primary_street_number_prev": F.when(has_prev, _street_number(seed, "street_number_prev")),
        "primary_street_name_prev": F.when(has_prev, _street(seed, "street_name_prev")),
        "city_prev": F.when(has_prev, _place(seed, "city_prev")),
        "state_prev": F.when(has_prev, _pick(STATES, seed, "state_prev")),
        "zipcode_prev": F.when(has_prev, _digits(seed, "zipcode_prev", 5)),
        "email": F.lower(F.concat(given, F.lit("."), surname, F.lit("@"), _pick(DOMAINS, seed, "email"))),
        "phone": _phone(seed),
        "birthmonth": F.concat(year.cast("string"), F.lpad(month.cast("string"), 2, "0")),
    }
    return base.select(*[values[c].cast("string").alias(c) for c in CONTACT_COLUMNS])
