"""The layered contact load: landed rows -> raw -> bronze -> silver.

* raw: rows with a usable identifier, text unchanged, stamped with audit columns;
* bronze: standardized values (typed identifier, upper-cased names and city, phone
  without '+'/'-', birth month padded to 8 characters);
* silver: each contact as a current-address and a previous-address row, repeats
  removed.

Every layer is a lazy DataFrame built from the one before it, so a full load is one
plan per layer write; ``write_layers`` writes each layer and reads the next layer's
input back from the written table, which cuts the lineage between layers.
"""

from __future__ import annotations

from dataclasses import dataclass
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.functions.names import by_lower_name, column, resolve
from sparkrecon.functions.values import (
    identifier_to_decimal,
    pad_cut,
    strip_phone_signs,
    trim_spaces,
    upper_text,
)
from sparkrecon.operators.reshape import AUDIT_COLUMNS, audit_columns, stack_versions

# The 18 contact columns, in file order.
CONTACT_COLUMNS = (
    "identifier",
    "surname",
    "given_name",
    "middle_initial",
    "suffix",
    "primary_street_number",
    "primary_street_name",
    "city",
    "state",
    "zipcode",
    "primary_street_number_prev",
    "primary_street_name_prev",
    "city_prev",
    "state_prev",
    "zipcode_prev",
    "email",
    "phone",
    "birthmonth",
)

# Columns the landing process adds to each contact row.
FEED_COLUMNS = ("source_file", "landed_at")

# Current-address columns and the previous-address column each one is replaced by.
ADDRESS_TO_PREVIOUS = {
    "primary_street_number": "primary_street_number_prev",
    "primary_street_name": "primary_street_name_prev",
    "city": "city_prev",
    "state": "state_prev",
    "zipcode": "zipcode_prev",
}

# Columns of a silver (versioned) contact row, before the current-row indicator.
VERSION_COLUMNS = (
    "identifier",
    "surname",
    "given_name",
    "middle_initial",
    "primary_street_number",
    "primary_street_name",
    "city",
    "state",
    "zipcode",
    "email",
    "phone",
    "birthmonth",
)


@dataclass(frozen=True)
class LoadParams:
    """Batch id, load time and user of one layered load."""

    batch_id: str
    load_time: str | None = None
    user: str | None = None


def has_identifier(df: DataFrame) -> F.Column:
    """The raw-layer rule: identifier neither NULL nor empty after trimming spaces."""
    c = column(resolve(df, "identifier"))
    return c.isNotNull() & (trim_spaces(c) != F.lit(""))


def contact_columns(df: DataFrame) -> list[str]:
    m = by_lower_name(df)
    return [m[c] for c in CONTACT_COLUMNS]


def raw_layer(feed: DataFrame, params: LoadParams) -> DataFrame:
    """Landed rows with an identifier, 18 contact columns unchanged, plus audit columns."""
    kept = feed.where(has_identifier(feed)).select(*[column(c) for c in contact_columns(feed)])
    return audit_columns(kept, params.batch_id, params.load_time, params.user)


def standardize(df: DataFrame) -> DataFrame:
    """Apply the bronze rules to whichever contact columns ``df`` has.

    identifier: decimal(10,0) of the trimmed text when it is 1-10 ASCII digits, else
    NULL. surname, given_name, city: upper case. phone: '+' and '-' removed. birthmonth:
    right-padded with '0' to 8 characters and cut at 8. NULL stays NULL; other columns
    are untouched. Applying the rules twice gives the same result as once.
    """
    m = by_lower_name(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    rules = {}
    if "identifier" in m:
        n = m["identifier"]
        rules[n] = identifier_to_decimal(column(n), types[n])
    for c in ("surname", "given_name", "city"):
        if c in m:
            rules[m[c]] = upper_text(column(m[c]))
    if "phone" in m:
        rules[m["phone"]] = strip_phone_signs(column(m["phone"]).cast("string"))
    if "birthmonth" in m:
        rules[m["birthmonth"]] = pad_cut(column(m["birthmonth"]).cast("string"))
    return df.select(*[rules[c].alias(c) if c in rules else column(c) for c in df.columns])


def bronze_layer(raw: DataFrame, params: LoadParams) -> DataFrame:
    """Standardized raw rows, re-stamped with this load's audit columns."""
    contacts = standardize(raw.select(*[column(c) for c in contact_columns(raw)]))
    return audit_columns(contacts, params.batch_id, params.load_time, params.user)


def stack_contact_versions(df: DataFrame, distinct: bool, carry=(), indicator: str = "current_ind") -> DataFrame:
    """Current-address ('Y') and previous-address ('N') row per contact; suffix dropped."""
    return stack_versions(df, VERSION_COLUMNS, ADDRESS_TO_PREVIOUS, indicator=indicator, distinct=distinct, carry=carry)


def silver_layer(bronze: DataFrame, params: LoadParams) -> DataFrame:
    """Two rows per bronze contact, rows equal in all 13 columns kept once, audit stamped."""
    versions = stack_contact_versions(bronze, distinct=True)
    return audit_columns(versions, params.batch_id, params.load_time, params.user)


def without_audit(df: DataFrame) -> DataFrame:
    return df.select(*[column(c) for c in df.columns if c.lower() not in AUDIT_COLUMNS])


def expected_bronze_sql() -> str:
    """SQL text (Spark dialect) of the independent bronze rules over ``{contacts}``."""
    return resources.files("sparkrecon.sql").joinpath("expected_bronze.sql").read_text(encoding="utf-8")


def sql_transform(spark: SparkSession, sql_text: str, **inputs: DataFrame) -> DataFrame:
    """Run caller-supplied Spark SQL whose ``{name}`` placeholders name the inputs."""
    return spark.sql(sql_text, **inputs)


@dataclass
class LayerTables:
    raw: str
    bronze: str
    silver: str


def write_layers(
    spark: SparkSession, feed: DataFrame, params: LoadParams, tables: LayerTables, mode: str = "errorifexists"
) -> None:
    """Write raw, bronze and silver tables.

    ``mode="overwrite"`` replaces each table's previous content, so a rerun with the
    same inputs leaves the same three tables; by default existing tables are an error.
    Each layer is built from the table just written (not from the feed's lineage), so
    a lost executor recomputes at most one layer.
    """
    raw_layer(feed, params).write.mode(mode).parquet(tables.raw)
    raw = spark.read.parquet(tables.raw)
    bronze_layer(raw, params).write.mode(mode).parquet(tables.bronze)
    bronze = spark.read.parquet(tables.bronze)
    silver_layer(bronze, params).write.mode(mode).parquet(tables.silver)
