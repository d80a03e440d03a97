"""Contact files of partners, whose columns come in any order.

The first line of each file names its columns. Headers are compared with a declared schema
before anyone binds files by position, and files are loaded by name, so no value lands in a
wrong column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.operators.compare import short_type
from sparkrecon.plans.feed_quality import CSV_FIELD, ParsedLines, field_value
from sparkrecon.plans.layers import CONTACT_COLUMNS
from sparkrecon.sources.tables import read_table
from sparkrecon.sources.workspace import run_dir

PARTNER_SCHEMA = "contact_text_v1"


def headers(lines: DataFrame) -> DataFrame:
    """``file_name`` and the lower-cased column ``names`` in its line 1."""
    text = F.regexp_replace("line", r"\A\x{FEFF}|\r\z", "")
    names = F.transform(F.split(text, ","), lambda n: F.lower(F.btrim(n, F.lit(" "))))
    return lines.where("line_no = 1").select("file_name", names.alias("names"))


def _place(names: Column, name: Column) -> Column:
    """Where ``name`` first stands, from 1; NULL where it is absent."""
    return F.nullif(F.array_position(names, name), F.lit(0)).cast("int")


def schema_positions(lines: DataFrame, declared: DataFrame) -> DataFrame:
    """One row per file and column name that its header or the declared schema holds.

    ``declared`` has ``column_name``, ``position`` and ``data_type`` of one schema. A row
    passes when the name stands at its declared position.
    """
    # A schema is a short list, so it goes into the plan and no join is needed.
    schema = {r.column_name.lower(): r for r in declared.orderBy("position").collect()}
    places = F.create_map(*[F.lit(x) for n, r in schema.items() for x in (n, r.position)])
    types = F.create_map(*[F.lit(x) for n, r in schema.items() for x in (n, short_type(r.data_type))])
    known = F.array(*[F.lit(n) for n in schema])
    each = headers(lines).select("file_name", "names", F.explode(F.array_union("names", known)).alias("column_name"))
    name = F.col("column_name")
    compared = each.select(
        "file_name",
        "column_name",
        F.try_element_at(places, name).cast("int").alias("declared_position"),
        _place(F.col("names"), name).alias("actual_position"),
        F.try_element_at(types, name).alias("declared_type"),
    )
    same = F.coalesce(F.col("declared_position") == F.col("actual_position"), F.lit(False))
    return compared.withColumn("status", F.when(same, "PASS").otherwise("FAIL"))


def bind_by_name(lines: DataFrame, columns: tuple[str, ...] = CONTACT_COLUMNS) -> ParsedLines:
    """Parse each file's lines into ``columns``, found by the names in its header.

    Columns that a header lacks are NULL, fields under other names are left out, and files
    without a header give no rows. A line is malformed when it has an unclosed quote or
    another number of fields than the header has names.
    """
    names = F.col("names")
    places = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: F.array_position(names, c).cast("int"))
    files = headers(lines).select("file_name", F.size(names).alias("width"), places.alias("places"))
    text = F.concat(F.lit(","), F.regexp_replace("line", r"\r\z", ""))
    split = (
        lines.where("line_no != 1")
        .withColumn("text", text)
        .where("text != ','")
        .join(files, "file_name")
        .withColumn("fields", F.regexp_extract_all("text", F.lit(f",({CSV_FIELD})"), F.lit(1)))
    )
    # Fields cover the whole line unless a quote is out of place.
    covered = F.concat(F.lit(","), F.array_join("fields", ",")) == F.col("text")
    ok = covered & (F.size("fields") == F.col("width"))
    found = [field_value(F.get("fields", F.get("places", F.lit(i)) - 1)).alias(c) for i, c in enumerate(columns)]
    return ParsedLines(
        split.where(ok).select("file_name", "line_no", *found), split.where(~ok).select("file_name", "line_no", "line")
    )


def check_schema_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unknown and moved columns in the header of each partner file."""
    declared = read_table(spark, data_dir, "declared_columns").where(F.col("schema_name") == PARTNER_SCHEMA)
    return schema_positions(read_table(spark, data_dir, "partner_lines"), declared)


def load_partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner contacts bound by column name; malformed lines go to a quarantine table."""
    parsed = bind_by_name(read_table(spark, data_dir, "partner_lines"))
    parsed.malformed.write.parquet(f"{run_dir(spark, 'partner_lines')}/malformed")
    return parsed.rows
