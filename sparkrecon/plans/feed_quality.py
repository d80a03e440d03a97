"""Quality jobs over the landed contact files: parsing raw lines, quarantining bad
rows, late arrivals per file, column profiles and approximate profiles.

Everything is built from Spark's own expressions (regular expressions, aggregates,
sketches), so parsing and profiling run inside the JVM on every partition in
parallel; nothing is collected except sketch results whose size is bounded by their
parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.names import column, resolve
from sparkrecon.functions.values import as_text, is_missing, trim_spaces
from sparkrecon.plans.contact_checks import feed, loaded
from sparkrecon.plans.layers import CONTACT_COLUMNS, raw_layer
from sparkrecon.sources.tables import read_table
from sparkrecon.sources.workspace import run_dir

# --------------------------------------------------------------------------------
# Raw CSV lines

# One CSV field: a quoted field (doubled quotes inside) or an unquoted one without
# commas or quotes. Possessive repeats keep the stack flat however long a field is.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'


def csv_line_pattern(n_fields: int) -> str:
    """A regular expression matching a whole line of exactly ``n_fields`` fields."""
    return rf"^{CSV_FIELD}(?:,{CSV_FIELD}){{{n_fields - 1}}}\z"


def field_value(token: Column) -> Column:
    """Unquote one raw field: "" -> empty text, "a""b" -> a"b, unquoted empty -> NULL."""
    inner = F.substring(token, F.lit(2), F.length(token) - F.lit(2))
    return (
        F.when(token == F.lit(""), F.lit(None).cast("string"))
        .when(token.startswith('"'), F.regexp_replace(inner, '""', '"'))
        .otherwise(token)
    )


@dataclass
class ParsedLines:
    rows: DataFrame
    malformed: DataFrame


def parse_csv_lines(
    lines: DataFrame,
    columns: tuple[str, ...] = CONTACT_COLUMNS,
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> ParsedLines:
    """Parse raw CSV text lines into rows bound by position.

    A trailing carriage return is removed first. Line 1 of each file (the header,
    whatever its spelling) and empty lines are skipped. A line whose fields do not
    number ``len(columns)`` or that holds an unclosed quote is malformed. Every row of
    ``lines`` is one line; a row that occurs twice gives two rows.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    body = lines.select(F.col(file_col), F.col(line_no_col), F.col(line_col), text.alias("__text")).where(
        (F.col(line_no_col) != 1) & (F.col("__text") != F.lit(""))
    )
    ok = F.col("__text").rlike(csv_line_pattern(len(columns)))
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("__text")), F.lit(r",(" + CSV_FIELD + ")"), F.lit(1))
    rows = body.where(ok).select(
        F.col(file_col), F.col(line_no_col), tokens.alias("__tokens")
    ).select(
        F.col(file_col),
        F.col(line_no_col),
        *[field_value(F.element_at("__tokens", i + 1)).alias(c) for i, c in enumerate(columns)],
    )
    malformed = body.where(~ok).select(F.col(file_col), F.col(line_no_col), F.col(line_col))
    return ParsedLines(rows, malformed)


def parse_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported contact lines parsed into rows; malformed lines go to a quarantine table."""
    parsed = parse_csv_lines(read_table(spark, data_dir, "feed_lines"))
    parsed.malformed.write.mode("overwrite").parquet(f"{run_dir(spark, 'feed_lines')}/malformed")
    return parsed.rows


# --------------------------------------------------------------------------------
# Row rules and quarantine

# identifier: exactly 8 ASCII digits once trimmed of spaces.
IDENTIFIER_RULE = r"^[0-9]{8}\z"
# birthmonth: yyyyMM with a month from 01 to 12.
BIRTHMONTH_RULE = r"^[0-9]{4}(0[1-9]|1[0-2])\z"


def identifier_fails(c: Column) -> Column:
    return F.coalesce(~trim_spaces(c).rlike(IDENTIFIER_RULE), F.lit(True))


def birthmonth_fails(c: Column) -> Column:
    return F.coalesce(~c.rlike(BIRTHMONTH_RULE), F.lit(True))


@dataclass
class Quarantine:
    clean: DataFrame
    quarantined: DataFrame


def quarantine_rows(df: DataFrame) -> Quarantine:
    """Split landed rows into clean rows and (row, failed rule) quarantine records."""
    ident, birth = column(resolve(df, "identifier")), column(resolve(df, "birthmonth"))
    checks = F.array(
        F.when(identifier_fails(ident), F.struct(F.lit("identifier").alias("rule"), ident.alias("value"))),
        F.when(birthmonth_fails(birth), F.struct(F.lit("birthmonth").alias("rule"), birth.alias("value"))),
    )
    failed = F.filter(checks, lambda x: x.isNotNull())
    clean = df.where(~identifier_fails(ident) & ~birthmonth_fails(birth))
    quarantined = df.select(
        column(resolve(df, "source_file")).alias("source_file"),
        column(resolve(df, "landed_at")).alias("landed_at"),
        ident.alias("identifier"),
        F.inline(failed),
    )
    return Quarantine(clean, quarantined)


def quarantine_bad_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records of landed rows failing the identifier or birth-month rule.

    Quarantined records and the clean rows' raw layer are both written; every feed row
    is either clean or has at least one quarantine record.
    """
    from sparkrecon.plans.contact_load import NIGHTLY

    split = quarantine_rows(feed(spark, data_dir))
    base = run_dir(spark, "quarantine")
    split.quarantined.write.mode("overwrite").parquet(f"{base}/quarantined")
    raw_layer(split.clean, NIGHTLY).write.mode("overwrite").parquet(f"{base}/raw")
    return spark.read.parquet(f"{base}/quarantined")


# --------------------------------------------------------------------------------
# Late arrivals

FILE_DATE = r"(?<![0-9])([0-9]{8})(?![0-9])"


def file_date(name: Column) -> Column:
    """The yyyyMMdd date written in a file name; NULL when it holds none."""
    digits = F.regexp_extract(name, FILE_DATE, 1)
    return F.when(digits != F.lit(""), F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date"))


def late_rows(df: DataFrame, file_col: str = "source_file", time_col: str = "landed_at") -> DataFrame:
    """Per file: file_date, rows, rows landed after the file's date, first and last landing.

    Partial aggregation per file runs before the shuffle, so a file holding a large
    share of all rows costs one row per task in the exchange.
    """
    late = F.to_date(F.col(time_col)) > file_date(F.col(file_col))
    agg = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("__late"),
        F.min(time_col).alias("first_landed"),
        F.max(time_col).alias("last_landed"),
    )
    fd = file_date(F.col(file_col))
    return agg.select(
        F.col(file_col),
        fd.alias("file_date"),
        "rows",
        F.when(fd.isNotNull(), F.col("__late")).alias("late_rows"),
        "first_landed",
        "last_landed",
    )


def late_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, its rows and the rows that arrived after the file's date."""
    return late_rows(feed(spark, data_dir))


# --------------------------------------------------------------------------------
# Column profiles


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: row_count, null_count, missing_count, distinct_count, min/max length.

    One scan: each row is unpivoted into (column, value-as-text) pairs, grouped by
    value (partial aggregation first), then by column. Lengths count characters of
    text columns and are NULL for other types.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        as_text(column(c), types[c]).alias("value"),
                        is_missing(column(c), types[c]).alias("missing"),
                        F.lit(isinstance(types[c], T.StringType)).alias("is_text"),
                    )
                    for c in df.columns
                ]
            )
        )
    )
    per_value = pairs.groupBy("column_name", "value", "missing", "is_text").agg(F.count(F.lit(1)).alias("n"))
    length = F.when(F.col("is_text") & F.col("value").isNotNull(), F.length("value"))
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("missing"), F.col("n"))), F.lit(0)).alias("missing_count"),
        F.count("value").alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )
    return profile.select(
        "column_name",
        F.col("row_count").cast("bigint"),
        F.col("null_count").cast("bigint"),
        F.col("missing_count").cast("bigint"),
        F.col("distinct_count").cast("bigint"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def profile_table_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every landed-feed column in one pass."""
    return profile_columns(feed(spark, data_dir))


# --------------------------------------------------------------------------------
# Approximate profiles


def approx_distinct(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per column: exact row_count, HyperLogLog++ estimate of distinct non-NULL values
    and their ratio.

    One scan: rows are unpivoted into (column, value-as-text) pairs and aggregated per
    column, so each task keeps one small sketch per column and the shuffle moves one
    sketch per column per task.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), as_text(column(c), types[c]).alias("value"))
                    for c in df.columns
                ]
            )
        )
    )
    sketches = pairs.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("value", rsd).alias("d"),
    )
    return sketches.select(
        "column_name",
        "row_count",
        F.col("d").cast("double").alias("approx_distinct"),
        F.when(F.col("row_count") > 0, F.col("d") / F.col("row_count")).otherwise(F.lit(0.0)).alias("unique_ratio"),
    )


def approx_unique_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values and unique ratio of every landed-feed column."""
    return approx_distinct(feed(spark, data_dir))


QUANTILE_PROBABILITIES = (0.01, 0.25, 0.5, 0.75, 0.99)


def approx_quantiles(
    df: DataFrame, col_name: str, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10000
) -> DataFrame:
    """Values at the given probabilities (Greenwald-Khanna sketch; rank error 1/accuracy).

    NULLs are ignored; each value returned is present in the data.
    """
    c = column(resolve(df, col_name))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    q = df.agg(F.percentile_approx(c, probs, accuracy).alias("__q"))
    return q.select(F.inline(F.arrays_zip(probs.alias("probability"), F.col("__q").alias("value"))))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of loaded birth months, to choose range-check bounds."""
    out = approx_quantiles(loaded(spark, data_dir), "BIRTHMONTH")
    return out.select(F.col("probability").cast("double"), F.col("value").cast("int"))


FREQUENT_COLUMNS = ("surname", "city", "state", "email", "phone", "birthmonth")


def frequent_values(df: DataFrame, columns, share: float = 0.01) -> DataFrame:
    """Values filling more than ``share`` of the rows of their column.

    Pass 1 finds candidates with Spark's frequent-items sketch (every value above the
    support is a candidate; at most about 1/support candidates per column). Pass 2
    counts only the candidates and keeps those above the threshold, so the counts are
    exact and no value at or below ``share`` is reported. NULL is not a value.
    """
    cols = [resolve(df, c) for c in columns]
    texts = df.select(*[as_text(column(c), df.schema[c].dataType).alias(c) for c in cols])
    candidates = texts.stat.freqItems(cols, support=share).first()
    threshold = texts.count() * share
    parts = []
    for c in cols:
        values = [v for v in (candidates[f"{c}_freqItems"] or []) if v is not None]
        if not values:
            continue
        counted = (
            texts.where(column(c).isin(values))
            .groupBy(column(c).alias("value"))
            .agg(F.count(F.lit(1)).alias("approx_count"))
            .select(F.lit(c).alias("column_name"), "value", "approx_count")
        )
        parts.append(counted)
    if not parts:
        return df.sparkSession.createDataFrame([], "column_name string, value string, approx_count bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("approx_count") > F.lit(threshold))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values filling more than 1% of a landed-feed column, such as placeholders."""
    return frequent_values(feed(spark, data_dir), FREQUENT_COLUMNS)
