"""Checks of the contact load: landed feed (source) against the loaded raw layer (target).

Each job takes a SparkSession and a dataset folder holding ``contact_feed``,
``contact_loaded`` and ``declared_columns`` tables, and returns a lazy DataFrame.

The compared pair drops what only one side has: the feed's landing columns
(``source_file``, ``landed_at``) and the warehouse's five audit columns. Columns are
matched by lower-cased name; where types differ (the warehouse typed the identifier,
zip codes and birth month) both values are compared as text, so a lost leading zero
is a real difference.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrecon.functions.names import column, drop_columns, resolve_all
from sparkrecon.functions.values import identifier_to_decimal, key_fingerprint
from sparkrecon.operators import compare, quality
from sparkrecon.operators.reshape import AUDIT_COLUMNS
from sparkrecon.operators.results import CHECK_NAMES, CheckResult, records_of
from sparkrecon.sources.tables import read_table
from sparkrecon.sources.workspace import run_dir

FEED = "contact_feed"
LOADED = "contact_loaded"
DECLARED = "declared_columns"
KEY = "identifier"

# Settings of the nightly checks.
MISSING_VALUE_COLUMNS = ("SURNAME", "GIVEN_NAME", "CITY")
UNIQUE_COLUMNS = ("IDENTIFIER", "EMAIL")
BIRTHMONTH_BOUNDS = (190001, 202212)
ALLOWED_STATES = "CA,NY, TX,FL"
LOADED_SCHEMA_NAME = "contact_loaded_v1"
# A plausible address: one '@', no blanks, a dot in the domain and a letter top level.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[A-Za-z]{2,}\z"
# USPS two-letter codes of the states, the District of Columbia and the territories.
US_POSTAL_CODES = (
    "AL, AK, AZ, AR, CA, CO, CT, DE, FL, GA, HI, ID, IL, IN, IA, KS, KY, LA, ME, MD, MA, MI, MN, MS, MO, MT, "
    "NE, NV, NH, NJ, NM, NY, NC, ND, OH, OK, OR, PA, RI, SC, SD, TN, TX, UT, VT, VA, WA, WV, WI, WY, "
    "DC, AS, GU, MP, PR, VI"
)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)


def loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LOADED)


def compared_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Feed without landing columns, and loaded layer without audit columns."""
    source = drop_columns(feed(spark, data_dir), ["source_file", "landed_at"])
    target = drop_columns(loaded(spark, data_dir), AUDIT_COLUMNS)
    return source, target


def _stored(spark: SparkSession, folder: str, df: DataFrame) -> DataFrame:
    """``df`` written to ``offenders`` in a run folder, so that all that follows reads it from there."""
    df.write.parquet(f"{folder}/offenders")
    return spark.read.schema(df.schema).parquet(f"{folder}/offenders")


def _offenders(spark: SparkSession, job: str, details: DataFrame, target: DataFrame, source=None, **counting) -> DataFrame:
    """The offending keys or rows of check ``job``; its result record goes to ``record`` in the run folder."""
    folder = run_dir(spark, job)
    found = _stored(spark, folder, details)
    records_of(found, CHECK_NAMES[job], target, source, **counting).write.parquet(f"{folder}/record")
    return found


def _rule_counts(spark: SparkSession, job: str, result: CheckResult, target: DataFrame, columns: Iterable[str]) -> DataFrame:
    """The counts of a row rule for each column; the offending rows go to ``offenders`` in the run folder."""
    found = _stored(spark, run_dir(spark, job), result.details)
    records = records_of(found, job, target, columns=resolve_all(target, columns))
    return records.select("column_name", "target_count", "failed_count", "status")


def check_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of feed and loaded layer; failed_count = feed - loaded, signed."""
    r = compare.row_count(feed(spark, data_dir), loaded(spark, data_dir))
    return r.summary.select("source_count", "target_count", "failed_count", "status")


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded identifiers occurring in more than one row, with their occurrences."""
    target = loaded(spark, data_dir)
    details = quality.duplicate_keys(target, ["IDENTIFIER"]).details
    return _offenders(spark, "duplicate_keys", details, target, label="IDENTIFIER")


def check_unique_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of IDENTIFIER and of EMAIL, each column checked alone."""
    target = loaded(spark, data_dir)
    details = quality.unique_columns(target, UNIQUE_COLUMNS).details
    return _offenders(spark, "unique_columns", details, target, columns=UNIQUE_COLUMNS)


def check_only_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier occurrences of the feed that the loaded layer lacks (bag difference)."""
    source, target = compared_pair(spark, data_dir)
    details = compare.only_in_source(source, target, [KEY]).details
    return _offenders(spark, "only_in_source", details, target, source, failed=F.col("surplus"), label=KEY)


def check_only_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identifier occurrences of the loaded layer that the feed lacks (bag difference)."""
    source, target = compared_pair(spark, data_dir)
    details = compare.only_in_target(source, target, [KEY]).details
    return _offenders(spark, "only_in_target", details, target, source, failed=F.col("surplus"), label=KEY)


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column, loaded rows whose name or city is NULL or a placeholder word."""
    target = loaded(spark, data_dir)
    r = quality.missing_values(target, MISSING_VALUE_COLUMNS, match="token")
    return _rule_counts(spark, "missing_values", r, target, MISSING_VALUE_COLUMNS)


def check_missing_values_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same count with the substring rule (also flags text merely containing 'na')."""
    target = loaded(spark, data_dir)
    r = quality.missing_values(target, MISSING_VALUE_COLUMNS, match="contains")
    return _rule_counts(spark, "missing_values_contains", r, target, MISSING_VALUE_COLUMNS)


def check_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole rows that differ between feed and loaded layer, with side and surplus."""
    source, target = compared_pair(spark, data_dir)
    details = compare.row_diff(source, target).details
    return _offenders(spark, "row_diff", details, target, source, failed=F.col("surplus"), label=KEY)


def check_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differing cells, with source and target values, for identifiers whose rows differ."""
    source, target = compared_pair(spark, data_dir)
    return compare.cell_diff(source, target, [KEY])


def summarize_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared column: differing cells and identifiers affected, feed against loaded."""
    source, target = compared_pair(spark, data_dir)
    return compare.cell_diff_summary(source, target, [KEY])


def rows_for_failed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full feed and loaded rows of identifiers whose rows differ."""
    source, target = compared_pair(spark, data_dir)
    return compare.rows_for_failed_keys(source, target, [KEY])


def match_moved_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched feed and loaded rows equal in everything but the identifier."""
    source, target = compared_pair(spark, data_dir)
    return compare.moved_records(source, target, KEY)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of feed and loaded layer, matched by lower-cased name."""
    source, target = compared_pair(spark, data_dir)
    return compare.schema_check(source, target).details


def check_schema_against_declared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded layer's actual columns and types against its declared schema."""
    return compare.schema_against_declared(
        loaded(spark, data_dir), read_table(spark, data_dir, DECLARED), LOADED_SCHEMA_NAME
    )


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded surnames that do not start with an ASCII letter."""
    target = loaded(spark, data_dir)
    return _rule_counts(spark, "pattern", quality.pattern_check(target, "SURNAME"), target, ["SURNAME"])


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded birth months outside 190001..202212."""
    target = loaded(spark, data_dir)
    r = quality.range_check(target, "BIRTHMONTH", *BIRTHMONTH_BOUNDS)
    return _rule_counts(spark, "range", r, target, ["BIRTHMONTH"])


def check_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed state codes outside the allowed list."""
    target = feed(spark, data_dir)
    r = quality.allowed_values_check(target, "state", ALLOWED_STATES)
    return _rule_counts(spark, "allowed_values", r, target, ["state"])


def check_email_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded e-mail addresses that do not look like an address (NULL passes)."""
    target = loaded(spark, data_dir)
    return _rule_counts(spark, "email_pattern", quality.pattern_check(target, "EMAIL", EMAIL_PATTERN), target, ["EMAIL"])


def check_loaded_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded current and previous state codes that are not USPS codes (exact case)."""
    target, columns = loaded(spark, data_dir), ["STATE", "STATE_PREV"]
    r = quality.allowed_values_check(target, columns, US_POSTAL_CODES)
    return _rule_counts(spark, "loaded_state_codes", r, target, columns)


def profile_loaded_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every loaded-layer column in one pass (nulls, placeholders, distinct values, lengths)."""
    from sparkrecon.plans.feed_quality import profile_columns

    return profile_columns(loaded(spark, data_dir))


def check_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows repeated with identical values in all 20 columns."""
    return quality.duplicate_rows(feed(spark, data_dir)).details


def reconcile_counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of feed and loaded layer per state value."""
    return compare.counts_by_value(feed(spark, data_dir), loaded(spark, data_dir), "state")


def reconcile_nightly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nightly load run: contacts landed the day before against contacts loaded.

    Shows which nights lost, repeated or invented rows. Identifiers are compared as numbers
    within a run, repeats counted; a night without a load misses all of its rows.
    """
    landed = feed(spark, data_dir).where(F.col(KEY).isNotNull())
    night = F.date_format(F.date_add(F.to_date("landed_at"), 1), "yyyyMMdd")
    number = identifier_to_decimal(F.col(KEY), landed.schema[KEY].dataType)
    source = landed.select(night.alias("run_date"), number.alias(KEY))
    target = loaded(spark, data_dir).select(F.substring("BATCH_DATE", 1, 8).alias("run_date"), F.col("IDENTIFIER").alias(KEY))
    ahead = F.col(compare.NS) - F.col(compare.NT)
    runs = compare.side_counts(compare.align(source, target)).groupBy("run_date").agg(
        F.sum(compare.NS).alias("landed_rows"),
        F.sum(compare.NT).alias("loaded_rows"),
        F.sum(F.greatest(ahead, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-ahead, F.lit(0))).alias("surplus_rows"),
    )
    equal = (F.col("missing_rows") == 0) & (F.col("surplus_rows") == 0)
    return runs.withColumn("status", F.when(equal, "PASS").otherwise("FAIL"))


def key_fingerprint_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A SHA-256 fingerprint per distinct (IDENTIFIER, EMAIL) key of the loaded layer."""
    df = loaded(spark, data_dir)
    keys = df.select("IDENTIFIER", "EMAIL").distinct()
    types = {f.name: f.dataType for f in keys.schema.fields}
    return keys.select(
        "IDENTIFIER",
        "EMAIL",
        key_fingerprint((column("IDENTIFIER"), types["IDENTIFIER"]), (column("EMAIL"), types["EMAIL"])).alias(
            "fingerprint"
        ),
    )


def estimate_row_diff_rate(
    spark: SparkSession, data_dir: str, fraction: float = 0.05, seed: int = 17
) -> DataFrame:
    """Estimate the row-difference count from a sample of identifier values.

    An identifier value is sampled when a seeded hash of it falls below ``fraction``: the
    same decision on both sides and for every row of that value, so a sampled identifier is
    compared whole and weighs ``1 / fraction``. Rows without an identifier (NULL or blank)
    are one value that stands for many contacts; they are always compared, with weight 1.
    The value alone decides, so both sides are filtered while they are scanned.
    """
    source, target = compared_pair(spark, data_dir)
    al = compare.align(source, target)
    key = F.trim(F.coalesce(column(KEY).cast("string"), F.lit("")))
    share = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / F.lit(float(1 << 30))
    weight = F.when(key == "", F.lit(1.0)).when(share < fraction, F.lit(1.0 / fraction)).alias("__w")
    tagged = al.source.select("*", F.lit(1).alias(compare.NS), F.lit(0).alias(compare.NT)).unionByName(
        al.target.select("*", F.lit(0).alias(compare.NS), F.lit(1).alias(compare.NT))
    )
    chosen = tagged.where((key == "") | (share < fraction))
    counts = chosen.groupBy(*[column(c) for c in al.names], weight).agg(
        F.sum(compare.NS).alias(compare.NS), F.sum(compare.NT).alias(compare.NT)
    )
    total = counts.agg(F.sum(F.abs(F.col(compare.NS) - F.col(compare.NT)) * F.col("__w")).alias("_d"))
    return total.select(
        F.lit(fraction).cast("double").alias("sample_fraction"),
        F.coalesce(F.col("_d"), F.lit(0.0)).cast("double").alias("estimated_failed_count"),
    )
