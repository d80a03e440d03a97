"""Repair the warehouse's contact layer after a reconciliation has failed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrecon.functions.names import by_lower_name, column
from sparkrecon.functions.values import digits_only, trim_spaces
from sparkrecon.operators.repair import repair
from sparkrecon.operators.reshape import AUDIT_COLUMNS
from sparkrecon.plans.contact_checks import feed, loaded
from sparkrecon.plans.contact_load import NIGHTLY
from sparkrecon.plans.layers import CONTACT_COLUMNS, has_identifier
from sparkrecon.sources.workspace import replace_table, run_dir

#: Columns that the warehouse holds as numbers, with the fewest and most digits they take.
NUMBER_COLUMNS = {"identifier": (1, 10), "zipcode": (5, 5), "zipcode_prev": (5, 5), "birthmonth": (6, 6)}


def as_loaded(landed: DataFrame, like: DataFrame) -> DataFrame:
    """The contact columns of ``landed`` with the names and types of the warehouse table ``like``.

    Numbers come from text that, without outer blanks, is digits of the right length; other
    text gives NULL there, and stays exactly as it is everywhere else.
    """
    names = by_lower_name(like)

    def value(name: str) -> Column:
        if name not in NUMBER_COLUMNS:
            return column(name)
        text = trim_spaces(column(name))
        return F.when(digits_only(text, *NUMBER_COLUMNS[name]), text.try_cast(like.schema[names[name]].dataType))

    return landed.select(*[value(c).alias(names[c]) for c in CONTACT_COLUMNS])


def repair_loaded_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add what the loaded layer lacks and remove what it should not hold.

    Right rows keep their audit columns, added ones get those of the nightly load. Replaces
    the table ``loaded_layer``; the rows taken out are in ``loaded_layer_removed``.
    """
    landed, actual, base = feed(spark, data_dir), loaded(spark, data_dir), run_dir(spark, "repair")
    expected = as_loaded(landed.where(has_identifier(landed)), actual)
    stamps = _nightly_stamps(actual)
    mended = repair(expected, actual, stamps)
    replace_table(mended.removed, base, "loaded_layer_removed")
    layer = replace_table(mended.table, base, "loaded_layer")
    return layer.select(*expected.columns, "BATCH_DATE")


def _nightly_stamps(actual: DataFrame) -> dict[str, Column]:
    created = F.lit(NIGHTLY.load_time).cast(T.TimestampNTZType())
    values = (F.lit(NIGHTLY.batch_id), created, created, F.lit(NIGHTLY.user), F.lit(NIGHTLY.user))
    names = by_lower_name(actual)
    return {names[c]: v.cast(actual.schema[names[c]].dataType) for c, v in zip(AUDIT_COLUMNS, values, strict=True)}
