"""Copies of the contact tables that may leave the warehouse."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from sparkrecon.functions.masking import masked
from sparkrecon.functions.names import column
from sparkrecon.plans.contact_checks import loaded
from sparkrecon.sources.workspace import replace_table, run_dir

#: Masked columns by the kind of their values. Previous addresses go with current ones, as a
#: contact who moves is sent again with the old address. Name suffixes and states stay: they
#: name nobody, and checks know their lists.
KINDS = {
    "identifier": "identifier",
    "surname": "name",
    "given_name": "name",
    "middle_initial": "name",
    "primary_street_number": "street number",
    "primary_street_name": "street",
    "city": "city",
    "zipcode": "zip code",
    "primary_street_number_prev": "street number",
    "primary_street_name_prev": "street",
    "city_prev": "city",
    "zipcode_prev": "zip code",
    "email": "email",
    "phone": "phone",
    "birthmonth": "month",
}


#: Masking costs far more than moving a row, so rows are dealt out in portions of this size.
ROWS_PER_TASK = 50_000


def masked_contacts(contacts: DataFrame, key: bytes) -> DataFrame:
    """``contacts`` with every column of ``KINDS`` masked under ``key``; other columns stay.

    Tables masked under the same key, feed or loaded layer, still match each other.
    """
    fields = [(column(f.name), f.dataType, KINDS.get(f.name.lower()), f.name) for f in contacts.schema]
    return contacts.select(*[(masked(c, dtype, key, kind) if kind else c).alias(name) for c, dtype, kind, name in fields])


def mask_contacts_for_test(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """A masked copy of the loaded contacts, kept as the table ``contacts_for_test``.

    Without a ``key`` each run draws one and forgets it, so that nobody can undo the masking.
    """
    contacts = loaded(spark, data_dir)
    tasks = max(4 * spark.sparkContext.defaultParallelism, contacts.count() // ROWS_PER_TASK)
    contacts = contacts.repartition(tasks)
    copy = masked_contacts(contacts, key or secrets.token_bytes(32))
    return replace_table(copy, run_dir(spark, "mask_contacts"), "contacts_for_test")
