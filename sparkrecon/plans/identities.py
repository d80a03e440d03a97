"""Find contacts that are one person, and merge them into one record.

People get a new identifier when they register again or are sent by another partner, but keep
an e-mail address or a phone. Contacts that share one are linked, links chain, and each group
of linked contacts is one person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrecon.functions.values import digits_only, is_missing
from sparkrecon.operators.components import connected_components
from sparkrecon.plans.contact_checks import feed
from sparkrecon.plans.incremental import contact_key
from sparkrecon.sources.workspace import replace_table, run_dir

#: A value that very many contacts share is handled in so many pieces.
PIECES = 64

#: Columns that say something about the person, and those that form an address together.
PERSON_COLUMNS = ("surname", "given_name", "middle_initial", "suffix", "email", "phone", "birthmonth")
ADDRESS_COLUMNS = ("primary_street_number", "primary_street_name", "city", "state", "zipcode")


def _present(df: DataFrame, name: str) -> Column:
    return ~is_missing(F.col(name), df.schema[name].dataType)


def shared_values(contacts: DataFrame) -> DataFrame:
    """What contacts can share: distinct ``contact_id``, ``kind`` and two values.

    ``email`` stands with the birth month and ``phone`` with the surname, all in lower case
    and without outer blanks. A phone is its last ten digits before an extension. Left out are
    placeholders, addresses without a dotted domain, birth months that are not six digits, and
    phones and birth months of zeros only.
    """
    clean = {c: F.lower(F.trim(c)) for c in ("email", "birthmonth", "phone", "surname")}
    digits = F.regexp_replace(F.substring_index(clean["phone"], "x", 1), "[^0-9]", "")
    number = F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))
    month = F.when(digits_only(clean["birthmonth"], 6, 6), clean["birthmonth"])
    by_email = _present(contacts, "email") & clean["email"].rlike(r"(?s)@.*\.") & (month != "000000")
    by_phone = _present(contacts, "phone") & _present(contacts, "surname") & (number != "0000000000")
    record = lambda kind, value, beside: F.struct(F.lit(kind).alias("kind"), value.alias("value"), beside.alias("beside"))
    kinds = F.array(
        F.when(by_email, record("email", clean["email"], month)),
        F.when(by_phone, record("phone", number, clean["surname"])),
    )
    return contacts.select("contact_id", F.inline(F.array_compact(kinds))).distinct()


def sharing_links(shared: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that join all contacts with an equal value, one per contact and value.

    Each contact is linked to the smallest one in its piece of those that share the value, and
    the smallest ones of all pieces to the smallest of them, so a value that a third of all
    contacts share meets in no single task.
    """
    value = ["kind", "value", "beside"]
    pieces = shared.withColumn("piece", F.pmod(F.xxhash64("contact_id"), F.lit(PIECES)))
    near = pieces.withColumn("b", F.min("contact_id").over(Window.partitionBy(*value, "piece")))
    firsts = pieces.groupBy(*value, "piece").agg(F.min("contact_id").alias("a"))
    far = firsts.withColumn("b", F.min("a").over(Window.partitionBy(*value)))
    links = near.select(F.col("contact_id").alias("a"), "b").union(far.select("a", "b"))
    return links.where("a != b").distinct()


def people(contacts: DataFrame) -> DataFrame:
    """``contact_id``, ``person_id`` and ``contact_count`` for every contact of ``contacts``.

    ``contacts`` has ``contact_id`` (a long) and the contact columns, with any number of rows for
    each contact; rows without a ``contact_id`` take no part. ``person_id`` is the smallest
    contact that links reach.
    """
    known = contacts.where("contact_id is not null")
    roots = connected_components(sharing_links(shared_values(known)))
    ids = known.select("contact_id").distinct()
    found = ids.join(roots, F.col("contact_id") == F.col("node"), "left").select(
        "contact_id", F.coalesce("root", "contact_id").alias("person_id")
    )
    sizes = found.groupBy("person_id").agg(F.count("*").alias("contact_count"))
    return found.join(sizes, "person_id").select("contact_id", "person_id", "contact_count")


def contacts_of(landed: DataFrame) -> DataFrame:
    """Landed rows with ``contact_id``, the number in their identifier (NULL: none)."""
    return landed.withColumn("contact_id", contact_key(landed))


def _newest(group: str, values: Column, present: Column) -> Column:
    """The latest of ``values`` by landing time, among rows where they are present."""
    return F.max(F.when(present, F.struct("landed_at", values))).alias(group)


def merged_people(contacts: DataFrame, members: DataFrame) -> DataFrame:
    """One record for each person: every value from the newest row that has it.

    ``members`` comes from ``people``. The five address columns stay together and come from the
    newest row with a street name. Of rows that landed at the same time, the greatest values
    count. ``row_count`` is the number of rows of the person's contacts.
    """
    address = F.struct(*ADDRESS_COLUMNS).alias("values")
    newest = [_newest(c, F.col(c).alias("values"), _present(contacts, c)) for c in PERSON_COLUMNS]
    newest.append(_newest("address", address, _present(contacts, "primary_street_name")))
    # Rows shrink to one for each contact before they meet those of the same person.
    by_contact = contacts.where("contact_id is not null").groupBy("contact_id").agg(F.count("*").alias("row_count"), *newest)
    groups = [*PERSON_COLUMNS, "address"]
    by_person = by_contact.join(members, "contact_id").groupBy("person_id").agg(
        F.first("contact_count").alias("contact_count"),
        F.sum("row_count").alias("row_count"),
        *[F.max(c).alias(c) for c in groups],
    )
    order = ["surname", "given_name", "middle_initial", "suffix", *ADDRESS_COLUMNS, "email", "phone", "birthmonth"]
    place = lambda c: f"address.values.{c}" if c in ADDRESS_COLUMNS else f"{c}.values"
    return by_person.select("person_id", "contact_count", "row_count", *[F.col(place(c)).alias(c) for c in order])


def link_contact_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed contact with the person it belongs to."""
    return people(contacts_of(feed(spark, data_dir)))


def merge_linked_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one current record for each person, and a table that leads from contacts to persons."""
    contacts, base = contacts_of(feed(spark, data_dir)), run_dir(spark, "people")
    members = replace_table(people(contacts), base, "contact_persons")
    return replace_table(merged_people(contacts, members), base, "merged_contacts")
