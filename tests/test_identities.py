"""Linking contacts that are one person, against a union-find over plain Python rows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from sparkrecon.plans import identities
from sparkrecon.plans.layers import CONTACT_COLUMNS

MISSING = {"", "NULL", "NONE", "NA"}
ADDRESS = ("primary_street_number", "primary_street_name", "city", "state", "zipcode")
OUTPUT = ("surname", "given_name", "middle_initial", "suffix", *ADDRESS, "email", "phone", "birthmonth")


def present(value: str | None) -> bool:
    return value is not None and value.strip(" ").upper() not in MISSING


def shared(row) -> list[tuple]:
    clean = {c: (row[c] or "").strip(" ").lower() for c in ("email", "birthmonth", "phone", "surname")}
    found = []
    month = clean["birthmonth"]
    if present(row["email"]) and re.search(r"@.*\.", clean["email"], re.DOTALL):
        if re.fullmatch("[0-9]{6}", month) and month != "000000":
            found.append(("email", clean["email"], month))
    digits = re.sub("[^0-9]", "", clean["phone"].split("x")[0])[-10:]
    if present(row["phone"]) and present(row["surname"]) and len(digits) == 10 and digits != "0" * 10:
        found.append(("phone", digits, clean["surname"]))
    return found


def persons(rows) -> dict[int, int]:
    """The smallest contact of each contact's person."""
    parent: dict[int, int] = {}
    first: dict[tuple, int] = {}

    def root(a: int) -> int:
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        return a

    for contact, row in rows:
        parent.setdefault(contact, contact)
        for value in shared(row):
            a, b = root(first.setdefault(value, contact)), root(contact)
            parent[max(a, b)] = min(a, b)
    return {a: root(a) for a in parent}


def keyed(rows) -> list[tuple]:
    ids = [((row["identifier"] or "").strip(" "), row) for row in rows]
    return [(int(i), row) for i, row in ids if re.fullmatch("[0-9]{1,10}", i)]


def merged(rows) -> list[tuple]:
    person = persons(rows)
    groups: dict[int, list] = {}
    for contact, row in rows:
        groups.setdefault(person[contact], []).append((contact, row))
    out = []
    text = lambda values: [(v is not None, (v or "").encode()) for v in values]
    for person_id, members in groups.items():
        best = {}
        for c in OUTPUT:
            if c not in ADDRESS:
                have = [r for _, r in members if present(r[c])]
                best[c] = max(have, key=lambda r: (r["landed_at"], r[c].encode()))[c] if have else None
        have = [r for _, r in members if present(r["primary_street_name"])]
        newest = max(have, key=lambda r: (r["landed_at"], text(r[c] for c in ADDRESS))) if have else dict.fromkeys(ADDRESS)
        best |= {c: newest[c] for c in ADDRESS}
        out.append((person_id, len({c for c, _ in members}), len(members), *[best[c] for c in OUTPUT]))
    return sorted(out)


@pytest.mark.parametrize("which", ["small_dir", "medium_dir", "odd_dir"])
def test_landed_contacts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = keyed(spark.read.parquet(f"{data_dir}/contact_feed.parquet").collect())
    person = persons(rows)
    members = list(person.values())
    found = identities.link_contact_identities(spark, data_dir)
    assert found.columns == ["contact_id", "person_id", "contact_count"]
    assert sorted(map(tuple, found.collect())) == sorted((c, p, members.count(p)) for c, p in person.items())
    together = identities.merge_linked_contacts(spark, data_dir)
    assert together.columns == ["person_id", "contact_count", "row_count", *OUTPUT]
    assert sorted(map(tuple, together.collect())) == merged(rows)
    assert spark.table("contact_persons").count() == len(person)


def made_up(spark, rows):
    """Invented landed rows; columns that are not given are NULL."""
    names = [*CONTACT_COLUMNS, "landed_at"]
    schema = ", ".join(f"{c} string" for c in CONTACT_COLUMNS) + ", landed_at timestamp_ntz"
    now = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([tuple({"landed_at": now, **r}.get(c) for c in names) for r in rows], schema)


def test_long_chain_and_common_phone(spark):
    # Each contact of the chain shares its e-mail with the one before, its phone with the next.
    rows = []
    for i in range(1000):
        link = f"{i // 2:04}@a.example"
        phone = f"+1 {(i + 1) // 2 + 1:010} x{i}"
        rows.append({"identifier": str(5000 - i), "email": link, "birthmonth": "199001", "phone": phone, "surname": "Ek"})
    rows += [{"identifier": str(10_000 + i), "phone": "555 010 0000", "surname": " LI "} for i in range(700)]
    rows += [{"identifier": str(20_000 + i), "phone": "5550100000", "surname": f"Other{i}"} for i in range(50)]
    found = {r[0]: r[1:] for r in identities.people(identities.contacts_of(made_up(spark, rows))).collect()}
    assert {found[5000 - i] for i in range(1000)} == {(4001, 1000)}
    assert {found[10_000 + i] for i in range(700)} == {(10_000, 700)}
    assert all(found[20_000 + i] == (20_000 + i, 1) for i in range(50))


@pytest.mark.parametrize(
    "one,other,linked",
    [
        ({"email": "A@b.example ", "birthmonth": "199001"}, {"email": "a@B.example", "birthmonth": " 199001"}, True),
        ({"email": "a@b.example", "birthmonth": "199001"}, {"email": "a@b.example", "birthmonth": "199002"}, False),
        ({"email": "a.b@example", "birthmonth": "199001"}, {"email": "a.b@example", "birthmonth": "199001"}, False),
        ({"email": "a@b.example", "birthmonth": "000000"}, {"email": "a@b.example", "birthmonth": "000000"}, False),
        ({"phone": "+1-555-010-1234", "surname": "Ek"}, {"phone": "555.010.1234X99", "surname": "ek"}, True),
        ({"phone": "010-1234", "surname": "Ek"}, {"phone": "010-1234", "surname": "Ek"}, False),
        ({"phone": "000-000-0000", "surname": "Ek"}, {"phone": "000-000-0000", "surname": "Ek"}, False),
        ({"phone": "555-010-1234", "surname": "NA"}, {"phone": "555-010-1234", "surname": "na"}, False),
    ],
)
def test_what_links(spark, one, other, linked):
    rows = made_up(spark, [{"identifier": "1", **one}, {"identifier": " 002 ", **other}, {"identifier": "x3", **one}])
    found = sorted(map(tuple, identities.people(identities.contacts_of(rows)).collect()))
    assert found == ([(1, 1, 2), (2, 1, 2)] if linked else [(1, 1, 1), (2, 2, 1)])
