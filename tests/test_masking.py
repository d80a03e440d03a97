"""Masked contacts: nobody can be recognised, and everything still matches."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from sparkrecon.functions.masking import Masker
from sparkrecon.operators.quality import missing_values, pattern_check
from sparkrecon.plans import masking
from sparkrecon.plans.contact_checks import EMAIL_PATTERN, feed, loaded
from sparkrecon.plans.masking import KINDS, mask_contacts_for_test, masked_contacts

# Invented values.
KEY = b"a key made up for this test"


@pytest.mark.parametrize("letters, form", [("abcdefghijklmnopqrstuvwxyz", "{}{}"), ("0123456789", "+{}-{}")])
def test_short_values_change_places(letters, form):
    masker = Masker(KEY, "name")
    values = [form.format(*v) for v in product(letters, repeat=2)]
    changed = {v: masker.mask(v) for v in values}
    assert sorted(changed.values()) == sorted(values)
    assert [v for v in values if changed[v] == v] == [v for v in values if v == "na"]


def test_spellings_of_one_value_stay_spellings_of_one_value():
    mask = Masker(KEY, "phone").mask
    assert mask("Zoë O'Brien ").upper() == mask("ZOË O'BRIEN").upper() + " "
    assert re.sub("[^0-9]", "", mask("(926) 555-0110")) == re.sub("[^0-9]", "", mask("926.555.0110"))
    assert int(mask("002139")) == int(mask("2139")) and mask("002139")[:2] == "00" and len(str(int(mask("2139")))) == 4
    assert [mask(v) for v in ("", " ", "-", "n/a", "Null", " NA ", "0", "000000")] == ["", " ", "-", "n/a", "Null", " NA ", "0", "000000"]
    assert len(mask("long street " * 5000)) == 60_000
    small = Masker(KEY, "n", 2**31 - 1)
    assert all(10**9 <= int(small.mask(str(n))) < 2**31 for n in range(2_000_000_000, 2_000_000_050))


def test_months():
    mask = Masker(KEY, "month").mask_month
    assert sorted(mask(f"1984{m:02}") for m in range(1, 13)) == [f"1984{m:02}" for m in range(1, 13)]
    assert all(mask(f"1984{m:02}") != f"1984{m:02}" for m in range(1, 13))
    assert mask("1984-07").replace("-", "") == mask("198407")
    assert [mask(v) for v in ("198413", "000000", "x", "19840")] == ["198413", "000000", "x", "19840"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_copies_behave_like_the_contacts(spark, request, which):
    data_dir = request.getfixturevalue(which)
    before, after = loaded(spark, data_dir), mask_contacts_for_test(spark, data_dir, KEY)
    assert after.schema.simpleString() == before.schema.simpleString()
    for name in KINDS:
        repeats = [Counter(r["count"] for r in df.groupBy(name).count().collect()) for df in (before, after)]
        assert repeats[0] == repeats[1], name
    moved = [df.select("CITY").distinct().join(df.select(F.col("CITY_PREV").alias("CITY")), "CITY").count() for df in (before, after)]
    assert moved[0] == moved[1] > 0
    landed = feed(spark, data_dir)
    for name in ("email", "identifier", "phone"):
        joined = [
            a.select(F.col(name).cast("string")).join(b.select(F.col(name).cast("string")), name).count()
            for a, b in ((landed, before), (masked_contacts(landed, KEY), after))
        ]
        assert joined[0] == joined[1] > 0
    for check in (lambda df: missing_values(df, ["SURNAME", "GIVEN_NAME", "CITY"]), lambda df: pattern_check(df, "EMAIL", EMAIL_PATTERN)):
        assert Counter(check(before).summary.collect()) == Counter(check(after).summary.collect())


def test_larger_tables_are_masked_by_more_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(masking, "ROWS_PER_TASK", 10)
    rows = loaded(spark, small_dir).count()
    assert rows > 500 and len(mask_contacts_for_test(spark, small_dir, KEY).inputFiles()) == rows // 10


def test_no_person_remains(spark, medium_dir):
    contacts = loaded(spark, medium_dir)
    names = ["SURNAME", "EMAIL", "PHONE", "IDENTIFIER"]
    both = contacts.select(*names, *[F.col(n).alias(f"{n}_KEPT") for n in names])
    pairs = masked_contacts(both, KEY)
    for name in names:
        kept = F.col(name) == F.col(f"{name}_KEPT")
        shown = [r[0] for r in pairs.where(kept).select(F.col(name).cast("string")).distinct().collect()]
        assert all(v.strip().upper() in ("", "-", "NA", "N/A", "NULL", "NONE", "0") for v in shown), shown[:5]
