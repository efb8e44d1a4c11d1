"""Formats of personal data and what their pseudonyms keep. All values are made up for the tests."""

from __future__ import annotations

import datetime
import ipaddress
import re

import pytest

from framevault.llm.pseudonyms import pseudonymise

FOUND = {
    "card": ["3782 822463 10005", "4111-1111-1111-1111"],
    "phone": ["(212) 555-0187", "212-555-0187", "415.555.2671"],
    "date": ["25/12/1990", "29/02/2004", "31/01/1999", "12/25/1990"],
    "account": ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432"],
    "social": ["123-45-6789", "667-01-0001"],
    "address": ["2001:db8::8a2e:370:7334", "fe80:0:0:0:1:2:3:4"],
}
LEFT = ["000-12-3456", "666-12-3456", "DE88 3704 0044 0532 0130 00", "31/02/1990", "29/02/1900", "112-555-0187", "12:30:45", "std::min", "2001:db8::1:2:3:4:5:6:7"]


def _replaced(spark, values):
    docs = spark.createDataFrame([(i, f"a ({x}), b", "clash") for i, x in enumerate(values)], "doc_id long, text string, kinds string")
    return [(re.fullmatch(r"a \((.*)\), b", x.text)[1], x.kinds) for x in pseudonymise(docs, "key").orderBy("doc_id").collect()]


def test_formats_are_found_and_kept(spark):
    pairs = [(kind, x) for kind, values in FOUND.items() for x in values]
    for (kind, old), (new, kinds) in zip(pairs, _replaced(spark, [x for _, x in pairs]), strict=True):
        assert new != old and kinds == {kind: 1}, (old, new, kinds)
        if kind == "address":
            assert ipaddress.ip_address(new).version == 6
        elif kind == "date":
            datetime.datetime.strptime(new, "%m/%d/%Y" if old.startswith("12") else "%d/%m/%Y")
        else:
            assert re.sub("[0-9]", "9", re.sub("[A-Z]", "A", new)) == re.sub("[0-9]", "9", re.sub("[A-Z]", "A", old))
        if kind == "account":
            compact = new.replace(" ", "")
            assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1 and new[:2] == old[:2]


def test_values_that_fail_their_check_stay(spark):
    assert _replaced(spark, LEFT) == [(x, {}) for x in LEFT]


def test_notations_of_an_address_stay_linked(spark):
    one, other = _replaced(spark, ["2001:db8::1", "2001:0DB8:0:0:0:0:0:1"])
    assert one == other


@pytest.mark.parametrize("values", [
    [f"{d:%d/%m/%Y}" for d in (datetime.date(2000, 1, 1) + datetime.timedelta(n) for n in range(36525)) if d.day > 12][::9],
    [f"{n:03}-01-0001" for n in range(1, 900) if n != 666],
])
def test_different_values_never_share_a_pseudonym(spark, values):
    assert len({x for x, _ in _replaced(spark, values)}) == len(values)
