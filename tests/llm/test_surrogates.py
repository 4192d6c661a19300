"""Surrogates keep form, identity and distinctness. All personal data here is made up."""

from __future__ import annotations

import ipaddress
import re

from pyspark.sql import functions as F

from partnerbook.llm import surrogates
from partnerbook.llm.surrogates import distinct_surrogates, replace_personal_data

TEXTS = [
    (1, "Mail ann.b7@mail3.example.com or +1 (017) 555-7713, from 97.51.17.173."),
    (2, "ANN.B7@MAIL3.EXAMPLE.COM paid with 9807915762804490 (9807-9157-6280-4490); +1 017 555 7713"),
    (3, 'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" version 4.0. and 12345'),
    (4, "Mr. John Smith met Mrs. Jones; Mr. Smith left. Господин Иванов остался."),
    (5, None),
    (6, ""),
    (7, "Nothing to hide: 2024-01-02, 3.14, a@b"),
    (8, "x" * 50_000 + " 1.2.3.4 " + "9" * 50_000),
    (8, "x" * 50_000 + " 1.2.3.4 " + "9" * 50_000),
]


def test_form_and_identity(spark):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string").withColumn("n_replaced", F.lit("old"))
    rows = sorted(replace_personal_data(docs, "key").collect())
    assert [r.n_replaced for r in rows] == [3, 4, 1, 4, 0, 0, 0, 1, 1]
    new = [r.text for r in rows]
    email, phone, address = re.fullmatch(
        r"Mail ([a-z]{3}\.[a-z]\d@[a-z]{4}\d\.[a-z]{7}\.com) or (\+1 \(\d{3}\) \d{3}-\d{4}), from ([\d.]+)\.", new[0]
    ).groups()
    assert email != "ann.b7@mail3.example.com" and address != "97.51.17.173"
    other = re.fullmatch(r"(\S+) paid with (\d{16}) \((\d{4}-\d{4}-\d{4}-\d{4})\); (\+1 \d{3} \d{3} \d{4})", new[1])
    assert other[1] == email.upper() and other[2] == other[3].replace("-", "")
    assert re.sub(r"\D", "", other[4]) == re.sub(r"\D", "", phone)
    assert re.fullmatch(r'token = "[0-9a-f]{40}" version 4\.0\. and 12345', new[2]) and new[2] != TEXTS[2][1]
    man = re.fullmatch(r"Mr\. (\w+n) (\w+n) met Mrs\. (\w+lia); Mr\. (\w+n) left\. Господин ([А-Я][а-я]+н) остался\.", new[3])
    assert man and man[2] == man[4] and man[1] != man[2]
    assert new[4:7] == [None, "", TEXTS[6][1]]
    assert new[7] == new[8] != TEXTS[7][1]
    assert replace_personal_data(docs.limit(0), "key").count() == 0


def test_other_mentions_of_a_name(spark):
    texts = [
        (1, "Smith? Mr. John Smith came. Smith's dog left; SMITH, Smithson and a smith stayed with John."),
        (2, "Smith and John are not introduced here."),
        (3, "Mrs. Smith met Mr. Smith. Smith left."),
    ]
    rows = sorted(replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect())
    found = re.fullmatch(
        r"(\w+)\? Mr\. (\w+) (\w+) came\. (\w+)'s dog left; (\w+), Smithson and a smith stayed with (\w+)\.", rows[0].text
    )
    smith, john = found[3], found[2]
    assert "Smith" != smith != john != "John"
    assert found.groups() == (smith, john, smith, smith, smith.upper(), john)
    assert rows[1].text == texts[1][1]
    woman, man, later = re.fullmatch(r"Mrs\. (\w+) met Mr\. (\w+)\. (\w+) left\.", rows[2].text).groups()
    assert later == woman != man == smith
    assert [r.n_replaced for r in rows] == [5, 0, 3]


def test_national_phone_numbers_and_long_addresses(spark):
    phones = ["555-123-4567", "(555) 123-4567", "1-800-555-0199", "020 7946 0958", "(020) 7946 0958", "01632 960001", "030/1234567", "01 23 45 67 89"]
    addresses = ["2001:db8::8a2e:370:7334", "2001:0DB8:0:0:0:8A2E:0370:7334", "fe80::1", "2001:db8::"]
    kept = ["2024-01-02 10:30:45", "01-02-2024 10:30", "std::vector", "a[::2]", "00:1a:2b:3c:4d:5e", "10.000 000 1", "1:2"]
    texts = [(i, f"See {entity}: yes, {entity}.") for i, entity in enumerate(phones + addresses + kept)]
    rows = sorted(replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").collect())
    new = [re.fullmatch(r"See (.+): yes, \1\.", r.text)[1] for r in rows]
    assert [r.n_replaced for r in rows] == [2] * len(phones + addresses) + [0] * len(kept)
    assert new[len(phones + addresses) :] == kept
    for old, phone in zip(phones, new):
        assert phone != old and re.sub(r"\d", "0", phone) == re.sub(r"\d", "0", old)
    assert re.sub(r"\D", "", new[0]) == re.sub(r"\D", "", new[1])
    found = [ipaddress.ip_address(a) for a in new[len(phones) : -len(kept)]]
    assert found[0] == found[1] and len({*found, *map(ipaddress.ip_address, addresses)}) == 6
    assert ["::" in a for a in new[len(phones) : -len(kept)]] == [True, False, True, True]


def test_surrogates_that_meet_are_drawn_again(spark, monkeypatch):
    # Few outcomes at first, so that many meet.
    few = F.concat(F.lit("s"), F.pmod(F.xxhash64("plain", "attempt"), F.lit(40) * (F.col("attempt") + 1)))
    monkeypatch.setattr(surrogates, "_surrogate", lambda key: few)
    known = spark.range(30).select(F.lit("email").alias("kind"), F.concat(F.lit("s"), "id").alias("plain"))
    rows = distinct_surrogates(known, "key").collect()
    originals = {f"s{i}" for i in range(30)}
    assert len({r.surrogate for r in rows}) == len(rows) == 30
    assert not {r.surrogate for r in rows} & originals


def test_whole_names_are_replaced(spark):
    # Made-up people, as texts write them.
    names = ["Mr. McDonald", "Mr. Jean-Luc Picard", "Mr. Juan Carlos Ortega", "MR. SMITH", "Dr. Anna Berg", "Mrs. A. Stone", "Mr. O'Brien"]
    texts = [(i, f"{name} came. {name.split()[-1]} left.") for i, name in enumerate(names)]
    found = replace_personal_data(spark.createDataFrame(texts, "doc_id long, text string"), "key").orderBy("doc_id").collect()
    for name, row in zip(names, found):
        kept = set(re.findall(r"\w{2,}", name)[1:]) & set(re.findall(r"\w+", row.text))
        assert not kept or name == "Mrs. A. Stone", row.text
        assert row.text.startswith(name.split()[0]) and row.text.endswith(" left.")
        assert re.findall(r"(\S+) came\. (\S+) left", row.text)[0][0] == row.text.split()[-2]


def test_surrogates_grow_when_short_ones_run_out(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    known = [("email", f"{a}@{b}.com") for a in letters for b in letters]
    found = distinct_surrogates(spark.createDataFrame(known, "kind string, plain string"), "key").collect()
    new = {r.surrogate for r in found}
    assert len(new) == 676 and not new & {plain for _, plain in known}
