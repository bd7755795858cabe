"""Pseudonyms keep format, validity and links. All personal data here are made up for the test."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tickerscope.llm.pseudonyms import pseudonym, replace_personal


def luhn(number):
    d = [int(c) for c in re.sub("[^0-9]", "", number)][::-1]
    return sum(d[::2] + [2 * x - 9 * (x > 4) for x in d[1::2]]) % 10 == 0


def iban(account):
    a = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in a[4:] + a[:4])) % 97 == 1


@pytest.fixture(scope="module")
def changed(spark):
    def run(values):
        rows = spark.createDataFrame(list(enumerate(values)), "i int, text string")
        return [r["new"] for r in rows.select("i", pseudonym(F.col("text"), "k").alias("new")).orderBy("i").collect()]
    return run


def test_each_format_keeps_its_shape_and_validity(changed):
    values = ["4111111111111111", "4111-1111-1111-1111", "3782 822463 10005", "GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32",
              "+1 (415) 555-2671", "(415) 555-2671", "+14155552671", "+44 20 7946 0958", "+442079460958",
              "123-45-6789", "192.0.2.17", "1984-02-29", "29.02.1984", "29/02/1984", "Jo.Doe7@mail.example.com", "jo.doe7@mail.example.com"]
    new = dict(zip(values, changed(values)))
    assert all(new[v] and new[v] != v.lower() for v in values)
    digits = {v: re.sub("[^0-9]", "", n) for v, n in new.items()}
    shape = lambda t: re.sub("[0-9]", "0", t)
    assert all(shape(new[v]) == shape(v) for v in values if "@" not in v and v != "192.0.2.17")
    assert all(luhn(new[v]) for v in values[:3]) and all(iban(new[v]) for v in values[3:5])
    assert digits[values[0]] == digits[values[1]] and digits[values[3]] == digits[values[4]]
    assert digits["+14155552671"] == digits["+1 (415) 555-2671"] == "1" + digits["(415) 555-2671"]
    assert digits["+44 20 7946 0958"] == digits["+442079460958"] and digits["+442079460958"].startswith("44")
    assert "-".join(new["29/02/1984"].split("/")[::-1]) == new["1984-02-29"] == "-".join(new["29.02.1984"].split(".")[::-1])
    assert all(0 <= int(p) < 256 for p in new["192.0.2.17"].split("."))
    assert new[values[-1]] == new[values[-2]] and re.fullmatch(r"[a-z]{2}\.[a-z]{3}[0-9]@mail\.example\.com", new[values[-1]])


def test_invalid_values_have_no_pseudonym(changed):
    assert changed(["4111111111111112", "GB83WEST12345698765432", "666-45-6789", "123-00-6789", "1983-02-29", "31/31/1990", "256.1.1.1", "words", "", None]) == [None] * 10


def test_all_dates_of_both_centuries_are_permuted(changed):
    for first, last in ((date(1900, 1, 1), date(1999, 12, 31)), (date(2000, 1, 1), date(2099, 12, 31))):
        days = [str(first + timedelta(i)) for i in range((last - first).days + 1)]
        assert sorted(changed(days)) == days


def test_texts(spark):
    card = "4111111111111111"
    texts = [f"a {card} b 4111111111111112 end, on 12/25/1990T10", card, None, "", "no 1.2.3 or 3.4111111111111111 or x4111111111111111",
             f"({card}), {card}.", "word " * 100_000 + card, "-" * 100_000, "1" * 100_000]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, `old.new` string, n_replaced int")
    got = replace_personal(docs, "k").orderBy("doc_id").collect()
    new = got[1]["text"]
    assert re.fullmatch(rf"a {new} b 4111111111111112 end, on [01][0-9]/[0-3][0-9]/19[0-9][0-9]T10", got[0]["text"])
    assert [r["text"] for r in got[2:]] == [None, "", texts[4], f"({new}), {new}.", "word " * 100_000 + new, *texts[7:]]
    assert [r["n_replaced"] for r in got] == [2, 1, 0, 0, 0, 2, 1, 0, 0] and got[0]["old.new"] == "x"
    assert replace_personal(docs, "other").where("doc_id = 1").first()["text"] != new
    assert replace_personal(docs.limit(0), "k").count() == 0
