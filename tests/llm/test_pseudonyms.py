"""Pseudonyms: right formats, equal values linked, distinct ones apart, all other text untouched.

All names, numbers and secrets are made up for the tests.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from rows import no_documents, odd_documents

from staylens.llm.pseudonyms import DIGITS, permuted, pseudonymize, refilled, with_pseudonyms


def luhn(number: str) -> bool:
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, *texts, key="k"):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "i int, text string")
    return [row.t for row in rows.select("i", with_pseudonyms(F.col("text"), key).alias("t")).orderBy("i").collect()]


def test_every_format_is_kept(spark):
    forms = {
        "jane.doe7@mail.example.com": r"[a-z0-9]{4}\.[a-z0-9]{4}@mail\.example\.com",
        "4539 1488 0343 6467": r"\d{4} \d{4} \d{4} \d{4}",
        "+1 (212) 555-0187": r"\+1 \(\d{3}\) \d{3}-\d{4}",
        "123-45-6789": r"\d{3}-\d{2}-\d{4}",
        "192.168.7.25": r"\d{1,3}(\.\d{1,3}){3}",
        "1984-02-29": r"(19|20)\d\d-\d\d-\d\d",
        "DEADBEEF" * 5: r"[0-9A-F]{40}",
    }
    texts = [f"(see: {value}), twice {value}." for value in forms]
    for (value, form), new in zip(forms.items(), replaced(spark, *texts)):
        found = re.fullmatch(rf"\(see: (?P<v>{form})\), twice (?P=v)\.", new)
        assert found and found["v"] != value, new
        if value.startswith("4539"):
            assert luhn(found["v"])
        if value.startswith("192"):
            assert all(int(part) < 256 for part in found["v"].split("."))


def test_what_is_not_valid_stays(spark):
    texts = ["4539148803436468", "999.1.1.1", "1984-02-31", "order 12345", "a@b", "v1.2.3", "12:30", "", None]
    assert replaced(spark, *texts) == texts


def test_cards_are_found_beside_other_numbers(spark):
    spaced, solid, amex = "4111 1111 1111 1111", "4111111111111111", "3782 822463 10005"
    new, new_solid, new_amex = replaced(spark, spaced, solid, amex)
    assert new != spaced and luhn(new) and new.replace(" ", "") == new_solid and new_amex != amex and luhn(new_amex)
    around = ["{} 12/27", "{} 123", "Order 12 {}", "2027 {}", "{} 2027", "12 {} 12/27 123", "{0} {0}"]
    for card, other in ((spaced, new), (solid, new_solid), (amex, new_amex)):
        assert replaced(spark, *(text.format(card) for text in around)) == [text.format(other) for text in around]
    for value in ("97.51.17.173", "123-45-6789", "1984-12-31"):
        other, *both = replaced(spark, value, f"card {value}", f"{spaced} {value}", f"{solid} {value}", f"7 {value}")
        assert other != value
        assert both == [f"card {other}", f"{new} {other}", f"{new_solid} {other}", f"7 {other}"]


def test_usual_phone_numbers_are_found(spark):
    numbers = ["555-123-4567", "555 123 4567", "555.123.4567", "+15551234567", "+1 555 123 4567", "1-800-555-0199",
               "(555) 123-4567", "020 7946 0958", "+44 20 7946 0958", "+44 (0)20 7946 0958", "07911 123456", "030/1234567",
               "+33 1 23 45 67 89", "01 23 45 67 89", "0033 1 23 45 67 89", "912 34 56 78", "+34 612 345 678",
               "+49 151 12345678", "+7 495 123-45-67", "+91 98765 43210", "+46 8 123 456 78"]
    new = replaced(spark, *(f"call {number}, or 12." for number in numbers))
    for number, text in zip(numbers, new):
        form = re.sub(r"\d", r"\\d", re.escape(number))
        assert re.fullmatch(rf"call {form}, or 12\.", text) and number not in text, (number, text)
        assert (number[0] == "0") == (text[5] == "0")
    by_number = dict(zip(numbers, (re.sub(r"\D", "", text[:-8]) for text in new)))
    assert by_number["+15551234567"] == by_number["+1 555 123 4567"]
    others = ["012 4111 1111 1111 1112", "100 000 000", "1 234 567", "10 20 30 40 50", "2.10.3", "978-0-306-40615-7"]
    assert replaced(spark, *others) == others


def test_dates_are_found_in_all_writings_and_linked(spark):
    dates = ["1984-12-31", "12/31/1984", "31/12/1984", "31.12.1984", "1984/12/31", "31-12-1984", "December 31, 1984",
             "Dec 31, 1984", "31st of December 1984", "31. Dezember 1984", "31 décembre 1984", "31 de diciembre de 1984"]
    new = replaced(spark, *(f"born {date}." for date in dates))
    year, month, day = new[0][5:-1].split("-")
    names = [("January", "Januar", "janvier", "enero"), ("February", "Februar", "février", "febrero"),
             ("March", "März", "mars", "marzo"), ("April", "April", "avril", "abril"), ("May", "Mai", "mai", "mayo"),
             ("June", "Juni", "juin", "junio"), ("July", "Juli", "juillet", "julio"), ("August", "August", "août", "agosto"),
             ("September", "September", "septembre", "septiembre"), ("October", "Oktober", "octobre", "octubre"),
             ("November", "November", "novembre", "noviembre"), ("December", "Dezember", "décembre", "diciembre")]
    english, german, french, spanish = names[int(month) - 1]
    ending = {"21": "st", "31": "st", "22": "nd", "23": "rd"}.get(day, "th")
    assert (year, month, day) != ("1984", "12", "31") and int(day) > 12
    assert new == [f"born {date}." for date in (
        f"{year}-{month}-{day}", f"{month}/{day}/{year}", f"{day}/{month}/{year}", f"{day}.{month}.{year}",
        f"{year}/{month}/{day}", f"{day}-{month}-{year}", f"{english} {day}, {year}", f"{english[:3]} {day}, {year}",
        f"{day}{ending} of {english} {year}", f"{day}. {german} {year}", f"{day} {french} {year}",
        f"{day} de {spanish} de {year}")]
    missing = ["31.02.1984", "February 30, 1984", "1984/13/01", "1.2.3.1984", "May 1984"]
    assert replaced(spark, *missing) == missing


def test_dates_with_day_or_month_first_never_share_a_pseudonym(spark):
    day = F.date_add(F.lit("1980-01-01"), F.col("id").cast("int"))
    texts = spark.range(4000).select(F.explode(F.array(F.date_format(day, "MM/dd/yyyy"), F.date_format(day, "dd/MM/yyyy"))).alias("t"))
    texts = texts.distinct()
    assert texts.select(with_pseudonyms(F.col("t"), "k")).distinct().count() == texts.count()


def test_values_are_linked_across_documents_and_writings_but_not_across_keys(spark):
    a, b, c = replaced(spark, "4539148803436467", "x 4539-1488-0343-6467 y", "jane@example.com")
    assert re.sub(r"\D", "", b) == a
    assert replaced(spark, "JANE@example.com") == [c]
    assert replaced(spark, "jane@example.com", key="other") != [c]


def test_distinct_values_never_share_a_pseudonym(spark):
    for width in (1, 3, 4):
        value = F.lpad(F.col("id").cast("string"), width, "0")
        new = spark.range(10 ** width).select(permuted(value, DIGITS, "k", "t").alias("v"))
        assert new.distinct().count() == 10 ** width
    days = spark.range(73_000).select(with_pseudonyms(F.date_add(F.lit("1900-01-01"), F.col("id").cast("int")).cast("string"), "k"))
    assert days.distinct().count() == 73_000


def test_mail_names_that_differ_in_a_sign_stay_apart(spark):
    names = ["john.doe", "john_doe", "john-doe", "john+doe", "john0doe", "johndoe", "joh.ndoe", "..."]
    new = [text.split("@") for text in replaced(spark, *(f"{name}@example.com" for name in names))]
    assert len({name.translate(str.maketrans("", "", "._+-")) for name, _ in new}) == len(names)
    assert all(host == "example.com" for _, host in new)
    assert [re.sub("[a-z0-9]", "x", name) for name, _ in new] == [re.sub("[a-z0-9]", "x", name) for name in names]


def test_no_letter_of_a_mail_name_stays(spark):
    names = ["müller@firma.de", "josé.garcia@correo.es", "info@müller.de", "Ærø@mail.dk", "анна@почта.рф", "muller@firma.de"]
    for old, new in zip(names, replaced(spark, *names)):
        (name, host), (new_name, new_host) = old.split("@"), new.split("@")
        assert host == new_host and len(name) == len(new_name) and name.count(".") == new_name.count(".")
        same = sum(a == b for a, b in zip(name, new_name)) - name.count(".")
        assert same <= 1  # by chance, as any letter can become any other or itself
    letters = "éèüößñçàåøжшλπ"
    new = replaced(spark, *(f"{a}{b}x@a.org" for a in letters for b in letters))
    assert len(set(new)) == len(letters) ** 2


def test_very_long_texts_and_malformed_values(spark):
    long = "x@" + "a." * 50_000 + "de"
    dots, plain, numbers = replaced(spark, long, "word " * 100_000, "1." * 50_000 + " " + "12-" * 50_000)
    assert dots.endswith("@" + long[2:]) and plain == "word " * 100_000 and len(numbers) == 250_001


def test_digits_are_put_back_in_their_places(spark):
    assert spark.range(1).select(refilled(F.lit("(1) 2-3"), F.lit("987"))).first()[0] == "(9) 8-7"


def test_odd_rows_stay(spark):
    docs = odd_documents(spark)
    new = pseudonymize(docs, "k")
    assert new.columns == docs.columns
    assert sorted(map(str, new.collect())) == sorted(map(str, docs.collect()))
    assert pseudonymize(no_documents(spark), "k").collect() == []
