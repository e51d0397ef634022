"""Tests that pseudonyms are format-preserving, consistent, valid and reversible from the key alone."""

import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skiprank.errors import InputError
from skiprank.llm import queries
from skiprank.llm.pseudonyms import feistel_permute, pseudonymize
from tests.llm.prose import DOCS_SCHEMA
from tests.support import make_df, collect_sorted_tuples

# The key and all PII in this file are synthetic.
KEY = "made-up key"
PII_SAMPLES = {
    "Jo.Doe+42@mail.example.com": "email",
    "josé@bücher.example": "email",
    "4111111111111111": "card",
    "2223 0031 2200 3222": "card",
    "4111\xa01111\xa01111\xa01111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "BE68 5390 0754 7034": "iban",
    "MU17BOMM0101101030300200000MUR": "iban",
    "123-45-6789": "ssn",
    "123 45 6789": "ssn",
    "192.0.2.17": "ip",
    "+1 (555) 555-0142": "phone",
    "555.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "(020) 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "29/02/1984": "date",
    "29-02-1984": "date",
    "02-29-1984": "date",
    "February 29, 1984": "date",
    "29 February 1984": "date",
}
NON_PII_TEXT = (
    "4111111111111112, x4111111111111111, 666-45-6789, 000-00-0000, 256.1.1.1, 1.2.3.4.5, "
    "2023-02-30, 1850-01-01, DE00370400440532013000, version 2.0, a@b, 12345, 3.14159, "
    + " ".join(map(str, range(1990, 2030)))
)


def texts(df):
    return [text for _, text in collect_sorted_tuples(df, "doc_id", "text")]


def digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def replaced(session):
    docs = make_df(
        session,
        [(value, f"({value}).") for value in PII_SAMPLES],
        "value string, text string",
    )
    rows = collect_sorted_tuples(pseudonymize(docs, KEY))
    assert {value: kinds for value, _, kinds in rows} == {
        v: [kind] for v, kind in PII_SAMPLES.items()
    }
    return {value: text[1:-2] for value, text, _ in rows}


def test_feistel_network_permutes_entire_domain(spark):
    domain = [([a, b, c],) for a in range(3) for b in range(10) for c in range(7)]
    df = make_df(spark, domain, "digits array<int>")
    permutation = collect_sorted_tuples(
        df.select("digits", feistel_permute(F.col("digits"), F.lit([3, 10, 7]), KEY))
    )
    assert sorted((new,) for _, new in permutation) == domain
    assert sum(old == new for old, new in permutation) < 6


def test_feistel_network_matches_python_reference(spark):
    def reference_permute(digits):
        for round_number in range(1, 11):
            other_half = digits[(round_number + 1) % 2 :: 2]
            for position in range(round_number % 2, len(digits), 2):
                message = "|".join(
                    map(str, [KEY, round_number, position, *radices, *other_half])
                )
                shift = int(hashlib.sha256(message.encode()).hexdigest()[:15], 16)
                digits[position] = (digits[position] + shift) % radices[position]
        return digits

    radices = [26, 10, 10, 4297, 3]
    values = [[n * 7 % radix for radix in radices] for n in range(50)]
    df = make_df(spark, [(value,) for value in values], "digits array<int>")
    permuted_df = df.select(
        "digits", feistel_permute(F.col("digits"), F.lit(radices), KEY)
    )
    assert collect_sorted_tuples(permuted_df) == sorted(
        (value, reference_permute(value.copy())) for value in values
    )


def test_replaces_every_value_and_preserves_format(replaced):
    def to_format_mask(text):
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))

    for value, pseudonym in replaced.items():
        assert pseudonym != value
        assert to_format_mask(pseudonym) == to_format_mask(value) or "February" in value


def test_pseudonyms_pass_luhn_iban_and_ip_validation(replaced):
    for value, pseudonym in replaced.items():
        if PII_SAMPLES[value] == "card":
            luhn_terms = (
                int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits(pseudonym)))
            )
            assert sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
        if PII_SAMPLES[value] == "iban":
            rearranged = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1
    assert ipaddress.ip_address(replaced["192.0.2.17"]).version == 4


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert digits(replaced["4111 1111 1111 1111"]) == replaced["4111111111111111"]
    assert digits(replaced["+1 (555) 555-0142"]) == "1" + digits(
        replaced["555.555.0142"]
    )
    formats = {
        "29.02.1984": "%d.%m.%Y",
        "02/29/1984": "%m/%d/%Y",
        "February 29, 1984": "%B %d, %Y",
    }
    dates = {
        datetime.strptime(replaced[value], fmt).date() for value, fmt in formats.items()
    }
    assert dates == {date.fromisoformat(replaced["1984-02-29"])}


def test_detects_pii_adjacent_to_other_numbers(spark, replaced):
    card = "4111 1111 1111 1111"
    other_card = "2223 0031 2200 3222"
    iban = "BE68 5390 0754 7034"
    cases = [
        ("in 2024 {} was used", card),
        ("order 5512 {} 0925", card),
        ("{} {} 1234 {} 12345", card, other_card, card),
        ("{} {}", card, "1984-02-29"),
        ("3000 " * 5000 + "0000 0000 0000 {}", card),
        ("ref AB12 {}", card),
        (
            "ref BE12 {} " + chr(0xFDD0) + chr(0xFDD1) + chr(0xFDD0) + "{}",
            card,
            other_card,
        ),
        ("call {}x12", "555.555.0142"),
        ("{} 2024", iban),
        ("to {} 100 euros", iban),
    ]
    docs = make_df(
        spark,
        [(n, template.format(*values)) for n, (template, *values) in enumerate(cases)],
        DOCS_SCHEMA,
    )
    expected = [
        template.format(*map(replaced.get, values)) for template, *values in cases
    ]
    assert texts(pseudonymize(docs, KEY)) == expected


def test_handles_month_names_in_abbreviated_and_zero_padded_formats(spark):
    formats = ("%Y-%m-%d", "%B %d, %Y", "%d %B %Y", "%b %d, %Y", "%d %b %Y")
    dates = [date(1984, month, 2 * month) for month in range(1, 13)]
    docs = make_df(
        spark,
        [(d.month, "; ".join(map(d.strftime, formats))) for d in dates],
        DOCS_SCHEMA,
    )
    for day, text in zip(dates, texts(pseudonymize(docs, KEY)), strict=True):
        # 'May' is identical to its abbreviation and is treated as the full month name.
        parse_formats = [
            fmt.replace("%b", "%B") if day.month == 5 else fmt for fmt in formats
        ]
        (pseudonymized_date,) = set(
            map(datetime.strptime, text.split("; "), parse_formats)
        )
        assert pseudonymized_date.date() != day


def test_handles_month_abbreviation_with_trailing_period(spark):
    (text,) = texts(
        pseudonymize(
            make_df(spark, [(1, "Sept. 5, 1984; 1984-09-05")], DOCS_SCHEMA), KEY
        )
    )
    (pseudonymized_date,) = set(
        map(datetime.strptime, text.split("; "), ("%b. %d, %Y", "%Y-%m-%d"))
    )
    assert pseudonymized_date != datetime(1984, 9, 5)


def test_generates_key_per_session_when_env_var_is_unset(spark, tables, monkeypatch):
    monkeypatch.delenv(queries.PSEUDONYM_KEY_ENV_VAR, raising=False)
    session_a = spark.newSession()
    session_b = spark.newSession()
    assert (
        queries.get_pseudonym_key(session_a)
        == queries.get_pseudonym_key(session_a)
        != queries.get_pseudonym_key(session_b)
    )
    pseudonymized = queries.pseudonymized_documents(session_a, tables).toArrow()
    assert sum(pseudonymized["n_replaced"].to_pylist()) > 0
    restored_df = pseudonymize(
        session_a.createDataFrame(pseudonymized),
        queries.get_pseudonym_key(session_a),
        undo=True,
    )
    assert texts(restored_df) == texts(queries.load(session_a, tables, "documents"))


def test_date_pseudonyms_are_unique_and_independent_of_field_order(spark):
    def format_variants(day):
        unpadded = f"{day.month}/{day.day}/{day.year} {day.day}.{day.month}.{day.year}"
        day_first = (
            f" {day:%d/%m/%Y} {day.day}/{day.month}/{day.year}" if day.day > 12 else ""
        )
        return f"{day} {unpadded}{day_first}"

    def strip_zero_padding(text):
        return re.sub(r"\b0", "", text)

    dates = [date(1900, 1, 1) + timedelta(n) for n in (*range(0, 73_049, 97), 73_048)]
    docs = make_df(
        spark, [(n, format_variants(day)) for n, day in enumerate(dates)], DOCS_SCHEMA
    )
    output_texts = texts(pseudonymize(docs, KEY))
    output_dates = [date.fromisoformat(text[:10]) for text in output_texts]
    assert [strip_zero_padding(text) for text in output_texts] == [
        strip_zero_padding(format_variants(day)) for day in output_dates
    ]
    assert len(set(output_dates)) == len(dates)
    assert [day.day > 12 for day in output_dates] == [day.day > 12 for day in dates]
    assert sum(old == new for old, new in zip(dates, output_dates, strict=True)) < 2


def test_long_text_round_trips_only_with_correct_key(spark, replaced):
    def make_long_text(values):
        return "é filler\n" * 50_000 + " and ".join(values) + f"; {NON_PII_TEXT}"

    docs = make_df(spark, [(1, make_long_text(replaced))], DOCS_SCHEMA)
    assert texts(pseudonymize(docs, KEY)) == [make_long_text(replaced.values())]
    pseudonymized_df = make_df(
        spark, [(1, make_long_text(replaced.values()))], DOCS_SCHEMA
    )
    assert texts(pseudonymize(pseudonymized_df, KEY, undo=True)) == texts(docs)
    assert texts(pseudonymize(pseudonymized_df, "another key", undo=True)) != texts(
        docs
    )


def test_handles_edge_case_rows_and_rejects_empty_key(spark):
    rows = [(None, "clean"), (1, None), (1, None), (2, "")]
    docs = make_df(spark, [(*row, 0) for row in rows], f"{DOCS_SCHEMA}, pii_kinds int")
    assert collect_sorted_tuples(pseudonymize(docs, KEY)) == [
        (*row, []) for row in rows
    ]
    assert collect_sorted_tuples(pseudonymize(docs.limit(0), KEY)) == []
    with pytest.raises(InputError, match="key"):
        pseudonymize(docs, "")
