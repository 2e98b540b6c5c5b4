"""Test that pseudonyms are valid, consistent across documents, key-dependent and reversible."""

import re
from collections import Counter
from datetime import date, timedelta
from ipaddress import IPv6Address

import pytest

from tests.comparing import table_to_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_intact,
    make_documents_df,
    generate_text,
)
from tillsight.llm import queries
from tillsight.llm.feistel import KeyedPermutation
from tillsight.llm.pseudonyms import pseudonymise, replace_identifiers, restore

# All keys and identifiers in this file are synthetic or published test values.
KEY = b"a key made up for the tests"
OTHER_KEY = b"another key made up for the tests"
PERMUTATION = KeyedPermutation(KEY)
IDENTIFIERS = {
    "4111111111111111": "card",
    "5555-5555-5555-4444": "card",
    "3782 822463 10005": "card",
    "4222222222222": "card",
    "3056 930902 5904": "card",
    "GB82WEST12345698765432": "iban",
    "DE89 3704 0044 0532 0130 00": "iban",
    "123-45-6789": "ssn",
    "+1 (555) 555-0123": "phone",
    "555.555.0123": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "Jane.Doe+42@example.com": "email",
    "2020-02-29": "date",
    "03/07/1985": "date",
    "24.12.1999": "date",
    "2020/02/29": "date",
    "03-07-1985": "date",
    "25/12/1999": "date",
    "07/Mar/1985": "date",
    "07-May-1985": "date",
    "Mar. 07, 1985": "date",
}
NON_IDENTIFIERS = """
    4111111111111112 GB83WEST12345698765432 666-45-6789 192.0.2.256 192.0.02.1 1.2.3.4.5 2021-02-29
    13/13/2020 x4111111111111111 3.4111111111111111 4.0 name@ @example.com 12345 ٤١١١١١١١١١١١١١١١
    1700000000004 4222222222223 31/04/2020 2020-02/29 30-Feb-2020 2001:db8::1::2 2024:10:15 2000::10
"""


def replaced(text: str, permutation: KeyedPermutation = PERMUTATION) -> str:
    return replace_identifiers(text, permutation)[0]


def shape(text: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [2, 3, 10, 17, 1000])
def test_permutation_is_invertible_with_no_fixed_points(size):
    permuted = [PERMUTATION.number(number, size, "test") for number in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        n != value for n, value in enumerate(permuted)
    )
    assert [PERMUTATION.inverse().number(n, size, "test") for n in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize("value, kind", IDENTIFIERS.items())
def test_pseudonym_is_valid_and_preserves_format(value, kind):
    text = f"Sée: {value}. End"
    pseudonymised, spans = replace_identifiers(text, PERMUTATION)
    assert spans == [(kind, 5, 5 + len(value))]
    assert shape(pseudonymised) == shape(text) and pseudonymised != text
    assert pseudonymised != replaced(text, KeyedPermutation(OTHER_KEY))
    assert replace_identifiers(pseudonymised, PERMUTATION.inverse()) == (text, spans)


def test_adjacent_identifiers_are_replaced_independently():
    assert replaced(" ".join(IDENTIFIERS)) == " ".join(map(replaced, IDENTIFIERS))


def test_invalid_identifiers_are_unchanged():
    assert replace_identifiers(NON_IDENTIFIERS, PERMUTATION) == (NON_IDENTIFIERS, [])


def test_pseudonym_is_consistent_across_formats():
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced(
        "4111111111111111"
    )
    assert re.sub(r"\D", "", replaced("(555) 555-0123")) == replaced("+15555550123")[2:]
    assert replaced("ÉVA7@EXAMPLE.COM").lower() == replaced("éva7@example.com")
    year, month, day = map(int, replaced("1985-03-07").split("-"))
    assert replaced("3/7/1985") == f"{month}/{day}/{year}"
    assert re.fullmatch(rf"[A-Z][a-z]+ {day}, {year}", replaced("March 7, 1985"))
    assert replaced("1985-03-07T10:15:00") == f"{replaced('1985-03-07')}T10:15:00"


def test_ipv6_pseudonym_is_consistent_across_formats():
    address = IPv6Address("2001:db8::8a2e:370:7334")
    variants = [address.compressed, address.exploded, address.exploded.upper()]
    pseudonyms = [replaced(variant) for variant in variants]
    assert len({address, *map(IPv6Address, pseudonyms)}) == 2
    assert list(map(len, pseudonyms)) == list(map(len, variants))
    assert [
        replaced(pseudonym, PERMUTATION.inverse()) for pseudonym in pseudonyms
    ] == variants


@pytest.mark.parametrize("notation", ["%d/%m/%Y", "%m-%d-%Y", "%Y/%m/%d", "%d/%b/%Y"])
def test_every_date_in_year_is_replaced_and_round_trips(notation):
    days = [(date(2020, 1, 1) + timedelta(n)).strftime(notation) for n in range(366)]
    pseudonyms = [replaced(day) for day in days]
    assert not any(day == pseudonym for day, pseudonym in zip(days, pseudonyms))
    assert [
        replaced(pseudonym, PERMUTATION.inverse()) for pseudonym in pseudonyms
    ] == days


@pytest.mark.parametrize("token", ["0123456789abcdef" * 2, "0123456789ABCDEF" * 4])
def test_only_labelled_tokens_are_replaced(token):
    result = replaced(f'token = "{token}", commit {token}')
    assert re.fullmatch(
        rf'token = "(?!{token})[0-9a-fA-F]{{{len(token)}}}", commit {token}', result
    )


def test_pseudonyms_are_consistent_across_documents_and_reversible(spark):
    card = "4111111111111111"
    long_text = generate_text("very long", 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{long_text} {card}"),
        *[(21, card), (None, f"to {card}")] * 2,
    ]
    result_df = pseudonymise(make_documents_df(spark, rows), KEY)
    expected = [
        (doc_id, text and text.replace(card, replaced(card))) for doc_id, text in rows
    ]
    assert Counter(map(tuple, result_df["doc_id", "text"].collect())) == Counter(
        expected
    )
    for text, spans in result_df["text", "pseudonyms"].collect():
        assert [text[s.start : s.end] for s in spans] == re.findall(
            r"\d{16}", text or ""
        )

    restored = restore(result_df, KEY).toArrow()
    assert Counter(table_to_rows(restored.select(["doc_id", "text"]))) == Counter(rows)
    assert_extra_columns_intact(restored)


def test_replaces_only_selected_kinds_and_rejects_invalid_arguments(spark):
    docs_df = make_documents_df(spark, [(1, "2020-02-29 192.0.2.17")])
    assert (
        pseudonymise(docs_df, KEY, ["ipv4"]).first().text
        == f"2020-02-29 {replaced('192.0.2.17')}"
    )
    with pytest.raises(ValueError, match="Unknown kinds"):
        pseudonymise(docs_df, KEY, ["passport"])
    with pytest.raises(ValueError, match="16 bytes"):
        pseudonymise(docs_df, b"short")


def test_empty_input_returns_no_rows(spark):
    assert pseudonymise(make_documents_df(spark, []), KEY).collect() == []


def test_replaces_all_contact_details_in_sample_corpus(spark, sample_dir, configure):
    configure({queries.PSEUDONYM_KEY_SETTING: KEY.decode()})
    pseudonymised = dict(
        queries.pseudonymised_documents(spark, sample_dir)["doc_id", "text"].collect()
    )
    contact_pattern = r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    n_contacts = 0
    for doc in queries.read_corpus_table(spark, sample_dir, "documents").collect():
        contacts = re.findall(contact_pattern, doc.text)
        n_contacts += len(contacts)
        assert not any(value in pseudonymised[doc.doc_id] for value in contacts)
        assert replaced(pseudonymised[doc.doc_id], PERMUTATION.inverse()) == doc.text
    assert n_contacts > 30
