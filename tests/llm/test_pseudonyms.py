"""Pseudonymization tests. All addresses, numbers and keys are synthetic or published examples."""

import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from reelmood.llm.feistel import FeistelCipher
from reelmood.llm.jobs import PSEUDONYM_KEY_CONF, pseudonymize_documents
from reelmood.llm.personal_formats import iban_remainder, luhn_remainder
from reelmood.llm.pseudonyms import pseudonyms, replace_pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    read_column,
    write_documents,
)

KEY = b"a key that is made up for the test"
VALUES = {
    "email": ["Ann.lee+7@mail.example.com", "ñandú.3@example.org", "иван@example.net"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "ssn": ["123-45-6789"],
    "ip": ["192.0.2.17", "1.2.3.4"],
    "date": [
        "2020-02-29",
        "3/5/1999",
        "25/12/1984",
        "01.02.2003",
        "March 5, 1999",
        "17 May 2001",
    ],
    "phone": [
        "+1 (017) 555-7713",
        "212-555-0100",
        "(212) 555-0100",
        "+44 20 7946 0958",
        "+4930901820",
    ],
}


def pseudonymize_text(text, key=KEY):
    return replace_pii(text, FeistelCipher(key))[0]


def shape(text):
    return re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "a", text))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("bound", [2, 3, 10, 97, 1000])
def test_permutation_has_no_fixed_points_and_is_reversible(bound):
    ciphertexts = [
        FeistelCipher(KEY).number(value, bound, "test") for value in range(bound)
    ]
    assert sorted(ciphertexts) == list(range(bound))
    assert all(ciphertext != value for value, ciphertext in enumerate(ciphertexts))
    assert [
        FeistelCipher(KEY, reverse=True).number(ciphertext, bound, "test")
        for ciphertext in ciphertexts
    ] == list(range(bound))


@pytest.mark.parametrize(
    ("kind", "value"),
    [(kind, value) for kind, values in VALUES.items() for value in values],
)
def test_pseudonym_preserves_format_and_is_reversible(kind, value):
    text, ((detected_kind, start, end),) = replace_pii(
        f"😀 see: {value}. Done", FeistelCipher(KEY)
    )
    assert (detected_kind, text[:start], text[end:]) == (kind, "😀 see: ", ". Done")
    assert text[start:end] != value
    assert shape(text[start:end]) == shape(value)
    assert (
        replace_pii(text, FeistelCipher(KEY, reverse=True))[0]
        == f"😀 see: {value}. Done"
    )
    assert pseudonymize_text(value, KEY + b"2") != pseudonymize_text(value)


def test_preserves_checksum_validity():
    assert luhn_remainder(pseudonymize_text("4111111111111111")) == 0
    assert pseudonymize_text("4111111111111112") == "4111111111111112"
    assert iban_remainder(pseudonymize_text("DE89370400440532013000")) == 1


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(
        pseudonymize_text("4111-1111-1111-1111")
    ) == pseudonymize_text("4111111111111111")
    assert extract_digits(
        pseudonymize_text("+1 (212) 555-0100")
    ) == "1" + extract_digits(pseudonymize_text("212.555.0100"))
    assert pseudonymize_text("ANN@Example.com").lower() == pseudonymize_text(
        "ann@example.com"
    )
    date_formats = {
        "1999-03-05T10:00": "%Y-%m-%dT10:00",
        "3/5/1999": "%m/%d/%Y",
        "5 March 1999": "%d %B %Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonymize_text(text), fmt)
                for text, fmt in date_formats.items()
            }
        )
        == 1
    )


@pytest.mark.parametrize(
    "text",
    [
        "2021-02-31",
        "999.1.1.1",
        "1.2.3.4.5",
        "v. 2.0.",
        "000-12-3456",
        "1700000000001",
        "ab4111111111111111",
        "a@b",
    ],
)
def test_non_pii_values_are_unchanged(text):
    assert pseudonymize_text(text) == text


def test_corpus_round_trip(spark, tmp_path, data_dir):
    texts = [
        *EDGE_CASE_TEXTS,
        "a." * 20_000 + "1" * 500_000 + " 192.0.2.17",
        "192.0.2.17",
        "192.0.2.17",
    ]
    texts += read_column(data_dir, "documents", "text")
    spark.conf.set(PSEUDONYM_KEY_CONF, KEY.decode())
    try:
        result_df = pseudonymize_documents(spark, write_documents(tmp_path, texts))
    finally:
        spark.conf.unset(PSEUDONYM_KEY_CONF)
    rows = collect_sorted_by_id(
        result_df.withColumn(
            "restored", pseudonyms(col("text"), KEY, reverse=True)["text"]
        )
    )
    assert [row.restored for row in rows] == texts
    assert {row.text[-10:] for row in rows[6:9]} == {pseudonymize_text("192.0.2.17")}

    pii_pattern = re.compile(
        r"\b\w+\.\d+@[\w.]+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+"
    )
    for row, text in zip(rows[9:], texts[9:]):
        pii_values = [
            value
            for value in pii_pattern.findall(text)
            if not (value.isdigit() and luhn_remainder(value))
        ]
        assert row.n_replaced == len(pii_values) and not any(
            value in row.text for value in pii_values
        )
        assert (row.text == text) == (not pii_values)


def test_accepts_empty_table_and_rejects_short_key(spark, tmp_path):
    assert pseudonymize_documents(spark, write_documents(tmp_path, [])).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonyms(col("text"), b"short")
