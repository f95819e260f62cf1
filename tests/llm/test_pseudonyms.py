import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest

from tests.llm.corpus import (
    make_edge_case_documents,
    table,
    to_sorted_tuples,
    with_conflicting_columns,
)
from txnrisk.llm.pseudonyms import ANY_LONG_NUMBER, PII_FORMATS, pseudonymise

# The key and all PII in this module are synthetic test data.
KEY = "test key"
VALUES = {
    "Añ.Other7@mail.example.com": "email",
    "añ.other7@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "219-09-9999": "ssn",
    "+1 (017) 555-0142": "phone",
    "017-555-0142": "phone",
    "(017) 555 0143": "phone",
    "+44 20 7946 0958": "phone",
    "+49 (30) 2312-5000": "phone",
    "192.0.2.45": "ip",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
}
INVALID = """4111111111111112 2023-02-29 1850-01-01 300.1.1.1 01.2.3.4 1.2.3.4.5 666-12-3456 DE00370400440532013000
    3.14159265358979 a@b"""
TEXT = "É " + "; ".join(VALUES) + ". " + INVALID


def _passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


@pytest.fixture(scope="module")
def result(spark):
    return pseudonymise(table(spark, [(1, TEXT)]), KEY).first()


def test_replaces_only_valid_pii_in_place(result):
    assert {
        TEXT[span.start : span.end]: span.kind for span in result.pseudonyms
    } == VALUES
    assert all(
        result.text[span.start : span.end] == span.replacement
        for span in result.pseudonyms
    )
    assert not any(value in result.text for value in VALUES)
    assert result.text.endswith(INVALID)
    assert re.sub(r"\w", "x", result.text) == re.sub(r"\w", "x", TEXT)


def test_pseudonyms_are_valid_and_consistent_across_formats(result):
    replacements = {
        TEXT[span.start : span.end]: span.replacement for span in result.pseudonyms
    }
    iban = replacements["DE89370400440532013000"]
    day = datetime.fromisoformat(replacements["1984-02-29"])

    assert _passes_luhn(replacements["4111111111111111"])
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ipaddress.ip_address(replacements["192.0.2.45"])
    assert (
        replacements["4111 1111 1111 1111"].replace(" ", "")
        == replacements["4111111111111111"]
    )
    assert re.sub(r"\D", "", replacements["+1 (017) 555-0142"]) == "1" + re.sub(
        r"\D", "", replacements["017-555-0142"]
    )
    assert (
        replacements["Añ.Other7@mail.example.com"].lower()
        == replacements["añ.other7@mail.example.com"]
    )
    assert (f"{day:%m/%d/%Y}", f"{day:%d.%m.%Y}") == (
        replacements["02/29/1984"],
        replacements["29.02.1984"],
    )


def test_pseudonymisation_round_trips_without_collisions(spark):
    days = (date(1900, 1, 1) + timedelta(i * 182) for i in range(402))
    docs = [(-1, TEXT)] + [
        (
            doc_id,
            f"{day} 10.{doc_id % 256}.{doc_id // 2}.7 {doc_id * 2 + 1:03}-01-0001 {doc_id * 977:016} u{doc_id}@a.bc",
        )
        for doc_id, day in enumerate(days)
    ]
    formats = [*PII_FORMATS, ANY_LONG_NUMBER]
    pseudonymised = pseudonymise(table(spark, docs), KEY, formats).collect()

    restored = pseudonymise(table(spark, pseudonymised), KEY, formats, reverse=True)

    assert {row.n_pseudonyms for row in pseudonymised} == {5, len(VALUES) + 1}
    assert to_sorted_tuples(
        restored.select("doc_id", "text").collect()
    ) == to_sorted_tuples(docs)


def test_pseudonyms_depend_on_key_and_plan_has_no_python_udf_or_shuffle(spark, result):
    card_formats = [
        pii_format for pii_format in PII_FORMATS if pii_format.kind == "card"
    ]

    other_key_df = pseudonymise(
        table(spark, [(1, TEXT)]), "another", [*card_formats, ANY_LONG_NUMBER]
    )

    numbers = [
        span.replacement.replace(" ", "") for span in other_key_df.first().pseudonyms
    ]
    assert [_passes_luhn(number) for number in numbers] == [True, True, False]
    assert not any(number in result.text for number in numbers)
    assert not re.search(
        "Python|Arrow|Exchange",
        other_key_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_conflicting_columns(
        table(spark, [*make_edge_case_documents(), (0, "10.0.0.1 " * 3000)])
    )

    actual = pseudonymise(docs, KEY)

    rows = actual.collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in rows if row.doc_id != 0
    ) == to_sorted_tuples(make_edge_case_documents())
    assert {
        (row.n_pseudonyms, len({span.replacement for span in row.pseudonyms}))
        for row in rows
    } == {(0, 0), (3000, 1)}
    assert {row["_work"] for row in rows} == {"extra"}
    assert pseudonymise(table(spark, []), KEY, PII_FORMATS[:1]).collect() == []
