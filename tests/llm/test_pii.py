"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import random
import re

import pytest

from milkrun.llm import pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.plans import get_physical_plan


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_luhn_valid(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and is_luhn_valid(v),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(extract_digits(v)) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


MASKING_CASES = {
    "pay GB82 WEST 1234 5698 7654 32 NOW": "pay [iban] NOW",
    "pay GB83 WEST 1234 5698 7654 32 now": None,
    "DE89370400440532013000": "[iban]",
    "cpf 529.982.247-25, not 529.982.247-26": "cpf [cpf], not 529.982.247-26",
    "call 020 7946 0018 today": "call [phone] today",
    "part 020 7946 0018 today": None,
    "SSN: 219-09-9999": "SSN: [ssn]",
    "row 219-09-9999": None,
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[secret]"',
    "commit 0123456789abcdef0123456789abcdef": None,
    "4111111111111111 5500005555555559": "[card] [card]",
    "4111111111111112": None,
    "order 4222222222222": None,
    "visa 4222222222222": "visa [card]",
    "😀é a@b.example😀 x": "😀é [email]😀 x",
    "a.10.0.0.1@b.example 10.0.0.2": "[email] [ip]",
    "a@b.c_d@e.f": "[email][email]",
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    fragments = [
        "4111 1111-1111 1111",
        "10.0.",
        "255.",
        "256",
        "00000000000001",
        "@",
        "a.b",
    ]
    fragments += [
        "+1 (555) ",
        "555-0100",
        " ",
        ".",
        "-",
        "_",
        "é😀",
        "\n",
        "x@y.z",
        "1.2.3.4",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(600)
    ]
    return [
        *MASKING_CASES,
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a@b.c, " * 5_000,
        "ip 1.2.3.4",
        "version 1.2.3.4",
    ]


@pytest.fixture(scope="module")
def found(spark, texts):
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "pii_spans", "masked_text"
    )
    return collect_by_id(pii.find_personal_data(docs), "text")


def test_strict_spans_match_reference(texts, found):
    for text in texts:
        strict_spans = [
            (s.kind, s.start, s.end) for s in found[text].pii_spans if s.strict
        ]
        assert strict_spans == reference_pii_spans(text), text
    assert {
        span[0] for text in texts for span in reference_pii_spans(text)
    } == REFERENCE_DETECTORS.keys()


@pytest.mark.parametrize("text", MASKING_CASES)
def test_masking_depends_on_checksums_and_context(found, text):
    assert found[text].masked_text == (MASKING_CASES[text] or text)


def test_masking_replaces_only_detected_spans(texts, found):
    for text in filter(None, texts):
        masked_positions = {
            i for span in found[text].pii_spans for i in range(span.start, span.end)
        }
        remaining_text = "".join(
            char for i, char in enumerate(text) if i not in masked_positions
        )
        assert re.sub(r"\[[a-z]+\]", "", found[text].masked_text) == remaining_text
    assert (found[None].pii_spans, found[None].masked_text, found[None].row) == (
        [],
        None,
        "mine",
    )


def test_context_adjusts_score_without_dropping_strict_span(found):
    assert [found[t].pii_spans[0].score for t in ("ip 1.2.3.4", "version 1.2.3.4")] == [
        0.9,
        0.3,
    ]


def test_long_repetitive_input_avoids_stack_overflow_and_quadratic_time(spark):
    texts = [fragment * 200_000 for fragment in ("7", "a", "7 ", "1.", "+1")] + [
        "a@b" + ".c" * 200_000
    ]
    texts[3] = texts[3][:40_000]

    rows_by_id = collect_by_id(
        pii.find_personal_data(documents(spark, enumerate(texts)))
    )

    assert [len(rows_by_id[n].pii_spans) for n in range(6)] == [0, 0, 0, 5_000, 0, 1]


def test_processes_rows_independently_without_python_udf_or_shuffle(spark, small_dir):
    plan = get_physical_plan(
        pii.find_personal_data(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    first, second = pii.find_personal_data(
        documents(spark, [(None, "a@b.c")] * 2)
    ).collect()

    assert "Python" not in plan and "Exchange" not in plan
    assert first == second
    assert pii.find_personal_data(documents(spark, [])).collect() == []
