"""All addresses, numbers and credentials in these tests are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from airprox.llm import pii, queries
from airprox.llm.boosting import BoostedTrees, fit_platt_scaling, sigmoid
from airprox.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import make_documents_df, edge_case_rows, with_conflicting_columns


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def by_plain_rules(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return pii.PiiModel.default()


def test_boosted_trees_learn_an_interaction_and_are_calibrated():
    rng = np.random.default_rng(0)
    features = rng.integers(20, size=(9000, 4))
    probabilities = np.where((features[:, 0] > 6) ^ (features[:, 1] > 12), 0.9, 0.1)
    labels = rng.random(len(features)) < probabilities
    margins = BoostedTrees.fit(
        features[:6000], labels[:6000], trees=15, depth=3
    ).margins(features[6000:])
    calibrated = sigmoid(np.polyval(fit_platt_scaling(margins, labels[6000:]), margins))
    assert np.abs(calibrated - probabilities[6000:]).mean() < 0.03


def test_rule_findings_match_reference_patterns(model):
    rng = random.Random(0)
    parts = [
        "a",
        "é",
        "@",
        "b.c",
        ".",
        ".",
        "-",
        "_",
        "+",
        " ",
        "\n",
        "(",
        ")",
        "1",
        "0255",
        "256",
        "1.2.3",
        "4111 1111",
        "11111111",
        "+1 555",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(6000)] + [
        "a@b.c_d@e.f+g@h.i"
    ]
    expected = list(map(by_plain_rules, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(
        REFERENCE_PII_RULES
    )
    assert [
        [span[:3] for span in findings if span[0] in REFERENCE_PII_RULES]
        for findings in model.find(pa.array(texts))
    ] == expected


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (
            "Write to ann@mail.example.com or +44 20 7946 0958.",
            "Write to [EMAIL] or [PHONE].",
        ),
        ("bei müller.7@mail.example.com melden", "bei [MAILBOX] melden"),
        ("I am jo [at] example [dot] com now", "I am [MAILBOX] now"),
        ("Please call (212) 555-0187 today", "Please call [TELEPHONE] today"),
        ("SSN: 123-45-6789", "SSN: [IDENTITY]"),
        ("send it to GB82 WEST 1234 5698 7654 32 soon", "send it to [ACCOUNT] soon"),
        ("a typo in 4111111111111112 here", "a typo in [ACCOUNT] here"),
        ('token = "0123456789abcdef0123456789abcdef01234567"', 'token = "[SECRET]"'),
        ("seen from 00:1a:2b:3c:4d:5e and 10.0.0.1", "seen from [DEVICE] and [IP]"),
        ("phone 2125550187, order 2125550187", "phone [TELEPHONE], order 2125550187"),
        ("commit 0123456789abcdef0123456789abcdef01234567", None),
        (
            "On 2021-03-14 at 12:30:45 it cost 1234.56, see version 10.4.122 or look at example.com",
            None,
        ),
        (
            "From 1914-1918 some 1 250 000 copies of ISBN 9780306406157 sold; pi is 3.14159265",
            None,
        ),
    ],
)
def test_redaction_depends_on_format_and_context(model, text, redacted):
    assert model.redact(pa.array([text])).to_pylist() == [redacted or text]


def test_held_out_precision_and_recall(model):
    texts, true_spans = zip(*generate_synthetic_examples(3000, seed=1))
    flagged = np.array(list(map(bool, model.find(pa.array(texts)))))
    has_pii = np.array(list(map(bool, true_spans)))
    assert flagged[has_pii].mean() > 0.97 and has_pii[flagged].mean() > 0.96


def test_training_on_labelled_rows(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    rows = [
        (f"badge {number}", [("telephone", 6, 14)] if number.startswith("0") else [])
        for number in (f"{n % 2}{n:07}" for n in range(300))
    ]
    trained_model = pii.train(
        spark.createDataFrame([*rows, (None, None)], schema), sample_rows=200
    )
    redacted = trained_model.redact(pa.array(["badge 01234567", "badge 11234567"]))
    assert redacted.to_pylist() == ["badge [TELEPHONE]", "badge 11234567"]


def test_edge_case_rows_and_long_runs_are_not_redacted(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "9" * 200_000),
        (2, "a" * 200_000 + "@"),
        (3, "1.2.3." + "7" * 5000),
        (4, "1 " * 100_000),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    assert sorted(pii.redact(docs, model).collect(), key=repr) == sorted(
        docs.collect(), key=repr
    )
    assert [row.findings for row in pii.with_findings(docs, model).collect()] == [
        []
    ] * len(rows)
    assert pii.with_findings(make_documents_df(spark, []), model).collect() == []


def test_sample_findings_match_reference(spark, sample, sample_documents):
    rows_by_id = {
        row.doc_id: row for row in queries.detect_pii(spark, sample.folder).collect()
    }
    for document in sample_documents:
        row, spans = rows_by_id[document["doc_id"]], by_plain_rules(document["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in REFERENCE_PII_RULES] == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert row.spans.split(",")[: len(serialized_spans)] == serialized_spans
        assert bool(row.spans) == bool(
            spans or re.search(r'\b[0-9]{16}\b|token = "', document["text"])
        ), document["doc_id"]
