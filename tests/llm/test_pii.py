"""Tests for PII detection and redaction. All addresses, numbers and keys here are synthetic."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from guestlex.llm import queries
from guestlex.llm.boosting import fit_calibration, fit_trees
from guestlex.llm.pii import fit_pii_model, redact_pii
from guestlex.llm.pii_candidates import BASE_KINDS, find_base_spans
from guestlex.llm.pii_examples import generate_synthetic_examples
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_parquet_rows

REFERENCE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
FRAGMENTS = [
    *"aé@.-+ (0\n",
    "b.c",
    "@d.e",
    "1.2",
    "255",
    "256",
    "0001",
    "+12345",
    "67890",
    "4111 1111",
    "11111111",
]


def reference_base_spans(text):
    spans = []
    for kind, pattern in enumerate(REFERENCE_PATTERNS):
        for match in re.finditer(pattern, text):
            digits = [int(char) for char in match[0] if char.isdigit()]
            luhn_sum = sum(
                sum(divmod(digit << position % 2, 10))
                for position, digit in enumerate(reversed(digits))
            )
            is_valid = {
                "email": True,
                "ip": kind == 1 and max(map(int, match[0].split("."))) <= 255,
                "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
                "phone": 10 <= len(digits) <= 15,
            }
            spans += [(match.start(), kind, match.end())] * is_valid[BASE_KINDS[kind]]
    return sorted(spans)


@pytest.fixture(scope="module")
def stored(spark, stored_folder):
    return queries.read_table(spark, stored_folder, "documents")


@pytest.fixture(scope="module")
def model(stored):
    return fit_pii_model(generate_synthetic_examples(stored.filter("doc_id % 5 > 0")))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=4, max_size=25).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert find_base_spans(text) == reference_base_spans(text)


def test_trees_learn_feature_interaction_and_calibration_recovers_log_odds():
    rng = np.random.default_rng(7)
    features = rng.random((4000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    trees = fit_trees(features[:3000], labels[:3000], n_trees=20, depth=3)
    assert ((trees.margins(features[3000:]) > 0) == labels[3000:]).mean() > 0.97
    margins = rng.normal(0, 4, 50_000)
    outcomes = rng.random(len(margins)) < 1 / (1 + np.exp(1 - margins / 2))
    assert fit_calibration(margins, outcomes) == pytest.approx((0.5, -1), abs=0.05)


def test_model_redacts_pii_missed_by_patterns_and_ignores_hard_negatives(spark, model):
    cases = {
        "é😀 write to jane [at] example [dot] org today": "é😀 write to [EMAIL] today",
        "first line\nplease call (415) 555-0132 or a@example.org": "first line\nplease call [PHONE] or [EMAIL]",
        "my card 4111 1111 1111 1112 was mistyped": "my card [CARD] was mistyped",
        "the ssn 078-05-1120 is on file": "the ssn [NATIONAL_ID] is on file",
        'so token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here': 'so token = "[SECRET]" here',
        "from 2001:db8::8a2e and 192.0.2.7 at night": "from [IP] and [IP] at night",
    }
    hard_negatives = [
        "your order 5937402817465531 has shipped",
        "see commit 9f86d081884c7d659a2feaa0c55ad015a3bf4f1b for it",
        "Version 2.0 came out on 2021-03-14 at 12:30:45 and costs 1,200.50",
    ]
    cases |= {text: text or "" for text in [*hard_negatives, *EDGE_CASE_TEXTS]}
    redacted_df = redact_pii(
        documents(spark, [*enumerate(cases), (None, "a@b.c")]), model
    )
    assert rows(redacted_df, "doc_id", "redacted") == list(enumerate(cases.values()))


def test_precision_and_recall_on_held_out_examples(stored, model):
    examples = generate_synthetic_examples(
        stored.filter("doc_id % 5 = 0"), 1500
    ).collect()
    expected = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    redacted_df = redact_pii(
        documents(stored.sparkSession, enumerate(example.text for example in examples)),
        model,
    )
    actual = {
        (doc_id, *span[:3])
        for doc_id, spans in rows(redacted_df, "doc_id", "spans")
        for span in spans
    }
    assert len(actual & expected) >= 0.93 * len(expected) and len(
        actual & expected
    ) >= 0.93 * len(actual)


def test_detects_pii_after_long_character_runs_in_duplicate_rows(spark, model):
    texts = [
        f"{run} a@example.org"
        for run in ("a" * 300_000, "7" * 300_000, "@" * 20_000, "a." * 100_000)
    ]
    actual = rows(
        redact_pii(documents(spark, [*enumerate(texts)] * 2), model), "doc_id", "spans"
    )
    expected = [
        ("email", len(text) - len("a@example.org"), len(text))
        for text in texts
        for _ in range(2)
    ]
    assert [spans[-1][:3] for _, spans in actual] == expected


def test_untrained_model_falls_back_to_base_spans(spark):
    untrained_model = fit_pii_model(generate_synthetic_examples(documents(spark, [])))
    assert redact_pii(documents(spark, []), untrained_model).isEmpty()
    assert rows(
        redact_pii(documents(spark, [(1, "1.2.3.4@a.b, 555-0132")]), untrained_model)
    ) == [
        (
            1,
            "[EMAIL], 555-0132",
            [("email", 0, 11, True, None), ("ip", 0, 7, True, None)],
        )
    ]


def test_stored_documents_keep_base_spans_and_clean_documents_have_no_spans(
    spark, stored_folder
):
    texts = dict(read_parquet_rows(stored_folder, "documents", "doc_id", "text"))
    results = rows(queries.personal_data(spark, stored_folder))
    assert [row[0] for row in results] == sorted(texts)
    for doc_id, *counts, digest, spans, n_spans in results:
        base_spans = [
            f"{BASE_KINDS[kind]}:{start}:{end}"
            for start, kind, end in reference_base_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        assert set(base_spans) <= set(spans.split(","))
        assert n_spans == spans.count(":") // 2
        assert re.search(r"@|([0-9]\S?){4}", texts[doc_id]) or not spans
