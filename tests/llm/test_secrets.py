"""Tests for secret scanning. All credentials are fake and grant no access."""

import hashlib
import re
import string
import time
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from storetally.llm import secret_scan
from storetally.llm.secret_scan import (
    ANY_SIGN,
    Candidate,
    SecretNetwork,
    bootstrap_secret_model,
    find_candidate_spans,
    document_secrets,
    fit_secret_model,
    redact_secrets,
    find_rule_spans,
    scan_secrets,
)
from tests.llm.texts import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, collect_sorted_tuples

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_secret_spans(text: str, group: int = 2) -> list[tuple]:
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII | re.IGNORECASE)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    "token",
    "API_Key",
    "to\N{KELVIN SIGN}en",
    "secret=",
    ": ",
    '"',
    " ",
    "\t",
]
TEXT_FRAGMENTS += ["AKIA", "ABCDEFGH", "abcdefabcdef", "0", "🔥"]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rules_match_reference_regexes_and_prefilter_has_no_false_negatives(text):
    assert find_rule_spans(text) == reference_secret_spans(text)
    assert re.search(ANY_SIGN, text) or not (
        find_rule_spans(text) or find_candidate_spans(text)
    )


def test_candidate_search_is_fast_on_long_dash_runs_and_strips_trailing_punctuation():
    start_time = time.process_time()
    assert find_candidate_spans(
        f"x9Yq2x9Yq2... a1-b2-c3--- {'-' * 500_000} x9Yq2x9Yq2==."
    ) == [(0, 10), (500_027, 500_039)]
    assert time.process_time() - start_time < 5


@pytest.fixture
def network():
    weights = secret_scan._initialize_weights(np.random.default_rng(0))
    return SecretNetwork(
        {name: values.astype(float) for name, values in weights.items()}
    )


CANDIDATES = [Candidate("key = ", "x9Yq2", ""), Candidate("", "é-1.25", " and")]


def test_network_gradients_match_finite_differences(network):
    def compute_loss() -> float:
        return np.logaddexp(0, network.logits(CANDIDATES) * [-1, 1]).mean()

    for name, gradient in network.gradients(CANDIDATES, np.array([1, 0])).items():
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        network.weights[name][index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[index], rel=0.03
        )


def test_logits_are_independent_of_stride_and_batching(network, monkeypatch):
    unbatched_logits = [network.logits([candidate])[0] for candidate in CANDIDATES]
    monkeypatch.setattr(secret_scan, "STRIDE", 4)
    assert network.logits(CANDIDATES) == pytest.approx(unbatched_logits, abs=1e-5)


@pytest.fixture(scope="module")
def model(spark):
    records = [(n, prose(n)) for n in range(100)] + EDGE_CASE_ROWS
    return bootstrap_secret_model(
        with_conflicting_columns(
            spark.createDataFrame(make_arrow_table(DOCS_SCHEMA, records))
        )
    )


def test_network_detects_unseen_secrets_and_ignores_benign_lookalikes(rows, model):
    rng = Random(7)

    def generate_token(
        length: int, alphabet: str = string.ascii_letters + string.digits
    ) -> str:
        return "".join(rng.choices(alphabet, k=length))

    secrets, non_secrets = [], []
    for _ in range(25):
        secrets += [
            f"glpat-{generate_token(20)}",
            f"X-Auth: {generate_token(32)}",
            generate_token(40),
            f"redis://me:{generate_token(14)}@cache",
        ]
        non_secrets += [
            generate_token(16, string.digits),
            f"10.{generate_token(2, '123')}.200.17",
            "2024-05-17T10:00",
            "readAllBytesFrom",
        ]
    docs = rows(
        DOCS_SCHEMA,
        *(
            (n, f"{prose(n, 9)} {value} {prose(-n, 9)}")
            for n, value in enumerate(secrets + non_secrets)
        ),
    )
    spans_per_doc = [
        spans for _, spans in collect_sorted_tuples(scan_secrets(docs, model))
    ]
    assert np.mean([bool(spans) for spans in spans_per_doc[:100]]) >= 0.95
    assert np.mean([bool(spans) for spans in spans_per_doc[100:]]) <= 0.03
    assert {span.kind for spans in spans_per_doc for span in spans} == {"model"}
    assert (
        np.median([span.probability for spans in spans_per_doc[:100] for span in spans])
        > 0.9
    )


def test_scans_and_redacts_edge_case_rows(rows, model):
    hex_digits = "0123456789abcdef" * 2
    secret_rows = [
        (1, f'🔥 Token = "{hex_digits}.x" password:hunter2'),
        (2, f"{LONG_TEXT} {hex_digits * 5000}"),
    ]
    docs = with_conflicting_columns(rows(DOCS_SCHEMA, *secret_rows, *EDGE_CASE_ROWS))
    spans_by_id = {
        doc_id: [span[:3] for span in spans]
        for doc_id, spans in collect_sorted_tuples(scan_secrets(docs, model))
        if spans
    }
    assert spans_by_id == {
        1: [("assign", 11, 45), ("hex", 11, 43), ("assign", 56, 63)],
        2: [("hex", len(LONG_TEXT) + 1, len(secret_rows[1][1]))],
    }
    redacted_df = redact_secrets(docs, model)
    expected_rows = [
        (1, '🔥 Token = "[REDACTED]" password:[REDACTED]'),
        (2, f"{LONG_TEXT} [REDACTED]"),
    ]
    assert redacted_df.columns == docs.columns
    assert collect_sorted_tuples(
        redacted_df, "doc_id", "text"
    ) == collect_sorted_tuples(
        rows(DOCS_SCHEMA, *expected_rows, *EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_large_easy_dataset_does_not_reduce_recall_on_small_dataset(rows):
    # Synthetic findings. The small table's positives have the same format as the large table's negatives.
    schema = "left: string, value: string, right: string, is_secret: boolean"
    easy_positives = [("token = ", f"{n * 7919:024x}", "", True) for n in range(12_000)]
    item_ids = Random(0).sample(range(10_000, 100_000), 2000)
    negatives = [("see ", f"item-{n}", "", False) for n in item_ids[160:]]
    hard_positives = [("see ", f"item-{n}", "", True) for n in item_ids[:160]]
    model = fit_secret_model(
        [rows(schema, *easy_positives, *negatives), rows(schema, *hard_positives)],
        steps=100,
    )
    logits = model.network.logits(
        [Candidate(*finding[:3]) for finding in hard_positives]
    )
    assert np.mean(logits >= model.threshold) >= 0.9


def test_training_requires_positive_and_negative_labels(rows):
    findings_df = rows(
        "left: string, value: string, right: string, is_secret: boolean",
        (None, "a", "", True),
        ("", "b"),
    )
    with pytest.raises(ValueError):
        fit_secret_model([findings_df])


def test_document_secrets_lists_full_matches_by_start_offset(spark, tmp_path):
    cases = {
        '🔥 Token = "' + "0123456789abcdef" * 2: (1, 0, 1, "assign:2:43,hex:11:43"),
        "api_key:AKIA" + "Z" * 16: (1, 1, 0, "assign:0:28,access:8:28"),
        "f" * 24 + "apikey=abcdef": (1, 0, 1, "hex:0:25,assign:24:37"),
        "password = short": (0, 0, 0, ""),
        None: (0, 0, 0, ""),
    }
    pq.write_table(
        make_arrow_table(DOCS_SCHEMA, list(enumerate(cases))),
        tmp_path / "documents.parquet",
    )
    actual = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, (*counts, expected_spans) in zip(actual, cases.values(), strict=True):
        assert row[1:5] == (
            *counts,
            hashlib.sha256(expected_spans.encode()).hexdigest(),
        )
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("model")
            )
            == expected_spans
        )


def test_sample_data_matches_reference_spans_with_few_model_detections(
    spark, sample_dir
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    actual = document_secrets(spark, sample_dir).join(docs, "doc_id").collect()
    for row in actual:
        spans = reference_secret_spans(row.text, group=0)
        expected_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("model")
        ] == expected_spans
    assert (
        sum(row.n_hex for row in actual) > 5
        and sum("model" in row.spans for row in actual) <= len(actual) / 200
    )
