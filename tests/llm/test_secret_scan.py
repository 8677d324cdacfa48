"""Tests for secret detection rules, the neural classifier and masking. All keys and passwords are fake."""

import hashlib
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_rows,
    read_sample_rows,
)
from tillbook.llm import queries
from tillbook.llm.character_network import (
    CONTEXT,
    VALUE,
    CharacterNetwork,
    encode_windows,
    extract_windows,
)
from tillbook.llm.learning import sigmoid
from tillbook.llm.secret_labels import bootstrap_findings
from tillbook.llm.secret_rules import CANDIDATE_KIND, find_candidates
from tillbook.llm.secret_scan import (
    fit_secret_model,
    mask_secrets,
    fit_platt_scaling,
    recall_threshold,
    scan_secrets,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    "token",
    "ToKen",
    "toKen",
    "API_key",
    "=",
    ": ",
    "'",
    "😀",
    " ",
    "AKIA",
    "A1B2C3D4",
    "0a1b2c3d4e5f",
]


def reference_findings(text: str) -> list[tuple]:
    findings = [
        ("assign", *m.span(), m.start(2))
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    findings += [
        ("access", *m.span(), m.start())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    findings += [
        ("hex", *m.span(), m.start())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return sorted(findings, key=lambda finding: finding[1])


def random_key(rng: random.Random, letters: str = string.ascii_letters) -> str:
    return "".join(rng.choices(letters + string.digits, k=rng.randint(20, 48)))


def detection_rate(model, values: list[str]) -> float:
    rng = random.Random(2)
    texts = [
        (f"{random_text(rng, 9)} ", value, f" {random_text(rng, 9)}")
        for value in values
    ]
    spans = [
        (before + value + after, len(before), len(before + value))
        for before, value, after in texts
    ]
    return float(np.mean(model.probabilities(spans) >= model.threshold))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    return fit_secret_model(
        bootstrap_findings(
            documents(spark, ((n, random_text(rng, 40)) for n in range(2000)))
        )
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_rules_match_reference_regexes(text):
    spans = [
        span
        for _, _, spans in find_candidates(pa.array([text, None]))
        for span in spans
    ]
    assert [
        span for span in spans if span.kind != CANDIDATE_KIND
    ] == reference_findings(text)


def test_windows_fully_cover_long_value():
    value = "".join(map(chr, range(0x100, 0x100 + 2 * VALUE + 5)))
    windows = list(extract_windows(f"<{value}>", 1, len(value) + 1))
    assert set("".join(window[CONTEXT : CONTEXT + VALUE] for window in windows)) == set(
        value
    )
    assert windows[0][CONTEXT - 1] == "<" and windows[-1][CONTEXT + VALUE] == ">"


def test_gradient_matches_finite_differences():
    weights = CharacterNetwork.untrained(0).weights.astype(np.float64)
    symbols = encode_windows(
        [
            *extract_windows("key: Zx81Qp0a é", 5, 13),
            *extract_windows("plain_name", 0, 10),
        ]
    )

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(
            0, CharacterNetwork(weights).logits(symbols) * [-1, 1]
        ).sum()

    gradient = CharacterNetwork(weights).gradient(symbols, np.array([True, False]))
    for delta in np.random.default_rng(0).normal(0, 1e-7, (20, len(weights))):
        assert (loss(weights + delta) - loss(weights - delta)) / 2 == pytest.approx(
            gradient @ delta, rel=1e-4
        )


def test_calibration_recovers_true_probabilities_and_threshold_meets_target_recall():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, 20_000)
    labels = rng.random(len(logits)) < sigmoid(0.4 * logits - 1)
    assert fit_platt_scaling(logits, labels) == pytest.approx((0.4, -1), abs=0.06)
    assert np.isfinite(
        fit_platt_scaling(np.array([-30.0, -20, 20, 30]), np.array([0, 0, 1, 1], bool))
    ).all()
    positive_probs = sigmoid(0.4 * logits[labels] - 1)
    assert np.mean(
        positive_probs[1::2] >= recall_threshold(positive_probs[::2], 0.95)
    ) == pytest.approx(0.95, abs=0.015)
    assert recall_threshold(np.full(100, 0.99), 0.95) == 0.5


def test_model_detects_bare_keys_and_ignores_identifiers(spark, model):
    rng = random.Random(1)
    keys = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=n))
        for n in range(24, 124)
    ]
    identifiers = [random_text(rng, 5).replace(" ", "_/-"[n % 3]) for n in range(90)]
    identifiers += [str(rng.randrange(10**15, 10**16)) for _ in range(10)]
    texts = [
        f"{random_text(rng, 9)} {value} {random_text(rng, 9)}"
        for value in keys + identifiers
    ]
    rows = collect_rows(scan_secrets(documents(spark, enumerate(texts)), model))
    detected = {
        row["text"][secret["start"] : secret["end"]]
        for row in rows
        for secret in row["secrets"]
    }
    assert len(detected & set(keys)) >= 95 and len(detected - set(keys)) <= 2


def test_bare_keys_are_detected_when_rule_findings_dominate_training_data(spark):
    # The tokens and keys are fake test data.
    rng = random.Random(0)
    texts = [
        " ".join(
            f'{random_text(rng, 9)} token = "{rng.randbytes(20).hex()}"'
            for _ in range(100)
        )
        for _ in range(4000)
    ]
    model = fit_secret_model(bootstrap_findings(documents(spark, enumerate(texts))))
    keys = [
        random_key(rng, letters)
        for letters in ("ABCDEF", string.ascii_uppercase, string.ascii_letters) * 300
    ]
    assert detection_rate(model, keys) >= 0.97
    assert (
        detection_rate(
            model, [random_text(rng, 5).replace(" ", "_/-"[n % 3]) for n in range(300)]
        )
        <= 0.02
    )


def test_bare_keys_in_corpus_are_not_labelled_as_negatives(spark):
    # The keys are fake test data.
    rng = random.Random(0)
    texts = [
        " ".join(f"{random_text(rng, 9)} {random_key(rng)}" for _ in range(10))
        for _ in range(2000)
    ]
    findings_df = bootstrap_findings(
        documents(
            spark, enumerate([*texts, "a 4000400040004000 b some_long_plain_name"])
        )
    )
    labels = {row["value"]: row["is_secret"] for row in collect_rows(findings_df)}
    keys = [text.split()[-1] for text in texts]
    assert np.mean([labels.get(key) is False for key in keys]) <= 0.01
    assert labels["4000400040004000"] is labels["some_long_plain_name"] is False
    assert detection_rate(fit_secret_model(findings_df), keys) >= 0.97


def test_model_learns_hand_labelled_keys_when_outnumbered_by_rule_findings(spark):
    # The tokens and keys are fake test data.
    rng = random.Random(0)
    rows = [("token = ", rng.randbytes(20).hex(), None, True) for _ in range(30_000)]
    for _ in range(300):
        before = f"{random_text(rng, 9)} "
        after = f" {random_text(rng, 9)}"
        rows += [
            (before, random_key(rng), after, True),
            (before, random_text(rng, 5).replace(" ", "_"), after, False),
        ]
    findings_df = spark.createDataFrame(
        rows, "before string, value string, after string, is_secret boolean"
    )
    assert (
        detection_rate(
            fit_secret_model(findings_df), [random_key(rng) for _ in range(300)]
        )
        >= 0.97
    )


def test_every_finding_in_large_stratum_affects_model(spark):
    # The keys are fake test data.
    findings_df = spark.range(60_000).selectExpr(
        "id",
        "'a ' AS before",
        "if(id % 100 = 0, md5(string(id)), concat('plain_name_', id)) AS value",
        "' b' AS after",
        "id % 100 = 0 AS is_secret",
        "'labelled' AS stratum",
    )
    model = fit_secret_model(findings_df)
    for is_held_out in (False, True):
        (max_id,) = (
            findings_df.filter(f"(crc32(value) % 4 = 0) = {is_held_out}")
            .selectExpr("max(id)")
            .first()
        )
        refit_model = fit_secret_model(findings_df.filter(f"id <> {max_id}"))
        assert (
            np.array_equal(refit_model.network.weights, model.network.weights)
            == is_held_out
        )
        assert refit_model.intercept != model.intercept


def test_training_uses_every_example(monkeypatch):
    seen = set()
    monkeypatch.setattr(
        CharacterNetwork,
        "gradient",
        lambda self, batch, *_: seen.update(batch) or 0 * self.weights,
    )
    examples = np.arange(5003)
    CharacterNetwork.untrained(0).trained(
        examples, examples < 9, examples % 2, steps=7, rate=0.01, seed=0
    )
    assert seen == set(examples)


def test_calibration_on_weighted_logits_matches_repeated_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 3, 300)
    counts = rng.integers(1, 9, 300)
    labels = rng.random(300) < sigmoid(logits)
    repeated = logits.repeat(counts)
    assert fit_platt_scaling(logits, labels, counts) == pytest.approx(
        fit_platt_scaling(repeated, labels.repeat(counts))
    )
    assert recall_threshold(sigmoid(logits), 0.9, counts) == recall_threshold(
        sigmoid(repeated), 0.9
    )


def test_short_and_punctuated_credentials_are_fully_masked(spark, model):
    # The credentials are fake test data.
    cases = {
        "password: p@ssw0rd!x": "password: [SECRET]",
        "pwd=Xk29fj3Lq": "pwd=[SECRET]",
        "postgres://app:Xk29fj3Lq@db": "postgres://app:[SECRET]@db",
        "see mysql://root:Zq8@w3Lk!9@db/shop now": "see mysql://root:[SECRET]@db/shop now",
        "redis://:Zq8/w3Lk9x@cache": "redis://:[SECRET]@cache",
        "set secret=Xk29fj3Lq#7Tz!b and go": "set secret=[SECRET] and go",
        '{"DB_PASS": "Xk2 9f!3Lq", "port": 1}': '{"DB_PASS": "[SECRET]", "port": 1}',
        **dict.fromkeys(
            [
                "password: ${PASSWORD}",
                "pwd = None",
                "the key: a good start",
                "http://host:80/a@b",
            ]
        ),
    }
    rows = collect_rows(mask_secrets(documents(spark, enumerate(cases)), model))
    assert {row["text"]: row["masked_text"] for row in rows} == cases


def test_total_span_length_is_linear_for_credentials_without_whitespace():
    for text in ("key=" * 5000, "pwd=a&" * 5000, "a://b:" * 5000 + "c@"):
        ((_, _, spans),) = find_candidates(pa.array([text]))
        assert sum(span.end - span.start for span in spans) <= 2 * len(text)


def test_masking_merges_overlapping_spans_and_ignores_edge_case_texts(spark, model):
    cases = {
        f"😀 token = \"{'ab12' * 8}\", passwd:hunter22": '😀 token = "[SECRET]", passwd:[SECRET]',
        f"AKIA{'Q7' * 8}{'0' * 20}abcdef é": "[SECRET] é",
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    rows = collect_rows(
        mask_secrets(documents(spark, [(None, text) for text in cases] * 2), model)
    )
    assert (
        len(rows) == 2 * len(cases)
        and {row["text"]: row["masked_text"] for row in rows} == cases
    )


def test_scan_falls_back_to_rules_without_training_examples(spark):
    assert fit_secret_model(bootstrap_findings(documents(spark, []))) is None
    assert (
        fit_secret_model(
            bootstrap_findings(documents(spark, enumerate(EDGE_CASE_TEXTS)))
        )
        is None
    )
    assert scan_secrets(documents(spark, []), None).isEmpty()
    (row,) = collect_rows(
        scan_secrets(
            documents(spark, [(1, "secret=abcdef Zx81Qp0aLm4Rt7Vb2Nc9")]), None
        )
    )
    assert row["secrets"] == [
        {"kind": "assign", "start": 0, "end": 13, "value_start": 7, "probability": None}
    ]


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The credentials are fake test data.
    cases = {
        f"😀 TOKEN = '{'ab12' * 6}'": "assign:2:35,hex:11:35",
        f"api_key:AKIA{'Q7' * 8} secret=short": "assign:0:28,access:8:28",
        None: "",
    }
    documents(spark, enumerate(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(
        collect_rows(queries.document_secrets(spark, str(tmp_path))),
        key=lambda row: row["doc_id"],
    )
    expected = [
        (spans, hashlib.sha256(spans.encode()).hexdigest()) for spans in cases.values()
    ]
    assert [(row["spans"], row["base_sha256"]) for row in rows] == expected


def test_corpus_scan_reports_all_rule_findings_with_few_false_positives(
    spark, data_dir
):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(data_dir, "documents")
    }
    rows = collect_rows(queries.document_secrets(spark, str(data_dir / "sf0.01")))
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        expected = [
            ":".join(map(str, finding[:3]))
            for finding in reference_findings(texts[row["doc_id"]])
        ]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)
        assert set(expected) <= set(row["spans"].split(","))
    assert (
        sum(row["spans"].startswith(CANDIDATE_KIND) for row in rows) <= len(rows) // 200
    )
