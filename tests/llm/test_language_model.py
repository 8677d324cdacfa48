"""Test the recurrent network against a reference implementation and corpus scores against unigram counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    hash_bucket,
    collect_rows,
    read_sample_rows,
    words_of,
)
from tillbook.llm import queries, recurrent
from tillbook.llm.language_model import (
    LanguageModelConfig,
    fit_language_model,
    score_documents,
)
from tillbook.llm.learning import Adam
from tillbook.llm.recurrent import END, RecurrentNetwork

VOCAB_SIZE = 9


@pytest.fixture
def network() -> RecurrentNetwork:
    untrained = RecurrentNetwork.untrained(
        np.arange(VOCAB_SIZE, 0, -1.0), classes=3, hidden=4, seed=0
    )
    return untrained.with_weights(
        np.random.default_rng(1).normal(size=len(untrained.weights))
    )


def reference_network_score(network: RecurrentNetwork, ids: list[int]) -> float:
    params = network._parts(network.weights)
    state = np.zeros(network.hidden)
    log_likelihood = 0.0
    for previous, token in zip([END, *ids], ids):
        input_proj = params.inputs[:, previous]
        hidden_proj = state @ params.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        token_class = np.searchsorted(network.class_starts, token, "right") - 1
        class_scores = np.exp(params.class_weights @ state + params.class_bias)
        word_scores = np.exp(params.word_weights @ state + params.word_bias)
        in_class_scores = word_scores[
            network.class_starts[token_class] : network.class_starts[token_class + 1]
        ]
        log_likelihood += math.log(
            class_scores[token_class]
            / class_scores.sum()
            * word_scores[token]
            / in_class_scores.sum()
        )
    return log_likelihood


def reference_unigram_scores(
    train_texts: list[str | None], texts: list[str | None]
) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    mass = counts.total() + 0.1 * (len(counts) + 1)
    total = counts.total()
    freqs_per_doc = [
        [counts[token] for token in [*words_of(text), None]] for text in texts
    ]
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            pytest.approx(sum(math.log10((c + 0.1) / mass) for c in freqs)),
        )
        for freqs in freqs_per_doc
    ]


def extract_unigram_scores(rows: list[dict]) -> list[tuple]:
    sorted_rows = sorted(rows, key=lambda row: row["doc_id"])
    return [
        (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"])
        for row in sorted_rows
    ]


@pytest.mark.parametrize("window_tokens", [1, 7, 10_000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch, window_tokens
):
    monkeypatch.setattr(recurrent, "SCORING_WINDOW_TOKENS", window_tokens)
    rng = np.random.default_rng(2)
    sequences = [
        [*rng.integers(1, VOCAB_SIZE, size), END]
        for size in (0, 5, 90, 5, 1, 0, 31, 2, 3, 17)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array([len(ids) for ids in sequences])
    )
    assert actual == pytest.approx(
        [reference_network_score(network, ids) for ids in sequences]
    )


def test_backpropagation_matches_finite_differences(network):
    ids = np.array([3, 8, END, 1, 1, END, 2, 7, 5, 4, 6, END])
    lengths = np.array([3, 3, 6])
    inputs = np.roll(ids, 1).reshape(2, -1).T
    targets = ids.reshape(2, -1).T
    gradient, _ = network.gradient(inputs, targets, np.zeros((2, network.hidden)))

    def loss(weights: np.ndarray) -> float:
        return -network.with_weights(weights).log_likelihoods(ids, lengths).sum()

    deltas = np.eye(len(gradient)) * 1e-6
    numerical_gradient = [
        (loss(network.weights + delta) - loss(network.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


def test_training_learns_dependencies_across_several_tokens():
    first_tokens = np.random.default_rng(0).integers(1, 3, 4000)
    ids = np.concatenate([[token, 3, 3, 3, token, END] for token in first_tokens])
    network = RecurrentNetwork.untrained(
        np.bincount(ids) + 0.1, classes=2, hidden=8, seed=0
    )
    network.train(ids, Adam(network.weights, 0.03), lanes=4, window=12)
    seen_score, unseen_score = network.log_likelihoods(
        np.array([1, 3, 3, 3, 1, END, 1, 3, 3, 3, 2, END]), np.array([6, 6])
    )
    assert seen_score > math.log(0.3) and unseen_score < math.log(0.01)


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = sorted(
        read_sample_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    scores = collect_rows(
        queries.language_model_scores(spark, str(data_dir / "sf0.01"))
    )
    train_texts = [doc["text"] for doc in docs if hash_bucket(doc["doc_id"], 10)]
    assert extract_unigram_scores(scores) == reference_unigram_scores(
        train_texts, [doc["text"] for doc in docs]
    )
    assert all(
        row["held_out"] == (hash_bucket(row["doc_id"], 10) == 0) for row in scores
    )
    gains = [
        (row["score"] - row["base_score"]) / row["n_tokens"]
        for row in scores
        if row["held_out"]
    ]
    assert np.mean(gains) > 0.1 and np.mean(np.array(gains) > 0) > 0.9


def test_scores_edge_case_rows_and_long_tail_words(spark):
    train_texts = [*EDGE_CASE_TEXTS, "a a a a b b c", "a a a a b b c", "d E"]
    texts = [*train_texts, "e unseen UNSEEN a", "a b " * 15_000]
    config = LanguageModelConfig(listed_words=1, head_words=3, phase_shares=(1,))
    model = fit_language_model(documents(spark, enumerate(train_texts)), config)
    scores = collect_rows(
        score_documents(documents(spark, [*enumerate(texts), (10, texts[10])]), model)
    )
    assert extract_unigram_scores(scores) == reference_unigram_scores(
        train_texts, [*texts[:11], *texts[10:]]
    )
    assert all(-math.inf < row["score"] < 0 for row in scores)

    # Rare-word scores differ only by count, whether the word is in the broadcast head, in the table or unseen.
    rare_scores = collect_rows(
        score_documents(documents(spark, enumerate(["b", "d", "unseen"])), model)
    )
    assert np.ptp([row["score"] - row["base_score"] for row in rare_scores]) < 1e-6
    assert model.head.value.frequencies.sum() == pytest.approx(
        model.head.value.total_mass
    )


def test_order_of_words_outside_shortlist_affects_score(spark):
    prefix = " ".join(f"common{n}" for n in range(16))
    train_texts = [f"{prefix} left{n % 4} right{n % 4}" for n in range(4000)]
    config = LanguageModelConfig(listed_words=16, phase_shares=(1,))
    model = fit_language_model(documents(spark, enumerate(train_texts)), config)
    vocabulary = sorted({word for text in train_texts for word in text.split()})
    texts = [f"{prefix} left0 right0", f"{prefix} right0 left0"]
    scores = dict(
        score_documents(documents(spark, enumerate(texts)), model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores[0] > scores[1] + 0.3

    # Each id's mass is the total for the words mapped to it, so their conditional probabilities sum to one.
    head = model.head.value
    counts = Counter(" ".join(train_texts).split())
    words = pa.array(vocabulary)
    masses = np.bincount(
        head.ids(words, head.ranks(words)), [counts[x] + 0.1 for x in vocabulary], 33
    )
    assert masses[17:] + 0.1 == pytest.approx(head.group_masses)


def test_invalid_utf8_bytes_remain_part_of_word(spark):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(2).selectExpr("id AS doc_id", "string(X'61FF2062') AS text")
    scores = collect_rows(
        score_documents(
            docs, fit_language_model(docs, LanguageModelConfig(phase_shares=(1,)))
        )
    )
    assert extract_unigram_scores(scores) == reference_unigram_scores(
        ["a? b"] * 2, ["a? b"] * 2
    )


def test_empty_corpus_yields_empty_vocabulary(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).isEmpty()
    (row,) = collect_rows(score_documents(documents(spark, [(None, "a b")]), model))
    assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (
        3,
        0,
        0,
    ) and math.isfinite(row["score"])
