"""Test language labels and spans. The three small languages defined here are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    hash_bucket,
    collect_rows,
    read_sample_rows,
)
from tillbook.llm import queries
from tillbook.llm.language_id import (
    viterbi_decode,
    fit_language_profiles,
    identify_languages,
)

ALPHABETS = {"front": "abcdefgho", "back": "orstuvwxyzé", "east": "абвгдежз"}


@pytest.fixture(scope="module")
def identify(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text(rng, 400, ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 3)
    ]
    profiles = fit_language_profiles(
        documents(spark, [*rows, (9, "1 2", "digits"), (10, None, "x"), (11, "ab")])
    )

    def predict(*texts: str | None) -> list[dict]:
        identified_df = identify_languages(documents(spark, enumerate(texts)), profiles)
        return [
            row["language"] for row in collect_rows(identified_df.orderBy("doc_id"))
        ]

    return predict


def test_viterbi_finds_highest_scoring_path():
    lengths = np.array([3, 0, 6, 1, 5, 6, 0])
    scores = np.random.default_rng(0).normal(size=(lengths.sum(), 3))
    scores[::4, 1] = -np.inf
    offsets = np.cumsum(lengths)[:-1]
    for doc_scores, labels in zip(
        np.split(scores, offsets),
        np.split(viterbi_decode(scores, lengths, 0.8), offsets),
    ):
        path_scores = {
            path: sum(row[label] for row, label in zip(doc_scores, path))
            - 0.8 * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=len(doc_scores))
        }
        assert tuple(labels) == max(path_scores, key=path_scores.get)


def test_mixed_language_spans_use_code_point_offsets(identify):
    rng = random.Random(1)
    front = "😀 " + random_text(rng, 60, ALPHABETS["front"]) + "\n"
    back = random_text(rng, 20, ALPHABETS["back"]).upper()
    (result,) = identify(front + back)
    assert [tuple(span.values()) for span in result["spans"]] == [
        (0, len(front), "front"),
        (len(front), len(front + back), "back"),
    ]
    assert result["lang"] == "front" and 0.65 < result["score"] < 0.85


def test_single_foreign_word_joins_surrounding_span_unless_script_conflicts(identify):
    context = random_text(random.Random(2), 15, ALPHABETS["front"])
    results = identify(
        *(f"{context} {word} {context}" for word in ("xyz", "да", "日本"))
    )
    assert [[span["lang"] for span in result["spans"]] for result in results] == [
        ["front"],
        ["front", "east", "front"],
        ["front"],
    ]


def test_texts_without_letters_are_undetermined(identify):
    results = identify(*EDGE_CASE_TEXTS, "́ ½", "abc " * 30_000, "日本")
    assert [result["lang"] == "und" for result in results] == [
        1,
        1,
        1,
        0,
        0,
        1,
        0,
        1,
        0,
        0,
    ]
    assert all(
        (result["score"], result["spans"]) == (0, [])
        for result in results
        if result["lang"] == "und"
    )
    assert results[-2]["score"] == 1 and results[-1]["score"] < 0.7


def test_language_is_undetermined_without_training_labels(spark):
    profiles = fit_language_profiles(documents(spark, []))
    assert identify_languages(documents(spark, []), profiles).isEmpty()
    results = collect_rows(
        identify_languages(documents(spark, [(1, "abc")] * 2), profiles)
    )
    assert [row["language"]["lang"] for row in results] == ["und", "und"]


def test_held_out_accuracy(spark, data_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(data_dir, "documents")
    }
    results = collect_rows(queries.document_languages(spark, str(data_dir / "sf0.01")))
    assert len(results) == len(true_labels) and all(
        0 <= row["score"] <= 1 for row in results
    )
    assert all(
        row["held_out"] == (hash_bucket(row["doc_id"], 5) == 0) for row in results
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in results
                if row["held_out"]
            ]
        )
        > 0.97
    )
