"""Word-level language identification for texts that may mix languages.

A word's script rules out the languages that do not use it. Each remaining language scores the word
by its character n-grams. Viterbi decoding then finds the best label sequence for the whole text,
with a penalty for each language switch, and consecutive words with the same label are merged into spans.
"""

import re
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tasks import (
    SLICE_BYTES,
    Batches,
    equal_value_slices,
    map_batches,
    lengths_to_offsets,
    concat_ranges,
    slice_batches,
    make_text_udf,
)
from tillbook.llm.words import WORD_PATTERN, Words

UNDETERMINED = "und"

# Inclusive Unicode code point ranges for each script. All other letters share one fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 1

MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 16
NUM_NGRAM_BUCKETS = 1 << NGRAM_HASH_BITS
SMOOTHING = 0.01

# Bounds the size of the broadcast model, which takes about 256 KB per language.
MAX_LANGUAGES = 1_000

RESULT_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start: long, end: long, lang: string>>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
)


@dataclass(frozen=True)
class LanguageProfiles:
    """Per-language log probabilities of hashed n-grams, and a mask of the scripts each language uses."""

    languages: tuple[str, ...]
    gram_logs: np.ndarray
    uses_script: np.ndarray


def fit_language_profiles(
    docs: DataFrame, min_script_share: float = 0.02
) -> LanguageProfiles:
    """Fit a profile for each ``lang`` from the n-gram and script counts of its ``text`` values.

    A language uses a script if at least ``min_script_share`` of its words start in that script. Rows
    with a null ``lang`` or no letters are skipped, duplicate rows are counted each time, and other
    columns are ignored. If there are no usable rows, the result has no languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").dropna()
    labelled = labelled.withColumns(
        {name: F.make_valid_utf8(name) for name in labelled.columns}
    )
    if docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; it should hold language codes"
        )
    feature_counts = (
        map_batches(
            labelled, _count_features, "lang string, feature long, count double"
        )
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = pc.unique(feature_counts["lang"]).sort()
    counts = np.zeros((len(languages), NUM_NGRAM_BUCKETS + NUM_SCRIPTS))
    language_indices = pc.index_in(feature_counts["lang"], languages).to_numpy()
    counts[language_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.split(counts, [NUM_NGRAM_BUCKETS], axis=1)
    )
    # Interpolate with a uniform distribution so unseen n-grams score the same regardless of a language's corpus size.
    ngram_log_probs = np.log(
        (1 - SMOOTHING) * ngram_probs + SMOOTHING / NUM_NGRAM_BUCKETS
    ).astype(np.float32)
    return LanguageProfiles(
        tuple(languages.to_pylist()), ngram_log_probs, script_shares >= min_script_share
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = 30.0
) -> DataFrame:
    """Add a ``language`` struct column with the ``lang``, ``score`` and ``spans`` of each full ``text``.

    Spans are half-open code point ranges that cover the text. ``lang`` is the language whose spans
    contain the most letters, with ties broken by name. ``score`` is its fraction of the letters times
    the probability of the language given those spans. ``switch_penalty`` is in natural log units.

    Null texts and texts without letters get ``und`` with score 0 and no spans, as do all texts if
    ``profiles`` is empty. Letters in a script that no language uses lower the score. Each row is scored
    on its text alone. All rows and columns are preserved, except that an existing ``language`` is overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    # A task holds one score per word and language, so use smaller slices as the number of languages grows.
    slice_bytes = SLICE_BYTES * 8 // max(8, len(profiles.languages))
    identify_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _identify_batch(texts, broadcast_profiles.value, switch_penalty),
        RESULT_SCHEMA,
        slice_bytes,
    )
    return docs.withColumn("language", identify_udf("text"))


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the labels that maximize total (word, label) score minus switch penalties for concatenated texts.

    Texts are sorted by descending length and decoded together, so each step is vectorized across texts.
    """
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets[
        concat_ranges(np.zeros_like(lengths), lengths)
    ] + np.repeat(length_ranks, lengths)
    steps = list(zip(step_offsets.tolist(), batch_sizes.tolist()))

    # Score of each label's best path, relative to the best path overall.
    path_scores = np.empty((scores.shape[1], len(scores)), scores.dtype)
    path_scores[:, packed_indices] = scores.T
    previous = np.zeros((scores.shape[1], len(lengths)), scores.dtype)
    for start, batch_size in steps:
        current = path_scores[:, start : start + batch_size]
        current += np.maximum(previous[:, :batch_size], -switch_penalty)
        current -= current.max(axis=0)
        previous = current

    labels = path_scores.argmax(axis=0)
    keeps_label = path_scores >= -switch_penalty
    columns = np.arange(len(scores))
    next_labels = labels[:0]
    for start, batch_size in reversed(steps):
        continuing = slice(start, start + len(next_labels))
        np.copyto(
            labels[continuing],
            next_labels,
            where=keeps_label[next_labels, columns[continuing]],
        )
        next_labels = labels[start : start + batch_size]
    return labels[packed_indices]


@dataclass(frozen=True)
class _Spellings:
    """Character features for an array of words: hashed n-grams in word order, letter counts and scripts."""

    grams: np.ndarray
    owners: np.ndarray
    letters: np.ndarray
    scripts: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> "_Spellings":
        code_points = np.frombuffer(
            " ".join(["", *words.to_pylist(), ""]).encode("utf-32-le"), np.uint32
        )
        lowercase_table, script_table = _build_character_tables(code_points)
        word_indices = np.cumsum(code_points == ord(" "), dtype=np.int32) - 1
        scripts = script_table[code_points]
        code_points = lowercase_table[code_points]

        letter_indices = np.flatnonzero(scripts >= 0)
        letter_counts = np.bincount(word_indices[letter_indices], minlength=len(words))
        first_letter_scripts = np.append(scripts[letter_indices], 0)[
            lengths_to_offsets(letter_counts)[:-1]
        ]

        # N-grams end at each letter and at a word's trailing space, and start no earlier than its leading space.
        prev_in_word = code_points[:-1] != 0
        ngram_ends = np.flatnonzero(prev_in_word | (code_points[1:] != 0))
        ngrams, hashes = [], np.zeros_like(code_points)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            hashes[1:] = (
                hashes[:-1] * prev_in_word + code_points[1:] + (length << 24)
            ) * np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            ngrams.append(
                (hashes[1:][ngram_ends] >> (32 - NGRAM_HASH_BITS)).astype(np.uint16)
            )
        return cls(
            np.stack(ngrams),
            word_indices[ngram_ends],
            letter_counts,
            first_letter_scripts,
        )


def _build_character_tables(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables for lowercase form (0 unless a letter or mark) and script (-1 unless a letter)."""
    counts = np.bincount(code_points)
    lowercase_table = np.zeros(len(counts), np.uint32)
    script_table = np.zeros(len(counts), np.int8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in blocks:
            script_table[first : last + 1] = script
    for code_point in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            lowercase_table[code_point] = ord(chr(code_point).lower()[0])
        if category != "L":
            script_table[code_point] = -1
    return lowercase_table, script_table


def _count_features(batches: Batches) -> Batches:
    counts: dict[str, np.ndarray] = {}
    for batch in slice_batches(batches, "text"):
        for language in pc.unique(batch["lang"]).to_pylist():
            words = Words.of(batch["text"].filter(pc.equal(batch["lang"], language)))
            features = _Spellings.of(words.distinct)
            word_counts = np.bincount(words.codes) * (features.letters > 0)
            weights = word_counts[features.owners].astype(np.float64)
            ngram_counts = sum(
                np.bincount(ngrams, weights, NUM_NGRAM_BUCKETS)
                for ngrams in features.grams
            )
            script_counts = np.bincount(features.scripts, word_counts, NUM_SCRIPTS)
            counts[language] = counts.get(language, 0.0) + np.concatenate(
                [ngram_counts, script_counts]
            )
    for language, totals in counts.items():
        observed = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(observed)),
                "feature": observed,
                "count": totals[observed],
            }
        )


def _score_words(features: _Spellings, profiles: LanguageProfiles) -> np.ndarray:
    """Return each word's log-likelihood per language, or -inf where its script rules the language out."""
    scores = np.empty((len(features.letters), len(profiles.languages)), np.float32)
    for language, log_probs in enumerate(profiles.gram_logs):
        char_scores = (
            sum(log_probs.take(ngrams) for ngrams in features.grams) / MAX_NGRAM_LENGTH
        )
        scores[:, language] = np.bincount(features.owners, char_scores, len(scores))
    scores[~profiles.uses_script.T[features.scripts]] = -np.inf
    scores[_count_informative_letters(features, profiles) == 0] = 0
    return scores


def _count_informative_letters(
    features: _Spellings, profiles: LanguageProfiles
) -> np.ndarray:
    """Return each word's letter count, or 0 if no language uses its script, since it then provides no evidence."""
    return features.letters * profiles.uses_script.any(axis=0)[features.scripts]


def _identify_batch(
    texts: pa.Array, profiles: LanguageProfiles, switch_penalty: float
) -> pa.StructArray:
    predictions = [UNDETERMINED] * len(texts)
    confidence = np.zeros(len(texts))
    spans = [[]] * len(texts)
    if profiles.languages:
        words = Words.of(texts)
        features = _Spellings.of(words.distinct)
        scores = _score_words(features, profiles).take(words.codes, axis=0)
        labels = viterbi_decode(scores, words.lengths, switch_penalty)
        informative_letters = _count_informative_letters(features, profiles)[
            words.codes
        ]
        total_letters = words.sum_by_text(features.letters)
        offsets = lengths_to_offsets(words.lengths).tolist()
        for row in np.flatnonzero(total_letters).tolist():
            word_slice = slice(offsets[row], offsets[row + 1])
            language, support = _select_dominant_language(
                labels[word_slice], informative_letters[word_slice], scores[word_slice]
            )
            predictions[row], confidence[row] = profiles.languages[language], min(
                1.0, support / total_letters[row]
            )
            spans[row] = _build_spans(
                texts[row].as_py(), labels[word_slice], profiles.languages
            )
    return pa.StructArray.from_arrays(
        [predictions, confidence, pa.array(spans, SPANS_ARROW_TYPE)],
        ["lang", "score", "spans"],
    )


def _select_dominant_language(
    labels: np.ndarray, letter_counts: np.ndarray, scores: np.ndarray
) -> tuple[int, float]:
    """Return the label with the most letters, and its letter count weighted by its posterior probability."""
    letters_per_label = np.bincount(labels, letter_counts)
    language = letters_per_label.argmax()
    log_likelihoods = scores.compress(labels == language, axis=0).sum(
        axis=0, dtype=np.float64
    )
    likelihood_ratios = np.exp(log_likelihoods - log_likelihoods.max())
    return (
        language,
        letters_per_label[language]
        * likelihood_ratios[language]
        / likelihood_ratios.sum(),
    )


def _build_spans(
    text: str, labels: np.ndarray, languages: tuple[str, ...]
) -> list[tuple[int, int, str]]:
    runs = equal_value_slices(labels)
    word_starts = (
        [word.start() for word in re.finditer(WORD_PATTERN, text)]
        if len(runs) > 1
        else []
    )
    offsets = [0, *(word_starts[run.start] for run in runs[1:]), len(text)]
    return [
        (start, end, languages[labels[run.start]])
        for start, end, run in zip(offsets, offsets[1:], runs)
    ]
