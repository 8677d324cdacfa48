"""Detect and mask secrets in text.

Regex rules detect well-known formats. A character-level CNN scores every candidate with its
surrounding context and assigns a calibrated probability. Candidates that match no rule are also
reported if they reach a threshold tuned for recall.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.character_network import (
    CONTEXT,
    VALUE,
    CharacterNetwork,
    encode_windows,
    extract_windows,
)
from tillbook.llm.learning import sigmoid
from tillbook.llm.secret_labels import RULE_STRATUM, with_strata
from tillbook.llm.secret_rules import CANDIDATE_KIND, find_candidates
from tillbook.llm.tables import scratch_tables
from tillbook.llm.tasks import (
    Batches,
    map_batches,
    map_groups,
    lengths_to_offsets,
    slice_batches,
    make_text_udf,
)

RESULT_SCHEMA = "array<struct<kind: string, start: long, end: long, value_start: long, probability: double>>"
POSITION_FIELDS = [(name, pa.int64()) for name in ("start", "end", "value_start")]
FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), *POSITION_FIELDS, ("probability", pa.float64())])
)

CALIBRATION_ONE_IN = 4
MIN_EXAMPLES = 10
EXAMPLE_TEXT_COLUMNS = ("before", "value", "after")
FIRST_RATE, AVERAGED_RATE = 0.01, 0.003

# Quantization steps. Weights are summed as integers so the sum is order-independent; logits are binned for counting.
WEIGHT_UNIT, LOGIT_UNIT = 2.0**-24, 2.0**-7


@dataclass(frozen=True)
class SecretModel:
    """A trained network with its Platt scaling coefficients and decision threshold."""

    network: CharacterNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, spans: Iterable[tuple[str, int, int]]) -> np.ndarray:
        """Return the probability that each (text, start, end) span is a secret, as the maximum over its windows."""
        windows = [list(extract_windows(*span)) for span in spans]
        logits = self.network.logits(
            encode_windows([window for group in windows for window in group])
        )
        max_logits = np.maximum.reduceat(
            logits, lengths_to_offsets(list(map(len, windows)))[:-1]
        )
        return sigmoid(self.slope * max_logits.astype(np.float64) + self.intercept)


def fit_secret_model(
    findings: DataFrame,
    recall: float = 0.98,
    shard_size: int = 60_000,
    steps: int = 400,
    seed: int = 0,
) -> SecretModel | None:
    """Fit a model on findings with a ``value``, its ``before`` and ``after`` context, and ``is_secret``.

    Findings are truncated to their first window and deduplicated. Three quarters of the values form the
    training set: network replicas train for ``steps`` steps on shards of up to about ``shard_size``
    findings and are then averaged. Strata within a label (see :func:`with_strata`) are weighted equally,
    so a large one cannot dominate. The held-out quarter is used to calibrate the probabilities and to
    choose a threshold that achieves ``recall`` on each stratum of secrets that the rules miss. If there
    are no such secrets, the threshold is 0.5.

    Findings with a null value or label are dropped, and null context is treated as empty. Returns None
    if either label has too few examples, in which case scans apply only the rules.
    """
    text_exprs = {
        "before": F.right(F.coalesce("before", F.lit("")), F.lit(CONTEXT)),
        "value": F.left("value", F.lit(VALUE)),
        "after": F.left(
            F.concat_ws("", F.substring("value", VALUE + 1, CONTEXT), "after"),
            F.lit(CONTEXT),
        ),
        "stratum": F.coalesce("stratum", F.lit("")),
    }
    labelled_df = with_strata(findings).dropna(subset=["value", "is_secret"])
    examples = labelled_df.select(
        "is_secret",
        *(F.make_valid_utf8(expr).alias(c) for c, expr in text_exprs.items()),
    )
    holdout_filter = F.crc32("value") % CALIBRATION_ONE_IN == 0
    with scratch_tables(findings.sparkSession, "findings") as materialize:
        examples = materialize(examples.distinct())
        sizes = (
            examples.groupBy(holdout_filter, "is_secret", "stratum").count().collect()
        )
        split_label_counts = Counter()
        for is_held_out, label, _, count in sizes:
            split_label_counts[is_held_out, label] += count
        if (
            len(split_label_counts) < 4
            or min(split_label_counts.values()) < MIN_EXAMPLES
        ):
            return None
        training_sizes = {
            (label, stratum): count
            for is_held_out, label, stratum, count in sizes
            if not is_held_out
        }
        network = _train(
            examples.filter(~holdout_filter), training_sizes, shard_size, steps, seed
        )
        labels, strata, logits, counts = _logit_counts(
            examples.filter(holdout_filter), network
        )

    slope, intercept = fit_platt_scaling(logits, labels, counts)
    probabilities = sigmoid(slope * logits + intercept)
    non_rule_masks = [
        labels & (strata == stratum) for stratum in set(strata[labels]) - {RULE_STRATUM}
    ]
    thresholds = [
        recall_threshold(probabilities[mask], recall, counts[mask])
        for mask in non_rule_masks
    ]
    return SecretModel(network, slope, intercept, min(thresholds, default=0.5))


def scan_secrets(docs: DataFrame, model: SecretModel | None) -> DataFrame:
    """Add ``secrets``: each finding in ``text``, with ``kind``, ``start``, ``end``, ``value_start``, ``probability``.

    Findings are sorted by start and may overlap. Offsets are in code points and end-exclusive. Rule
    matches are reported regardless of probability; findings added by the network have kind ``model``.
    For an assignment, ``start`` points to the name and ``value_start`` to the secret itself.
    Null or empty text has no findings. Each row is scanned independently on its full text. All rows
    and columns are preserved, except that an existing ``secrets`` column is replaced.
    """
    scan_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(_scan_texts(texts, model), FINDINGS_ARROW_TYPE),
        RESULT_SCHEMA,
    )
    return docs.withColumn("secrets", scan_udf("text"))


def mask_secrets(
    docs: DataFrame, model: SecretModel | None, mask: str = "[SECRET]"
) -> DataFrame:
    """Add ``masked_text``: the text with each :func:`scan_secrets` finding masked, or null if there are none.

    The name in an assignment is preserved, and overlapping values are merged into a single mask.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        results = enumerate(_scan_texts(texts, model))
        return pa.array(
            [
                _mask_text(texts[row].as_py(), findings, mask) if findings else None
                for row, findings in results
            ],
            pa.string(),
        )

    return docs.withColumn(
        "masked_text", make_text_udf(docs.sparkSession, mask_batch, "string")("text")
    )


def fit_platt_scaling(
    logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | int = 1
) -> tuple[float, float]:
    """Fit the slope and intercept that calibrate the logits against the labels (Platt, 1999).

    ``counts`` is the number of examples per logit. Targets are smoothed away from 0 and 1, so the fit
    stays finite when the classes are perfectly separable.
    """
    positives = (counts * labels).sum()
    negatives = (counts * ~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.stack([logits, np.ones_like(logits)], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(features @ coefficients)
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(
            hessian, features.T @ (counts * (predicted - targets))
        )
    return float(coefficients[0]), float(coefficients[1])


def recall_threshold(
    probabilities: np.ndarray, recall: float, counts: np.ndarray | int = 1
) -> float:
    """Return a decision threshold of 0.5, lowered as needed to achieve ``recall`` on similarly distributed secrets.

    ``counts`` is the number of secrets per probability.
    """
    order = np.argsort(probabilities)
    cumulative_counts = np.cumsum(np.broadcast_to(counts, order.shape)[order])
    max_false_negatives = max(
        0, math.floor((1 - recall) * (cumulative_counts[-1] + 1)) - 1
    )
    return min(
        0.5,
        float(
            probabilities[order][
                np.searchsorted(cumulative_counts, max_false_negatives, side="right")
            ]
        ),
    )


def _train(
    examples: DataFrame,
    stratum_sizes: Mapping[tuple[bool, str], int],
    shard_size: int,
    steps: int,
    seed: int,
) -> CharacterNetwork:
    """Train on all examples. ``stratum_sizes`` gives the example count for each (label, stratum).

    Each stratum is hashed into buckets of bounded size, and every shard gets one bucket per stratum.
    Buckets of smaller strata are therefore replicated across several shards.
    """
    num_buckets = {
        key: math.ceil(size * len(stratum_sizes) / shard_size)
        for key, size in stratum_sizes.items()
    }
    num_shards = max(num_buckets.values())
    strata_df = examples.sparkSession.range(1).select(
        F.stack(
            F.lit(len(num_buckets)),
            *(F.lit(x) for key, count in num_buckets.items() for x in (*key, count)),
        )
    )
    bucket = F.pmod(F.xxhash64(*EXAMPLE_TEXT_COLUMNS, F.lit(seed)), "parts")
    sharded_df = examples.join(
        F.broadcast(strata_df.toDF("is_secret", "stratum", "parts")),
        ["is_secret", "stratum"],
    ).select(
        *examples.columns,
        F.explode(F.sequence(bucket, F.lit(num_shards - 1), "parts")).alias("shard"),
    )
    # Averaging only works if replicas stay close, so warm-start them from one network with a low learning rate.
    base_network = _train_and_average_replicas(
        sharded_df.filter("shard = 0"),
        CharacterNetwork.untrained(seed),
        steps,
        FIRST_RATE,
        seed,
    )
    return (
        base_network
        if num_shards == 1
        else _train_and_average_replicas(
            sharded_df, base_network, steps, AVERAGED_RATE, seed
        )
    )


def _train_and_average_replicas(
    sharded_df: DataFrame,
    base_network: CharacterNetwork,
    steps: int,
    learning_rate: float,
    seed: int,
) -> CharacterNetwork:
    def train_replica(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(name, "ascending") for name in shard.column_names])
        labels = shard["is_secret"].to_numpy()
        strata = shard["stratum"].to_numpy()
        weights = base_network.trained(
            _encode_examples(shard), labels, strata, steps, learning_rate, seed
        ).weights
        return pa.table(
            {
                "place": np.arange(len(weights)),
                "units": np.rint(weights / WEIGHT_UNIT).astype(np.int64),
            }
        )

    weights_df = map_groups(
        sharded_df, ["shard"], train_replica, "place long, units long"
    )
    means = sorted(
        weights_df.groupBy("place")
        .agg(F.sum("units") / F.count("*") * WEIGHT_UNIT)
        .collect()
    )
    return (
        CharacterNetwork(np.array([mean for _, mean in means], np.float32))
        if means
        else base_network
    )


def _logit_counts(
    examples: DataFrame, network: CharacterNetwork
) -> tuple[np.ndarray, ...]:
    """Return a histogram as (labels, strata, logits, counts). Logits are rounded down, which cannot reduce recall."""

    def score_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "value"):
            logits = (
                np.floor(
                    network.logits(_encode_examples(batch)).astype(np.float64)
                    / LOGIT_UNIT
                )
                * LOGIT_UNIT
            )
            yield batch.select(["is_secret", "stratum"]).append_column(
                "logit", pa.array(logits)
            )

    scored_df = map_batches(
        examples, score_batches, "is_secret boolean, stratum string, logit double"
    )
    return tuple(
        map(
            np.array,
            zip(*sorted(scored_df.groupBy(*scored_df.columns).count().collect())),
        )
    )


def _encode_examples(examples: pa.Table | pa.RecordBatch) -> np.ndarray:
    texts = zip(*(examples[name].to_pylist() for name in EXAMPLE_TEXT_COLUMNS))
    spans = (
        (before + value + after, len(before), len(before + value))
        for before, value, after in texts
    )
    return encode_windows([next(extract_windows(*span)) for span in spans])


def _scan_texts(texts: pa.Array, model: SecretModel | None) -> list[list[tuple]]:
    candidates = [
        (row, text, span)
        for row, text, spans in find_candidates(texts)
        for span in spans
    ]
    probabilities = [None] * len(candidates)
    if model and candidates:
        probabilities = model.probabilities(
            (text, span.value_start, span.end) for _, text, span in candidates
        ).tolist()
    findings = [[] for _ in range(len(texts))]
    for (row, _, span), probability in zip(candidates, probabilities):
        if span.kind != CANDIDATE_KIND or (model and probability >= model.threshold):
            findings[row].append((*span, probability))
    return findings


def _mask_text(text: str, findings: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (value_start, end) for _, _, end, value_start, _ in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
