"""A word-level gated recurrent language model, trained on the full corpus to score full documents.

Tokens are words with A-Z lowercased, plus an end token. The network predicts the most frequent
words directly. The rest are hashed into an equal number of groups, which the network treats as
tokens. A word's probability within its group is proportional to its smoothed corpus count, so
probabilities sum to one over the full vocabulary plus one unseen word per group.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded head of frequent words
is broadcast, which also keeps hot keys out of the join that looks up counts for the tail.
"""

import math
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.learning import Adam
from tillbook.llm.recurrent import END, RecurrentNetwork
from tillbook.llm.tables import scratch_tables
from tillbook.llm.tasks import (
    Batches,
    map_batches,
    lengths_to_offsets,
    batch_by_size,
    slice_batches,
)
from tillbook.llm.words import Words, split_words
from tillbook.sources.storage import materialize

# Token id of the most frequent word. The other directly predicted words follow, then the hash groups.
FIRST_WORD_ID = END + 1

# Sentinel for the end token in the counts table. Real words are never empty.
END_WORD = ""

MAX_HEAD_WORD_LENGTH = 64
COUNTING_BUFFER_WORDS = 1 << 20
SCORING_BUFFER_TOKENS = 6_000_000
MIN_UPDATES_PER_BATCH = 48

# Per-row overhead, in tokens, when sizing the scoring buffer.
ROW_OVERHEAD = 64

PARTIAL_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, group_log double, listed_log double, rare_log double, tail array<string>,"
    " network_log double"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Model size and training hyperparameters.

    The network has ``hidden`` units and predicts ``listed_words`` words, plus an equal number of hash
    groups for the rest, in ``classes`` classes. Counts for at most ``head_words`` words are broadcast;
    this limit does not affect results as long as it is well above ``listed_words``. The defaults are
    small so that training and scoring together take a few microseconds per token on one core.

    Training runs for one epoch, with documents split into phases in proportion to ``phase_shares``.
    In each phase, every partition trains its own replica on at most ``lanes`` parallel sequences, with
    backpropagation truncated to ``window`` tokens, and the replicas' weights are averaged.
    The first phases are short because replicas diverge most early in training.
    """

    hidden: int = 16
    listed_words: int = 1024
    classes: int = 24
    head_words: int = 1 << 18
    smoothing: float = 0.1
    phase_shares: Sequence[int] = (1, 4, 27)
    lanes: int = 512
    window: int = 16
    learning_rate: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent words by descending count, smoothed counts per hash group, and corpus totals."""

    words: pa.Array
    counts: np.ndarray
    listed: int
    group_masses: np.ndarray
    documents: int
    tokens: int
    distinct: int
    smoothing: float

    @property
    def total_mass(self) -> float:
        return self.tokens + self.smoothing * (self.distinct + 1)

    @property
    def frequencies(self) -> np.ndarray:
        """The smoothed count for each token id."""
        listed_counts = self.counts[: self.listed] + self.smoothing
        return np.concatenate(
            [[self.documents + self.smoothing], listed_counts, self.group_masses]
        )

    def ranks(self, words: pa.Array, top_k: int | None = None) -> np.ndarray:
        """Return each word's rank among the first ``top_k`` head words, or the head size if it is not found."""
        return (
            pc.index_in(words, self.words[:top_k].cast(words.type))
            .fill_null(len(self.words))
            .to_numpy()
        )

    def ids(self, words: pa.Array, ranks: np.ndarray) -> np.ndarray:
        """Map words to token ids, given their frequency ranks."""
        indices = ranks.copy()
        is_rare = ranks >= self.listed
        indices[is_rare] = self.listed + _hash_words_to_groups(
            words.filter(is_rare), len(self.group_masses)
        )
        return indices + FIRST_WORD_ID


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model. ``counts`` holds ``word`` and ``count`` for the full vocabulary."""

    counts: DataFrame
    head: Broadcast[HeadVocabulary]
    network: RecurrentNetwork


def fit_language_model(
    docs: DataFrame, config: LanguageModelConfig = LanguageModelConfig()
) -> LanguageModel:
    """Train a language model on the ``text`` column.

    Null texts are treated as empty, duplicate rows are counted each time, and other columns are ignored.
    Empty input produces a model with an empty vocabulary.
    """
    texts = docs.select("text")
    partial_counts = map_batches(texts, _count_words, "word string, count long")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    head = _collect_head_vocabulary(counts, config)
    broadcast_head = docs.sparkSession.sparkContext.broadcast(head)

    network = RecurrentNetwork.untrained(
        head.frequencies, config.classes, config.hidden, config.seed
    )
    bucket = F.pmod(
        F.xxhash64("text", F.lit(config.seed)), F.lit(sum(config.phase_shares))
    )
    for start, end in pairwise(accumulate(config.phase_shares, initial=0)):
        network = _train_phase(
            texts.filter(bucket.isin(*range(start, end))),
            broadcast_head,
            network,
            config,
        )
    return LanguageModel(counts, broadcast_head, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute ``score``, the log10 probability of the full text, for each row of ``doc_id`` and ``text``.

    ``base_score`` is the smoothed unigram baseline. ``n_tokens`` includes the end token, ``n_known``
    counts the tokens seen in training, and ``train_tokens`` is the size of the training corpus. Use
    ``perplexity`` to compare texts of different lengths.

    A null or empty text is scored as just the end token. Rows are scored independently, including those
    with null or duplicate ids. Other columns are ignored, and empty input produces empty output.
    """
    broadcast_head = model.head
    network = model.network
    head = model.head.value

    def score_partition(batches: Batches) -> Batches:
        encoded = (
            _encode_with_head_vocabulary(batch, broadcast_head.value)
            for batch in slice_batches(batches, "text")
        )
        for buffer in batch_by_size(
            encoded,
            lambda part: ROW_OVERHEAD * len(part[0]) + len(part[1]),
            SCORING_BUFFER_TOKENS,
        ):
            rows, ids = pa.concat_batches([rows for rows, _ in buffer]), np.concatenate(
                [ids for _, ids in buffer]
            )
            log_likelihoods = network.log_likelihoods(ids, rows["n_tokens"].to_numpy())
            yield rows.append_column(
                "network_log", pa.array(log_likelihoods / math.log(10))
            )

    partial_scores = map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        score_partition,
        PARTIAL_SCORE_SCHEMA,
    )
    with scratch_tables(docs.sparkSession, "scores") as store:
        partial_scores = store(
            partial_scores.withColumn("row", F.monotonically_increasing_id())
        )
        tail_scores = (
            partial_scores.select("row", F.explode("tail").alias("word"))
            .join(model.counts, "word", "left")
            .groupBy("row")
            .agg(
                F.sum(F.log10(F.zeroifnull("count") + head.smoothing)).alias(
                    "tail_log"
                ),
                F.count_if(F.isnull("count")).alias("n_unknown"),
            )
        )
        rare_log = F.col("rare_log") + F.zeroifnull("tail_log")
        scores = partial_scores.join(tail_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (
                F.col("n_tokens") - F.zeroifnull("n_unknown") - int(not head.documents)
            ).alias("n_known"),
            F.lit(head.tokens).cast("long").alias("train_tokens"),
            (
                F.col("listed_log")
                + rare_log
                - F.col("n_tokens") * math.log10(head.total_mass)
            ).alias("base_score"),
            (F.col("network_log") + rare_log - F.col("group_log")).alias("score"),
        )
        return materialize(
            scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
        )


def _count_words(batches: Batches) -> Batches:
    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        words = Words.of(batch["text"])
        vocabulary = pa.chunked_array([words.distinct.cast(pa.string()), [END_WORD]])
        return pa.table(
            {
                "word": vocabulary,
                "count": np.append(np.bincount(words.codes), len(batch)),
            }
        )

    for buffer in batch_by_size(
        map(count_batch, slice_batches(batches, "text")), len, COUNTING_BUFFER_WORDS
    ):
        totals = (
            pa.concat_tables(buffer)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _collect_head_vocabulary(
    counts: DataFrame, config: LanguageModelConfig
) -> HeadVocabulary:
    """Collect words from the highest log-frequency bins, taking as many whole bins as fit in the head.

    64-bit counts fall into at most 512 bins, so both the histogram and the words collected are bounded.
    """
    frequency_bin = F.floor(F.log2("count") * 8).alias("level")
    end_token_count = F.when(F.col("word") == END_WORD, F.col("count")).otherwise(0)
    histogram = counts.groupBy(frequency_bin).agg(
        F.count("*").alias("distinct"),
        F.sum("count").alias("tokens"),
        F.sum(end_token_count).alias("documents"),
    )
    histogram = sorted(histogram.collect(), reverse=True)
    cumulative_sizes = accumulate(row.distinct for row in histogram)
    cutoff_bin = next(
        (
            row.level
            for row, size in zip(histogram, cumulative_sizes)
            if size > config.head_words
        ),
        -1,
    )
    head = counts.filter(
        (frequency_bin > cutoff_bin)
        & F.octet_length("word").between(1, MAX_HEAD_WORD_LENGTH)
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])
    listed_words = head[: config.listed_words]
    return HeadVocabulary(
        words=head["word"].combine_chunks(),
        counts=head["count"].to_numpy(),
        listed=len(listed_words),
        group_masses=_compute_group_counts(counts, listed_words, config.smoothing),
        smoothing=config.smoothing,
        **{
            name: sum(row[name] for row in histogram)
            for name in ("documents", "tokens", "distinct")
        },
    )


def _compute_group_counts(
    counts: DataFrame, listed_words: pa.Table, smoothing: float
) -> np.ndarray:
    """Return each hash group's smoothed count, excluding ``listed_words`` and including one unseen word."""
    num_groups = max(1, len(listed_words))
    group = F.crc32(F.col("word").cast("binary")) % num_groups
    totals = (
        counts.filter(F.col("word") != END_WORD)
        .groupBy(group)
        .agg(F.sum("count"), F.count("*"))
    )
    token_counts, distinct_counts = np.zeros((2, num_groups), np.int64)
    for group_id, *sums in totals.collect():
        token_counts[group_id], distinct_counts[group_id] = sums
    listed_groups = _hash_words_to_groups(
        listed_words["word"].combine_chunks(), num_groups
    )
    np.subtract.at(token_counts, listed_groups, listed_words["count"].to_numpy())
    np.subtract.at(distinct_counts, listed_groups, 1)
    return token_counts + smoothing * (distinct_counts + 1)


def _hash_words_to_groups(words: pa.Array, num_groups: int) -> np.ndarray:
    """Assign each word to a group by the CRC-32 of its bytes, matching Spark's ``crc32``."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
    )
    return (hashes % num_groups).take(encoded.indices.to_numpy())


def _add_end_tokens(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Insert an end token after each text in the concatenated token ids."""
    return np.insert(ids, np.cumsum(lengths), END)


def _train_phase(
    texts: DataFrame,
    broadcast_head: Broadcast[HeadVocabulary],
    network: RecurrentNetwork,
    config: LanguageModelConfig,
) -> RecurrentNetwork:
    """Train a replica of the network on each partition, then average the replicas weighted by token count."""

    def train_partition(batches: Batches) -> Batches:
        head = broadcast_head.value
        replica = network.with_weights(network.weights.copy())
        num_tokens = 0
        optimizer = Adam(replica.weights, config.learning_rate)
        for batch in slice_batches(batches, "text"):
            words, lengths = split_words(batch["text"])
            ids = _add_end_tokens(
                head.ids(words, head.ranks(words, head.listed)), lengths
            )
            num_sequences = min(
                config.lanes,
                math.ceil(len(ids) / (config.window * MIN_UPDATES_PER_BATCH)),
            )
            replica.train(ids, optimizer, num_sequences, config.window)
            num_tokens += len(ids)
        if num_tokens:
            indices = np.arange(len(replica.weights))
            yield pa.record_batch(
                {
                    "place": indices,
                    "weight": replica.weights,
                    "tokens": np.full_like(indices, num_tokens),
                }
            )

    averaged = (
        map_batches(texts, train_partition, "place long, weight float, tokens long")
        .groupBy("place")
        .agg(F.expr("sum(double(weight) * tokens) / sum(tokens) AS weight"))
        .toArrow()
        .sort_by("place")
    )
    return (
        network.with_weights(averaged["weight"].to_numpy().astype(np.float32))
        if len(averaged)
        else network
    )


def _encode_with_head_vocabulary(
    batch: pa.RecordBatch, head: HeadVocabulary
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each text's log-count sums from the head vocabulary and its tail words, plus the token ids."""
    words, lengths = split_words(batch["text"])
    ranks = head.ranks(words)
    offsets = lengths_to_offsets(lengths)
    ids = head.ids(words, ranks)

    def sum_by_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.append(values, 0), offsets[:-1]) * (lengths > 0)

    log_counts = np.append(np.log10(head.counts + head.smoothing), 0).take(ranks)
    is_rare = ranks >= head.listed
    rare_log = sum_by_text(log_counts * is_rare)
    tail_indices = np.flatnonzero(ranks == len(head.words))
    columns = {
        # Copy the doc ids so they do not keep the input batch's texts in memory.
        "doc_id": pa.concat_arrays([batch["doc_id"]]),
        "n_tokens": lengths + 1,
        "group_log": sum_by_text(np.log10(head.frequencies).take(ids) * is_rare),
        "listed_log": sum_by_text(log_counts)
        - rare_log
        + math.log10(head.documents + head.smoothing),
        "rare_log": rare_log,
        "tail": pa.ListArray.from_arrays(
            np.searchsorted(tail_indices, offsets),
            words.take(tail_indices).cast(pa.string()),
        ),
    }
    return pa.record_batch(columns), _add_end_tokens(ids, lengths)
