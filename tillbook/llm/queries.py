"""Queries that run the corpus operators with preset configurations on the full tables in a folder."""

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.embedding_dedup import (
    EmbeddingDedupConfig,
    embedding_duplicate_groups,
)
from tillbook.llm.language_id import fit_language_profiles, identify_languages
from tillbook.llm.language_model import fit_language_model, score_documents
from tillbook.llm.minhash import MinHashConfig, near_duplicate_groups
from tillbook.llm.mixing import MixtureConfig, sample_mixture
from tillbook.llm.packing import pack_documents
from tillbook.llm.secret_labels import bootstrap_findings
from tillbook.llm.secret_rules import RULES
from tillbook.llm.secret_scan import fit_secret_model, scan_secrets
from tillbook.llm.sharding import ShardTable, write_shards
from tillbook.llm.top_k import quantize, top_k_search
from tillbook.llm.warc import extract_pages, read_archives, write_archives
from tillbook.llm.words import is_held_out
from tillbook.sources.storage import join_path, get_hadoop_fs_and_path, make_unique_path

DEFAULT_MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), volume=1.5, max_passes=2)
SHARD_NAMES = tuple(f"shard-{number:03d}" for number in range(32))
TOKENIZER_NAME = "byte_bpe_50k.json"

MIN_PARTITION_BYTES = 2 << 20
ROW_GROUP_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning for parallelism if it is a single small file that Spark cannot split."""
    path = join_path(folder, f"{name}.parquet")
    df = spark.read.parquet(path)
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    if (
        status.isFile()
        and 2 * MIN_PARTITION_BYTES <= status.getLen() <= ROW_GROUP_BYTES
    ):
        num_partitions = min(
            spark.sparkContext.defaultParallelism,
            status.getLen() // MIN_PARTITION_BYTES,
        )
        return df.repartition(num_partitions, df.columns[0]).sortWithinPartitions(
            df.columns[0]
        )
    return df


def get_default_tokenizer_file(folder: str | None = None) -> str:
    """Return the tokenizer path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_NAME}")
    return os.path.join(folder, TOKENIZER_NAME)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a language model trained on 90% of the documents."""
    docs = read_corpus_table(spark, folder, "documents")
    scores = score_documents(docs, fit_language_model(docs.filter(~is_held_out(10))))
    return scores.select(
        "doc_id", is_held_out(10).alias("held_out"), *scores.drop("doc_id").columns
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count and shard positions in the default mixture."""
    return sample_mixture(
        read_corpus_table(spark, folder, "documents"), DEFAULT_MIXTURE_CONFIG
    ).usage()


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with a cosine similarity of at least 0.93."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, folder, "embeddings"),
        EmbeddingDedupConfig(threshold=0.93),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and language spans using profiles trained on 80% of the documents."""
    docs = read_corpus_table(spark, folder, "documents")
    profiles = fit_language_profiles(docs.filter(~is_held_out(5)))
    return identify_languages(docs.select("doc_id", "text"), profiles).select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.spans",
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Scan each document for secrets, returning per-rule counts, a digest of rule-based findings and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    return scan_secrets(docs, fit_secret_model(bootstrap_findings(docs))).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th vector by quantized inner product, excluding self-matches."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"), scale=256)
    return top_k_search(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives in shared storage, then read the records back."""
    archive_path = make_unique_path(spark, "archives")
    write_archives(
        read_corpus_table(spark, folder, "pages"), archive_path, datetime.now(UTC)
    )
    return extract_pages(read_archives(spark, archive_path)).drop("url", "payload")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to shards in shared storage and return each stored document's slot and shard."""
    docs = read_corpus_table(spark, folder, "documents")
    sharded_docs = write_shards(
        docs, ShardTable.fill(SHARD_NAMES), make_unique_path(spark, "shards")
    )
    return sharded_docs.select(
        "doc_id",
        "slot",
        "shard",
        F.octet_length("text").cast("long").alias("text_bytes"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens, returning each piece's position and token id checksum."""
    pieces = pack_documents(
        read_corpus_table(spark, folder, "documents"), get_default_tokenizer_file()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents, linking pairs whose five-word shingle sets have a Jaccard similarity of at least 85%."""
    return near_duplicate_groups(
        read_corpus_table(spark, folder, "documents"), MinHashConfig(percent=85)
    )
