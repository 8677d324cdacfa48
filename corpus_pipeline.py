"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.language_id import fit_language_profiles, identify_languages
from tillbook.llm.minhash import MinHashConfig, drop_near_duplicates
from tillbook.llm.mixing import sample_mixture
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import (
    DEFAULT_MIXTURE_CONFIG,
    read_corpus_table,
    get_default_tokenizer_file,
)
from tillbook.llm.secret_labels import bootstrap_findings
from tillbook.llm.secret_scan import fit_secret_model, mask_secrets
from tillbook.sources.storage import make_unique_path, store_table

# Keeps documents that quote another language, but drops those split evenly between two languages.
MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or no dominant language.

    Language profiles are fitted on the input's ``lang`` labels, so all documents are dropped if
    none is labelled. A null ``lang`` is filled with the detected language.
    """
    identified_df = identify_languages(_wrap_rows(docs), fit_language_profiles(docs))
    return identified_df.withColumn(
        "row", F.col("row").withField("lang", F.coalesce("row.lang", "language.lang"))
    ).select(
        F.inline(F.when(F.col("language.score") >= MIN_LANGUAGE_SCORE, F.array("row")))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 80% on five-word shingles), keeping the smallest id per group."""
    return drop_near_duplicates(docs, MinHashConfig(percent=80))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update ``n_chars``. No rows are dropped, and documents without secrets are unchanged."""
    scanned_df = mask_secrets(
        _wrap_rows(docs), fit_secret_model(bootstrap_findings(docs))
    )
    masked_row = F.col("row").withField("text", F.col("masked_text"))
    if "n_chars" in docs.columns:
        masked_row = masked_row.withField(
            "n_chars", F.length("masked_text").cast(docs.schema["n_chars"].dataType)
        )
    return scanned_df.select(
        F.inline(
            F.array(F.when(F.isnull("masked_text"), F.col("row")).otherwise(masked_row))
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the default source mixture, shuffled within each shard. A document sampled twice yields two rows."""
    return sample_mixture(docs, DEFAULT_MIXTURE_CONFIG).rows(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents, including repeats, and return their chunks with token ids and sequence positions."""
    return pack_documents(docs, get_default_tokenizer_file()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("secret_scan", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to shared storage and reading it back."""
    output_dir = make_unique_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), output_dir, name)
    return docs


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct to avoid collisions with operator columns."""
    return docs.select("text", F.struct("*").alias("row"))
