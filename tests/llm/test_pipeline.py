"""End-to-end pipeline tests on sample documents with injected edge cases. The password is fake."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_rows, read_sample_rows
from tillbook.sources.storage import store_table


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    samples = [
        tuple(doc.values())
        for doc in read_sample_rows(data_dir, "documents", "sf0.001")
    ]
    longest = max(samples, key=lambda row: len(row[1]))
    text_with_secret = longest[1][:300] + " password: made-up-123 and so on"
    injected_rows = [
        (1000, longest[1].upper()[:10] + longest[1][10:] + " the end", "en", "src0"),
        (1001, text_with_secret, None, None, len(text_with_secret)),
        (1002, longest[1][900:1500] + " 4000400040004000", "en", None),
        *enumerate(EDGE_CASE_TEXTS, 2000),
        samples[0],
    ]
    # Deliberately corrupt one text with an invalid UTF-8 byte.
    corrupted_text = F.expr("if(doc_id = 1002, string(binary(text) || X'FF'), text)")
    docs_df = input_df = documents(spark, [*samples, *injected_rows]).withColumn(
        "text", corrupted_text
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = store_table(stage(spark, docs_df, "unused"), str(tmp_path), name)
        results.append(collect_rows(docs_df.filter("doc_id <> 1002")))
    filtered, deduped, cleaned, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in results
    )

    assert (
        not filtered.keys() & {2000, 2001, 2002, 2005}
        and sum(row[0] in filtered for row in samples) >= 196
    )
    assert filtered[samples[0][0]] == 2 and 1000 in filtered
    assert (
        deduped <= filtered
        and set(deduped.values()) == {1}
        and 1000 not in deduped
        and len(deduped) > 160
    )

    before, after = ({row["doc_id"]: row for row in rows} for rows in results[1:3])
    assert cleaned == deduped and after[1001]["text"] == text_with_secret.replace(
        "made-up-123", "[SECRET]"
    )
    assert (
        after[1001]["n_chars"] == len(after[1001]["text"])
        and after[1001]["lang"] == longest[2]
    )
    assert all(
        row == before[doc_id]
        for doc_id, row in after.items()
        if "[SECRET]" not in row["text"]
    )

    assert set(mixed.values()) == {1, 2} and all(
        row == after[row["doc_id"]] for row in results[3]
    )
    assert (
        Counter(piece["doc_id"] for piece in results[4] if piece["start"] == 0) == mixed
    )
    assert not docs_df.filter("doc_id = 1002").isEmpty()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
