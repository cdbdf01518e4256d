"""Each pipeline stage removes exactly the test rows it is meant to filter out."""

from collections import Counter

from pyspark.sql.functions import expr

import corpus_pipeline
from starledger.sources.scratch import materialize
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.llm.test_toxicity import make_document_text

# Synthetic benchmark item.
BENCHMARK_ITEM = "how many moons does the seventh planet have according to the atlas"


def write_corpus(spark, output_dir, rows, labels):
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "source", expr("string(doc_id % 3)")
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_produces_expected_rows_and_preserves_columns(spark, tmp_path):
    rows = [(n, make_document_text(n)) for n in range(120)] + make_edge_case_rows()
    rows += [
        (301, make_document_text(1)),
        (302, f"{make_document_text(2)} more"),
        (303, f"{generate_text(3, 50)} {BENCHMARK_ITEM}"),
    ]
    rows += [(None, make_document_text(400)), (None, BENCHMARK_ITEM)]
    documents_df = write_corpus(
        spark, tmp_path, rows, [(n, int(n % 4 == 0)) for n in range(100)]
    )
    columns = documents_df.columns
    id_counts = [Counter(doc_id for doc_id, _ in rows)]
    for _, run_stage in corpus_pipeline.STAGES:
        assert documents_df.columns == columns
        documents_df = materialize(run_stage(spark, documents_df, str(tmp_path)))
        id_counts.append(
            Counter(doc_id for (doc_id,) in collect_sorted_rows(documents_df, "doc_id"))
        )

    original, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts
    assert original - non_toxic == Counter([*range(0, 120, 4), None])
    assert non_toxic - deduplicated == Counter([301, 302, 1003, 1004, 1005])
    assert deduplicated - decontaminated == Counter([303, None])
    assert mixed.keys() < decontaminated.keys() and max(mixed.values()) == 3
    assert (
        sharded == mixed
        and documents_df.select("shard", "slot").distinct().count() == mixed.total()
    )


def test_empty_tables_produce_no_shards(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "shard", "slot"
        )
        == []
    )
