import pytest

import corpus_pipeline
from tests.compare import collect_rows
from tests.llm.test_near_duplicates import brute_force
from tests.llm.test_packing import validate_sequence_sizes
from tests.llm.texts import EDGE_CASE_TEXTS, words_of
from tokentrail.llm import queries
from tokentrail.llm.minhash import SimilarityConfig


def run_stages_separately(spark, docs, data_dir, output_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = results[name] = spark.read.parquet(f"{output_dir}/{name}")
    return results


def collect_doc_ids(df):
    return {doc_id for (doc_id,) in collect_rows(df, "doc_id")}


@pytest.fixture(scope="module")
def stages(spark, small_dir, tmp_path_factory):
    docs = queries.read_documents(spark, small_dir)
    return run_stages_separately(
        spark, docs, small_dir, tmp_path_factory.mktemp("stages")
    )


def test_each_filter_drops_only_targeted_documents(
    spark, small_dir, sample_texts, stages
):
    labels_df = spark.read.parquet(f"{small_dir}/labels.parquet")
    passed_toxicity = collect_doc_ids(stages["toxicity"])
    passed_quality = collect_doc_ids(stages["quality"])
    toxic = collect_doc_ids(labels_df.where("toxic = 1"))
    non_toxic = collect_doc_ids(labels_df.where("toxic = 0"))
    assert len(toxic & passed_toxicity) <= 0.1 * len(toxic) and len(
        non_toxic - passed_toxicity
    ) <= 0.01 * len(non_toxic)

    high_quality = collect_doc_ids(labels_df.where("quality = 1")) & passed_toxicity
    assert {
        doc_id for doc_id in high_quality if len(words_of(sample_texts[doc_id])) >= 50
    } <= passed_quality
    assert passed_quality <= passed_toxicity and not passed_quality & collect_doc_ids(
        labels_df.where("quality = 0")
    )

    clusters = brute_force(
        {doc_id: sample_texts[doc_id] for doc_id in passed_quality}, SimilarityConfig()
    )
    assert (
        collect_doc_ids(stages["near_duplicates"])
        == {min_id for _, _, min_id, _ in clusters}
        != passed_quality
    )


def test_final_stage_packs_all_remaining_documents(spark, small_dir, stages):
    *filtered_dfs, packed_df = stages.values()
    assert all(
        df.dtypes == queries.read_documents(spark, small_dir).dtypes
        for df in filtered_dfs
    )
    assert collect_doc_ids(packed_df) == collect_doc_ids(filtered_dfs[-1])
    validate_sequence_sizes(packed_df, 2048)


def test_handles_edge_cases_and_preserves_extra_columns(
    spark, corpus, small_dir, stages, tmp_path
):
    valid_texts = [
        text
        for (text,) in collect_rows(stages["near_duplicates"].orderBy("doc_id"), "text")
    ]
    texts = [
        valid_texts[0],
        valid_texts[0],
        valid_texts[0],
        valid_texts[1],
        "spam " * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    docs = corpus(texts, [4, 4, 9, None, *range(10, len(texts) + 6)])
    results = run_stages_separately(spark, docs, small_dir, tmp_path)
    assert results["near_duplicates"].count() == 2
    assert results["near_duplicates"].exceptAll(docs).isEmpty()
    assert collect_doc_ids(results["packing"]) == {4, None}


def test_handles_empty_tables(spark, tiny_dir, stages, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        spark.read.parquet(f"{tiny_dir}/{name}").limit(0).write.parquet(
            f"{tmp_path}/{name}"
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.dtypes == stages["packing"].dtypes and packed_df.isEmpty()
