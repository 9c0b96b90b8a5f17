from collections import Counter

import pytest

import corpus_pipeline
from aquagrade.llm.frames import stored
from aquagrade.llm.piece_vocabulary import load_vocabulary
from aquagrade.llm.pieces import decode_documents
from tests.llm import brute_force
from tests.llm.building import (
    make_documents_df,
    apply_random_edits,
    junk,
    make_edge_case_rows,
    with_colliding_columns,
)


def run_stages(spark, docs_df, data_dir):
    stage_dfs = []
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            stored(
                stage(spark, stage_dfs[-1] if stage_dfs else docs_df, data_dir), name
            )
        )
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs


def test_each_stage_transforms_previous_stage_output(spark, small_dir, supplied_rows):
    labels = dict(
        spark.read.parquet(f"{small_dir}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    clean_texts = {
        text[-200:]: text
        for doc_id, text, *_ in supplied_rows
        if labels.get(doc_id) and len(text) > 1_500
    }
    texts = list(clean_texts.values())[:6]
    texts += [
        junk(0, 200),
        texts[0].replace("\n", " "),
        apply_random_edits(texts[1], 1, 1),
    ]
    rows = [
        (doc_id, text, "en", "ab"[doc_id == 5]) for doc_id, text in enumerate(texts)
    ]
    *filtered_dfs, mixed_df, encoded_df = run_stages(
        spark, with_colliding_columns(make_documents_df(spark, rows)), small_dir
    )

    ids_by_stage = [sorted(row.doc_id for row in df.collect()) for df in filtered_dfs]
    assert ids_by_stage == [[*range(6), 7, 8], [*range(6), 8], [*range(6)]]
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert copy_counts[5] > 1 and len(copy_counts) < 6
    decoded_rows = decode_documents(encoded_df, load_vocabulary()).collect()
    assert Counter(map(tuple, decoded_rows)) == {
        (doc_id, texts[doc_id]): n for doc_id, n in copy_counts.items()
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_edge_case_rows(spark, small_dir, stage):
    result_rows = stage(
        spark, make_documents_df(spark, make_edge_case_rows()), small_dir
    ).collect()
    if stage is corpus_pipeline.encode_pieces:
        assert Counter(row.doc_id for row in result_rows) == Counter(
            row[0] for row in make_edge_case_rows()
        )
    else:
        assert result_rows and set(map(tuple, result_rows)) <= set(
            make_edge_case_rows()
        )


def test_empty_table(spark, small_dir):
    assert not any(
        df.count() for df in run_stages(spark, make_documents_df(spark, []), small_dir)
    )


def test_pipeline_output_has_no_near_duplicates(spark, small_dir, supplied_rows):
    output_ids = {row.doc_id for row in corpus_pipeline.run(spark, small_dir).collect()}
    components = brute_force.find_near_duplicates(
        [row for row in supplied_rows if row[0] in output_ids], 5, 80
    )
    assert len(output_ids) > len(supplied_rows) / 3 and all(
        doc_id == component_id for doc_id, _, component_id in components
    )
