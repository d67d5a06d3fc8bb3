"""Test each pipeline stage on a synthetic corpus seeded with each type of defect."""

from collections import Counter

import corpus_pipeline
from docketry.llm.corpus import read_corpus, checkpoint_table
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus,
    replace_words,
    junk,
    prose,
    table,
)

LANGUAGES = ["en"] * 7 + ["de", "fr", "es"]
ITEM = prose("item", 30)


def write_tables(spark, data_dir, docs, labels, items) -> str:
    make_corpus(spark, docs).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, prose(doc_id, 100, lang), lang)
        for doc_id, lang in enumerate(LANGUAGES * 30)
    ]
    junk_rows = [(doc_id, junk(doc_id, 100), "en") for doc_id in range(300, 360)]
    injected_rows = [
        (400, clean_rows[0][1], "en"),
        (401, replace_words(clean_rows[1][1], 1, 0), "en"),
        (402, f"{prose('x', 90)} {ITEM}"),
    ]
    labels = [(doc_id, int(doc_id < 300), 0) for doc_id in range(360) if doc_id % 3]
    edge_case_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9004]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean_rows + junk_rows + injected_rows + edge_case_rows,
        labels,
        [(1, ITEM)],
    )

    docs_df, ids_by_stage = read_corpus(spark, data_dir), []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs_df.dtypes == make_corpus(spark, []).dtypes
        docs_df = checkpoint_table(stage(spark, docs_df, data_dir))
        ids_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    filtered_ids, deduplicated_ids, decontaminated_ids, mixed_ids, sharded_ids = (
        ids_by_stage
    )
    assert filtered_ids == Counter([*range(300), 400, 401, 402, 9005, 9005, 9006, None])
    assert deduplicated_ids == Counter([*range(300), 402, 9005, 9006, None])
    assert decontaminated_ids == Counter([*range(300), 9005, 9006, None])
    language_counts = Counter(
        clean_rows[doc_id][2] for doc_id in mixed_ids if doc_id < 300
    )
    assert (
        language_counts["en"] < 100
        and min(language_counts["de"], language_counts["fr"]) >= 25
    )
    assert sharded_ids == mixed_ids <= decontaminated_ids


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
