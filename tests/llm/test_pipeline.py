import random

import corpus_pipeline
from larder.llm import jobs
from larder.sources.catalogue import table_path
from larder.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, generate_prose
from tests.support import make_df, collect_tuples


def write_tables(spark, data_dir, rows, labels=(), benchmark_items=()):
    docs = documents(
        spark,
        [(*row, len(row[1] or "")) for row in rows],
        "doc_id long, text string, n_chars long",
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    make_df(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        table_path(data_dir, "labels")
    )
    make_df(spark, "item_id long, text string", benchmark_items).write.parquet(
        table_path(data_dir, "benchmark")
    )
    return docs


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(17)
    clean_texts = [generate_prose(rng, rng.randint(150, 400)) for _ in range(300)]
    passage = generate_prose(rng, 60)
    question = generate_prose(rng, 15)
    rows = [
        *enumerate(clean_texts),
        (1, clean_texts[1]),
        (None, clean_texts[2]),
        (1_000, clean_texts[0] + " Ende."),
    ]
    rows += [
        (doc_id, f"{generate_prose(rng, 90)} {passage} {generate_prose(rng, 90)}")
        for doc_id in (1_001, 1_002)
    ]
    rows += [
        (1_003, f"{generate_prose(rng, 200)} {question}"),
        *enumerate(EDGE_CASE_TEXTS, 3_000),
    ]
    # Synthetic low-quality documents: all caps with excessive punctuation.
    rows += [
        (doc_id, "!! ".join(generate_words(rng, 100)).upper())
        for doc_id in range(2_000, 2_050)
    ]
    docs = write_tables(
        spark,
        tmp_path,
        rows,
        [(doc_id, 1, 0) for doc_id in range(200)],
        [(1, question)],
    )

    ids_by_stage = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        result = materialize(stage(spark, docs, str(tmp_path)))
        assert result.dtypes == docs.dtypes
        docs = result
        ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_tuples(docs, "doc_id")
                if (doc_id or 0) < 3_000
            ]
        )
    assert ids_by_stage[0] == [None, 0, 1, *range(1, 300), 1_000, 1_001, 1_002, 1_003]
    assert ids_by_stage[1] == ids_by_stage[2] == [*range(300), 1_001, 1_002, 1_003]
    assert ids_by_stage[3] == [*range(300), 1_001, 1_002]
    texts = dict(collect_tuples(docs, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in range(300)] == clean_texts
    assert passage in texts[1_001] and passage[:30] not in texts[1_002]
    assert docs.where("n_chars != length(text)").isEmpty()
    assert {
        doc_id
        for (doc_id,) in collect_tuples(
            corpus_pipeline.PIPELINE_STAGES[-1][1](spark, docs, ""), "doc_id"
        )
    } == set(texts)


def test_empty_corpus_returns_empty_output_with_expected_columns(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.isEmpty()
    assert packed.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rng = random.Random(18)
    held_out_ids = [
        doc_id
        for (doc_id,) in collect_tuples(
            spark.range(60).toDF("doc_id").where(jobs.is_held_out())
        )
    ]
    write_tables(
        spark,
        tmp_path,
        [(i, generate_prose(rng, 30)) for i in range(60)],
        [(doc_id, 1, 1) for doc_id in held_out_ids],
    )
    for job in (jobs.quality_scores, jobs.toxicity_scores):
        assert set(collect_tuples(job(spark, str(tmp_path)), "score")) == {(0.5,)}
