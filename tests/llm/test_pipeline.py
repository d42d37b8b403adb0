"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import corpus_pipeline
from shelfcast.llm.packing import split_into_pieces
from shelfcast.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, make_documents_df, generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text("question", 14)


def write_input_data(spark, data_dir, rows):
    rows = [(doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows]
    make_documents_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_documents_df(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    clean_texts = {
        n: generate_text(n, 3000 if n < 2 else 80, ("en", "de")[n % 2])
        for n in range(24)
    }
    rows = [
        (n, f"{text}\nPrinted on day {n}", ("en", "de")[n % 2])
        for n, text in clean_texts.items()
    ]
    rows += [
        (30, generate_text(30, 80, "ru"), None),
        (31, None, "en"),
        (32, "1 2 3", "en"),
        rows[5],
    ]
    rows += [
        (40, clean_texts[0] + " ed", "en"),
        (41, clean_texts[2].upper(), "en"),
        (50, f"{generate_text(50, 40)} {QUESTION}", "en"),
    ]
    data_dir = write_input_data(spark, tmp_path, rows)
    removed_ids = []
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs_df = output_df
    assert removed_ids == [[30, 31, 32], [], [5, 40, 41], [50]]
    assert sort_rows(docs_df.select("doc_id", "text", "n_chars")) == sort_rows(
        (n, text, len(text)) for n, text in clean_texts.items()
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert sort_rows(packed_df.drop("sequence_id", "offset")) == sort_rows(
        split_into_pieces(docs_df)
    )


def test_near_duplicate_clusters_of_any_size_leave_one_intact_document(spark):
    rows = []
    for n_copies in (9, 12, 100):
        text = "\n".join(generate_text(f"{n_copies} {line}", 90) for line in range(120))
        rows += [(1000 * n_copies + n, f"{text}\nQ{'x' * n}") for n in range(n_copies)]
    docs_df = make_documents_df(spark, rows)
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs_df = materialize(stage(spark, docs_df, "unused"), name)
    assert "n_chars" not in docs_df.columns
    assert sort_rows(docs_df.select("doc_id", "text")) == sort_rows(
        row for row in rows if row[0] % 1000 == 0
    )


def test_unlabeled_edge_case_rows_are_not_duplicated(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_input_data(spark, tmp_path, [(*row, None) for row in EDGE_CASE_ROWS]),
    )
    assert sort_rows(packed_df.filter("piece = 0").select("doc_id")) == sort_rows(
        [(-7,), (4,), (5,), (5,), (8,), (9,), (None,)]
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_data(spark, tmp_path, [])).collect()
        == []
    )
