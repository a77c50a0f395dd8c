from pyspark.sql.functions import length

import corpus_pipeline
from minutebook.sinks.scratch import materialize
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(n, f"{prose(n)}\nSign up for our letter") for n in range(10, 16)]
    # Deliberately corrupted text and an email address, both synthetic.
    rows += [(20, prose(20).upper()), (21, f"{prose(21)} someone@example.com")]
    # Same words with different line breaks, so only near-duplicate detection can drop this row.
    rows += [(22, prose(11).replace(". ", ".\n"))]
    docs = make_documents_df(
        spark, rows + make_edge_case_rows(), clashing=True
    ).withColumn("n_chars", length("text"))
    columns, texts_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, "unused"))
        output_rows = docs.collect()
        assert docs.columns == columns
        assert all(
            row.n_chars == len(row.text) and row.spans == "mine" for row in output_rows
        )
        texts_by_stage.append({row.doc_id: row.text for row in output_rows})
    filtered, cleaned, deduplicated, pseudonymized = texts_by_stage

    assert filtered.keys() == {None, -(2**63), 6, 7, *range(10, 16), 21, 22, 2**63 - 1}
    assert cleaned[10] == filtered[10] and cleaned[11] == prose(11)
    assert cleaned.keys() - deduplicated.keys() == {22} and len(output_rows) == len(
        deduplicated
    )
    assert [
        doc_id
        for doc_id in pseudonymized
        if pseudonymized[doc_id] != deduplicated[doc_id]
    ] == [21]
    packed_rows = corpus_pipeline.pack(spark, docs, "unused").collect()
    assert {row.doc_id for row in packed_rows} == pseudonymized.keys()


def test_drops_document_containing_only_a_recurring_long_line(spark):
    rows = [(11, f"{prose(11)}\nSign up for our letter"), (22, prose(11))]
    result = corpus_pipeline.drop_recurring_lines(
        spark, make_documents_df(spark, rows), "unused"
    )
    assert result.collect() == rows[:1]


def test_rewriting_stages_preserve_null_and_empty_texts(spark):
    rows = [(1, None), (2, "")]
    for stage in (corpus_pipeline.drop_recurring_lines, corpus_pipeline.pseudonymize):
        assert (
            sorted(stage(spark, make_documents_df(spark, rows), "unused").collect())
            == rows
        )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
