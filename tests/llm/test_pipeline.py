"""Test each stage of the corpus pipeline. The password and low-quality text are synthetic."""

import pytest

import corpus_pipeline
from silverreel.workspace import materialize, create_local_df
from tests.llm.corpora import edge_case_rows, make_df, generate_text, as_multiset
from tests.llm.test_packing import assert_valid_layout

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, corpus_dir, rows, trusted_ids):
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    create_local_df(
        spark, [(doc_id, 1) for doc_id in trusted_ids], "doc_id long, quality int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_drops_or_redacts_expected_documents(spark, tmp_path):
    texts = {n: generate_text(n, 300) for n in range(40)}
    texts |= {
        50: generate_text(50).replace(" ", "### "),
        51: texts[1],
        52: texts[2] + " kalo",
        53: generate_text(53, 300) + " password=kalomi",
    }
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        [(n, text, "xx", None, len(text)) for n, text in texts.items()],
        range(40),
    )
    docs, dropped_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output = materialize(stage(spark, docs, corpus_dir))
        assert output.dtypes == docs.dtypes
        dropped_ids.append(
            [
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output.select("doc_id"))
                .collect()
            ]
        )
        docs = output
    assert dropped_ids == [[50], [1], [52], []]
    texts[53] = generate_text(53, 300) + " password=<redacted>"
    expected = [
        (n, text, len(text)) for n, text in texts.items() if n not in (50, 1, 52)
    ]
    assert as_multiset(
        docs.select("doc_id", "text", "n_chars").collect()
    ) == as_multiset(expected)


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["awkward", "empty"])
def test_run_packs_retained_documents(spark, tmp_path, rows):
    chunks = corpus_pipeline.run(
        spark,
        write_corpus(spark, tmp_path, [(*row, None, None, None) for row in rows], []),
    ).collect()
    expected_rows = {row for row in rows if row[1] is not None and row[0] != 3}
    if expected_rows:
        assert_valid_layout(chunks, expected_rows)
    assert bool(chunks) == bool(expected_rows)
