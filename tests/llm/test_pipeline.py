import pytest
from pyspark.sql.functions import col, crc32, length

import corpus_pipeline
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from tests.support import create_df, collect_sorted_rows
from vitrine.llm.corpus import read_corpus_table
from vitrine.scratch import store

CLEAN_DOC_IDS = range(0, 60)
JUNK_DOC_IDS = range(60, 90)
COPY = 100
NEAR_COPY = 101
LEAK = 102
WITH_PASTED_PAGE = 103


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a synthetic corpus of clean documents plus cases for each filtering stage to remove."""
    page = "\n".join(random_text(n + 500, 6) for n in range(40))
    benchmark_text = random_text(700, 25)
    texts = {n: random_text(n, 150) for n in CLEAN_DOC_IDS} | {
        n: random_text(n, 150).replace(" ", " ## ") for n in JUNK_DOC_IDS
    }
    texts |= {
        0: page,
        COPY: page,
        WITH_PASTED_PAGE: f"{random_text(800, 90)}\n{random_text(801, 90)}\n{page}",
    }
    texts |= {
        NEAR_COPY: apply_random_edits(texts[1], 1, 3),
        LEAK: f"{random_text(900, 60)} {benchmark_text} {random_text(901, 60)}",
    }

    output_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_df(
            spark,
            "doc_id long, text string, lang string, source string, n_chars long",
            [(doc_id, text, "en", None, len(text)) for doc_id, text in texts.items()],
        ),
        "labels": create_df(
            spark,
            "doc_id long, quality int",
            [(n, int(n in CLEAN_DOC_IDS)) for n in [*CLEAN_DOC_IDS, *JUNK_DOC_IDS]],
        ),
        "benchmark": create_df(
            spark, "item_id long, text string", [(1, benchmark_text)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs_df = original_df = read_corpus_table(spark, corpus_dir, "documents")
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [JUNK_DOC_IDS, [COPY], [NEAR_COPY], [LEAK]]
    ):
        filtered_df = store(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == original_df.dtypes
        assert collect_sorted_rows(
            docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        ) == [(n,) for n in dropped_ids]
        docs_df = filtered_df
    assert collect_sorted_rows(docs_df.exceptAll(original_df), "doc_id") == [
        (WITH_PASTED_PAGE,)
    ]
    assert docs_df.filter(length("text") != col("n_chars")).isEmpty()


def test_cli_output_matches_packing_manifest(spark, corpus_dir, tmp_path):
    manifest_df = corpus_pipeline.run(spark, corpus_dir)
    assert collect_sorted_rows(manifest_df.select("doc_id").distinct()) == [
        (n,) for n in [*CLEAN_DOC_IDS, WITH_PASTED_PAGE]
    ]
    corpus_pipeline.main([corpus_dir, str(tmp_path / "sequences")])
    written_df = spark.read.parquet(str(tmp_path / "sequences")).withColumn(
        "ids_crc32", crc32("ids")
    )
    assert collect_sorted_rows(written_df, *manifest_df.columns) == collect_sorted_rows(
        manifest_df
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filtering_stages_handle_edge_cases_and_empty_input(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = make_documents_df(spark, edge_case_rows())
    filtered_df = stage(spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert (
        {(904, random_text(904, 120_000))}
        <= set(collect_sorted_rows(filtered_df, "doc_id", "text"))
        <= set(edge_case_rows())
    )
    assert stage(spark, make_documents_df(spark, []), corpus_dir).count() == 0
