import random

import pytest
from pyspark.sql.functions import size, xxhash64

from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from vitrine.llm.line_chunks import (
    ChunkingConfig,
    split_line_chunks,
    remove_duplicate_chunks,
    apply_chunk_dedup,
)


def make_lines(seed: int, num_lines: int) -> list[str]:
    return [random_text(seed * 100_000 + n, 4) for n in range(num_lines)]


def chunk_texts(
    spark, texts: dict[int, list[str]], chunking: ChunkingConfig
) -> dict[int, list[tuple[str, ...]]]:
    docs = make_documents_df(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in texts.items()]
    )
    chunks = {doc_id: [] for doc_id in texts}
    for doc_id, first_line, length in collect_sorted_rows(
        split_line_chunks(docs, chunking), "doc_id", "first", "length"
    ):
        chunks[doc_id].append(
            tuple(texts[doc_id][first_line - 1 : first_line - 1 + length])
        )
    return chunks


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(), ChunkingConfig(window=3, least_lines=4)]
)
def test_chunk_boundaries_are_shift_resistant(spark, chunking):
    block = make_lines(0, 200)
    texts = {
        shift: make_lines(shift + 1, shift) + block + make_lines(shift + 50, 3)
        for shift in range(6)
    }
    chunks = chunk_texts(spark, texts, chunking)
    for shift, text in texts.items():
        assert [line for chunk in chunks[shift] for line in chunk] == text
        assert min(map(len, chunks[shift])) >= chunking.least_lines
    common_chunks = set.intersection(*map(set, chunks.values()))
    assert sum(map(len, common_chunks)) >= 170


@pytest.mark.parametrize("fingerprint", [xxhash64, size], ids=["hash", "colliding"])
def test_keeps_only_first_occurrence_of_each_chunk(spark, many_tasks, fingerprint):
    rng = random.Random(1)
    blocks = [make_lines(n, n) for n in range(1, 16)]
    texts = {
        n: [
            line for block in rng.choices(blocks, k=rng.randint(1, 4)) for line in block
        ]
        for n in range(60)
    }
    chunking = ChunkingConfig(fingerprint=fingerprint)

    seen, expected = set(), []
    for doc_id, chunks in chunk_texts(spark, texts, chunking).items():
        new_chunks = list(dict.fromkeys(chunk for chunk in chunks if chunk not in seen))
        seen.update(chunks)
        text = "\n".join(
            [line for chunk in new_chunks for line in chunk]
            if chunks
            else texts[doc_id]
        )
        expected.append(
            (
                doc_id,
                text,
                len(chunks) - len(new_chunks),
                len("\n".join(texts[doc_id])) - len(text),
            )
        )

    docs = make_documents_df(
        spark, [(doc_id, "\n".join(text)) for doc_id, text in texts.items()]
    )
    assert collect_sorted_rows(remove_duplicate_chunks(docs, chunking)) == expected
    assert sum(row[2] for row in expected) > 100


def test_keeps_single_duplicate_line_surrounded_by_blank_lines(spark):
    rows = [
        (n, f"{random_text(n, 5)}\n\nSame heading\n \n\n{random_text(n + 50, 5)}\n")
        for n in range(20)
    ]
    assert (
        collect_sorted_rows(
            remove_duplicate_chunks(make_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_preserves_edge_case_rows(spark):
    page = "\r\n".join(make_lines(1, 9))
    long_page = "\n".join(make_lines(2, 90_000))
    rows = [*edge_case_rows(), (7, page), (7, page), (8, long_page)]
    result = remove_duplicate_chunks(
        make_documents_df(spark, [*rows, (None, page), (9, long_page)])
    )
    assert_same_rows(
        result.select("doc_id", "text").collect(), [*rows, (None, ""), (9, "")]
    )
    assert remove_duplicate_chunks(make_documents_df(spark, [])).count() == 0


def test_drops_emptied_documents_and_updates_n_chars(spark):
    page = "\n".join(make_lines(1, 40))
    rows = [
        (page, 1, -1),
        (page, 2, -1),
        ("\n".join(make_lines(2, 6)) + "\n" + page, 3, -1),
        ("", 4, None),
    ]
    docs = create_df(spark, "text string, doc_id long, n_chars long", rows)
    result = apply_chunk_dedup(docs)
    first, shortened, empty = result.orderBy("doc_id").collect()
    assert result.dtypes == docs.dtypes and (first, empty) == (rows[0], rows[3])
    assert shortened.n_chars == len(shortened.text) < len(page) / 2
