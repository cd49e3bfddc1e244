import os
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_documents_df, edge_case_rows, random_text
from tests.support import assert_same_rows, collect_sorted_rows
from vitrine.llm import packing, queries, token_ids
from vitrine.llm.corpus import read_corpus_table
from vitrine.llm.packing import (
    Vocabulary,
    split_into_powers_of_two,
    tokenize_into_segments,
    assign_length_buckets,
    write_buckets,
)
from vitrine.llm.token_ids import TextEncoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\x1c\u00a0.,!')*aZΣİ7🙂\u0301\u0338",
    "'s",
    "'LL",
    "<|endoftext|>",
    "word",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.load_word_vocabulary().path)


def reference_token_bytes(
    tokenizer: Tokenizer, text: str | None, *suffix_ids: int
) -> bytes:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids]
    return struct.pack(f"<{len(ids)}I", *ids)


@given(st.integers(1, 50_000))
def test_segment_lengths_match_binary_decomposition(num_tokens):
    lengths = split_into_powers_of_two(num_tokens, 4096)
    assert sum(lengths) == num_tokens and lengths == sorted(lengths, reverse=True)
    assert all(length.bit_count() == 1 and length <= 4096 for length in lengths)
    assert len(lengths) == num_tokens // 4096 + (num_tokens % 4096).bit_count()


@settings(max_examples=500, deadline=None)
@given(
    st.one_of(st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join))
)
def test_word_level_encoding_matches_reference_tokenizer(tokenizer, text):
    encoded = TextEncoder(tokenizer, by_word=True).encode(pa.array([text]))
    assert encoded.to_pylist() == [reference_token_bytes(tokenizer, text)]


def test_full_word_cache_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(token_ids, "WORD_MEMORY_BYTES", 3_000)
    encoder = TextEncoder(tokenizer, by_word=True)
    for seed in range(20):
        texts = [random_text(seed, 30, vocabulary=300), "", random_text(seed + 1, 5)]
        assert encoder.encode(pa.array(texts)).to_pylist() == [
            reference_token_bytes(tokenizer, text) for text in texts
        ]


@pytest.mark.parametrize(
    "file_name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_write_buckets_round_trips_token_ids(spark, tmp_path, file_name, by_word):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], file_name), end_id=2, by_word=by_word
    )
    write_buckets(
        assign_length_buckets(
            tokenize_into_segments(
                make_documents_df(spark, edge_case_rows()), vocabulary
            )
        ),
        str(tmp_path / "packed"),
    )

    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected_rows = []
    for doc_id, text in edge_case_rows():
        token_bytes = reference_token_bytes(tokenizer, text, 2)
        start = 0
        for length in split_into_powers_of_two(len(token_bytes) // 4, 4096):
            expected_rows.append(
                (
                    doc_id,
                    start,
                    length,
                    len(token_bytes) // 4,
                    token_bytes[4 * start : 4 * (start + length)],
                )
            )
            start += length
    written_df = spark.read.parquet(str(tmp_path / "packed"))
    assert_same_rows(
        written_df.select("doc_id", "start", "length", "doc_tokens", "ids").collect(),
        expected_rows,
    )
    assert (tmp_path / "packed" / "length=4096").is_dir()


def test_sequence_ids_follow_bucket_order_and_batches_are_filled(spark, many_tasks):
    def pack_sequences(num_partitions: int) -> list[tuple]:
        docs_df = make_documents_df(
            spark, [(n, random_text(n, n % 40)) for n in range(300)], num_partitions
        )
        sequences_df = assign_length_buckets(
            tokenize_into_segments(docs_df, queries.load_word_vocabulary(), longest=32),
            batch_tokens=64,
        )
        return collect_sorted_rows(
            sequences_df, "sequence_id", "length", "batch", "offset", "doc_id", "start"
        )

    rows = pack_sequences(2)
    assert rows == pack_sequences(5)
    sequence_ids, lengths, batches, offsets, _, _ = zip(*rows)
    assert (
        sequence_ids == tuple(range(len(rows)))
        and list(lengths) == sorted(lengths, reverse=True)
        and not any(offsets)
    )
    batch_sizes = Counter(zip(lengths, batches))
    assert all(
        count * length == 64 or (length, batch + 1) not in batch_sizes
        for (length, batch), count in batch_sizes.items()
    )


def test_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert (
        queries.build_packing_manifest(
            make_documents_df(spark, []), queries.load_word_vocabulary()
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="power of two"):
        tokenize_into_segments(
            make_documents_df(spark, []), queries.load_word_vocabulary(), longest=3_000
        )


def test_packing_query_covers_each_token_exactly_once(
    spark, regular_dir, tokenizer, monkeypatch
):
    monkeypatch.setattr(packing, "_SLICE_BYTES", 100_000)
    segments_by_doc = defaultdict(list)
    for segment in queries.packing(spark, regular_dir).orderBy("start").collect():
        segments_by_doc[segment.doc_id].append(segment)
    for doc in read_corpus_table(spark, regular_dir, "documents").collect():
        token_bytes = reference_token_bytes(tokenizer, doc.text, 2)
        offset = 0
        for segment in segments_by_doc.pop(doc.doc_id):
            assert (segment.start, segment.doc_tokens) == (
                offset,
                len(token_bytes) // 4,
            )
            offset += segment.length
            assert segment.ids_crc32 == zlib.crc32(
                token_bytes[4 * segment.start : 4 * offset]
            )
        assert 4 * offset == len(token_bytes)
    assert not segments_by_doc
