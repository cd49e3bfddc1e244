import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    Rows,
    assert_matches_sql,
    make_documents_df,
    apply_random_edits,
    edge_case_rows,
    random_text,
)
from tests.support import assert_same_rows, collect_sorted_rows
from vitrine.llm import blocks, queries, statements
from vitrine.llm.divide_skip import InvertedIndex
from vitrine.llm.jaccard import JaccardJoin, drop_near_duplicates
from vitrine.llm.shingles import build_set_profiles


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def brute_force_links(
    rows: Rows, width: int, threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    shingle_sets = sorted((doc_id, shingles(text, width)) for doc_id, text in rows)
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    return [
        pair for pair in pairs if pair[2] and 100 * pair[2] >= threshold_pct * pair[3]
    ]


def brute_force_groups(
    rows: Rows, width: int = 5, threshold_pct: int = 75
) -> list[tuple[int, int, int]]:
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for a, b, _, _ in brute_force_links(rows, width, threshold_pct):
        low, high = sorted((component_ids[a], component_ids[b]))
        if low != high:
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles(text, width)), component_ids[doc_id])
        for doc_id, text in rows
    ]


def make_near_duplicate_corpus(seed: int) -> Rows:
    """Generate copies at varying edit distances, chains of edits, nested excerpts and texts with a shared passage."""
    rng = random.Random(seed)
    base_text = random_text(seed, 70)
    passage = random_text(seed + 1, 40)
    texts = [
        apply_random_edits(base_text, rng.random(), rng.randrange(7))
        for _ in range(150)
    ]
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], rng.random(), 2))
    texts += [
        " ".join(base_text.split()[rng.randrange(25) : rng.randint(26, 70)])
        for _ in range(60)
    ]
    texts += [
        f"{passage} {random_text(rng.random(), rng.randrange(20), 4)}"
        for _ in range(80)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 40)), min_size=1, max_size=25),
    st.integers(1, 12),
    st.sets(st.integers(0, 24)),
)
def test_divide_skip_returns_exactly_the_sets_meeting_overlap_threshold(
    sets, threshold, skipped
):
    elements = np.array([element for members in sets for element in members], np.uint64)
    index = InvertedIndex(elements, np.array([len(members) for members in sets]))
    query_id = len(sets) - 1

    def next_candidate(start_id: int) -> int | None:
        return next((n for n in range(start_id, query_id) if n not in skipped), None)

    overlaps = [
        (n, len(sets[n] & sets[query_id])) for n in range(query_id) if n not in skipped
    ]
    assert list(index.search(query_id, threshold, next_candidate)) == [
        pair for pair in overlaps if pair[1] >= threshold
    ]


@pytest.mark.parametrize(
    "seed, width, percent, cell_sets", [(1, 5, 75, 256), (2, 5, 75, 4), (3, 2, 90, 2)]
)
def test_groups_match_brute_force(spark, seed, width, percent, cell_sets):
    rows = make_near_duplicate_corpus(seed)
    join = JaccardJoin(make_documents_df(spark, rows), width, percent, cell_sets)
    assert collect_sorted_rows(join.groups()) == brute_force_groups(
        rows, width, percent
    )


def test_profiles_are_unchanged_when_direct_block_limit_is_exceeded(spark, monkeypatch):
    def collect_profiles() -> list[tuple]:
        return collect_sorted_rows(
            build_set_profiles(
                make_documents_df(spark, make_near_duplicate_corpus(5)),
                5,
                75,
                block_bytes=3_000,
            )
        )

    direct_profiles = collect_profiles()
    monkeypatch.setattr(blocks, "MOST_DIRECT_BLOCKS", 1)
    assert collect_profiles() == direct_profiles


def test_similar_pairs_and_exact_duplicates_match_brute_force(spark, many_tasks):
    rows = make_near_duplicate_corpus(4)
    join = JaccardJoin(make_documents_df(spark, rows), cell_sets=16)
    first_id_by_set = {shingles(text): doc_id for doc_id, text in reversed(rows)}
    assert collect_sorted_rows(join.copies(), "doc_id", "representative_id") == [
        (n, first_id_by_set[shingles(t)]) for n, t in rows
    ]
    assert collect_sorted_rows(join.pairs()) == brute_force_links(
        [rows[n] for n in first_id_by_set.values()], 5, 75
    )


def test_threshold_is_inclusive_and_normalization_is_ascii_only(spark):
    texts = [
        "a b c d e f g h",
        "A\tB\nC  D E F G",
        "a b c d e f",
        "É x",
        "é x",
        "p q",
        "p q",
        "P\vQ",
    ]
    groups_df = JaccardJoin(make_documents_df(spark, enumerate(texts))).groups()
    assert [row[1:] for row in collect_sorted_rows(groups_df)] == [
        (4, 0),
        (3, 0),
        (2, 2),
        (1, 3),
        (1, 4),
        (1, 5),
        (1, 6),
        (1, 6),
    ]


def test_search_scales_linearly_with_near_duplicate_group_size(spark):
    base_words = random_text(1, 100).split()

    def count_search_rows(num_copies: int) -> int:
        rng = random.Random(num_copies)
        edit_positions = [set(rng.sample(range(100), n % 6)) for n in range(num_copies)]
        texts = [
            " ".join(f"u{n}" if i in positions else base_words[i] for i in range(100))
            for n, positions in enumerate(edit_positions)
        ]
        return (
            JaccardJoin(make_documents_df(spark, enumerate(texts)), cell_sets=32)
            ._search(every_link=False)
            .count()
        )

    assert count_search_rows(4_000) < 6 * count_search_rows(1_000) < 6 * 2_000


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (1_000, apply_random_edits(random_text(904, 120_000), 1, 500)),
        (1_001, random_text(907, 30)),
        (1_002, ""),
    ]
    expected = [
        (doc_id, len(shingles(text)), 904 if doc_id == 1_000 else doc_id)
        for doc_id, text in rows
    ]
    assert_same_rows(
        JaccardJoin(make_documents_df(spark, rows)).groups().collect(), expected
    )
    assert JaccardJoin(make_documents_df(spark, [])).groups().count() == 0


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = random_text(1, 200)
    expected = [
        (1, text),
        (4, random_text(2, 50)),
        (5, ""),
        (6, ""),
        (7, None),
        (None, text),
    ]
    docs = make_documents_df(
        spark,
        [
            *expected,
            (1, text),
            (2, text.upper()),
            (3, apply_random_edits(text, 1, 3)),
            (4, random_text(2, 50)),
        ],
    )
    result = drop_near_duplicates(docs)
    assert result.dtypes == docs.dtypes
    assert_same_rows(result.select("doc_id", "text").collect(), expected)


def test_query_matches_reference_sql(spark, regular_dir):
    assert_matches_sql(
        queries.jaccard_join(spark, regular_dir),
        statements.NEAR_DUPLICATE_GROUPS_SQL,
        regular_dir,
    )
