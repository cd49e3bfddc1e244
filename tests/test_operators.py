"""Tests comparing generic operators with brute-force results, with inputs spread across multiple partitions."""

import random
import re
import statistics
from collections import Counter
from fractions import Fraction
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_distinct,
    desc,
    floor,
    greatest,
    grouping_id,
    lit,
    when,
)

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from vitrine.operators import columns, components, cubes, picking, running, similarity
from vitrine.operators.cubes import cube_with_distinct_count
from vitrine.operators.joins import lookup_join, anti_join_recent_keys
from vitrine.operators.pairs import find_frequent_pairs
from vitrine.operators.similarity import find_best_matches
from vitrine.operators.versions import build_value_history

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_select_and_rename_can_ignore_missing_columns(spark):
    df = create_df(spark, "a int, b int", [])
    column_mapping = {"b": "second", "c": "third", "a": "first"}
    assert columns.select_and_rename(
        df, column_mapping, ignore_absent=True
    ).columns == ["second", "first"]
    with pytest.raises(AnalysisException):
        columns.select_and_rename(df, column_mapping)


def test_flatten_structs_stops_at_arrays_and_max_depth(spark):
    df = create_df(
        spark,
        "a struct<b: struct<c: struct<d: int>>, e: array<struct<f: int>>>, `g.h` int",
        [(None, 1)],
    )
    assert columns.flatten_structs(df).first().asDict() == {
        "a_b_c_d": None,
        "a_e": None,
        "g.h": 1,
    }
    assert columns.flatten_structs(df, max_depth=2).columns == ["a_b_c", "a_e", "g.h"]


def test_normalize_column_names_rejects_collisions(spark):
    with pytest.raises(ValueError, match="mes"):
        columns.normalize_column_names(
            create_df(spark, "`Mês` string, `mes*` string", [])
        )


def test_deduplication_keeps_whole_rows_while_first_non_null_skips_nulls(spark):
    df = create_df(
        spark,
        "k string, seq int, v string",
        [("a", 2, "x"), ("a", 1, None), (None, 3, "y"), (None, 4, "z")],
    )
    assert collect_sorted_rows(picking.first_per_key(df, ["k"], "seq")) == [
        (None, 3, "y"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(picking.last_per_key(df, ["k"], "seq")) == [
        (None, 4, "z"),
        ("a", 2, "x"),
    ]
    first_non_null_df = df.groupBy("k").agg(
        picking.first_non_null(col("v"), col("seq"))
    )
    assert collect_sorted_rows(first_non_null_df) == [(None, "y"), ("a", "x")]


def test_lookup_join_is_null_safe_only_when_enabled(spark):
    df = create_df(spark, "k int", [(1,), (None,)])
    lookup_df = create_df(spark, "k int, v string", [(1, "a"), (None, "b")])
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"])) == [
        (None, None),
        (1, "a"),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"], match_nulls=True)) == [
        (None, "b"),
        (1, "a"),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["k"], "left_anti")) == [
        (None,)
    ]


@pytest.mark.parametrize("broadcast_keys", [1, 3, 99])
def test_anti_join_is_exact_above_and_below_broadcast_limit(spark, broadcast_keys):
    records = [(a, b) for a in (None, *range(6)) for b in (None, 1)] * 2
    excluded_keys = [(None, 1), (1, None), (3, 1), (3, None), (3, None), (5, 1), (9, 1)]
    df, keys_df = (
        create_df(spark, "a int, b int", values) for values in (records, excluded_keys)
    )
    unmatched_df = anti_join_recent_keys(df, keys_df, ["a", "b"], broadcast_keys)
    assert_same_rows(
        unmatched_df.collect(),
        [record for record in records if record not in excluded_keys],
    )


def test_lookup_join_splits_skewed_partition_with_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("k"), "id"
    )
    joined_df = (
        lookup_join(df, df.groupBy("k").count(), ["k"])
        .groupBy("k")
        .agg(F.max("id") + F.max("count"))
    )
    joined_df.collect()
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_running_totals_span_partitions(spark):
    rng = random.Random(0)
    records = [
        (rng.choice(["hot"] * 6 + ["a", "b", None]), seq, rng.randint(-5, 9))
        for seq in range(900)
    ]
    expected = []
    for key in ("hot", "a", "b", None):
        group = [record for record in records if record[0] == key]
        running_sums = list(accumulate(amount for _, _, amount in group))
        expected += [
            (*record, running_sum, running_sums[-1])
            for record, running_sum in zip(group, running_sums)
        ]
    df = create_df(spark, "k string, seq int, amount int", records).repartition(5)
    totals_df = running.with_running_totals(df, ["seq"], {"sum": col("amount")}, ["k"])
    assert_same_rows(
        totals_df.select("k", "seq", "amount", "sum", "sum_all").collect(), expected
    )
    numbered_df = running.with_row_number(df, [desc("seq")])
    assert collect_sorted_rows(numbered_df, "seq", "position") == [
        (seq, 900 - seq) for seq in range(900)
    ]


@pytest.mark.parametrize("dimensions", ["a", "abc", "abcd"])
def test_cube_matches_builtin_cube(spark, dimensions):
    rng = random.Random(6)
    records = [
        [*rng.choices([1, 2, None], k=4), rng.choice([*range(9), None])]
        for _ in range(300)
    ]
    df = create_df(spark, "a int, b int, c int, d int, id int", records)
    expected_df = df.cube(*dimensions).agg(
        grouping_id(), count_distinct("id"), F.count("*")
    )
    cube_df = cube_with_distinct_count(df, dimensions, "id", {"rows": lit(1)})
    assert collect_sorted_rows(
        cube_df, *dimensions, "grouping_id", "distinct", "rows"
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_cube_partition_count_scales_with_input_size(
    spark, monkeypatch, capsys, tasks_per_core
):
    monkeypatch.setattr(cubes, "ROWS_PER_TASK", 100)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(100 * num_tasks, numPartitions=5).selectExpr(
        "id % 3 AS a", "id % 7 AS b", "id % 2 * id AS value"
    )
    cube_df = cube_with_distinct_count(df, "ab", "value", {"rows": lit(1)})
    cube_df.explain()
    plan = capsys.readouterr().out
    assert (
        re.findall(r"hashpartitioning\(value#.*, (\d+)\)", plan) == [str(num_tasks)] * 2
    )
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    expected_df = df.cube("a", "b").agg(
        grouping_id(), count_distinct("value"), F.count("*")
    )
    assert collect_sorted_rows(
        cube_df, "a", "b", "grouping_id", "distinct", "rows"
    ) == collect_sorted_rows(expected_df)


def test_exact_medians(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randrange(40) for _ in range(size)] for size in (1, 2, 3, 4, 50, 301)
    }
    value_counts = [
        (key, value, count)
        for key, values in groups.items()
        for value, count in Counter(values).items()
    ]
    medians_df = running.compute_exact_medians(
        create_df(spark, "k int, v int, n long", value_counts), ["k"], "v", "n"
    )
    assert collect_sorted_rows(medians_df) == [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]


@pytest.mark.parametrize("span", [1, 7, 10_000])
def test_value_history_does_not_depend_on_bucket_size(spark, span):
    rng = random.Random(2)
    records = [
        (rng.choice("aaab"), seq, rng.choice(["x", "x", "y", None]), rng.randrange(99))
        for seq in range(-20, 200)
    ]
    expected = []
    for key in "ab":
        runs = [
            list(run)
            for _, run in groupby(
                (r for r in records if r[0] == key), key=lambda r: r[2]
            )
        ]
        for version, run in enumerate(runs, start=1):
            valid_to = runs[version][0][3] if version < len(runs) else None
            expected.append(
                (
                    key,
                    version,
                    run[0][2],
                    run[0][3],
                    valid_to,
                    valid_to is None,
                    len(run),
                )
            )
    df = create_df(spark, "k string, seq long, v string, t int", records)
    assert_same_rows(
        build_value_history(df, "k", "seq", "v", "t", span).collect(), expected
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    node_ids = rng.sample(range(-5_000, 5_000), 3_000)
    chain = node_ids[:1_500]
    star = node_ids[1_500:2_800]
    pairs = node_ids[2_800:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    expected_components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    expected = [
        (node, min(component))
        for component in expected_components
        for node in sorted(component)[1:]
    ]
    components_df = components.connected_components(
        create_df(spark, "a long, b long", edges * 2)
    )
    assert_same_rows(components_df.collect(), expected)


@pytest.mark.parametrize("small_basket", [0, 6, 1_000])
def test_frequent_pairs_match_brute_force(spark, small_basket):
    rng = random.Random(4)
    sizes = [1, 2, 3, 4] * 25 + [12, 20, 45, 60, 150]
    baskets = [{int(200 * rng.random() ** 3) for _ in range(size)} for size in sizes]
    baskets += [{*range(300, 380), extra_item} for extra_item in range(5)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    baskets_df = create_df(
        spark,
        "basket long, item long",
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
    )
    assert_same_rows(find_frequent_pairs(baskets_df, small_basket).collect(), expected)


def test_frequent_pairs_avoid_pair_explosion_on_large_basket(spark):
    items_df = spark.range(200_000).select(col("id").alias("item"))
    baskets_df = items_df.withColumn("basket", lit(-1)).union(
        items_df.withColumn("basket", floor(col("item") / 2))
    )
    pairs_df = find_frequent_pairs(baskets_df)
    assert collect_sorted_rows(
        pairs_df.groupBy(col("item_b") - col("item_a"), "shared").count()
    ) == [(1, 2, 100_000)]


@pytest.mark.parametrize(
    ("threshold", "rare_word_uses", "short_core"),
    [
        (Fraction(3, 5), 0, 0),
        (Fraction(3, 5), 0, 4),
        (Fraction(3, 5), 70, 4),
        (Fraction(1, 3), 70, 8),
        (1, 999, 8),
    ],
)
def test_best_matches_equal_brute_force_jaccard(
    spark, threshold, rare_word_uses, short_core
):
    rng = random.Random(5)

    def make_word_sets(count: int, exclusive_word: str) -> list[set]:
        vocabulary = [*"abcdefghijklmn", exclusive_word]
        return [
            set(rng.sample(vocabulary, rng.choice([0, 1, 2, 3, 4, 5, 7, 11])))
            for _ in range(count)
        ]

    probes = make_word_sets(120, "only in probes")
    targets = make_word_sets(150, "only in targets")
    expected = []
    for probe_id, probe in enumerate(probes):
        scores = [
            Fraction(len(probe & target), len(probe | target) or 1)
            for target in targets
        ]
        if max(scores) >= threshold:
            expected.append((probe_id, scores.index(max(scores)), float(max(scores))))
    dfs = [
        create_df(spark, "id int, words array<string>", enumerate(map(sorted, sets)))
        for sets in (probes, targets)
    ]
    assert_same_rows(
        find_best_matches(
            *dfs, Fraction(threshold), rare_word_uses, short_core
        ).collect(),
        expected,
    )


def test_best_matches_avoid_pair_explosion_on_near_duplicates(spark):
    def make_near_duplicates(first_serial: int):
        serial = (col("id") + first_serial).cast("string")
        return spark.range(60_000).withColumn(
            "words", array_append(lit(list("abcdefghijkl")), serial)
        )

    matches_df = find_best_matches(
        make_near_duplicates(0), make_near_duplicates(30_000), Fraction(3, 5)
    )
    counts_df = matches_df.groupBy(
        "similarity", col("target") == greatest(col("probe") - 30_000, lit(0))
    ).count()
    assert collect_sorted_rows(counts_df) == [
        (12 / 14, True, 30_000),
        (1.0, True, 30_000),
    ]


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 5)])
def test_best_matches_equal_brute_force_jaccard_for_large_sets(spark, threshold):
    rng = random.Random(6)
    vocabulary = [f"w{n}" for n in range(120)]
    probes = [set(rng.sample(vocabulary, rng.randint(1, 50))) for _ in range(80)]
    targets = [
        {word for word in probe if rng.random() < 0.8}
        | set(rng.sample(vocabulary, len(probe) // 3))
        for probe in probes
    ]
    scores = [
        [Fraction(len(probe & target), len(probe | target)) for target in targets]
        for probe in probes
    ]
    expected = [
        (n, row.index(max(row)), float(max(row)))
        for n, row in enumerate(scores)
        if max(row) >= threshold
    ]
    dfs = [
        create_df(spark, "id int, words array<string>", enumerate(map(sorted, sets)))
        for sets in (probes, targets)
    ]
    assert_same_rows(
        find_best_matches(*dfs, threshold, rare_word_uses=0).collect(), expected
    )


def test_long_titles_from_small_vocabulary_generate_few_candidate_pairs(
    spark, monkeypatch
):
    rng = random.Random(7)
    vocabulary = [f"w{n}" for n in range(300)]
    num_titles = 3_000
    datasets = [
        [(n, rng.sample(vocabulary, 12)) for n in range(num_titles)] for _ in range(2)
    ]
    original_signature_matches = similarity.signature_matches
    candidate_counts = []

    def spy_signature_matches(*args):
        matches_df = original_signature_matches(*args)
        candidate_counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(similarity, "signature_matches", spy_signature_matches)
    find_best_matches(
        *[create_df(spark, "id int, words array<string>", rows) for rows in datasets],
        Fraction(3, 5),
    )
    assert 0 < sum(candidate_counts) < 0.005 * num_titles**2
