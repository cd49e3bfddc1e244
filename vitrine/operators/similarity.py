"""Exact best-match similarity join between word sets, using Jaccard similarity.

Sets that share a rare word are compared directly, since a rare word generates few candidate pairs. For all other
pairs, only a set's size and its common words, called its *core*, matter. Sets are therefore deduplicated by size
and core, so a whole group of near-duplicates is searched only once.

Short cores need no pairwise comparison. A qualifying match shares one of a few subsets with its probe, and among
the targets containing a given subset only the smallest, with ties broken by lowest id, can be the best. Long cores
have too many subsets, so they are joined on word triples from an extended prefix. This is as exact as the prefix
filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), but far more selective
than joining on single words.

Sets and their words always use shuffle joins. Only lookups with a low row count are broadcast.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_size,
    bit_count,
    bit_get,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from vitrine.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_join,
    force_shuffle_join,
)
from vitrine.scratch import materialize, materialize_all

MAX_RARE_WORD_FREQUENCY = 64
MAX_SHORT_CORE_SIZE = 8

_SIGNATURE_SIZE = 3


def find_best_matches(
    probes: DataFrame,
    targets: DataFrame,
    threshold: Fraction,
    rare_word_uses: int = MAX_RARE_WORD_FREQUENCY,
    max_short_core_size: int = MAX_SHORT_CORE_SIZE,
) -> DataFrame:
    """Return each probe's most similar target at or above ``threshold``, breaking ties by lowest target id.

    Both inputs must have a unique ``id`` and a ``words`` array without duplicates. Returns ``probe``, ``target``
    and ``similarity``. The last two arguments only tune the query plan and do not affect the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The similarity threshold must lie above 0 and not above 1")
    vocabulary = materialize(
        _build_shared_vocabulary(probes, targets).withColumn(
            "rare", col("uses") <= rare_word_uses
        )
    )
    vocabulary = broadcast_if_small(vocabulary)
    probes, targets = materialize_all(
        *[_build_set_profiles(df, vocabulary, threshold) for df in (probes, targets)]
    )
    rare_word_matches_df = _match_by_prefix_filter(
        probes, targets, threshold, col("rare_words")
    )
    return _select_best_match(
        rare_word_matches_df.unionByName(
            _match_by_common_words(probes, targets, threshold, max_short_core_size)
        )
    )


def _build_shared_vocabulary(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the words that occur in both inputs, with their total frequency in ``uses``."""
    probe_words_df = probes.select(
        explode("words").alias("word"), lit(True).alias("in_probe")
    )
    words_df = probe_words_df.union(targets.select(explode("words"), lit(False)))
    is_shared = bool_or("in_probe") & ~bool_and("in_probe")
    word_counts_df = words_df.groupBy("word").agg(
        F.count("*").alias("uses"), is_shared.alias("shared")
    )
    return word_counts_df.filter("shared").drop("shared")


def _build_set_profiles(
    sets_df: DataFrame, vocabulary: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return a profile of each set that can reach ``threshold``.

    A profile has the set's ``size``, the minimum overlap ``needed`` to match, its ``usable`` (in-vocabulary) words
    sorted rarest first, and the count of ``rare_words`` among them.
    """
    words_df = sets_df.select(
        "id", array_size("words").alias("size"), explode("words").alias("word")
    )
    words_by_frequency = sort_array(collect_list(struct("uses", "word")))["word"]
    return _filter_matchable(
        lookup_join(force_shuffle_join(words_df), vocabulary, ["word"], "inner")
        .groupBy("id", "size")
        .agg(
            words_by_frequency.alias("usable"),
            count_if("rare").cast("int").alias("rare_words"),
        )
        .withColumn("needed", _ceil_fraction(col("size"), threshold))
    )


def _filter_matchable(profiles_df: DataFrame) -> DataFrame:
    return profiles_df.filter(array_size("usable") >= col("needed"))


def _ceil_fraction(count: Column, fraction: Fraction) -> Column:
    return ceil(count * fraction.numerator / fraction.denominator).cast("int")


def _min_overlap(threshold: Fraction) -> Column:
    return _ceil_fraction(
        col("probe_size") + col("target_size"), threshold / (1 + threshold)
    )


def _filter_by_similarity(
    pairs_df: DataFrame, overlap: Column, threshold: Fraction
) -> DataFrame:
    similarity = overlap / (col("probe_size") + col("target_size") - overlap)
    return pairs_df.filter(overlap >= _min_overlap(threshold)).select(
        "probe", "target", similarity.alias("similarity")
    )


def _select_best_match(matches_df: DataFrame) -> DataFrame:
    best_target = min_by("target", struct(-col("similarity"), "target"))
    return matches_df.groupBy("probe").agg(
        best_target.alias("target"), F.max("similarity").alias("similarity")
    )


def _match_by_common_words(
    probes: DataFrame, targets: DataFrame, threshold: Fraction, max_short_core_size: int
) -> DataFrame:
    """Return each probe's best match on common words only. The similarity is exact if the pair shares no rare word."""
    core_keys = ["usable", "size", "needed"]
    common_words = F.slice("usable", col("rare_words") + 1, col("size"))
    probes, targets = (
        _filter_matchable(df.withColumn("usable", common_words))
        for df in (probes, targets)
    )
    probe_cores_df, target_cores_df = materialize_all(
        *[
            df.groupBy(*core_keys).agg(F.min("id").alias("id"))
            for df in (probes, targets)
        ]
    )

    is_short = array_size("usable") <= max_short_core_size
    probe_cores_df, target_cores_df = (
        df.withColumn("is_long", ~is_short) for df in (probe_cores_df, target_cores_df)
    )
    core_matches_df = _select_best_match(
        _match_by_subsets(
            probe_cores_df.filter(is_short), target_cores_df.filter(is_short), threshold
        ).unionByName(_match_long_cores(probe_cores_df, target_cores_df, threshold))
    )
    matched_cores_df = (
        probe_cores_df.withColumnRenamed("id", "probe")
        .join(force_shuffle_join(core_matches_df), "probe")
        .drop("probe")
    )
    matched_probes_df = lookup_join(
        probes, force_shuffle_join(matched_cores_df), core_keys, "inner"
    )
    return matched_probes_df.select(col("id").alias("probe"), "target", "similarity")


def _match_by_subsets(
    probes: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match each probe subset to at most one candidate target.

    The subset size is a lower bound on the overlap, and is exact for the best match.
    """
    best_target = F.min(
        struct(col("size").alias("target_size"), col("id").alias("target"))
    )
    best_targets_df = (
        _explode_subsets(targets)
        .groupBy("subset")
        .agg(best_target.alias("champion"))
        .select("subset", "champion.*")
    )
    probe_subsets_df = _explode_subsets(probes).toDF("probe", "probe_size", "subset")
    pairs_df = lookup_join(
        probe_subsets_df, force_shuffle_join(best_targets_df), ["subset"], "inner"
    )
    return _filter_by_similarity(pairs_df, array_size("subset"), threshold)


def _explode_subsets(profiles_df: DataFrame) -> DataFrame:
    bitmasks = sequence(lit(1), F.pow(lit(2), array_size("usable")).cast("int") - 1)
    subset = F.filter("usable", lambda _, position: bit_get("mask", position) == 1)
    eligible_masks_df = profiles_df.withColumn("mask", explode(bitmasks)).filter(
        bit_count("mask") >= col("needed")
    )
    return eligible_masks_df.select("id", "size", subset.alias("subset"))


def _match_long_cores(
    probes: DataFrame, targets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the similar pairs with at least one long core. Id pairs are deduplicated before joining word arrays."""

    def select_words(cores_df: DataFrame, side: str) -> DataFrame:
        return cores_df.select("id", "size", "usable").toDF(
            side, f"{side}_size", f"{side}_words"
        )

    pairs_df = signature_matches(probes, targets).distinct()
    for cores_df, side in ((probes, "probe"), (targets, "target")):
        pairs_df = lookup_join(
            pairs_df, force_shuffle_join(select_words(cores_df, side)), [side], "inner"
        )
    triple_matches_df = _filter_by_similarity(
        pairs_df, array_size(array_intersect("probe_words", "target_words")), threshold
    )

    # With a low threshold a match may share fewer than three words, so fall back to the prefix filter.
    probes, targets = (
        df.filter(col("needed") < _SIGNATURE_SIZE) for df in (probes, targets)
    )
    is_long = col("is_long")
    max_prefix_length = col("size")
    return triple_matches_df.unionByName(
        _match_by_prefix_filter(
            probes.filter(is_long), targets, threshold, max_prefix_length
        )
    ).unionByName(
        _match_by_prefix_filter(
            probes.filter(~is_long),
            targets.filter(is_long),
            threshold,
            max_prefix_length,
        )
    )


def signature_matches(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return one ``probe`` and ``target`` row per shared triple signature, excluding pairs of two short cores."""

    def hash_signatures(
        cores_df: DataFrame, side: str, probe_is_long_flags: Column
    ) -> DataFrame:
        tagged_df = _build_triple_signatures(cores_df).withColumn(
            "probe_is_long", explode(probe_is_long_flags)
        )
        return tagged_df.select(
            "id", xxhash64("probe_is_long", "classes", "triple")
        ).toDF(side, "signature")

    probe_signatures_df = hash_signatures(probes, "probe", array("is_long"))
    target_signatures_df = hash_signatures(
        targets, "target", array_distinct(array(lit(True), ~col("is_long")))
    )
    matches_df = salted_join(
        probe_signatures_df,
        target_signatures_df,
        "signature",
        spread_by="probe",
        shuffle=True,
    )
    return matches_df.drop("signature")


def _build_triple_signatures(cores_df: DataFrame) -> DataFrame:
    """Build word-triple signatures such that any two similar cores with an overlap of three or more share one.

    Words are hashed into m buckets, with m stored in ``classes``. By the pigeonhole principle, three of the 2m + 1
    rarest words that two cores share fall in the same bucket. For each pair, m is the largest power of two such
    that 3m does not exceed the overlap, which keeps the number of signatures proportional to the core length.
    """
    num_buckets = col("classes")
    word_count = array_size("usable")

    def bucket_exponent(overlap: Column) -> Column:
        return length(F.bin(greatest(floor(overlap / _SIGNATURE_SIZE), lit(1)))) - 1

    def slice_after(position_col: str) -> Column:
        return F.slice("rest", col(position_col) + 2, word_count)

    bucket_counts = transform(
        sequence(bucket_exponent(col("needed")), bucket_exponent(word_count)),
        lambda n: F.pow(2, n).cast("int"),
    )
    prefix = F.slice(
        "usable",
        1,
        word_count
        - greatest("needed", _SIGNATURE_SIZE * num_buckets)
        + 2 * num_buckets
        + 1,
    )
    words_by_bucket = transform(
        sequence(lit(0), num_buckets - 1),
        lambda bucket: F.filter(
            prefix, lambda word: pmod(F.hash(word), num_buckets) == bucket
        ),
    )
    passthrough_cols = ["id", "is_long", "classes", "usable"]
    return (
        cores_df.withColumn("classes", explode(bucket_counts))
        .select(*passthrough_cols, explode(words_by_bucket).alias("rest"))
        .select(*passthrough_cols, "rest", posexplode("rest").alias("at", "first"))
        .select(*passthrough_cols, "first", slice_after("at").alias("rest"))
        .select(
            *passthrough_cols, "first", "rest", posexplode("rest").alias("at", "second")
        )
        .select(
            *passthrough_cols,
            "first",
            "second",
            explode(slice_after("at")).alias("third"),
        )
        .select(
            "id",
            "is_long",
            "classes",
            array("first", "second", "third").alias("triple"),
        )
    )


def _match_by_prefix_filter(
    probes: DataFrame,
    targets: DataFrame,
    threshold: Fraction,
    max_prefix_length: Column,
) -> DataFrame:
    """Return the similar pairs whose rarest shared word is within the first ``max_prefix_length`` words of both."""
    pairs_df = _explode_prefix_words(probes, "probe", max_prefix_length).join(
        force_shuffle_join(_explode_prefix_words(targets, "target", max_prefix_length)),
        "word",
    )
    candidates_df = pairs_df.filter(
        least("probe_left", "target_left") >= _min_overlap(threshold)
    )
    return _filter_by_similarity(
        candidates_df,
        array_size(array_intersect("probe_words", "target_words")),
        threshold,
    )


def _explode_prefix_words(
    profiles_df: DataFrame, side: str, max_prefix_length: Column
) -> DataFrame:
    """Return one row per prefix word of each set.

    The last ``needed - 1`` words are excluded, since an overlap starting there would be too small to match.
    """
    prefix = F.slice(
        "usable", 1, least(max_prefix_length, array_size("usable") - col("needed") + 1)
    )
    return profiles_df.select("*", posexplode(prefix).alias("position", "word")).select(
        "word",
        col("id").alias(side),
        col("size").alias(f"{side}_size"),
        col("usable").alias(f"{side}_words"),
        (array_size("usable") - col("position")).alias(f"{side}_left"),
    )
