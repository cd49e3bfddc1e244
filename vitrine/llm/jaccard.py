"""An exact Jaccard self-join on word shingles, using T-occurrence search.

Spark partitions candidate sets into cells of bounded size. Within each cell, DivideSkip finds the sets that meet
the required overlap.

1. Identical sets are deduplicated to one representative.
2. Each prefix shingle maps to a bucket: the highest ``badge`` among the sets with that shingle in their prefix. Two
   similar sets share a prefix shingle and therefore a bucket, yet a set with hundreds of prefix shingles is
   assigned to only a few buckets.
3. A bucket too large for one cell is hash-partitioned across several. Its pivot, the set with the highest
   ``badge``, is replicated to each, which connects a cluster of near-duplicates of any size in linear time.
4. Sets not connected to the pivot are then compared with the rest of their bucket, limited to the sizes allowed by
   their prefix position. No link is missed, and no posting list or cluster is truncated.
"""

from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from vitrine.llm.blocks import BLOCK_BYTES
from vitrine.llm.corpus import with_row_key, exclude_rows
from vitrine.llm.divide_skip import InvertedIndex
from vitrine.llm.shingles import build_set_profiles
from vitrine.operators.components import connected_components
from vitrine.operators.joins import broadcast_if_small, lookup_join
from vitrine.operators.picking import first_per_key
from vitrine.scratch import store

SETS_PER_CELL = 256
SHINGLES_PER_CELL = 250_000

_SIZE_BAND_RATIO = 1.02
_SET_KEY_COLUMNS = ["doc_id", "badge"]
_MEMBER_COLUMNS = ["bucket", *_SET_KEY_COLUMNS, "size", "reach"]
_SEARCH_RESULT_SCHEMA = """
    bucket long, doc_id long, badge long, size long, reach long, is_split boolean,
    root long, with_pivot boolean, links array<struct<other_id: long, overlap: long, union: long>>
"""
_LINKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [("other_id", pa.int64()), ("overlap", pa.int64()), ("union", pa.int64())]
    )
)


class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text with fewer than ``width`` words is one shingle.
    Null texts and texts without words have an empty set and never match; rows with a null id never match either.
    Rows that share an id are compared by their own text, but the id is a single node in the similarity graph.
    Other columns are ignored, and empty input returns no rows.

    The constructor profiles the corpus and materializes the shingle sets; the methods then search them.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        cell_sets: int = SETS_PER_CELL,
        block_bytes: int = BLOCK_BYTES,
    ):
        if not 0 < percent <= 100:
            raise ValueError(
                f"The similarity must be a percentage above 0, not {percent}"
            )
        self._percent = percent
        self._cell_sets = cell_sets
        self._sets = store(build_set_profiles(docs, width, percent, block_bytes))
        profile_aggs = [
            first(name).alias(name)
            for name in self._sets.columns
            if name not in ("doc_id", "digest")
        ]
        linkable = self._sets.filter(col("badge").isNotNull())
        self._representatives = store(
            linkable.groupBy("digest").agg(
                F.min("doc_id").alias("doc_id"), *profile_aggs
            )
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the minimum id in the component) for each row."""
        results = self._search(every_link=False)
        components = connected_components(
            results.select("doc_id", "root")
        ).withColumnRenamed("node", "doc_id")
        with_roots = self._representatives.join(components, "doc_id", "left")
        return self._labelled(with_roots, coalesce("root", "doc_id"), "component_id")

    def copies(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``representative_id`` (the minimum id with the same set) per row."""
        return self._labelled(self._representatives, col("doc_id"), "representative_id")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives: ``doc_id``, the larger ``other_id``, ``overlap`` and ``union``.

        Unlike ``groups``, both the cost and the output are quadratic in the size of a near-duplicate cluster.
        """
        links = self._search(every_link=True).select("doc_id", inline("links"))
        pair_ids = least("doc_id", "other_id").alias("doc_id"), greatest(
            "doc_id", "other_id"
        ).alias("other_id")
        return links.select(*pair_ids, "overlap", "union").distinct()

    def _labelled(
        self, representatives: DataFrame, label: Column, output_col: str
    ) -> DataFrame:
        labelled = lookup_join(
            self._sets,
            representatives.select("digest", label.alias(output_col)),
            ["digest"],
        )
        label_or_id = when(col("doc_id").isNotNull(), coalesce(output_col, "doc_id"))
        return labelled.select(
            "doc_id", col("size").alias("n_shingles"), label_or_id.alias(output_col)
        )

    def _search(self, every_link: bool) -> DataFrame:
        pivot_results = store(
            self._search_cells(self._cells_around_pivots(), every_link)
        )
        split_members = pivot_results.filter("is_split").select(
            *_MEMBER_COLUMNS, "root", "with_pivot"
        )
        unresolved = (
            split_members if every_link else split_members.filter(~col("with_pivot"))
        )
        if unresolved.isEmpty():
            return pivot_results
        return pivot_results.union(
            self._search_cells(
                self._cells_by_size(split_members, unresolved), every_link
            )
        )

    def _members(self) -> DataFrame:
        """Return the member sets of each bucket.

        ``reach`` is the maximum size of a similar set whose first shingle in common with the member maps to the bucket.
        """
        postings = self._representatives.select(
            *_SET_KEY_COLUMNS,
            "size",
            "prefix_start",
            posexplode("prefix").alias("place", "shingle"),
        )
        max_overlap = col("size") - col("prefix_start") - col("place")
        max_match_size = floor(
            max_overlap * (100 + self._percent) / self._percent
        ) - col("size")
        shingle_stats = postings.groupBy("shingle").agg(
            F.max("badge").alias("bucket"),
            F.min("size").alias("smallest"),
            count("*").alias("sets"),
        )
        shared_postings = lookup_join(
            postings, shingle_stats.filter(col("sets") > 1), ["shingle"], "inner"
        )
        candidates = shared_postings.filter(max_match_size >= col("smallest"))
        return candidates.groupBy("bucket", *_SET_KEY_COLUMNS, "size").agg(
            F.max(max_match_size).alias("reach")
        )

    def _part_count(self) -> Column:
        """Return an aggregate expression for the number of cells needed to hold a group of sets."""
        load = greatest(count("*") / self._cell_sets, F.sum("size") / SHINGLES_PER_CELL)
        return least(ceil(load), count("*")).alias("parts")

    def _cells_around_pivots(self) -> DataFrame:
        members = store(self._members())
        buckets = members.groupBy("bucket").agg(
            self._part_count(), F.max("badge").alias("pivot"), count("*").alias("sets")
        )
        candidates = lookup_join(
            members, buckets.filter(col("sets") > 1), ["bucket"], "inner"
        )
        cell_ids = when(
            col("badge") == col("pivot"), _all_partition_ids("parts")
        ).otherwise(array(_hash_partition_id("parts")))
        return candidates.select(
            *_MEMBER_COLUMNS,
            col("doc_id").alias("root"),
            (col("parts") > 1).alias("is_split"),
            lit(True).alias("searches"),
            lit(0).alias("band"),
            cell_ids.alias("cells"),
        )

    def _cells_by_size(self, members: DataFrame, unresolved: DataFrame) -> DataFrame:
        """Assign cells that pair each partition of ``unresolved`` with each partition of a compatible size band."""
        band_key = ["bucket", "band"]
        banded = members.withColumn("band", floor(log(_SIZE_BAND_RATIO, "size")))
        bands = banded.groupBy(*band_key).agg(
            self._part_count(),
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
        )
        size_filter = (col("smallest") <= col("reach")) & (
            col("size") <= col("furthest")
        )
        queries = store(
            lookup_join(unresolved, bands, ["bucket"], "inner").filter(size_filter)
        )
        grids = queries.groupBy(*band_key, col("parts").alias("host_parts")).agg(
            self._part_count()
        )

        def assign_cells(
            sets: DataFrame, is_query: bool, cell_ids: Column
        ) -> DataFrame:
            flags = lit(False).alias("is_split"), lit(is_query).alias("searches")
            with_grid = lookup_join(
                sets.select(*_MEMBER_COLUMNS, "root", "band"), grids, band_key, "inner"
            )
            return with_grid.select(
                *_MEMBER_COLUMNS, "root", *flags, "band", cell_ids.alias("cells")
            )

        grid_width = col("parts")
        grid_row = transform(
            _all_partition_ids("parts"),
            lambda i: _hash_partition_id("host_parts") * grid_width + i,
        )
        grid_col = transform(
            _all_partition_ids("host_parts"),
            lambda i: i * grid_width + _hash_partition_id("parts"),
        )
        return assign_cells(banded, False, grid_row).union(
            assign_cells(queries, True, grid_col)
        )

    def _search_cells(self, assignments: DataFrame, every_link: bool) -> DataFrame:
        with_shingles = lookup_join(
            assignments,
            self._representatives.select(*_SET_KEY_COLUMNS, "shared"),
            _SET_KEY_COLUMNS,
            "inner",
        )
        cells = (
            with_shingles.withColumn("cell", explode("cells"))
            .drop("cells")
            .groupBy("bucket", "band", "cell")
        )
        percent = self._percent
        return cells.applyInArrow(
            lambda sets: _search_cell(sets, percent, every_link), _SEARCH_RESULT_SCHEMA
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the minimum id in each ``JaccardJoin`` component, preserving all columns.

    If that id has several rows, one is kept. Rows with no words or a null id belong to no component and are kept.
    """
    groups = (
        JaccardJoin(docs, width, percent)
        .groups()
        .filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    )
    id_stats = groups.groupBy("doc_id").agg(
        (F.min("component_id") == col("doc_id")).alias("leads"),
        count("*").alias("rows"),
    )
    affected_ids = store(id_stats.filter(~col("leads") | (col("rows") > 1)))
    unaffected_docs = exclude_rows(docs, affected_ids.select("doc_id"))
    duplicate_root_ids = affected_ids.filter("leads").select("doc_id")
    if duplicate_root_ids.isEmpty():
        return unaffected_docs
    root_rows = lookup_join(
        with_row_key(docs).drop("text"),
        broadcast_if_small(duplicate_root_ids),
        ["doc_id"],
        "left_semi",
    )
    return unaffected_docs.union(
        first_per_key(root_rows, ["doc_id"], "text_hash").select("row.*")
    )


def _hash_partition_id(num_partitions_col: str) -> Column:
    return pmod(xxhash64("badge"), col(num_partitions_col))


def _all_partition_ids(num_partitions_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_partitions_col) - 1)


def _search_cell(sets: pa.Table, percent: int, every_link: bool) -> pa.Table:
    """Match each query set against the sets sorted before it, and merge the components of matching sets.

    Candidates already in the query's component are skipped. With ``every_link``, components are not merged, so
    all matching pairs are reported.
    """
    sets = sets.sort_by([("searches", "ascending"), ("badge", "descending")])
    doc_ids, sizes, roots = (
        sets[name].to_numpy() for name in ("doc_id", "size", "root")
    )
    n_shared = pc.binary_length(sets["shared"]).to_numpy() // 8
    index = InvertedIndex(
        np.frombuffer(b"".join(sets["shared"].to_pylist()), np.uint64), n_shared
    )
    _, first_row_by_root, root_indexes = np.unique(
        roots, return_index=True, return_inverse=True
    )
    component = first_row_by_root[root_indexes]

    links = [[] for _ in doc_ids]
    for query in np.flatnonzero(sets["searches"].to_numpy()).tolist():
        min_overlap = -(-percent * (sizes[:query] + sizes[query]) // (100 + percent))
        eligible = (min_overlap <= np.minimum(n_shared[:query], n_shared[query])) & (
            component[:query] != component[query]
        )
        candidates = np.flatnonzero(eligible).tolist()
        if not candidates:
            continue
        for other, overlap in index.search(
            query,
            int(min_overlap[eligible].min()),
            partial(_first_at_least, candidates),
        ):
            if overlap < min_overlap[other]:
                continue
            links[query].append(
                (doc_ids[other], overlap, sizes[query] + sizes[other] - overlap)
            )
            if not every_link:
                target, source = sorted((component[query], component[other]))
                component[component == source] = target
                candidates[:] = np.flatnonzero(
                    eligible & (component[:query] != target)
                ).tolist()

    result = {
        "root": roots[component],
        "with_pivot": component == 0,
        "links": pa.array(links, _LINKS_ARROW_TYPE),
    }
    return pa.table(
        {name: sets[name] for name in (*_MEMBER_COLUMNS, "is_split")} | result
    )


def _first_at_least(numbers: list[int], number: int) -> int | None:
    index = bisect_left(numbers, number)
    return numbers[index] if index < len(numbers) else None
