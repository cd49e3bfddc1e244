"""Parsing and validation of CSV exports whose headers vary between files.

An *export* is a row of ``file_id``, ``feed``, ``file_name`` and ``csv_text``. A file of any size can span several
such rows, each with the header, a subset of the records and their offset in ``records_before``. Records are
repartitioned in chunks before they are parsed into cells.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from vitrine.functions import csv_text
from vitrine.functions.arrays import sub_array
from vitrine.functions.text import null_if_missing
from vitrine.operators.columns import (
    normalize_column_names,
    nullify_missing_tokens,
    with_column_evaluated_once,
)
from vitrine.operators.joins import lookup_join
from vitrine.scratch import store
from vitrine.sources import files
from vitrine.sources.csv_files import read_csv_records, scan_lines

COLLIDING_COLUMNS = "colliding_columns"
MISSING_COLUMNS = "missing_columns"

_RECORDS_PER_CHUNK = 512


def read_uniform_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file of any size, or a folder of files with the same header, in parallel as string columns.

    Column names are normalized. ``line_no`` is a struct of ``file_name`` and ``record_no`` (1-based per file).
    """
    records = read_csv_records(scan_lines(spark.read, path))
    records = with_column_evaluated_once(
        records, "cells", csv_text.cells(col("record"))
    )
    headers = (
        records.filter(col("record_no") == 0)
        .select(csv_text.normalize_names(col("cells")))
        .distinct()
        .take(2)
    )
    if len(headers) != 1:
        raise ValueError(
            f"{path} must have exactly one header, but has {[names for (names,) in headers]}"
        )
    columns = [
        get("cells", position).alias(name)
        for position, name in enumerate(headers[0][0])
    ]
    rows = records.filter(col("record_no") > 0).select(
        struct("file_name", "record_no").alias("line_no"), *columns
    )
    return nullify_missing_tokens(normalize_column_names(rows))


def read_export_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the ``.csv`` files in each feed's folder as exports. The path is the ``file_id``, so files sort by path."""

    def read_feed(feed: str, folder: str) -> DataFrame:
        scan = scan_lines(
            spark.read.options(
                pathGlobFilter="*.[cC][sS][vV]", recursiveFileLookup=True
            ),
            folder,
        )
        records = read_csv_records(scan)
        offset = col("record_no") - 1
        headers = records.filter(offset < 0).select(
            "file_name", col("record").alias("header")
        )
        # Give every file a first chunk, so that header-only and zero-byte files are still counted and validated.
        placeholders = files.list_scanned_files(scan).select(
            "file_name", lit(1), lit(None)
        )
        chunks = (
            records.filter(offset >= 0)
            .union(placeholders)
            .groupBy(
                "file_name",
                (offset - offset % _RECORDS_PER_CHUNK).alias("records_before"),
            )
            .agg(
                sort_array(collect_list(struct("record_no", "record")))["record"].alias(
                    "records"
                )
            )
        )
        return lookup_join(chunks, headers, ["file_name"]).select(
            col("file_name").alias("file_id"),
            lit(feed).alias("feed"),
            "file_name",
            concat_ws("\n", "header", "records").alias("csv_text"),
            "records_before",
        )

    return store(
        reduce(
            DataFrame.union,
            [read_feed(feed, folder) for feed, folder in folders.items()],
        )
    )


def _record_offset(exports: DataFrame) -> Column:
    return (
        col("records_before")
        if "records_before" in exports.columns
        else lit(0).cast("bigint")
    )


def _with_header(exports: DataFrame) -> DataFrame:
    raw_names = coalesce(
        csv_text.cells(csv_text.header_record(col("csv_text"))), array()
    )
    return with_column_evaluated_once(exports, "raw_names", raw_names)


def _with_normalized_names(exports: DataFrame) -> DataFrame:
    return with_column_evaluated_once(
        _with_header(exports), "names", csv_text.normalize_names(col("raw_names"))
    )


def _chunk_records(exports: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Split the data records into chunks: one row of ``records``, ``first_record`` and ``passthrough_cols`` each."""
    with_records = with_column_evaluated_once(
        exports, "listed", csv_text.split_records(col("csv_text"))
    )
    record_count = array_size("listed")

    def build_chunk(start: Column) -> Column:
        records = sub_array(
            "listed", start, least(record_count - start + 1, lit(_RECORDS_PER_CHUNK))
        )
        return struct(
            (_record_offset(exports) + start - 1).alias("first_record"),
            records.alias("records"),
        )

    chunk_starts = when(
        record_count > 1, sequence(lit(2), record_count, lit(_RECORDS_PER_CHUNK))
    )
    chunks = with_records.select(
        "file_id", *passthrough_cols, inline(transform(chunk_starts, build_chunk))
    )
    return chunks.repartition("file_id", "first_record")


def _explode_records(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per record, with ``record_no``, ``cells`` and the chunk's other columns."""
    records = chunks.select("*", posexplode("records").alias("position", "record"))
    numbered = records.withColumn("record_no", col("first_record") + col("position"))
    parsed = with_column_evaluated_once(
        numbered, "cells", csv_text.cells(col("record"))
    )
    return parsed.drop("first_record", "records", "position", "record")


def export_cells(exports: DataFrame) -> DataFrame:
    """Return one row per record and header column. Short records are padded with nulls and extra cells dropped."""
    records = _explode_records(
        _chunk_records(_with_header(exports), array_size("raw_names").alias("width"))
    )
    exploded = records.withColumn("column_no", explode(sequence(lit(1), "width")))
    cell = null_if_missing(try_element_at("cells", col("column_no")))
    return exploded.select("file_id", "record_no", "column_no", cell.alias("cell"))


def parse_export_headers(exports: DataFrame) -> DataFrame:
    """Return one row per header cell, with its normalized name and whether that name is duplicated in the file."""
    sorted_names = sort_array("names")
    next_names = F.slice(sorted_names, 2, array_size("names"))
    duplicates = array_compact(
        zip_with(
            sorted_names,
            next_names,
            lambda name, next_name: when(name == next_name, name),
        )
    )
    headers = with_column_evaluated_once(
        _with_normalized_names(exports), "repeated", array_distinct(duplicates)
    )
    exploded = posexplode(arrays_zip("raw_names", "names")).alias("position", "column")
    return headers.select("file_id", "repeated", exploded).select(
        "file_id",
        (col("position") + 1).alias("column_no"),
        col("column.raw_names").alias("raw_name"),
        col("column.names").alias("column_name"),
        array_contains("repeated", col("column.names")).alias("collides"),
    )


def validate_exports(
    exports: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exports of the feeds in ``required_columns``, with column ``names`` and a ``reason`` if rejected."""
    names = col("names")
    reason = when(
        array_size(array_distinct(names)) < array_size(names), COLLIDING_COLUMNS
    )
    for feed, columns in required_columns.items():
        missing = array_except(lit(list(columns)), names)
        missing_reason = concat(lit(f"{MISSING_COLUMNS}: "), array_join(missing, ", "))
        reason = reason.when(
            (col("feed") == feed) & (array_size(missing) > 0), missing_reason
        )
    return _with_normalized_names(
        exports.filter(col("feed").isin(*required_columns))
    ).withColumn("reason", reason)


def materialize_export_validation(
    exports: DataFrame, required_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Materialize ``validate_exports`` as one row of ``file_id``, ``feed``, ``names`` and ``reason`` per file."""
    validated = validate_exports(
        exports.filter(_record_offset(exports) == 0), required_columns
    )
    return store(validated.select("file_id", "feed", "names", "reason"))


def get_rejected_exports(
    exports: DataFrame, headers: DataFrame | None = None
) -> DataFrame:
    """Return the exports that failed validation, with their full content and ``reason``.

    Accepts either validated exports, or raw exports with ``headers`` from ``materialize_export_validation``.
    """
    if headers is not None:
        exports = lookup_join(
            exports, headers.select("file_id", "reason"), ["file_id"], "inner"
        )
    return exports.filter(col("reason").isNotNull()).drop("raw_names", "names")


def parse_accepted_records(
    exports: DataFrame, feed: str, headers: DataFrame | None = None
) -> DataFrame:
    """Parse a feed's accepted exports into ``file_id``, ``record_no`` and a ``cells`` map keyed by column name.

    Accepts ``exports`` and ``headers`` in the same forms as ``get_rejected_exports``.
    """
    in_feed = col("feed") == feed
    is_accepted = col("reason").isNull()
    if headers is None:
        chunks = _chunk_records(exports.filter(in_feed & is_accepted), "names")
    else:
        accepted_headers = headers.filter(in_feed & is_accepted).select(
            "file_id", "names"
        )
        chunks = lookup_join(
            _chunk_records(exports.filter(in_feed)),
            accepted_headers,
            ["file_id"],
            "inner",
        )
    records = _explode_records(chunks)
    width = least(array_size("names"), array_size("cells"))
    cells_by_name = map_from_arrays(
        F.slice("names", 1, width), F.slice("cells", 1, width)
    )
    return with_column_evaluated_once(records, "cells", cells_by_name).drop("names")


def select_record_columns(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named cells of ``parse_accepted_records`` as columns; ``line_no`` sorts by file, then record."""
    line_no = struct("file_id", "record_no").alias("line_no")
    return records.select(line_no, *[col("cells")[name].alias(name) for name in names])
