"""Parallel reader for CSV files of any size, with support for multiline quoted fields.

Spark reads a file as lines, in byte ranges. Whether a range starts inside a quoted field depends on all preceding
content, so each range is evaluated for both initial quote states. One summary row per range then resolves the actual
state and the number of preceding records, and the few multiline records are reassembled.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    input_file_name,
    last,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from vitrine.functions.csv_text import ends_within_quotes
from vitrine.functions.numbers import zero_if_null
from vitrine.operators.joins import broadcast_if_small, lookup_join
from vitrine.scratch import materialize, store

# Two-element array columns hold one value per initial quote state: outside quotes, then inside quotes.
_QUOTE_STATES = (False, True)
_RANGE_KEYS = ["file_name", "range_start"]


def scan_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Read a file or folder as text lines, in the format that ``read_csv_records`` expects."""
    return reader.text(path, lineSep="\n")


def read_csv_records(scan_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``record_no`` and the raw text of each ``record``.

    Record numbers are consecutive within a file, starting at 0 for the header.
    """
    lines_df = store(_lines_with_quote_states(scan_df))
    ranges_df = broadcast_if_small(materialize(_resolve_range_states(lines_df)))
    is_continuation = _value_for_quote_state("quoted", col("range_is_quoted"))
    record_no = (
        col("records_before")
        + _value_for_quote_state("records_begun", col("range_is_quoted"))
        - 1
    )
    numbered_df = lookup_join(lines_df, ranges_df, _RANGE_KEYS, "inner").withColumn(
        "record_no", record_no
    )

    is_multiline = is_continuation | _value_for_quote_state("step", is_continuation)
    single_line_df = numbered_df.filter(~is_multiline & _is_non_empty_line()).select(
        "file_name", "record_no", col("line").alias("record")
    )
    sorted_lines = sort_array(collect_list(struct("range_start", "position", "line")))[
        "line"
    ]
    return single_line_df.union(
        numbered_df.filter(is_multiline)
        .groupBy("file_name", "record_no")
        .agg(array_join(sorted_lines, "\n"))
    )


def _lines_with_quote_states(scan_df: DataFrame) -> DataFrame:
    """Return each ``line``, whether it starts ``quoted``, and the running count ``records_begun`` within its range.

    Both values are computed for each possible initial quote state of the range.
    """
    lines_df = scan_df.select(
        input_file_name().alias("file_name"),
        col("_metadata.file_block_start").alias("range_start"),
        monotonically_increasing_id().alias("position"),
        make_valid_utf8("value").alias("line"),
    )
    range_window = Window.partitionBy(*_RANGE_KEYS).orderBy("position")
    transition = array(
        *[ends_within_quotes(col("line"), state) for state in _QUOTE_STATES]
    )
    record_counts = [
        count_if(~col("quoted")[int(state)] & _is_non_empty_line()).over(
            _cumulative_window(range_window, 0)
        )
        for state in _QUOTE_STATES
    ]
    return _with_quote_state(
        lines_df.withColumn("step", transition), range_window
    ).withColumn("records_begun", array(*record_counts))


def _resolve_range_states(lines_df: DataFrame) -> DataFrame:
    """Return each range's actual initial quote state and the number of records that start before it."""
    end_states = array(
        *[
            _value_for_quote_state("step", col("quoted")[int(state)])
            for state in _QUOTE_STATES
        ]
    )
    last_line = max_by(struct(end_states.alias("step"), "records_begun"), "position")
    ranges_df = (
        lines_df.groupBy(*_RANGE_KEYS)
        .agg(last_line.alias("last"))
        .select(*_RANGE_KEYS, "last.*")
    )

    file_window = Window.partitionBy("file_name").orderBy("range_start")
    resolved_df = _with_quote_state(ranges_df, file_window).withColumn(
        "range_is_quoted", col("quoted")[0]
    )
    records_before = F.sum(
        _value_for_quote_state("records_begun", col("range_is_quoted"))
    ).over(_cumulative_window(file_window, -1))
    return resolved_df.select(
        *_RANGE_KEYS,
        "range_is_quoted",
        zero_if_null(records_before).alias("records_before")
    )


def _with_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``quoted``: whether a row starts inside quotes, for each initial state of the window's first row.

    A row's ``step`` is a state transition that maps its start state to its end state. It either preserves the
    state, toggles it, or resets it to a constant. The current state is therefore the value of the last reset,
    combined with the parity of the toggles since then.
    """
    end_if_unquoted = col("step")[0]
    end_if_quoted = col("step")[1]
    toggle_count = count_if(end_if_unquoted & ~end_if_quoted).over(
        _cumulative_window(window, -1)
    )
    reset_state = when(
        end_if_unquoted == end_if_quoted, end_if_unquoted != col("flipped")
    )
    return (
        df.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn(
            "fixed",
            last(reset_state, ignorenulls=True).over(_cumulative_window(window, -1)),
        )
        .withColumn(
            "quoted",
            array(
                *[
                    coalesce("fixed", lit(state)) != col("flipped")
                    for state in _QUOTE_STATES
                ]
            ),
        )
        .drop("flipped", "fixed")
    )


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _value_for_quote_state(array_column: str, is_quoted: Column) -> Column:
    return get(array_column, is_quoted.cast("int"))


def _is_non_empty_line() -> Column:
    return ~col("line").isin("", "\r")
