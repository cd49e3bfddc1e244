"""Projections: selecting, renaming, flattening and decoding columns."""

from collections import Counter
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.types import DataType, StringType, StructType, VariantType

from vitrine.functions import json_values
from vitrine.functions.csv_text import normalize_name
from vitrine.functions.text import null_if_missing


def select_and_rename(
    df: DataFrame, column_mapping: Mapping[str, str], ignore_absent: bool = False
) -> DataFrame:
    """Select the columns named by the keys of ``column_mapping``, in order, and rename them to its values."""
    selected_names = (
        [name for name in column_mapping if name in df.columns]
        if ignore_absent
        else column_mapping
    )
    return df.select(
        *[col(name).alias(column_mapping[name]) for name in selected_names]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalise all column names. Raises ``ValueError`` if the normalised names collide."""
    names = [normalize_name(name) for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(f"Column names collide after normalising: {collisions}")
    return df.toDF(*names)


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Replace missing-value tokens with null in every string column."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {name: null_if_missing(_quoted_col(name)) for name in string_columns}
    )


def flatten_structs(df: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Flatten structs into ``parent_child`` columns, up to ``max_depth`` levels deep. Arrays are left unchanged."""

    def iter_leaf_columns(
        value: Column, data_type: DataType, path: list[str]
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType) and (
            max_depth is None or len(path) <= max_depth
        ):
            for field in data_type:
                yield from iter_leaf_columns(
                    value[field.name], field.dataType, [*path, field.name]
                )
        else:
            yield value.alias("_".join(path))

    return df.select(
        *[
            leaf
            for f in df.schema
            for leaf in iter_leaf_columns(_quoted_col(f.name), f.dataType, [f.name])
        ]
    )


def with_column_evaluated_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate ``value`` only once per row.

    The optimizer inlines a regular column's expression into every filter on it, but cannot inline a generator.
    """
    return df.withColumn(name, explode(array(value)))


def decode_variant(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Replace a variant column with the typed fields of ``schema``. Missing or malformed fields are null."""
    wire_schema = json_values.wire_type(schema, integer_leaf=VariantType())
    fields = {
        field.name: json_values.convert_from_wire_type(
            col(column)[field.name], wire_schema[field.name].dataType, field.dataType
        )
        for field in schema
    }
    return (
        with_column_evaluated_once(df, column, col(column).try_cast(wire_schema))
        .withColumns(fields)
        .drop(column)
    )


def _quoted_col(name: str) -> Column:
    """Reference a top-level column, quoting its name so that dots are not parsed as nested field access."""
    return col("`" + name.replace("`", "``") + "`")
