"""Column helpers for adding operator results to DataFrames with arbitrary schemas."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, make_valid_utf8, transform

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column | str) -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and coalesce nulls to the empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element evaluation in array functions."""
    return transform(array(value), lambda x: body(x))[0]
