"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    transform,
    unhex,
)


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 with U+FFFD, for use in Python tasks."""
    return make_valid_utf8(text_or_empty(name))


def text_digest(name: str = "text") -> Column:
    """Return a 16-byte hash to shuffle in place of the full text."""
    return unhex(substring(sha2(text_or_empty(name), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(
    df: DataFrame, struct_col: Column, within: str | None = None
) -> DataFrame:
    """Add the fields of ``struct_col`` to ``df``, replacing columns with the same names.

    Operators that need temporary columns wrap the input row in a struct to avoid name collisions.
    If ``within`` names that struct, its fields are returned instead of the columns of ``df``.

    ``struct_col`` is expanded by a generator. Spark does not push predicates through generators,
    so a downstream filter on a field does not evaluate the struct again.
    """
    fields = inline(array(struct_col))
    new_names = {name.lower() for name in df.select(fields).columns}
    if within:
        names = df.schema[within].dataType.names
        input_columns = {name: col(within)[name].alias(name) for name in names}
    else:
        input_columns = {
            name: col("`" + name.replace("`", "``") + "`") for name in df.columns
        }
    passthrough_columns = [
        column
        for name, column in input_columns.items()
        if name.lower() not in new_names
    ]
    return df.select(*passthrough_columns, fields)
