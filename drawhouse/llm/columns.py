"""Column helpers that preserve a caller's input columns and avoid name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(named(name), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text.

    Keys sort by id, with null ids last.
    """
    return struct(
        named(id_column).isNull().alias("has_no_id"),
        named(id_column).alias("id"),
        xxhash64(text_or_empty(text_column)).alias("text_hash"),
    )


def alias_input_columns(table: DataFrame, /, **temp_cols: Column) -> DataFrame:
    """Append ``temp_cols``, giving the input columns internal aliases to avoid name collisions."""
    return table.select("*", *temp_cols.values()).toDF(
        *_input_column_aliases(table), *temp_cols
    )


def input_column_alias(table: DataFrame, name: str) -> str:
    """Return the alias that ``alias_input_columns(table)`` assigns to an input column."""
    return _input_column_aliases(table)[
        [col.lower() for col in table.columns].index(name.lower())
    ]


def restore_input_columns(
    df: DataFrame, table: DataFrame, /, **added: Column
) -> DataFrame:
    """Undo ``alias_input_columns(table)``, selecting the input columns and then the ``added`` ones.

    An added column replaces any input column with the same name (case-insensitive).
    """
    added_names = {name.lower() for name in added}
    input_cols = [
        F.col(alias).alias(name)
        for alias, name in zip(_input_column_aliases(table), table.columns)
        if name.lower() not in added_names
    ]
    return df.select(*input_cols, *(col.alias(name) for name, col in added.items()))


def _input_column_aliases(table: DataFrame) -> list[str]:
    return [f"_carried_{position}" for position in range(len(table.columns))]
