"""Rename, union and clean DataFrames by column name, never by position."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from thermotill.functions import cells
from thermotill.functions.picks import packed
from thermotill.functions.quoting import identifier
from thermotill.operators.screening import split_duplicate_candidates


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame's columns don't match the expected schema."""


def conform(df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Select only the layout's columns, aliased to their field names. Raise if any is missing."""
    present = set(df.columns)
    missing = [name for name in layout if name not in present]
    if missing:
        raise SchemaMismatchError(f"missing columns {missing}; found {df.columns}")
    return df.selectExpr(
        *(
            f"{identifier(name)} AS {identifier(field)}"
            for name, field in layout.items()
        )
    )


def to_layout(df: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Restore a source system's column names and order. This is the inverse of `conform`."""
    return conform(df, {field: name for name, field in layout.items()})


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the mapped columns (case-sensitive) and leave the others unchanged."""
    new_names = [mapping.get(name, name) for name in df.columns]
    if len(set(new_names)) < len(new_names):
        raise SchemaMismatchError(
            f"renaming {df.columns} gives a name twice: {new_names}"
        )
    return df.toDF(*new_names)


def stack(dfs: Iterable[DataFrame], allow_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates.

    All inputs must have the same columns unless `allow_missing` is set, in which case missing
    columns are filled with nulls.
    """
    dfs = list(dfs)
    if not allow_missing:
        column_sets = [set(df.columns) for df in dfs]
        mismatched = set.union(*column_sets) - set.intersection(*column_sets)
        if mismatched:
            raise SchemaMismatchError(
                f"columns that not every table has: {sorted(mismatched)}"
            )
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing), dfs)


def nullify_missing_values(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    marks: Sequence[str] = cells.NULL_MARKERS,
) -> DataFrame:
    """Convert empty strings and null markers to null in the given string columns (default: all)."""
    return df.withColumns(
        {
            name: cells.missing_to_null(identifier(name), marks)
            for name in columns or df.columns
        }
    )


def distinct_rows(
    df: DataFrame, columns: Sequence[str], checked: DataFrame | None = None
) -> DataFrame:
    """Compute `df.distinct().select(*columns)` with a smaller shuffle, for an all-string schema.

    Only duplicate candidates are shuffled; see `split_duplicate_candidates`, which also documents
    `checked`. Unselected columns are only needed for comparison, so they are packed into one value
    before the shuffle.
    """
    output_columns = [identifier(name) for name in dict.fromkeys(columns)]
    other_columns = [name for name in df.columns if name not in columns]
    unique_rows, candidates = split_duplicate_candidates(df, checked=checked)
    if len(other_columns) > 1:
        candidates = candidates.withColumn("_others", packed(other_columns)).selectExpr(
            *output_columns, "_others"
        )
    return unique_rows.selectExpr(*output_columns).union(
        candidates.distinct().selectExpr(*output_columns)
    )
