"""Lossless CSV I/O: every field is a string and round-trips unchanged."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from thermotill.functions.cells import NULL_MARKERS
from thermotill.functions.quoting import identifier
from thermotill.operators.conform import SchemaMismatchError, nullify_missing_values
from thermotill.sources.csv_records import read_records
from thermotill.storage.files import Files
from thermotill.storage.saves import VersionedFolder


def read_csv(
    spark: SparkSession,
    path: str,
    mapping: Mapping[str, str] | None = None,
    *,
    marks: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Read UTF-8 CSV files of any size by header, renaming the columns in `mapping`.

    Spark's CSV reader resolves columns by position regardless of headers, and reads each multiline
    file in a single task. This reader splits every file and resolves columns by that file's header.
    After renaming, all files must have the same set of columns; the first file sets their order.
    Empty fields, missing fields and the null markers in `marks` become null; extra fields are
    ignored. For an export created by `write_csv`, the latest version is read.
    """
    records, headers = read_records(
        spark, VersionedFolder(spark, path).current() or path
    )
    if not headers:
        raise FileNotFoundError(f"no CSV file with a header at {path}")
    layouts = {
        layout: [(mapping or {}).get(name, name) for name in header]
        for layout, header in headers.items()
    }
    columns = next(iter(layouts.values()))
    for names in layouts.values():
        if len(set(names)) < len(names):
            raise SchemaMismatchError(f"a header at {path} has a name twice: {names}")
        if mismatched := set(names) ^ set(columns):
            raise SchemaMismatchError(
                f"columns that not every file has: {sorted(mismatched)}"
            )

    def column_sql(name: str) -> str:
        cases = (
            f"WHEN {layout}L THEN {names.index(name)}"
            for layout, names in layouts.items()
        )
        return f"get(cells, CASE layout {' '.join(cases)} END) AS {identifier(name)}"

    return nullify_missing_values(
        records.selectExpr(*map(column_sql, columns)), marks=marks
    )


def write_csv(df: DataFrame, folder: str, name: str, compression: str = "none") -> str:
    """Write a new version of the export `name` as CSV files, each with a header.

    Returns the new version's folder under `<folder>/<name>.csv`. Earlier versions are superseded
    but not deleted. Nulls and empty strings are both written as empty fields. Files written with
    a `compression` codec such as 'gzip' are later read by a single task each.
    """
    if not name.isidentifier():
        raise ValueError(f"an export is named by letters, digits and '_', not {name!r}")
    path = f"{folder.rstrip('/')}/{name}.csv"
    Files(df.sparkSession).claim(path)
    writer = df.write.options(
        header=True,
        compression=compression,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return VersionedFolder(df.sparkSession, path).add(writer.csv)
