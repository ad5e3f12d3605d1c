"""Deterministic argmax, row hashing and composite key encoding, independent of row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotill.functions import quoting


def argmax_entry(key: str, score: str, where: str = "true") -> Column:
    """Aggregate: return a struct with the `key` and `score` of the highest-scoring row.

    Ties are broken by the smallest key; null scores and null keys sort last. Unlike a window, this
    uses map-side aggregation, so each task shuffles one row per group regardless of group size.
    """
    return F.expr(f"""min(named_struct(
            'unscored', ({score}) IS NULL, 'inverse', -({score}),
            'unnamed', ({key}) IS NULL, 'key', {key}, 'score', {score}
        )) FILTER (WHERE {where})""")


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of the seed and the given columns.

    Spark's hashes skip nulls, which would make (null, 'a') and ('a', null) collide, so each
    column is preceded by a null indicator.
    """
    quoted_names = [quoting.identifier(column) for column in columns]
    return F.expr(
        f"xxhash64({seed}L, {', '.join(f'{name} IS NULL, {name}' for name in quoted_names)})"
    )


def packed(columns: Sequence[str]) -> Column:
    """Encode string or date columns as a single collision-free binary key.

    Bytes FF and FE never occur in UTF-8, so they are safe to use as the delimiter and null marker.
    """
    encoded_values = (
        f"coalesce(binary(string({quoting.identifier(name)})), X'FE')"
        for name in columns
    )
    return F.expr(f"""concat({", X'FF', ".join(encoded_values)})""")
