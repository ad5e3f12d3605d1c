"""Seeded, exact-size sampling that is independent of row order, partitioning and retries.

Each row gets a pseudo-random draw from a hash of its content, and a sample of size k consists of
the rows with the k smallest draws. Duplicate rows are distinguished by a copy number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.functions.picks import row_hash
from thermotill.operators.joins import null_safe_join
from thermotill.operators.ranking import top_rows_per_group
from thermotill.operators.screening import split_duplicate_candidates
from thermotill.storage import scratch

COPIES_PER_TASK = 100_000
HISTOGRAM_BITS = 10
MAX_FINALISTS = 2000

# Combine two 64-bit hashes so that collisions are negligible even across trillions of rows.
_DRAW = "named_struct('high', xxhash64(_identity, copy_no), 'low', xxhash64(copy_no, _identity))"


def with_copy_number(
    frame: DataFrame, copies_per_task: int = COPIES_PER_TASK
) -> DataFrame:
    """Add `copy_no`, a 1-based sequence number within each set of identical rows.

    Duplicates are counted and exploded back into rows to avoid a window sort. Heavily duplicated
    rows are exploded across multiple tasks.
    """
    counts = frame.groupBy(*frame.columns).agg(F.expr("count(*) AS _copies"))
    small_groups = counts.filter(f"_copies <= {copies_per_task}").withColumn(
        "_first", F.expr("1L")
    )
    large_groups = (
        counts.filter(f"_copies > {copies_per_task}")
        .withColumn(
            "_first", F.expr(f"explode(sequence(1L, _copies, {copies_per_task}))")
        )
        .repartition(frame.sparkSession.sparkContext.defaultParallelism)
    )
    copy_no_sql = (
        f"explode(sequence(_first, least(_first + {copies_per_task - 1}, _copies)))"
    )
    return (
        small_groups.unionByName(large_groups)
        .withColumn("copy_no", F.expr(copy_no_sql))
        .drop("_first", "_copies")
    )


def sample_rows(frame: DataFrame, n: int, seed: int) -> DataFrame:
    """Sample n rows uniformly without replacement, or return all rows if there are fewer.

    Intended for small n. Each task keeps only its n smallest draws, and the result is materialized.
    """
    with_draws = _with_row_identity(frame, seed).withColumn("_draw", F.expr(_DRAW))
    sampled = with_draws.orderBy("_draw").limit(n)
    return scratch.materialize(sampled.drop("_identity", "copy_no", "_draw"))


def mark_sample(
    frame: DataFrame,
    sample_size_fn: Callable[[int], int],
    seed: int,
    eligible: str = "true",
) -> DataFrame:
    """Add an `is_chosen` flag that is true for exactly `sample_size_fn(n)` of the n eligible rows.

    Supports any sample size. Also adds `coin`, a separate unbiased random boolean for each row.
    """
    numbered = _with_row_identity(frame, seed)
    draws = numbered.filter(eligible).selectExpr(f"{_DRAW} AS draw")
    with scratch.held(frame.sparkSession, draws) as stored_draws:
        threshold = _find_sample_threshold(stored_draws, sample_size_fn)
    is_chosen = "false"
    if threshold:
        threshold_sql = f"named_struct('high', {threshold[0]}L, 'low', {threshold[1]}L)"
        is_chosen = f"({eligible}) IS TRUE AND {_DRAW} <= {threshold_sql}"
    flags = {"is_chosen": F.expr(is_chosen), "coin": F.expr(f"{_DRAW}.low % 2 = 0")}
    return numbered.withColumns(flags).drop("_identity", "copy_no")


def mark_random_row(frame: DataFrame, seed: int, eligible: Column) -> DataFrame:
    """Add an `is_chosen` flag that is true for one eligible row, if any, but not its duplicates.

    Only rows identical to the chosen row are shuffled.
    """
    with_draws = frame.filter(eligible).withColumn(
        "_draw", row_hash(frame.columns, seed)
    )
    chosen_row = with_draws.orderBy("_draw", *frame.columns).drop("_draw").first()
    if chosen_row is None:
        return frame.withColumn("is_chosen", F.lit(False))
    is_match = reduce(and_, map(F.equal_null, frame.columns, map(F.lit, chosen_row)))
    matched = with_copy_number(frame.filter(is_match)).withColumn(
        "is_chosen", F.expr("copy_no = 1")
    )
    unmatched = frame.filter(~is_match).withColumn("is_chosen", F.lit(False))
    return unmatched.unionByName(matched.drop("copy_no"))


def sample_per_group(
    frame: DataFrame,
    group_cols: Sequence[str],
    key: Sequence[str],
    n: int,
    seed: int,
    size: str,
) -> DataFrame:
    """Sample n rows per group (all if fewer), adding the group's row count as column `size`.

    `key` must uniquely identify a row. Only about the 2n + 200 smallest draws per group are
    shuffled and ranked; the probability that fewer than n pass this prefilter is below 1e-70.
    """
    group_sizes = scratch.materialize(
        frame.groupBy(*group_cols).agg(F.count("*").alias(size))
    )
    with_draws = null_safe_join(frame, group_sizes, group_cols).withColumn(
        "_draw", row_hash(key, seed)
    )
    candidates = with_draws.filter(
        f"(_draw / pow(2, 64) + 0.5) * {size} <= {2 * n + 200}"
    )
    order_by = [F.asc(name) for name in ("_draw", *key)]
    return top_rows_per_group(candidates, group_cols, order_by, n, "_place").drop(
        "_draw", "_place"
    )


def _with_row_identity(frame: DataFrame, seed: int) -> DataFrame:
    """Add `copy_no` and `_identity`, shuffling only the duplicate candidates."""
    unique_rows, candidates = split_duplicate_candidates(frame)
    numbered = unique_rows.selectExpr("*", "1L AS copy_no").unionByName(
        with_copy_number(candidates)
    )
    return numbered.withColumn("_identity", _identity(frame.columns, seed))


def _identity(columns: Sequence[str], seed: int) -> Column:
    first_hash = row_hash(columns, seed)
    second_hash = row_hash(columns, ~seed)
    return F.struct(first_hash.alias("first"), second_hash.alias("second"))


def _find_sample_threshold(
    draws: DataFrame, sample_size_fn: Callable[[int], int]
) -> tuple[int, int] | None:
    """Find the k-th smallest draw for sample size k, or return None for an empty sample.

    Uses radix selection to avoid a sort. Each pass buckets the candidates by their next bits and
    keeps the bucket containing the k-th draw. A trillion rows take three passes, and each pass
    collects only a histogram.
    """
    rank = None
    for shift in range(64 - HISTOGRAM_BITS, -1, -HISTOGRAM_BITS):
        prefix = f"shiftright(draw.high, {shift})"
        buckets = sorted(draws.groupBy(F.expr(prefix)).count().collect())
        if rank is None:
            n_rows = sum(n_draws for _, n_draws in buckets)
            rank = min(sample_size_fn(n_rows), n_rows)
            if rank < 1:
                return None
        for bucket, n_draws in buckets:
            if rank <= n_draws:
                break
            rank -= n_draws
        draws = draws.filter(f"{prefix} = {bucket}")
        if n_draws <= MAX_FINALISTS:
            break
    return tuple(sorted(draws.select("draw.*").collect())[rank - 1])
