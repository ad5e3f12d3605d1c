"""Block-wise reading of arbitrarily large text files where parsing depends on preceding lines.

The first scan aggregates each block into one summary row, and the summaries are accumulated per
file. The second scan joins the result back to the lines. No task holds more than one block or one
file's summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

# About 60 MB of summaries, covering 250 TB of text. Above this, Spark chooses the join strategy.
MAX_BROADCAST_BLOCKS = 2_000_000
_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(
    spark: SparkSession, path: str, where: str = "true", **options: object
) -> DataFrame:
    """Read each `line` with its `file_path`, `file_size`, `block` offset, `block_key` and `id`.

    IDs increase within a block. Spark sizes file splits by the number of cores currently available,
    so the files are read in a separate session with a fixed minimum partition count. This keeps
    blocks and IDs deterministic across scans.
    """
    scan_session = spark.newSession()
    scan_session.conf.set(
        _MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
    )
    for key, value in spark.conf.getAll.items():
        if key.startswith("spark.sql.files.") or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    raw_df = scan_session.read.options(**options).text(path, lineSep="\n").filter(where)
    lines = raw_df.selectExpr(
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block_key",
        "monotonically_increasing_id() AS id",
        "value AS line",
    )
    # A union inherits the session of its left side, so an empty DataFrame binds the result and all
    # downstream transformations to the caller's session.
    schema_df = spark.range(0).select(
        F.from_json(F.lit("{}"), lines.schema).alias("row")
    )
    return schema_df.select("row.*").limit(0).union(lines)


def summarize(lines: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row per block with its `first_id`, `last_id` and the given aggregates."""
    agg_exprs = map(F.expr, ("min(id) AS first_id", "max(id) AS last_id", *aggregates))
    return lines.groupBy("file_path", "block", "block_key").agg(*agg_exprs)


def file_window() -> WindowSpec:
    return Window.partitionBy("file_path")


def cumulative_file_window() -> WindowSpec:
    """Return a window over the summaries from the start of a file through the current block."""
    return file_window().orderBy("block")


def with_summaries(
    lines: DataFrame, summaries: DataFrame, n_blocks: int | None = None
) -> DataFrame:
    """Join each line to its block's materialized summary.

    Pass `n_blocks` to allow a broadcast join when each summary holds only a few numeric values.
    """
    use_broadcast = n_blocks is not None and n_blocks <= MAX_BROADCAST_BLOCKS
    joined = lines.join(
        F.broadcast(summaries) if use_broadcast else summaries, "block_key", "left"
    )
    error_sql = "raise_error('a file changed while it was being read')"
    return joined.filter(f"IF(id BETWEEN first_id AND last_id, true, {error_sql})")
