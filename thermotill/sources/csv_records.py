"""Splittable CSV record reader that supports line breaks in quoted fields.

Whether a line ends inside a quoted field can depend on whether it started inside one. Propagating
this quote state across blocks gives each task the state of its first line. Lines are then merged
into records within each block; only the few records that cross a block boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotill.functions import csv_text
from thermotill.sources import blocks
from thermotill.storage import scratch


def read_records(
    spark: SparkSession, path: str
) -> tuple[DataFrame, dict[int, list[str]]]:
    """Return the `layout` and `cells` of each data record, and the column names of each layout.

    A file's header is its first non-blank line. Any line may end in LF or CRLF, and empty lines
    are skipped. Headers are detected on the executors, and only the distinct ones are collected
    to the driver.
    """
    lines = blocks.read_lines(spark, path).withColumns(
        {
            "from_outside": csv_text.ends_inside_quotes("line", starts_inside=False),
            "from_inside": csv_text.ends_inside_quotes("line", starts_inside=True),
        }
    )
    summaries = scratch.materialize(_summarize_blocks(lines))
    layouts = (
        summaries.groupBy("layout", "names")
        .agg(
            F.expr("min(file_path) AS first_file"),
            F.expr("count(*) AS n_blocks"),
            F.expr("bool_or(has_open_line) AS spans_lines"),
            F.expr("bool_or(starts_inside) AS spans_blocks"),
            F.expr("min(file_path) FILTER (WHERE is_broken) AS broken_file"),
        )
        .collect()
    )
    for bad_file in filter(None, (layout.broken_file for layout in layouts)):
        raise ValueError(
            f"a quoted cell is left open by the header or the last line of {bad_file}"
        )

    def add_block_metadata(df: DataFrame) -> DataFrame:
        metadata = summaries.drop("file_path", "block", "names")
        return blocks.with_summaries(
            df, metadata, sum(layout.n_blocks for layout in layouts)
        )

    records = (
        add_block_metadata(lines)
        .filter("id > header_id")
        .withColumnRenamed("line", "record")
    )
    if any(layout.spans_lines for layout in layouts):
        merged = _join_within_blocks(records)
        complete = merged.filter("NOT is_piece").select("layout", "record")
        if any(layout.spans_blocks for layout in layouts):
            spanning = records.filter("starts_inside OR ends_inside")
            complete = complete.union(
                _join_across_blocks(_join_within_blocks(spanning), summaries)
            )
        records = complete
    trimmed = records.withColumn("record", csv_text.strip_carriage_return("record"))
    # Wrap the split in a generator so it runs once per record, however many fields are selected.
    cells = F.explode(F.array(csv_text.cells("record"))).alias("cells")
    sorted_layouts = sorted(layouts, key=lambda layout: layout.first_file)
    headers = {layout.layout: layout.names for layout in sorted_layouts if layout.names}
    return trimmed.filter("record != ''").select("layout", cells), headers


def _summarize_blocks(lines: DataFrame) -> DataFrame:
    """Compute each block's file header, last non-data line id, and start and end quote states.

    A line whose end state is independent of its start state resets the quote state. Each later line
    that opens a field from outside quotes, and closes one from inside, toggles it. Block states
    compose the same way as line states.
    """
    non_blank_filter = r"FILTER (WHERE line >= '!' OR line RLIKE r'\S')"
    summaries = blocks.summarize(
        lines,
        f"min(id) {non_blank_filter} AS filled_id",
        f"min_by(line, id) {non_blank_filter} AS filled_line",
        "bool_or(from_outside) AS has_open_line",
        "max(2 * id + int(from_outside)) FILTER (WHERE from_outside = from_inside) AS settled",
        "collect_list(2 * id) FILTER (WHERE from_outside AND NOT from_inside) AS flips",
    ).withColumn(
        "n_flips",
        F.expr(
            "nvl(settled % 2, 0) + size(filter(flips, at -> at > nvl(settled, -1)))"
        ),
    )
    window = blocks.cumulative_file_window()
    header_block = F.when(F.isnotnull("filled_id"), F.col("block"))
    cumulative_flips = F.sum("n_flips").over(window)
    prior_flips = F.col("n_so_far") - F.col("n_flips")
    flips_before_reset = F.max(F.when(F.isnotnull("settled"), prior_flips).otherwise(0))
    is_malformed = F.expr("is_last AND ends_inside") | csv_text.ends_inside_quotes(
        "header"
    )
    return (
        summaries.withColumns(
            {
                "n_so_far": cumulative_flips,
                "header": F.first("filled_line", ignorenulls=True).over(window),
                "header_block": F.min(header_block).over(window),
                "is_last": F.lead("block").over(window).isNull(),
            }
        )
        .withColumn(
            "ends_inside",
            (F.col("n_so_far") - flips_before_reset.over(window)) % 2 == 1,
        )
        .withColumn("header", csv_text.strip_carriage_return("header"))
        .select(
            *("file_path", "block", "block_key", "first_id", "last_id"),
            F.expr("xxhash64(header) AS layout"),
            csv_text.cells("header").alias("names"),
            F.expr(
                "IF(block > header_block, -1, nvl(filled_id, last_id)) AS header_id"
            ),
            "has_open_line",
            F.lag("ends_inside", default=False).over(window).alias("starts_inside"),
            "ends_inside",
            is_malformed.alias("is_broken"),
        )
    )


def _join_within_blocks(lines: DataFrame) -> DataFrame:
    """Merge each block's lines into records, flagging cross-block fragments with `is_piece`."""

    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for input_batch in batches:
            batch = pa.concat_batches([*carryover, input_batch])
            from_outside, from_inside, is_first, is_last, starts_inside = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names[3:]
            )
            is_continuation = is_first & starts_inside
            is_reset = is_first | (from_outside == from_inside)
            flips = np.where(is_continuation, from_inside, from_outside)
            n_flips = np.cumsum(flips)
            in_quotes = (
                n_flips - np.maximum.accumulate(is_reset * (n_flips - flips))
            ) % 2 == 1
            offsets = np.concatenate([[0], np.flatnonzero(is_last | ~in_quotes) + 1])
            carryover = [batch[int(offsets[-1]) :]]
            record_starts = offsets[:-1]
            record_lines = pa.ListArray.from_arrays(
                offsets, batch["record"].cast(pa.string())
            )
            yield pa.record_batch(
                {
                    "layout": batch["layout"].take(record_starts),
                    "block_key": batch["block_key"].take(record_starts),
                    "record": pc.binary_join(record_lines, "\n"),
                    "goes_on": is_continuation[record_starts],
                    "is_piece": is_continuation[record_starts]
                    | in_quotes[offsets[1:] - 1],
                }
            )

    boundary_flags = ("id = first_id AS is_first", "id = last_id AS is_last")
    flags = ("from_outside", "from_inside", *boundary_flags, "starts_inside")
    schema = (
        "layout long, block_key long, record string, goes_on boolean, is_piece boolean"
    )
    return lines.selectExpr("layout", "block_key", "record", *flags).mapInArrow(
        merge_lines, schema
    )


def _join_across_blocks(block_records: DataFrame, summaries: DataFrame) -> DataFrame:
    """Reassemble cross-block records from their fragments (at most two per block)."""
    block_locations = summaries.select("block_key", "file_path", "block")
    file_window = blocks.file_window().orderBy("block", F.desc("goes_on"))
    return (
        block_records.filter("is_piece")
        .join(block_locations, "block_key")
        .withColumn("number", F.count_if(~F.col("goes_on")).over(file_window))
        .groupBy("file_path", "layout", "number")
        .agg(F.expr("sort_array(collect_list(struct(block, record))) AS pieces"))
        .selectExpr("layout", r"array_join(pieces.record, '\n') AS record")
    )
