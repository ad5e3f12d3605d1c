"""Inject known defects into raw sales to test cleaning rules at full scale.

The input has string columns with the canonical field names. Defect counts are exact, a given seed
injects the same defects regardless of row order, and original values are kept in extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotill.functions import cells, money
from thermotill.functions.picks import row_hash
from thermotill.operators import sampling
from thermotill.operators.conform import stack
from thermotill.operators.screening import split_by_bloom_filter
from thermotill.storage import scratch

DEFAULT_SEED = 42


def mix_date_formats(
    raw: DataFrame, one_in: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reformat one in every `one_in` yyyy-MM-dd dates (at least one) as dd/MM/yyyy."""
    is_year_first = f"sale_date RLIKE r'{cells.YEAR_FIRST_REGEX}'"
    marked_df = sampling.mark_sample(
        raw, lambda n: max(n // one_in, 1), seed, is_year_first
    )
    reformatted_date = F.when(F.col("is_chosen"), cells.format_day_first("sale_date"))
    return (
        marked_df.selectExpr("*", "sale_date AS original_date")
        .withColumn("sale_date", F.coalesce(reformatted_date, "sale_date"))
        .drop("is_chosen", "coin")
    )


def blank_demographics(
    raw: DataFrame, one_in: int = 33, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Blank gender or age, with equal probability, in one in every `one_in` rows (at least one)."""
    marked_df = sampling.mark_sample(
        raw, lambda n: max(n // one_in, 1), seed
    ).selectExpr(
        "* EXCEPT (is_chosen, coin)",
        "customer_age AS original_age",
        "customer_gender AS original_gender",
        "IF(is_chosen, IF(coin, 'customer_gender', 'customer_age'), NULL) AS blanked_field",
    )
    return marked_df.withColumns(
        {
            field: F.expr(f"IF(blanked_field = '{field}', '', {field})")
            for field in ("customer_gender", "customer_age")
        }
    )


def append_duplicates(
    raw: DataFrame, n_copies: int = 10, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append one exact duplicate of each sampled row to simulate a repeated extraction."""
    return raw.unionByName(sampling.sample_rows(raw, n_copies, seed))


def compare_duplicate_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row of either table with its occurrence counts before and after.

    A row whose 128-bit hash occurs exactly once in each table is treated as unchanged. Only the
    remaining rows are shuffled in full.
    """
    combined_df = stack(
        [before.selectExpr("*", "true AS _old"), after.selectExpr("*", "false AS _old")]
    )
    counts = F.expr("count_if(_old) AS n_before"), F.expr(
        "count_if(NOT _old) AS n_after"
    )
    first_hash, second_hash = (row_hash(before.columns, seed) for seed in (0, 1))
    hashes_df = combined_df.groupBy(
        first_hash.alias("hash"), second_hash.alias("second")
    ).agg(*counts)
    matched_df, candidates_df = split_by_bloom_filter(
        combined_df, first_hash, hashes_df.filter("n_before != 1 OR n_after != 1")
    )
    unchanged_df = matched_df.filter("_old").selectExpr(
        "* EXCEPT (_old)", "1L AS n_before", "1L AS n_after"
    )
    return unchanged_df.unionByName(candidates_df.groupBy(*before.columns).agg(*counts))


def inject_outlier(
    raw: DataFrame, units: int = 500, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set an outlier unit count on one row with a parseable price, and recompute its revenue."""
    price = cells.AMOUNT.lenient("unit_price")
    marked_df = sampling.mark_random_row(
        raw, seed, eligible=price.isNotNull()
    ).selectExpr(
        "* EXCEPT (is_chosen)",
        "units AS original_units",
        "revenue AS original_revenue",
        "is_chosen AS is_planted",
    )
    return (
        marked_df.withColumn("_price", F.when(F.col("is_planted"), price))
        .withColumns(
            {
                "units": F.expr(f"IF(is_planted, '{units}', units)"),
                "revenue": F.coalesce(
                    money.line_total(str(units), "_price").cast("string"), "revenue"
                ),
            }
        )
        .drop("_price")
    )


def inject_all_defects(raw: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Inject all four defect types in sequence and drop their tracking columns."""
    for step, inject in enumerate((mix_date_formats, blank_demographics)):
        raw = scratch.materialize(inject(raw, seed=seed + step).select(*raw.columns))
    # These two steps change only a few rows, so it is not worth materializing the table again.
    return inject_outlier(append_duplicates(raw, seed=seed + 2), seed=seed + 3).select(
        *raw.columns
    )
