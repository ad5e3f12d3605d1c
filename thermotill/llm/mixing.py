"""Resample sources to target weights using Poisson sampling.

A source's sampling rate is its target size divided by its actual size. The number of copies of each
document is drawn from a Poisson distribution with that mean, which both downsamples large sources
and upsamples small ones. The draw is derived from a hash of the document, so the result is
deterministic across runs, partitionings and task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotill.functions import quoting
from thermotill.llm.text import let, null_to_empty
from thermotill.operators.joins import null_safe_join
from thermotill.storage import scratch

ADDED_COLUMNS = ("copy", "shuffle_key")


@dataclass(frozen=True)
class MixConfig:
    """Target source weights and output size (`epochs`, a multiple of the corpus size).

    `weights` need not sum to 1. Unlisted sources get zero weight, and sources with no documents are
    excluded from normalization. If `weights` is None, each source is weighted by its size raised to
    the power `smoothing`: 1 preserves the original proportions, and 0 makes them uniform.
    """

    weights: Mapping[str | None, float] | None = None
    smoothing: float = 0.5
    epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [self.smoothing, self.epochs, *(self.weights or {}).values()]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, smoothing and epochs must be finite and not negative"
            )


def compute_sampling_rates(
    docs: DataFrame,
    config: MixConfig,
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each source's `size` (characters plus one per document), `target_share` and `rate`."""
    size = F.sum(F.length(null_to_empty(text_column)) + 1)
    source_sizes = docs.groupBy(F.col(source_column).alias("source")).agg(
        size.alias("size")
    )
    weighted = scratch.materialize(
        source_sizes.withColumn("weight", _source_weight(config))
    )
    total_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1)
    rate = share * (config.epochs * (total_size or 0)) / F.col("size")
    return weighted.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig = MixConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Resample documents, adding a zero-based `copy` index and sorting by a random `shuffle_key`.

    Input columns with those two names are overwritten; all others are preserved. A null source is
    treated as a separate source, and null text as empty. Very long texts are sampled like any other
    and never truncated. Rows with the same id (including null) and text get the same number of
    copies. Returns no rows if the input is empty or all weights are zero.
    """
    rates = compute_sampling_rates(docs, config, text_column, source_column).select(
        "source", "rate"
    )
    passthrough_columns = map(quoting.identifier, docs.drop(*ADDED_COLUMNS).columns)
    rows = docs.select(
        F.struct(*passthrough_columns).alias("row"),
        F.col(source_column).alias("source"),
        F.xxhash64(F.lit(config.seed), id_column, text_column).alias("draw"),
    )
    n_copies = poisson_quantile(
        F.shiftrightunsigned("draw", 11) / 2.0**53, F.col("rate")
    )
    copy_indices = let(n_copies, lambda n: F.when(n > 0, F.sequence(F.lit(0), n - 1)))
    return (
        null_safe_join(rows, rates, ["source"])
        .withColumn("copy", F.explode(copy_indices))
        .select("row.*", "copy", F.xxhash64("draw", "copy").alias("shuffle_key"))
        .orderBy("shuffle_key")
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds `uniform`.

    Probabilities are tracked in log space because the first terms underflow for a large mean. The
    search is truncated where the remaining tail probability is below double precision.
    """

    def make_state(log_probability: Column, cdf: Column, count: Column) -> Column:
        return F.struct(
            log_probability.alias("log_p"), cdf.alias("below"), count.alias("count")
        )

    def update_state(acc: Column, next_k: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_p"])
        count = acc["count"] + (cdf <= uniform).cast("int")
        return make_state(acc["log_p"] + F.log(mean / next_k), cdf, count)

    k_values = F.sequence(F.lit(1), F.ceil(mean + 9 * F.sqrt(mean) + 12))
    quantile = F.aggregate(
        k_values, make_state(-mean, F.lit(0.0), F.lit(0)), update_state
    )["count"]
    return F.when(mean > 0, quantile).otherwise(0)


def _source_weight(config: MixConfig) -> Column:
    if config.weights is None:
        return F.pow("size", F.lit(config.smoothing))
    weights = {
        name: float(weight)
        for name, weight in config.weights.items()
        if name is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(weights)).cast("array<string>"),
        F.lit(list(weights.values())).cast("array<double>"),
    )
    lookup = F.coalesce(
        F.try_element_at(weight_map, F.col("source").cast("string")), F.lit(0.0)
    )
    return F.when(
        F.col("source").isNull(), float(config.weights.get(None, 0))
    ).otherwise(lookup)
