"""Binning of numeric values into labeled ranges, such as temperature bands and age groups."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotill.functions import quoting


@dataclass(frozen=True)
class Bands:
    """Labeled bins defined by strictly increasing `edges`, with one more label than edges.

    Lower bounds are inclusive. Nulls map to `null_label`, or to the highest band if it is unset.
    """

    edges: tuple[float, ...]
    labels: tuple[str, ...]
    null_label: str | None = None

    def __post_init__(self) -> None:
        if not self.edges or len(self.labels) != len(self.edges) + 1:
            raise ValueError(
                "bands need at least one edge, and one more label than edges"
            )
        if any(lower >= upper for lower, upper in pairwise(self.edges)):
            raise ValueError(f"band edges must rise: {self.edges}")
        if len(set(self.all_labels)) != len(self.all_labels):
            raise ValueError(f"band labels must differ: {self.all_labels}")

    @property
    def all_labels(self) -> tuple[str, ...]:
        """All labels that `of` can return, in ascending band order, with any null label last."""
        return (*self.labels, *([] if self.null_label is None else [self.null_label]))

    def of(self, value: str) -> Column:
        """Return the band label for `value`. The result is never null."""
        when_clauses = " ".join(
            f"WHEN ({value}) < {quoting.double(edge)} THEN {quoting.text(label)}"
            for edge, label in zip(self.edges, self.labels)
        )
        return F.expr(
            f"CASE {when_clauses} WHEN ({value}) IS NULL THEN {quoting.text(self.all_labels[-1])}"
            f" ELSE {quoting.text(self.labels[-1])} END"
        )


# Bands used by the marts, based on the daily maximum in degrees Celsius. Null temperatures fall
# into the hottest band; `weather.coverage.find_coverage_gaps` reports the affected revenue.
TEMPERATURE_BANDS = Bands((20, 28), ("< 20C", "20-28C", "> 28C"))
