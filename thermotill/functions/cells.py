"""Parsing of exported string cells into dates and numbers.

Spark's built-in casts are too permissive: they accept '2026' as a date and '1e3' or 'NaN' as
an amount. Every cast here is therefore guarded by an exact format check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotill.functions import quoting

# Missing-value markers written by spreadsheets, databases and DataFrame libraries.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

YEAR_FIRST_LIKE_PATTERN = "____-__-__"
DAY_FIRST_LIKE_PATTERN = "__/__/____"
YEAR_FIRST_REGEX = r"\A\d{4}-\d\d-\d\d\z"
DAY_FIRST_REGEX = r"\A\d\d/\d\d/\d{4}\z"
DECIMAL_REGEX = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++) *+\z"


def missing_to_null(cell: str, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace empty strings and exact matches of `null_markers` with null, without trimming."""
    return F.expr(
        f"IF({cell} IN ({quoting.string_literals(['', *null_markers])}), NULL, {cell})"
    )


def format_day_first(cell: str) -> Column:
    """Reformat a yyyy-MM-dd string as dd/MM/yyyy without validating the date."""
    return F.expr(f"array_join(reverse(split({cell}, '-')), '/')")


def pattern(cell: str) -> Column:
    """Return a format mask: 9 per digit, A per uppercase letter, a per run of lowercase letters."""
    letter_mask = (
        rf"regexp_replace(regexp_replace({cell}, r'\p{{Ll}}+', 'a'), r'\p{{Lu}}', 'A')"
    )
    return F.expr(f"translate({letter_mask}, '012345678', '999999999')")


@dataclass(frozen=True)
class CellType:
    """A parsing rule defined by two SQL templates with a `$cell` placeholder.

    `value` parses the cell and is null on failure. `expected` is true where parsing must
    succeed, which distinguishes a parse error from a missing value.
    """

    description: str
    value: str
    expected: str = "$cell IS NOT NULL"

    def lenient(self, cell: str) -> Column:
        """Parse the cell, returning null on a parse error."""
        return F.expr(self.value.replace("$cell", cell))

    def strict(self, cell: str) -> Column:
        """Parse the cell, failing the job on a parse error and reporting the invalid value."""
        error_prefix = quoting.text(f"{cell} is not {self.description}: ")
        error_sql = f"raise_error(concat({error_prefix}, coalesce($cell, 'null')))"
        parse_sql = f"coalesce({self.value}, IF({self.expected}, {error_sql}, NULL))"
        return F.expr(parse_sql.replace("$cell", cell))

    def is_fault(self, cell: str) -> Column:
        """Return whether `strict` would fail on the cell. The result is never null."""
        is_invalid = f"(({self.value}) IS NULL AND ({self.expected})) IS TRUE"
        return F.expr(is_invalid.replace("$cell", cell))


ISO_DATE = CellType(
    "a yyyy-MM-dd date",
    f"IF($cell RLIKE r'{YEAR_FIRST_REGEX}', try_cast($cell AS DATE), NULL)",
    expected="true",
)

# Accepts yyyy-MM-dd or dd/MM/yyyy. Any other format is treated as a missing date.
MIXED_DATE = CellType(
    "a real date",
    f"""try_cast(CASE
        WHEN $cell RLIKE r'{YEAR_FIRST_REGEX}' THEN $cell
        WHEN $cell RLIKE r'{DAY_FIRST_REGEX}' THEN array_join(reverse(split($cell, '/')), '-')
    END AS DATE)""",
    expected=f"$cell LIKE '{YEAR_FIRST_LIKE_PATTERN}' OR $cell LIKE '{DAY_FIRST_LIKE_PATTERN}'",
)

# The DECIMAL cast rounds half away from zero; the INT cast rejects values that overflow 32 bits.
WHOLE_NUMBER = CellType(
    "a plain decimal within 32 bits",
    f"IF($cell RLIKE r'{DECIMAL_REGEX}', try_cast(try_cast($cell AS DECIMAL(10, 0)) AS INT), NULL)",
)

AMOUNT = CellType(
    "a plain decimal",
    f"IF($cell RLIKE r'{DECIMAL_REGEX}', try_cast($cell AS DOUBLE), NULL)",
)
