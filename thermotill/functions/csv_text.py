"""Parsing of CSV text into lines and cells without a fixed schema.

`from_csv` requires the schema up front, so it can't handle files with schema drift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_LINE_REGEX = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
QUOTED_TEXT_REGEX = r'[^"]*+(?:""[^"]*+)*+'
COMMA_AND_CELL_REGEX = rf',((?:"{QUOTED_TEXT_REGEX}")?+[^,]*+)'
QUOTED_CELL_REGEX = rf'(?s)\A(?:"({QUOTED_TEXT_REGEX})")?+(.*)'
UNCLOSED_QUOTE_REGEX = (
    rf'\A(?:(?:"{QUOTED_TEXT_REGEX}"|(?!"))[^,]*+,)*+"{QUOTED_TEXT_REGEX}\z'
)


def lines(csv_text: str) -> Column:
    """Split the text into non-empty lines, stripping any leading byte-order mark."""
    without_bom = (
        rf"IF(startswith({csv_text}, '\uFEFF'), substr({csv_text}, 2), {csv_text})"
    )
    return F.expr(
        rf"array_remove(split(replace({without_bom}, '\r\n', '\n'), '\n'), '')"
    )


def first_line(csv_text: str) -> Column:
    """Return the first element of `lines`, or an empty string, without splitting the whole text."""
    return F.expr(f"regexp_extract({csv_text}, r'{FIRST_LINE_REGEX}', 1)")


def strip_carriage_return(line: str) -> Column:
    """Strip the trailing carriage return left by splitting CRLF text on line feeds."""
    return F.expr(
        rf"IF(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
    )


def ends_inside_quotes(line: str, starts_inside: bool = False) -> Column:
    """Return whether the line ends inside a quoted cell, given whether it starts inside one."""
    text = f"""'"' || {line}""" if starts_inside else line
    return F.expr(
        f"""IF(contains({line}, '"'), {text} RLIKE r'{UNCLOSED_QUOTE_REGEX}', {starts_inside})"""
    )


def cells(record: str) -> Column:
    """Split a record into unquoted, otherwise unchanged cells. An empty record has no cells.

    Only a quote at the start of a cell opens quoting. Quotes in unquoted text are literal.
    """
    quoted, suffix = (
        f"regexp_extract(cell, r'{QUOTED_CELL_REGEX}', {group})" for group in (1, 2)
    )
    unquoted = (
        f"""IF(startswith(cell, '"'), replace({quoted}, '""', '"') || {suffix}, cell)"""
    )
    return F.expr(f"""CASE
            WHEN contains({record}, '"') THEN transform(
                regexp_extract_all(',' || {record}, r'{COMMA_AND_CELL_REGEX}', 1), cell -> {unquoted})
            WHEN {record} != '' THEN split({record}, ',')
            ELSE array() END""")
