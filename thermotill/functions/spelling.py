"""Name normalization for matching that ignores case, surrounding spaces, accents and Unicode form."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# No character beyond this code point has a canonical decomposition.
MAX_DECOMPOSABLE_CODE_POINT = 0x2FA1D


@cache
def _build_accent_map() -> tuple[str, str]:
    """Return the characters that decompose into one base letter plus marks, and their base letters."""
    base_by_char = {}
    for char in filter(
        unicodedata.decomposition, map(chr, range(MAX_DECOMPOSABLE_CODE_POINT + 1))
    ):
        decomposed = unicodedata.normalize("NFD", char)
        base_letters = [
            part
            for part in decomposed
            if not unicodedata.category(part).startswith("M")
        ]
        if len(base_letters) == 1 and base_letters[0] != char:
            base_by_char[char] = base_letters[0]
    return "".join(base_by_char), "".join(base_by_char.values())


def folded(name: str) -> Column:
    """Normalize a name by trimming spaces, stripping accents and lowercasing."""
    unaccented = F.translate(F.expr(f"trim({name})"), *_build_accent_map())
    return F.lower(F.regexp_replace(unaccented, r"\p{M}", ""))
