"""Small synthetic test corpora and pure-Python helpers for reading them."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import frame

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS",
    "12 + 3 = 15 !",
    "Élan élan İstanbul ΣΑΣ straße",
    "no\u00a0break\u2003space\u0085 cafe\u0301",
    "🍦 日本語のテキスト\0 it's o'clock, isn't it?\n\n  <|endoftext|> end ",
]

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"a.b blob content copy digest doc draw fingerprint hashes host id ids key kept".split(),
    *"lang_pred line n_parts n_words part rate row rules salt score secrets start task".split(),
]


def documents(
    spark: SparkSession, rows: Sequence[Sequence], extra_ddl: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with doc_id, text, `extra_ddl` and conflicting columns."""
    return with_conflicting_columns(
        frame(spark, f"doc_id bigint, text string{extra_ddl}", rows)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine"))
    )


def read_test_data(source_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{source_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def generate_text(seed: int, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(n_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
