"""Chat tokenization with loss masks aligned by character offsets.

Each conversation is rendered as one string and encoded once. Its assistant text spans are then
matched to the sorted token spans by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermotill.llm import tasks, tokenizing
from thermotill.llm.text import null_to_empty
from thermotill.operators.joins import null_safe_join
from thermotill.operators.ranking import with_row_number
from thermotill.storage import scratch

KEY_COLUMNS = ["conv_id", "part", "n_parts"]
KEY_SCHEMA = "conv_id long, part long, n_parts long"
FORMATTED_SCHEMA = f"{KEY_SCHEMA}, formatted string, ids binary, loss_mask binary"
DECODED_SCHEMA = f"{KEY_SCHEMA}, turns array<struct<role:string,text:string>>, loss_text string, n_chars long"
TURNS_ARROW_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `role_start`, role, `role_end`, text and `turn_end`.

    Each marker is a single special token, so no token crosses a text boundary. Markers and
    `reserved` strings inside a role or text are escaped with a backslash after their first
    character, and literal backslashes are doubled. This prevents turn injection and is reversible.
    """

    role_start: str = "[INST]"
    role_end: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in (*self.markers, *self.reserved)
        ):
            raise ValueError(
                "a control string has two or more characters and no backslash"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.role_start, self.role_end, self.turn_end

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        special_tokens = (*self.markers, *self.reserved)
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in special_tokens
        ]
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        if not any(map(text.__contains__, ("\\", *self.markers, *self.reserved))):
            return text
        return self._needs_backslash.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render (role, text) pairs as one string and return it with the text spans to train on."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = self.role_start + self.escape(role) + self.role_end
            body = self.escape(text)
            if role == self.trained_role:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            parts.append(header + body + self.turn_end)
            offset += len(parts[-1])
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a string produced by `render` back into (role, text) pairs."""
        turns, offset = [], 0
        while (offset := rendered.find(self.role_start, offset)) >= 0:
            role_start = offset + len(self.role_start)
            role_end = rendered.index(self.role_end, role_start)
            text_start = role_end + len(self.role_end)
            text_end = rendered.index(self.turn_end, text_start)
            role = rendered[role_start:role_end]
            text = rendered[text_start:text_end]
            turns.append((self.unescape(role), self.unescape(text)))
            offset = text_end + len(self.turn_end)
        return turns


def format_conversations(
    turns: DataFrame,
    vocabulary: str,
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 2048,
) -> DataFrame:
    """Encode (conv_id, turn, role, text) rows as one `FORMATTED_SCHEMA` row per conversation.

    `ids` holds little-endian 32-bit integers, and `loss_mask` has one byte per token: 1 for
    assistant text, otherwise 0. To limit row and task size, conversations longer than `max_turns`
    are split at turn boundaries into `n_parts` rows. Concatenating these in `part` order
    reproduces the full conversation exactly.

    Rows are ordered by turn (nulls last), then role, then text. Duplicate rows are kept as separate
    turns. A null role or text is treated as empty, and long texts are not truncated. Rows with a
    null conv_id form one conversation. Empty input returns no rows. Other columns are ignored.
    """
    tasks.ship_library(turns.sparkSession)
    df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    sort_order = [F.asc_nulls_last(name) for name in df.columns]
    part_counts = df.groupBy("conv_id").agg(
        F.ceil(F.count("*") / max_turns).alias("n_parts")
    )
    oversized = scratch.materialize(part_counts.filter("n_parts > 1"))
    with_parts = df.selectExpr("*", "0L AS part", "1L AS n_parts")
    if not oversized.isEmpty():
        turns_to_split = null_safe_join(df, oversized, ["conv_id"])
        numbered = with_row_number(turns_to_split, sort_order, "position")
        first_positions = numbered.groupBy("conv_id").agg(
            F.min("position").alias("first")
        )
        split = null_safe_join(numbered, first_positions, ["conv_id"]).withColumn(
            "part", F.floor((F.col("position") - F.col("first")) / max_turns)
        )
        unsplit = null_safe_join(
            with_parts, oversized.select("conv_id"), ["conv_id"], "left_anti"
        )
        with_parts = unsplit.unionByName(split.select(*unsplit.columns))
    grouped = with_parts.repartition("conv_id", "part").sortWithinPartitions(
        "part", *sort_order
    )
    return grouped.drop("turn").mapInArrow(
        partial(_format_batches, vocabulary, template), FORMATTED_SCHEMA
    )


def decode_conversations(
    formatted: DataFrame, vocabulary: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Decode token ids and loss masks to `DECODED_SCHEMA`: turns, loss text and character count.

    A lossless vocabulary, such as a byte-level one, recovers the original texts.
    """
    tasks.ship_library(formatted.sparkSession)
    encoded = formatted.select(*KEY_COLUMNS, "ids", "loss_mask")
    return encoded.mapInArrow(
        partial(_decode_batches, vocabulary, template), DECODED_SCHEMA
    )


def loss_mask(token_spans: ArrayLike, turn_spans: ArrayLike) -> np.ndarray:
    """Return a mask of tokens overlapping a turn span. Inputs must be sorted (start, end) pairs."""
    token_starts, token_ends = np.asarray(token_spans, np.int64).reshape(-1, 2).T
    turn_starts, turn_ends = np.asarray(turn_spans, np.int64).reshape(-1, 2).T
    start_indices = np.searchsorted(token_ends, turn_starts, "right")
    stop_indices = np.searchsorted(token_starts, turn_ends, "left")
    mask = np.zeros(len(token_starts), bool)
    for start, stop in zip(start_indices.tolist(), stop_indices.tolist()):
        mask[start:stop] = True
    return mask


def _tokenizer(vocabulary: str, template: ChatTemplate) -> Tokenizer:
    tokenizer = tokenizing.load_tokenizer(vocabulary)
    tokenizer.add_special_tokens(list(template.markers))
    return tokenizer


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: str, template: ChatTemplate) -> tokenizing.OffsetEncoder:
    return tokenizing.OffsetEncoder(_tokenizer(vocabulary, template))


@lru_cache(maxsize=1)
def _get_decoder(vocabulary: str, template: ChatTemplate) -> tokenizing.Decoder:
    return tokenizing.Decoder(_tokenizer(vocabulary, template))


def _format_batches(
    vocabulary: str, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[rows] for batch in batches for rows in tasks.iter_slices(batch["text"])
    )
    columns = (
        chunk.select([*KEY_COLUMNS, "role", "text"]).to_pydict().values()
        for chunk in chunks
    )
    all_turns = (turn for values in columns for turn in zip(*values))
    keys, texts, spans, n_chars = [], [], [], 0
    for key, turns in groupby(all_turns, lambda turn: turn[: len(KEY_COLUMNS)]):
        rendered, loss_spans = template.render(
            turn[len(KEY_COLUMNS) :] for turn in turns
        )
        keys.append(key)
        texts.append(rendered)
        spans += [(n_chars + start, n_chars + end) for start, end in loss_spans]
        n_chars += len(rendered)
        if n_chars >= tasks.SLICE_BYTES:
            yield _encoded(_get_encoder(vocabulary, template), keys, texts, spans)
            keys, texts, spans, n_chars = [], [], [], 0
    if keys:
        yield _encoded(_get_encoder(vocabulary, template), keys, texts, spans)


def _encoded(
    encoder: tokenizing.OffsetEncoder,
    keys: list[tuple],
    texts: list[str],
    loss_spans: list[tuple],
) -> pa.RecordBatch:
    """Encode a `FORMATTED_SCHEMA` batch. `loss_spans` are offsets into the concatenated texts."""
    formatted = pa.array(texts, pa.string())
    ids, token_spans, offsets = encoder.encode(formatted)
    return pa.record_batch(
        {
            **{
                name: pa.array(values, pa.int64())
                for name, values in zip(KEY_COLUMNS, zip(*keys))
            },
            "formatted": formatted,
            "ids": tasks.pack(ids, offsets).cast(pa.binary()),
            "loss_mask": tasks.pack(loss_mask(token_spans, loss_spans), offsets).cast(
                pa.binary()
            ),
        }
    )


def _decode_batches(
    vocabulary: str, template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows] for batch in batches for rows in tasks.iter_slices(batch["ids"])
    ):
        decoder = _get_decoder(vocabulary, template)
        ids, offsets = tasks.unpack(chunk["ids"], tokenizing.ID)
        mask, _ = tasks.unpack(chunk["loss_mask"], np.bool_)
        rendered = decoder.decode(ids, offsets)
        loss_texts = decoder.decode(ids[mask], tasks.lengths_to_offsets(mask)[offsets])
        yield pa.record_batch(
            {
                **{name: chunk[name] for name in KEY_COLUMNS},
                "turns": pa.array(map(template.parse, rendered), TURNS_ARROW_TYPE),
                "loss_text": list(map(template.unescape, loss_texts)),
                "n_chars": list(map(len, rendered)),
            }
        )
