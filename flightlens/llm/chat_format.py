"""Conversations as training tokens, assembled turn by turn from separately encoded segments.

A turn is ``<|turn|> role <|text|> text <|end|>``. The three control strings are single reserved ids
above the vocabulary, spliced between the encoded segments, so no text can produce them. Control
strings of this and other common templates that occur inside a role or a text are escaped with a
backslash as well, which keeps the rendered form unambiguous and can be undone exactly. The loss mask
covers the texts of assistant turns and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.token_ids import BulkTokenizer, bulk_tokenizer, read_ranks
from flightlens.llm.word_hashes import text_blocks

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of common others.
CONTROL_STRINGS = (TURN, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = "|".join(map(re.escape, CONTROL_STRINGS))
_PLAIN, _ESCAPED = re.compile(rf"(\\*(?:{_CONTROL}))"), re.compile(rf"\\(\\*(?:{_CONTROL}))")


def escape(text: str) -> str:
    """``text`` with a backslash more in front of each control string."""
    return _PLAIN.sub(r"\\\1", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


def format_turns(conversations: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id``, ``turn``, ``input_ids``, ``loss_mask`` and ``n_chars`` (of the rendered turn) of every turn.

    Concatenated in the order of ``turn``, the rows of a conversation are its training sequence. Turns
    are rows of their own, so one huge conversation is formatted by many tasks. Null roles and texts
    count as empty; repeated rows are formatted each.
    """
    ranks = conversations.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bulk_tokenizer(ranks.value)
        turn, text, end = (np.array([tokenizer.size + n], np.uint32) for n in (1, 2, 3))
        for batch in batches:
            for block in text_blocks(batch, "text"):
                roles = [escape(role or "") for role in block.column("role").to_pylist()]
                texts = [escape(content or "") for content in block.column("text").to_pylist()]
                found = tokenizer.encode(pa.array(texts, pa.string()))
                role_ids = {role: tokenizer.encode_text(role) for role in set(roles)}
                ids, masks = [], []
                for i, role in enumerate(roles):
                    segments = [turn, role_ids[role], text, found.ids[found.firsts[i] : found.firsts[i + 1]], end]
                    edges = np.cumsum([0, *map(len, segments)])
                    change = np.zeros(edges[-1] + 1, np.int8)
                    if role == "assistant" and len(segments[3]):
                        change[edges[3]], change[edges[4]] = 1, -1
                    ids.append(np.concatenate(segments).astype(np.int32))
                    masks.append(np.cumsum(change[:-1], dtype=np.int8))
                fixed = len(TURN) + len(TEXT) + len(END)
                yield pa.RecordBatch.from_arrays(
                    [
                        block.column("conv_id"),
                        block.column("turn"),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array(masks, pa.list_(pa.int8())),
                        pa.array([fixed + len(role) + len(content) for role, content in zip(roles, texts)], pa.int64()),
                    ],
                    ["conv_id", "turn", "input_ids", "loss_mask", "n_chars"],
                )

    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    return rows.mapInArrow(assemble, "conv_id long, turn long, input_ids array<int>, loss_mask array<tinyint>, n_chars long")


def read_turn(ids: np.ndarray, mask: np.ndarray, tokenizer: BulkTokenizer) -> tuple[str, str, str]:
    """Role, text and text under the loss mask of one formatted turn."""
    text_at = int(np.flatnonzero(ids == tokenizer.size + 2)[0])
    return (
        unescape(tokenizer.decode(ids[1:text_at])),
        unescape(tokenizer.decode(ids[text_at + 1 : -1])),
        unescape(tokenizer.decode(ids[mask.astype(bool)])),
    )


def read_conversations(turns: DataFrame, vocabulary: str, summary: Callable[[], object], schema: str) -> DataFrame:
    """One row per conversation from its formatted turns, read back in order.

    ``summary()`` makes an object with ``add(role, text, trained, n_chars)`` and ``row()``, which gives
    the values after ``conv_id``. Turns stream through it, so a conversation may be longer than memory.
    Rows with equal ``turn`` are taken in the order of their ids.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    out = "conv_id long, " + schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = bulk_tokenizer(ranks.value)
        current, open_, done = None, None, []
        for batch in batches:
            columns = [batch.column(c) for c in ("conv_id", "input_ids", "loss_mask", "n_chars")]
            for conv_id, ids, mask, n_chars in zip(*columns):
                if open_ is None or conv_id.as_py() != current:
                    if open_ is not None:
                        done.append((current, *open_.row()))
                    current, open_ = conv_id.as_py(), summary()
                open_.add(*read_turn(ids.values.to_numpy(), mask.values.to_numpy(), tokenizer), n_chars.as_py())
            if len(done) > 1000:
                yield _rows(done)
                done = []
        if open_ is not None:
            done.append((current, *open_.row()))
        if done:
            yield _rows(done)

    names = [column.split()[0] for column in out.split(", ")]

    def _rows(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "input_ids").mapInArrow(read, out)
