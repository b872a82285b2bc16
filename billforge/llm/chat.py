"""Chat transcripts as token sequences with a loss mask.

Role and text of a turn are encoded on their own and put between reserved ids
that no text can produce. In the readable form of a sequence these ids are
control strings, so texts have their own control strings escaped, reversibly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billforge.llm.tokens import TextTokenizer, text_tokenizer

#: Control strings; their ids follow the tokenizer's own in this order.
CONTROLS = ("<|role|>", "<|text|>", "<|end|>")
#: A longer conversation goes on in another row.
ROW_TOKENS = 1 << 20

_OPENING = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")


def escape(text: str) -> str:
    """Break every string that could open a control string, by one backslash more than it has."""
    return _OPENING.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(r"<\1|", text)


def _first_control(tokenizer: TextTokenizer) -> int:
    return tokenizer.tokenizer.get_vocab_size(with_added_tokens=True)


def _encoded(tokenizer_path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = text_tokenizer(tokenizer_path)
        known: dict[str, bytes] = {}
        for batch in batches:
            roles = [x or "" for x in batch.column(2).to_pylist()]
            for role in {*roles} - {*known}:
                known[role] = tokenizer.encode(escape(role))
            texts = [x or "" for x in batch.column(3).to_pylist()]
            text_ids = [tokenizer.encode(escape(x)) for x in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(roles), pa.array(texts),
                    pa.array([known[x] for x in roles], pa.binary()), pa.array(text_ids, pa.binary()),
                ],
                ["conv_id", "turn", "role", "text", "role_ids", "text_ids"],
            )

    return encode


def _assembled(tokenizer_path: str, learned_role: str):
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Put the turns of each conversation, which come in order, into rows."""
        role_id, text_id, end_id = (_first_control(text_tokenizer(tokenizer_path)) + i for i in range(3))
        mark = [np.array([x], np.int32) for x in (role_id, text_id, end_id)]
        conversation, part = None, 0
        segments: list[np.ndarray] = []
        learned: list[int] = []
        size = 0

        def row() -> pa.RecordBatch:
            # one above zero where a learned segment begins, one below where it ends; their running sum is the mask
            ends = np.cumsum([len(x) for x in segments])
            step = np.zeros(ends[-1] + 1, np.int8)
            chosen = np.array(learned, np.int64)
            np.add.at(step, ends[chosen - 1], 1)
            np.add.at(step, ends[chosen], -1)
            names = ["conv_id", "part", "ids", "loss_mask"]
            ids, mask = np.concatenate(segments), np.cumsum(step[:-1], dtype=np.int8) > 0
            return pa.RecordBatch.from_arrays(
                [pa.array([conversation], pa.int64()), pa.array([part], pa.int32()), pa.array([ids]), pa.array([mask])], names
            )

        for batch in batches:
            for key, role, role_ids, text_ids in zip(*(batch.column(i).to_pylist() for i in (0, 2, 4, 5)), strict=True):
                if segments and (key != conversation or size > ROW_TOKENS):
                    yield row()
                    segments, learned, size = [], [], 0
                    part = part + 1 if key == conversation else 0
                conversation = key
                text = np.frombuffer(text_ids, "<i4")
                segments += [mark[0], np.frombuffer(role_ids, "<i4"), mark[1], text, mark[2]]
                if role == learned_role:
                    learned.append(len(segments) - 2)
                size += len(text) + 3
        if segments:
            yield row()

    return assemble


def format_conversations(turns: DataFrame, tokenizer: str, learned_role: str = "assistant") -> DataFrame:
    """Token ids and loss mask of every conversation, in the order of its turns.

    `turns` has `conv_id`, `turn`, `role` and `text`; null roles and texts are
    empty, and turns with the same number are ordered by role and text. The
    mask covers the texts of `learned_role`. Returns `conv_id`, `part`, `ids`
    and `loss_mask`: one row, or for a very long conversation several that
    each hold whole turns. Texts are encoded before the turns are brought
    together, and a conversation is never in memory as a whole.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.col("role").cast("string"), F.col("text").cast("string")
    )
    encoded = rows.mapInArrow(
        _encoded(tokenizer),
        "conv_id long, turn long, role string, text string, role_ids binary, text_ids binary",
    )
    return (
        encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_assembled(tokenizer, learned_role), "conv_id long, part int, ids array<int>, loss_mask array<boolean>")
    )


def read_turns(ids: np.ndarray, mask: np.ndarray, tokenizer: TextTokenizer) -> Iterator[tuple[str, str, str]]:
    """Role, text and learned text of each turn of a formatted row."""
    role_id, text_id, end_id = (_first_control(tokenizer) + i for i in range(3))
    opens, middles, ends = (np.flatnonzero(ids == x) for x in (role_id, text_id, end_id))
    for a, b, c in zip(opens, middles, ends, strict=True):
        text = ids[b + 1 : c]
        under = mask[b + 1 : c]
        shown = unescape(tokenizer.decode(text.tolist()))
        part = shown if under.all() and len(text) else unescape(tokenizer.decode(text[under].tolist()))
        yield unescape(tokenizer.decode(ids[a + 1 : b].tolist())), shown, part


def conversation_digest(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Read formatted conversations back: counts and digests of their turns and of what is learned.

    Expects the rows as `format_conversations` orders them. `formatted_chars`
    counts the readable form, with control strings and escapes.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = text_tokenizer(tokenizer)
        conversation, state = None, None
        controls = sum(map(len, CONTROLS))

        def row() -> pa.RecordBatch:
            turns, turn_hash, chars, loss_hash, total = state
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([conversation], pa.int64()), "n_turns": [turns], "turns_sha256": [turn_hash.hexdigest()],
                "loss_chars": [chars], "loss_sha256": [loss_hash.hexdigest()], "formatted_chars": [total],
            })

        for batch in batches:
            for i, key in enumerate(batch.column(0).to_pylist()):
                if state is None or key != conversation:
                    if state is not None:
                        yield row()
                    conversation, state = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids = batch.column(2)[i].values.to_numpy()
                mask = batch.column(3)[i].values.to_numpy(zero_copy_only=False)
                for role, text, learned in read_turns(ids, mask, reader):
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                    state[4] += controls + len(escape(role)) + len(escape(text))
        if state is not None:
            yield row()

    return formatted.mapInArrow(
        digest,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
