"""Format conversations for training as token ids with a loss mask.

Each turn becomes ``<|im_start|> role <|im_sep|> text <|im_end|>``.  The control
marks are reserved ids above the tokenizer's own and are spliced between the
separately encoded role and text, so no text can ever produce one.  A control
string that stands in a text is escaped as well, by one more backslash after
its ``<|``, so that the formatted text can be read back without the ids.

The loss mask covers the assistants' texts.  It is the prefix sum of an array
with +1 where a text begins and -1 where it ends.

A turn is one row, so a conversation of any length is never held in one piece.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTROLS = ["<|im_start|>", "<|im_sep|>", "<|im_end|>"]
LEARNT_ROLE = "assistant"
_CONTROL = re.compile(r"<\|(\\*)(im_start|im_sep|im_end)\|>")
_ESCAPED = re.compile(r"<\|\\(\\*)(im_start|im_sep|im_end)\|>")
TOKENIZER_FILE = "byte_bpe_50k.json"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<|\\\1\2|>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<|\1\2|>", text)


def assemble(roles: list[str], texts: list[str], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token ids of all turns in one array, their loss mask, and where each turn ends."""
    first_control = tokenizer.get_vocab_size()
    segments = tokenizer.encode_batch([escape(s) for pair in zip(roles, texts) for s in pair], add_special_tokens=False)
    ids = [s.ids for s in segments]
    sizes = np.array([len(s) for s in ids]).reshape(-1, 2)
    ends = (sizes.sum(axis=1) + len(CONTROLS)).cumsum()
    starts = ends - sizes.sum(axis=1) - len(CONTROLS)
    text_starts = starts + sizes[:, 0] + 2
    tokens, free = np.empty(ends[-1] if len(ends) else 0, dtype=np.int32), np.ones(ends[-1] if len(ends) else 0, dtype=bool)
    for control, places in enumerate((starts, text_starts - 1, ends - 1)):
        tokens[places], free[places] = first_control + control, False
    tokens[free] = np.concatenate([*ids, []]).astype(np.int32)

    steps = np.zeros(len(tokens) + 1, dtype=np.int32)
    learnt = np.array([r == LEARNT_ROLE for r in roles], dtype=bool)
    np.add.at(steps, text_starts[learnt], 1)
    np.add.at(steps, ends[learnt] - 1, -1)
    return tokens, steps.cumsum()[:-1].astype(bool), ends


def format_conversations(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format every turn of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Null roles and texts count as empty.  Returns one row per turn:
    ``conv_id``, ``turn``, ``role``, ``text`` (escaped), ``token_ids`` and
    ``loss_mask`` of the same length.  In order of ``turn`` the rows make up the
    conversation; turns of one number go by role, then text, turns without a number
    come last, and repeated rows are repeated turns.  The tokenizer file is sent along to the executors.
    """
    turns.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        tokenizer.encode_special_tokens = True
        for batch in batches:
            texts = batch["text"].to_pylist()
            tokens, mask, ends = assemble(batch["role"].to_pylist(), texts, tokenizer)
            offsets = pa.array(np.concatenate(([0], ends)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["turn"], batch["role"], pa.array([escape(t) for t in texts], pa.string()),
                 pa.ListArray.from_arrays(offsets, pa.array(tokens)), pa.ListArray.from_arrays(offsets, pa.array(mask))],
                ["conv_id", "turn", "role", "text", "token_ids", "loss_mask"])

    types = dict(turns.dtypes)
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return rows.mapInArrow(formatted, f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, "
                                      "token_ids array<int>, loss_mask array<boolean>")


class _Digest:
    """What is read back of one conversation, turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.learnt_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, learnt: str, chars: int) -> None:
        self.turns, self.chars, self.learnt_chars = self.turns + 1, self.chars + chars, self.learnt_chars + len(learnt)
        self.all.update(f"{role}\n{text}\n".encode())
        self.learnt.update(learnt.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.learnt_chars, self.learnt.hexdigest(), self.chars


def read_back(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode formatted turns from their token ids alone and digest each conversation.

    Returns one row per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, line
    break, text, line break for each turn), ``loss_chars`` and ``loss_sha256`` of the
    text under the loss mask, and ``formatted_chars``.  Conversations stream past
    in order, so one of any length takes no more memory than a batch.
    """
    formatted.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        first_control = tokenizer.get_vocab_size()
        control_chars = sum(map(len, CONTROLS))
        decode = lambda ids: tokenizer.decode_batch(ids, skip_special_tokens=False)
        current = None
        for batch in batches:
            done, segments = [], []
            for ids, mask in zip(batch["token_ids"], batch["loss_mask"]):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                start, middle, end = np.flatnonzero(ids >= first_control)
                segments += [ids[start + 1:middle], ids[middle + 1:end], ids[mask]]
            texts = decode([s.tolist() for s in segments])
            for i, conv_id in enumerate(batch["conv_id"].to_pylist()):
                role, text, learnt = texts[3 * i:3 * i + 3]
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Digest(conv_id)
                current.add(unescape(role), unescape(text), unescape(learnt), control_chars + len(role) + len(text))
            yield _table(done)
        yield _table([current.row()] if current else [])

    id_type = dict(formatted.dtypes)["conv_id"]
    arrow_id = pa.string() if id_type == "string" else pa.int64() if id_type == "bigint" else pa.int32()
    types = {"conv_id": arrow_id, "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(),
             "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))

    ordered = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "token_ids", "loss_mask").mapInArrow(
        digests, f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")


def digest_conversations(turns: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Format conversations and digest what the formatted tokens say; the tokenizer defaults to one in TOKENIZER_DIR."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return read_back(format_conversations(turns, tokenizer_path), tokenizer_path)
