"""Conversations as token sequences with a training mask."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pixelflow.llm.vocabulary import BYTE_RANKS, PieceEncoder, read_ranks, read_vocabulary, shared_encoder, tokenizer_from_ranks
from pixelflow.llm.words import spaced_chunks, text_slices

#: Reserved ids follow the vocabulary in this order: a turn opens, its text begins, it ends.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")

#: Control strings of this and other common templates begin with < or [; this is what follows.
AFTER_ANGLE = r"/?s>|\|(?:turn|text|end)\|>"
AFTER_BRACKET = r"/?INST\]"
ESCAPE = rf"(?<=<)\\*(?={AFTER_ANGLE})|(?<=\[)\\*(?={AFTER_BRACKET})"
UNESCAPE = re.compile(rf"(?<=<)\\(?=\\*(?:{AFTER_ANGLE}))|(?<=\[)\\(?=\\*(?:{AFTER_BRACKET}))")

FORMATTED = "position long, first_token long, ids array<int>, loss_mask array<tinyint>"


def escape_controls(text: Column) -> Column:
    r"""Put one more backslash inside every control string: `</s>` to `<\/s>`, `<\/s>` to `<\\/s>`.

    No control string is left, and taking one backslash away again restores the text.
    """
    return F.regexp_replace(text, ESCAPE, r"\\$0")


def encode_column(encoder: PieceEncoder, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    coded = [encoder.encode(part, spaced_chunks(part)) for part in text_slices(column)]
    return np.concatenate([ids for ids, _ in coded]), np.concatenate([counts for _, counts in coded])


def format_conversations(turns: DataFrame, ranks_file: bytes, trained_role: str = "assistant") -> DataFrame:
    """One row per turn, in order: conv_id, position, first_token, ids and loss_mask.

    A turn's ids are the turn mark, its role, the text mark, its text and the end mark. Role and
    text are encoded each for itself, so no text can produce a mark. The mask is 1 on the texts
    of `trained_role`; it is the running sum of +1 where such a text begins and -1 where it ends.
    first_token counts the ids of the conversation's earlier turns. Turns are ordered by turn,
    then role and text; null roles and texts are empty. Rows stream through sorted partitions, so
    a conversation of any length needs no more memory than a short one.
    """
    definition = tokenizer_from_ranks(ranks_file)
    first_mark = len(read_ranks(ranks_file))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        current, position, tokens = None, 0, 0
        for batch in batches:
            if not len(batch):
                continue
            roles, role_counts = encode_column(encoder, batch.column(1))
            texts, text_counts = encode_column(encoder, batch.column(2))
            lengths = role_counts + text_counts + len(MARKS)
            ends = np.cumsum(lengths)
            starts = ends - lengths
            text_mark = starts + 1 + role_counts
            ids = np.empty(ends[-1], np.int32)
            ids[starts], ids[text_mark], ids[ends - 1] = first_mark + np.arange(len(MARKS))
            inside = np.repeat(starts + 1 - (np.cumsum(role_counts) - role_counts), role_counts)
            ids[inside + np.arange(len(roles))] = roles
            inside = np.repeat(text_mark + 1 - (np.cumsum(text_counts) - text_counts), text_counts)
            ids[inside + np.arange(len(texts))] = texts
            trained = np.asarray(batch.column(1).to_pylist(), object) == trained_role
            steps = np.zeros(ends[-1] + 1, np.int8)
            np.add.at(steps, text_mark[trained] + 1, 1)
            np.add.at(steps, ends[trained] - 1, -1)
            mask = np.cumsum(steps[:-1], dtype=np.int8)
            places, firsts = [], []
            for conversation, length in zip(batch.column(0).to_pylist(), lengths.tolist()):
                if conversation != current:
                    current, position, tokens = conversation, 0, 0
                places.append(position)
                firsts.append(tokens)
                position, tokens = position + 1, tokens + length
            bounds = pa.array(np.append(0, ends), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(values)) for values in (ids, mask)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(places, pa.int64()), pa.array(firsts, pa.int64()), *lists],
                ["conv_id", "position", "first_token", "ids", "loss_mask"],
            )

    role, text = (escape_controls(F.coalesce(F.col(name), F.lit(""))).alias(name) for name in ("role", "text"))
    rows = turns.select("conv_id", "turn", role, text)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "role", "text").mapInArrow(assemble, f"conv_id {kind}, {FORMATTED}")


def read_conversations(formatted: DataFrame, ranks_file: bytes) -> DataFrame:
    """Digests of the conversations that `format_conversations` wrote, parsed from ids and masks alone.

    Per conversation: n_turns, a digest of roles and texts, length and digest of the text under
    the mask, and the characters of the whole sequence written out. Expects the order of rows
    that `format_conversations` returns.
    """
    ranks = read_ranks(ranks_file)
    spelled = [token for token, _ in sorted(ranks.items(), key=lambda pair: pair[1])] + [m.encode() for m in MARKS]
    text_mark = len(ranks) + 1

    def spell(ids: np.ndarray) -> str:
        return b"".join([spelled[i] for i in ids.tolist()]).decode("utf-8", "replace")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: dict | None = None
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

        def finished(one: dict) -> list:
            return [one["id"], one["turns"], one["all"].hexdigest(), one["loss_chars"], one["loss"].hexdigest(), one["chars"]]

        for batch in batches:
            done = []
            for i, conversation in enumerate(batch.column(0).to_pylist()):
                if current is None or current["id"] != conversation:
                    if current is not None:
                        done.append(finished(current))
                    current = {"id": conversation, "turns": 0, "loss_chars": 0, "chars": 0, "all": hashlib.sha256(), "loss": hashlib.sha256()}
                ids = batch.column(3)[i].values.to_numpy()
                mask = batch.column(4)[i].values.to_numpy()
                middle = int(np.flatnonzero(ids == text_mark)[0])
                role, text = (UNESCAPE.sub("", spell(part)) for part in (ids[1:middle], ids[middle + 1 : -1]))
                trained = UNESCAPE.sub("", spell(ids[mask == 1]))
                current["turns"] += 1
                current["all"].update(f"{role}\n{text}\n".encode())
                current["loss_chars"] += len(trained)
                current["loss"].update(trained.encode())
                current["chars"] += len(spell(ids))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in finished(current)], names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        read,
        f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )


def conversation_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back."""
    ranks_file = read_vocabulary(BYTE_RANKS)
    return read_conversations(format_conversations(turns, ranks_file), ranks_file)
