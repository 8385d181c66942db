"""Token ids of text pieces, encoded once per distinct piece by the tokenizers library."""

from __future__ import annotations

import base64
import functools
import os

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from pixelflow.llm.words import Pieces, TextSlice

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"

#: The split pattern that belongs to the byte-level rank files.
BYTE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(shifted)) for b in range(256)]


def read_ranks(ranks_file: bytes) -> dict[bytes, int]:
    pairs = (line.split() for line in ranks_file.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


def tokenizer_from_ranks(ranks_file: bytes) -> str:
    """A tokenizers definition that encodes as the ranks do.

    Ranks join any two neighbours whose union is a token, lowest rank first. The library wants
    the joins listed, so every split of every token into two tokens becomes a merge, in the
    order of the token's rank.
    """
    ranks = read_ranks(ranks_file)
    spell = byte_characters()
    text = {token: "".join(spell[b] for b in token) for token in ranks}
    merges = []
    for token in sorted(ranks, key=ranks.__getitem__):
        splits = [(token[:i], token[i:]) for i in range(1, len(token))]
        known = [(a, b) for a, b in splits if a in ranks and b in ranks]
        merges += [(text[a], text[b]) for a, b in sorted(known, key=lambda s: (ranks[s[0]], ranks[s[1]]))]
    bpe = models.BPE({text[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
    made = Tokenizer(bpe)
    made.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(BYTE_SPLIT), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ]
    )
    return made.to_str()


def token_bytes(ranks_file: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All token bytes in id order, joined, and the offset of each id's bytes."""
    ranks = read_ranks(ranks_file)
    by_id = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        by_id[rank] = token
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in by_id])]).astype(np.int64)
    return np.frombuffer(b"".join(by_id), np.uint8), offsets


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


class PieceEncoder:
    """Encodes pieces of text, each distinct one once while the memo has room.

    `memo_tokens` bounds the memo; when it is full it starts anew, which costs time only.
    """

    def __init__(self, definition: str, memo_tokens: int = 1 << 22):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.memo_tokens = memo_tokens
        self._clear()

    def _clear(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.slots = np.empty(0, np.int64)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def look_up(self, part: TextSlice, pieces: Pieces) -> np.ndarray:
        """The memo slot of each piece; `starts` and `lengths` of a slot give its ids."""
        if len(self.ids) + 4 * len(self.keys) > self.memo_tokens:
            self._clear()
        distinct, first, inverse = np.unique(pieces.hash, return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, distinct)
        known = np.zeros(len(distinct), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == distinct[inside]
        if not known.all():
            new = first[~known]
            raw = part.data.tobytes()
            texts = [raw[s:e].decode("utf-8", "replace") for s, e in zip(pieces.start[new], pieces.end[new])]
            coded = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            lengths = np.fromiter(map(len, coded), np.int64, len(coded))
            flat = np.fromiter((i for ids in coded for i in ids), np.int32, int(lengths.sum()))
            slots = len(self.starts) + np.arange(len(new))
            self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
            self.lengths = np.append(self.lengths, lengths)
            self.ids = np.append(self.ids, flat)
            self.keys = np.insert(self.keys, at[~known], distinct[~known])
            self.slots = np.insert(self.slots, at[~known], slots)
            at = np.searchsorted(self.keys, distinct)
        return self.slots[at][inverse]

    def encode(self, part: TextSlice, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice, row after row, and the number of ids of each row."""
        slots = self.look_up(part, pieces)
        lengths = self.lengths[slots]
        per_row = np.bincount(pieces.row, weights=lengths, minlength=part.rows).astype(np.int64)
        return self.ids[spread(self.starts[slots], lengths)], per_row


@functools.lru_cache(maxsize=2)
def shared_encoder(definition: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs in turn, so that they share its memo."""
    return PieceEncoder(definition)
