"""Byte-pair token ids of whole text columns.

Token borders of this vocabulary never lie inside a space and the word that
follows it, so a block of texts is cut there, each distinct piece is encoded
once, and the ids are put together again with numpy.  Encoded pieces are kept
for later blocks, up to ``KEPT_PIECES`` and one block's.

A text that spells out the vocabulary's end mark gets that mark's own id there,
as the vocabulary's published encoder gives it; text on either side is encoded alone.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from playtrace.llm import words

# How the vocabulary splits text before it merges bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
END_MARK = "<|endoftext|>"  # its id follows the last rank
KEPT_PIECES = 300_000
# Bytes that start a character which is surely not white space: printable ASCII and U+00C0 to U+00FF.
_VISIBLE = words.byte_set((0x21, 0x7E), (0xC3, 0xC3))


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """A rank file's content: one base64 token and its id per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class Encoder:
    """Encodes Arrow text columns."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        end_id = max(ranks.values()) + 1
        self.encoding = tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_MARK: end_id}
        )
        self.widths = np.zeros(end_id + 1, np.int64)
        self.widths[end_id] = len(END_MARK)
        for token, rank in ranks.items():
            self.widths[rank] = len(token)
        self._forget()

    def encode(self, column: pa.Array) -> Iterator[np.ndarray]:
        """The ids (unsigned 32-bit) of each text in turn; none for a null or empty text."""
        for block in words.blocks(column, words.BLOCK_BYTES // 2):
            data = block.data
            if not len(data):
                yield from (np.empty(0, np.uint32) for _ in range(len(block)))
                continue
            cut = np.zeros(len(data), bool)
            cut[:-1] = (data[:-1] == 0x20) & _VISIBLE[data[1:]]
            marks = _end_marks(data)
            cut[marks[marks > 0] - 1] = False  # spaces before a mark stay together
            cut[block.offsets[:-1][block.offsets[:-1] < len(data)]] = True
            starts = np.flatnonzero(cut)
            ends = np.append(starts[1:], len(data))
            hashes, one, piece = np.unique(
                words.span_hashes(data, starts, ends), return_index=True, return_inverse=True
            )
            self._learn(data, hashes, starts[one], ends[one], marks)
            place = np.searchsorted(self.known, hashes)[piece]
            counts = self.count[place]
            before = np.concatenate(([0], np.cumsum(counts)))
            ids = self.pool[np.repeat(self.begin[place] - before[:-1], counts) + np.arange(before[-1])]
            at = before[np.searchsorted(starts, block.offsets)]
            yield from (ids[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist()))

    def _forget(self) -> None:
        """Empties the table of encoded pieces: sorted hashes, and where each one's ids lie in the pool."""
        self.known = np.empty(0, np.uint64)
        self.begin = self.count = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, marks: np.ndarray) -> None:
        """Encodes the pieces that aren't in the table yet.

        Pieces that begin with a cut space and hold no end mark are encoded together, as one text; the rest singly.
        """
        if len(self.known) > KEPT_PIECES:
            self._forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if not len(new):
            return
        starts, ends, raw = starts[new], ends[new], data.tobytes()
        spaced = (data[starts] == 0x20) & _VISIBLE[data[np.minimum(starts + 1, len(data) - 1)]] & (ends - starts > 1)
        spaced &= np.searchsorted(marks, starts) == np.searchsorted(marks, ends)
        begin, count = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        together = np.flatnonzero(spaced)
        text = b"".join([raw[a:b] for a, b in zip(starts[together].tolist(), ends[together].tolist())])
        ids = np.array(self.encoding.encode_ordinary(text.decode()), np.uint32)
        limits = np.concatenate(([0], np.cumsum(ends[together] - starts[together])))
        cuts = np.searchsorted(np.concatenate(([0], np.cumsum(self.widths[ids]))), limits)
        begin[together], count[together] = cuts[:-1], np.diff(cuts)
        parts, size = [self.pool, ids], len(ids)
        for k in np.flatnonzero(~spaced).tolist():
            one = self.encoding.encode(raw[starts[k] : ends[k]].decode(), allowed_special="all")
            parts.append(np.array(one, np.uint32))
            begin[k], count[k] = size, len(one)
            size += len(one)
        known = np.concatenate((self.known, hashes[new]))
        order = np.argsort(known)
        self.known = known[order]
        self.begin = np.concatenate((self.begin, begin + len(self.pool)))[order]
        self.count = np.concatenate((self.count, count))[order]
        self.pool = np.concatenate(parts)


def _end_marks(data: np.ndarray) -> np.ndarray:
    """Where the end mark's string begins."""
    return np.array([m.start() for m in re.finditer(re.escape(END_MARK.encode()), data.tobytes())], np.int64)
