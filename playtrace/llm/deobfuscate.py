"""Reading words that were disguised with signs, repeated letters or spaces.

A disguised word is taken as the output of a noisy channel: signs stand for
letters (``1d10t``), letters are drawn out (``idiooot``) or set apart (``i d i o t``).
Its readings form a lattice, and the Viterbi algorithm finds the one that a
character model of the corpus and the channel together make likeliest.  Words of
letters alone have one reading, and are left as they are.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.llm import words

# What signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
# Costs in nats: a sign for a letter, a sign that is meant as such, a doubled letter in a drawn-out run, a real space.
DISGUISE, PLAIN, DOUBLED, SPACE = 1.0, 4.0, 1.0, 3.0

# Classes of characters: a to z, other letters (bytes outside ASCII), and all that ends a word.
CLASSES, FOREIGN, BORDER = 28, 26, 27
CLASS = np.full(256, BORDER, np.int64)
CLASS[0x61:0x7B] = CLASS[0x41:0x5B] = np.arange(26)
CLASS[0x80:] = FOREIGN
CONTEXTS = CLASSES**3
START = BORDER * (CLASSES**2 + CLASSES + 1)

_SIGNS = re.escape("".join(LOOKALIKES))
_APART = re.compile(r"(?<![^\W\d_])[^\W\d_](?:[ ._*\-][^\W\d_]){2,}(?![^\W\d_])")
_DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
# Signs among letters; at the end of a word, only those that aren't punctuation.
_SIGNED = re.compile(rf"[{_SIGNS}](?=[{_SIGNS}]*[^\W\d_])|[^\W\d_][0-9@$]")
_PARTS = re.compile(rf"([^\W\d_])\1\1+|[^\W\d_]|[{_SIGNS}]|.", re.DOTALL)
LETTERS = re.compile(r"[^\W\d_]+")
PIECE = 1 << 20
KEPT = 300_000


def character_model(documents: DataFrame, trust: float = 20.0) -> np.ndarray:
    """Log probabilities of each class of characters after every three, from all texts of the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**4, np.int64)
        for batch in batches:
            for block in words.blocks(batch.column(0)):
                c = np.concatenate((np.full(3, BORDER), CLASS[block.data], [BORDER]))
                total += np.bincount(((c[:-3] * CLASSES + c[1:-2]) * CLASSES + c[2:-1]) * CLASSES + c[3:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["run", "n"])

    counts = documents.select("text").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(CLASSES**4)  # at most one row for each came back
    total[counts["run"].to_numpy(np.int64)] = counts["n"]
    chance = np.full(CLASSES, 1 / CLASSES)
    for length in range(1, 5):  # each length leans on the one before where it has seen little
        seen = total.reshape(-1, *[CLASSES] * length).sum(axis=0)
        chance = (seen + trust * chance) / (seen.sum(axis=-1, keepdims=True) + trust)
    return np.log(chance).ravel().astype(np.float32)


class Reader:
    """Reads lower-cased texts; readings of tokens are kept for later texts, up to ``KEPT``."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = array("f", model.tobytes())
        self.readings: dict[str, str] = {}

    def _slots(self, span: str) -> Iterator[list[tuple[str, float]]]:
        """The readings of each part of a span, with their costs."""
        apart = _APART.fullmatch(span) is not None
        for found in _PARTS.finditer(span):
            part = found[0]
            if apart and not part.isalpha():
                yield [("", 0.0), (" ", SPACE)]
            elif found[1]:
                yield [(part[0], 0.0), (part[:2], DOUBLED)]
            elif part in LOOKALIKES:
                yield [(part, PLAIN), *((letter, DISGUISE) for letter in LOOKALIKES[part])]
            else:
                yield [(part, 0.0)]

    def decode(self, span: str) -> str:
        """The likeliest reading of a disguised span (Viterbi over the last three characters)."""
        paths = {START: (0.0, None)}
        for slot in [*self._slots(span), [("", 0.0)]]:
            longer: dict[int, tuple] = {}
            for context, (cost, path) in paths.items():
                for text, price in slot:
                    total, state = cost + price, context
                    for c in text:
                        run = state * CLASSES + (ord(c) - 97 if "a" <= c <= "z" else FOREIGN if c.isalpha() else BORDER)
                        total -= self.model[run]
                        state = run % CONTEXTS
                    if state not in longer or total < longer[state][0]:
                        longer[state] = (total, (path, text) if text else path)
            paths = longer
        _, path = min((cost - self.model[context * CLASSES + BORDER], n) for n, (context, (cost, _)) in enumerate(paths.items()))
        path, read = list(paths.values())[path][1], []
        while path:
            path, text = path
            read.append(text)
        return "".join(reversed(read))

    def token(self, token: str) -> str:
        """A token as it is, or its reading where it looks disguised."""
        read = self.readings.get(token)
        if read is None:
            disguised = not token.isalpha() and _SIGNED.search(token) or _DRAWN_OUT.search(token)
            read = self.decode(token) if disguised else token
            if len(self.readings) >= KEPT:
                self.readings.clear()
            self.readings[token] = read
        return read

    def pieces(self, text: str | None) -> Iterator[list[str]]:
        """The tokens of a whole text, letters set apart being joined, in pieces of about a million characters."""
        text, start = (text or "").lower(), 0
        while start < len(text):
            end = start + PIECE
            if end < len(text):  # cut behind a word of some length, never inside a row of single letters
                border = re.compile(r"\w\w\s").search(text, end)
                end = border.end() if border else len(text)
            yield _APART.sub(lambda span: self.decode(span[0]), text[start:end]).split()
            start = end

    def read(self, text: str | None) -> str | None:
        """The whole text in lower case, with disguised words restored and single spaces between all."""
        return None if text is None else " ".join(self.token(t) for tokens in self.pieces(text) for t in tokens)


def restore_texts(documents: DataFrame) -> DataFrame:
    """The documents with a column ``restored``: their texts in lower case, without disguises; null stays null."""
    model = documents.sparkSession.sparkContext.broadcast(character_model(documents))

    def restore(batches: Iterator) -> Iterator:
        reader = Reader(model.value)
        for batch in batches:
            batch["restored"] = [reader.read(t) for t in batch["text"]]
            yield batch

    kinds = documents.drop("restored").schema.add("restored", "string")
    return documents.drop("restored").mapInPandas(restore, kinds)
