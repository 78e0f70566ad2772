"""Language identification with unigram models over a fixed vocabulary of byte pieces.

Each language has a probability for every piece.  A word's probability in a
language is the sum over all ways to cut it into pieces, found by a forward
pass over its bytes; a text's is the product over its words.  Words are
lower-cased runs of letters, each with a space before it.  In scripts without
spaces, whole clauses are such runs; their sums are rescaled on the way, as they
would get too small for a float.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.llm import words
from playtrace.llm.tables import hashed_sample, held_out
from playtrace.llm.tokens import Encoder, parse_ranks

LONGEST_PIECE = 24
# Words of up to so many bytes are scored together, byte by byte; longer ones singly.
TOGETHER = 256
RESCALED_EVERY = 32
KEPT_SCORES, SCORES_AT_ONCE = 4_000_000, 8_000_000
LETTER = words.byte_set((0x61, 0x7A), (0x80, 0xFF))
FIT_DOCUMENTS = 20_000
_U = np.uint64


class PieceModel:
    """Piece probabilities per language, and the word scores that follow from them."""

    def __init__(self, pieces: list[bytes], probabilities: np.ndarray) -> None:
        text = b"".join(pieces)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = words.span_hashes(np.frombuffer(text, np.uint8), np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(hashes)
        self.hashes, self.probabilities = hashes[order], probabilities[order]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes >> _U(44)] = True
        self.longest = max(map(len, pieces))
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, _U)
        self.scores = np.empty((0, self.probabilities.shape[1]))

    def _pieces(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are those of pieces, and of which ones."""
        hit = np.flatnonzero(self.maybe[hashes >> _U(44)])
        piece = np.searchsorted(self.hashes, hashes[hit]).clip(max=len(self.hashes) - 1)
        true = self.hashes[piece] == hashes[hit]
        return hit[true], piece[true]

    def _forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probabilities of words that are scored together."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so the unfinished words come first
        lengths = (ends - starts)[order] + 1
        first = np.cumsum(lengths) - lengths
        text = data[np.arange(lengths.sum()) - np.repeat(first - starts[order] + 1, lengths)]
        text[first] = 0x20
        spans = words.SpanHasher(text)
        sums = np.zeros((len(text) + len(first), self.scores.shape[1]))  # a word has one more border than bytes
        border = first + np.arange(len(first))
        sums[border] = 1
        scale = np.zeros((len(first), sums.shape[1]))
        for end in range(1, int(lengths.max(initial=0)) + 1):
            live = int(np.searchsorted(-lengths, -end, "right"))
            if end % RESCALED_EVERY == 0:
                reached = border[:live, None] + np.arange(max(0, end - self.longest), end)
                top = sums[reached].max(axis=1)
                sums[reached] /= top[:, None]
                scale[:live] += np.log(top)
            for size in range(1, min(end, self.longest) + 1):
                at = first[:live] + end - size
                hit, piece = self._pieces(spans(at, at + size))
                sums[border[hit] + end] += sums[border[hit] + end - size] * self.probabilities[piece]
        out = np.empty((len(starts), sums.shape[1]))
        out[order] = np.log(sums[border + lengths]) + scale
        return out

    def _forward_long(self, word: np.ndarray) -> np.ndarray:
        """The same for one long word: all its pieces are found first, then summed border by border."""
        text = np.concatenate((np.array([0x20], np.uint8), word))
        spans, found = words.SpanHasher(text), []
        for size in range(1, min(len(text), self.longest) + 1):
            at = np.arange(len(text) - size + 1)
            hit, piece = self._pieces(spans(at, at + size))
            found.append(np.stack((hit + size, hit, piece)))
        every = np.concatenate(found, axis=1)
        ends, begins, pieces = every[:, np.argsort(every[0], kind="stable")]
        upto = np.searchsorted(ends, np.arange(len(text) + 1), "right").tolist()
        sums, scale = np.ones((len(text) + 1, self.scores.shape[1])), np.zeros(self.scores.shape[1])
        for end in range(1, len(text) + 1):
            here = slice(upto[end - 1], upto[end])
            sums[end] = (sums[begins[here]] * self.probabilities[pieces[here]]).sum(axis=0)
            if end % RESCALED_EVERY == 0:
                reached = sums[max(0, end - self.longest) : end + 1]
                top = reached.max(axis=0)
                reached /= top
                scale += np.log(top)
        return np.log(sums[-1]) + scale

    def score_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of each word, with a space before it, in each language."""
        out, long = np.empty((len(starts), self.scores.shape[1])), ends - starts > TOGETHER
        for k in np.flatnonzero(long).tolist():
            out[k] = self._forward_long(data[starts[k] : ends[k]])
        short = np.flatnonzero(~long)
        part = np.cumsum(ends[short] - starts[short] + 2) * out.shape[1] // SCORES_AT_ONCE
        for some in np.split(short, np.flatnonzero(np.diff(part)) + 1):
            out[some] = self._forward(data, starts[some], ends[some])
        return out

    def texts(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Log probability of each text of a lower-cased column in each language."""
        for block in words.blocks(column):
            found = words.words(block, block.data, LETTER)
            hashes, one, word = np.unique(found.hashes, return_index=True, return_inverse=True)
            if self.scores.size > KEPT_SCORES:
                self._forget()
            new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
            known = np.concatenate((self.known, hashes[new]))
            scores = np.concatenate((self.scores, self.score_words(block.data, found.starts[one[new]], found.ends[one[new]])))
            order = np.argsort(known)
            self.known, self.scores = known[order], scores[order]
            sums = np.zeros((len(word) + 1, scores.shape[1]))
            np.cumsum(self.scores[np.searchsorted(self.known, hashes)[word]], axis=0, out=sums[1:])
            yield from np.diff(sums[found.first], axis=0)


def fit(documents: DataFrame, ranks: bytes, smoothing: float = 0.1) -> tuple[list[str], PieceModel | None]:
    """The languages of ``documents`` (by its ``lang``) and their model.

    Pieces are counted as the vocabulary's own encoder cuts the texts.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = Encoder(parse_ranks(shared.value)), {}
        for batch in batches:
            for lang, ids in zip(batch.column(0).to_pylist(), encoder.encode(pc.utf8_lower(batch.column(1)))):
                counts.setdefault(lang, np.zeros(len(encoder.widths), np.int64))
                counts[lang] += np.bincount(ids, minlength=len(encoder.widths))
        for lang, n in counts.items():
            piece = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(piece)), pa.array(piece), pa.array(n[piece])], ["lang", "piece", "n"])

    rows = (
        documents.select("lang", "text").where("lang is not null and text is not null")
        .mapInArrow(count, "lang string, piece bigint, n bigint")
        .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    if not languages:
        return [], None
    usable = {rank: p for p, rank in parse_ranks(ranks).items() if _in_words(p)}
    rows = rows[rows["piece"].isin(usable.keys())]
    column = {lang: k for k, lang in enumerate(languages)}
    place = {rank: k for k, rank in enumerate(usable)}
    counts = np.full((len(usable), len(languages)), smoothing)
    np.add.at(counts, (rows["piece"].map(place).to_numpy(int), rows["lang"].map(column).to_numpy(int)), rows["n"].to_numpy(float))
    return languages, PieceModel(list(usable.values()), counts / counts.sum(axis=0))


def _in_words(piece: bytes) -> bool:
    """True for pieces of letters, with or without a space before them, and for the space alone."""
    inner = piece.removeprefix(b" ")
    return len(piece) <= LONGEST_PIECE and bool(LETTER[np.frombuffer(inner, np.uint8)].all())


def predict(documents: DataFrame, languages: list[str], model: PieceModel | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score``; ``und`` and 0 without a letter or a model."""
    docs = documents.select("doc_id", "text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column(1)
            letters = np.asarray(pc.match_substring_regex(text, r"\p{L}").fill_null(False), bool)
            if not languages:
                names, best = ["und"] * len(text), np.zeros(len(text))
            else:
                logs = np.array(list(shared.value.texts(pc.utf8_lower(text)))).reshape(len(text), -1)
                odds = np.exp(logs - logs.max(axis=1, keepdims=True))
                names = [languages[k] if known else "und" for k, known in zip(odds.argmax(axis=1).tolist(), letters)]
                best = np.where(letters, odds.max(axis=1) / odds.sum(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(best)], ["doc_id", "lang_pred", "score"])

    return docs.mapInArrow(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(documents: DataFrame, ranks: bytes, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """Predicts every document's language with a model of about ``fit_documents`` labelled ones.

    ``held_out`` marks the fifth of the documents that the model never learns from.
    """
    labelled = documents.where(~held_out() & F.col("lang").isNotNull())
    languages, model = fit(hashed_sample(labelled, "doc_id", fit_documents), ranks)
    return predict(documents, languages, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
