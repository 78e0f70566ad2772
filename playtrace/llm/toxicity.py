"""A toxicity score for every document, learnt from labelled ones, that sees through disguised words.

Texts are restored first (see ``deobfuscate``).  Then words that tell toxic texts
are learnt.  A word counts once for each different word before it, so one text with
thousands of copies doesn't make its words telling.  A document's evidence is the
sum of its distinct telling words; a logistic curve, fitted on labelled documents
that the words weren't learnt from, makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.llm.deobfuscate import LETTERS, Reader, character_model
from playtrace.llm.tables import hashed_sample

FIT_DOCUMENTS = 20_000
THRESHOLD = 0.7
# A telling word is at least so many times commoner in toxic texts, beyond chance by so many deviations.
TIMES, DEVIATIONS, TRUST = 4.0, 3.0, 2.0


def telling_words(contexts: pd.DataFrame) -> dict[str, float]:
    """The log of how much commoner each telling word is in toxic texts, from its ``toxic`` and ``clean`` contexts."""
    toxic, clean = contexts["toxic"].to_numpy(float), contexts["clean"].to_numpy(float)
    share = toxic.sum() / max(1.0, toxic.sum() + clean.sum())
    if not 0 < share < 1:
        return {}
    times = (toxic + TRUST * share) / (clean + TRUST * (1 - share)) * (1 - share) / share
    beyond = (toxic - share * (toxic + clean)) / np.sqrt(share * (1 - share) * (toxic + clean) + 2)
    telling = (times >= TIMES) & (beyond >= DEVIATIONS)
    return dict(zip(contexts["word"][telling], np.log(times[telling]).tolist()))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty; flat without rows."""
    x, beta = np.column_stack((evidence, np.ones(len(evidence)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * beta
        beta = beta + np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope), -2, 2)
    return float(beta[0]), float(beta[1])


def score_toxicity(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (chance of a toxic text) and ``predicted`` (1 from 0.7) per document.

    Words are learnt from about ``fit_documents`` labelled documents, none of them held out.  Null and
    empty texts have no evidence and get the score of that; without usable labels every score is 0.5.
    """
    model = documents.sparkSession.sparkContext.broadcast(character_model(documents))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    usable = labels.where(~held_out & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = hashed_sample(usable, "doc_id", fit_documents).withColumn("curve", F.crc32(F.concat(F.lit("curve"), F.col("doc_id").cast("string")).cast("binary")) % 5 == 0)
    known = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic", "curve")  # about fit_documents rows

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(model.value)
        for batch in batches:
            pairs = set()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                for tokens in reader.pieces(text):
                    found = LETTERS.findall(" ".join(map(reader.token, tokens)))
                    pairs.update((word, before, toxic) for before, word in zip(["", *found], found))
            yield pd.DataFrame(pairs, columns=["word", "before", "toxic"])

    pairs = known.where("not curve").select("text", "toxic").mapInPandas(contexts, "word string, before string, toxic int")
    counts = pairs.distinct().groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean"))
    # Totals need all words, but only those with some toxic contexts can be telling.
    rare = counts.where("toxic < 3").agg(F.lit("").alias("word"), F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = telling_words(counts.where("toxic >= 3").unionByName(rare).toPandas().fillna(0))

    def evidence(reader: Reader, cache: dict[str, frozenset], text: str | None) -> float:
        found: set[str] = set()
        for tokens in reader.pieces(text):
            for token in set(tokens):
                if token not in cache:
                    if len(cache) > 500_000:
                        cache.clear()
                    cache[token] = frozenset(w for w in LETTERS.findall(reader.token(token)) if w in telling)
                found |= cache[token]
        return sum(telling[w] for w in sorted(found))

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, cache = Reader(model.value), {}
        for batch in batches:
            yield batch.assign(text=[evidence(reader, cache, t) for t in batch["text"]]).rename(columns={"text": "evidence"})

    fitted = known.where("curve").select("text", "toxic").mapInPandas(weigh, "evidence double, toxic int").toPandas().sort_values(["evidence", "toxic"])
    slope, offset = fit_curve(fitted["evidence"].to_numpy(float), fitted["toxic"].to_numpy(float))
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInPandas(weigh, f"doc_id {kind}, evidence double")
    score = 1 / (1 + F.exp(-(F.col("evidence") * slope + offset)))
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"))
