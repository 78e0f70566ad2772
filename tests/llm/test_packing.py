import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from playtrace.llm import packing
from playtrace.llm.jobs import token_ranks
from tests.conftest import data_dir
from tests.llm.corpora import frame, odd_texts


def check_pieces(rows, texts, capacity=2048):
    """Pieces rebuild every document's ids, and fill their sequences without a gap."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for k, (piece, start, length, crc) in enumerate(sorted(own)):
            assert (piece, start) == (k, at) and (length == capacity or k == 0)
            at += length
            assert crc == zlib.crc32(ids[start:at].tobytes())
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_every_id_has_its_place(spark, table):
    documents = frame(spark, odd_texts()) if table == "odd" else spark.read.parquet(data_dir(table) + "/documents.parquet")
    rows = packing.pack_documents(documents, token_ranks()).collect()
    used = check_pieces(rows, {r["doc_id"]: r["text"] for r in documents.collect()})
    assert used <= packing.lower_bound(np.array([r["length"] for r in rows]), 2048) + 1


def test_end_marks_inside_texts(spark):
    # Made-up texts that spell out the vocabulary's end mark.
    mark = "<|endoftext|>"
    texts = [mark, f"one {mark} two", f"one  {mark}  two", f" {mark}", f"x{mark}{mark} y <|endof", f"end \n {mark}\n", "text|> more", f" {mark}", " more "]
    rows = packing.pack_documents(frame(spark, texts).coalesce(1), token_ranks()).collect()
    check_pieces(rows, dict(enumerate(texts)))


def test_no_documents(spark):
    assert packing.pack_documents(frame(spark, []), token_ranks()).collect() == []


def test_the_bound_holds_and_groups_exchange(spark):
    rng = np.random.default_rng(1)
    for _ in range(50):
        lengths = rng.integers(1, 101, rng.integers(1, 40))
        sequence, _ = packing.best_fit_decreasing(lengths, 100)
        assert np.bincount(sequence, lengths).max() <= 100
        assert packing.lower_bound(lengths, 100) <= sequence.max() + 1
    assert packing.lower_bound(np.full(7, 51), 100) == 7
    rows = [(k, 0, 0, int(n), 0) for k, n in enumerate(rng.integers(25, 60, 600))]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    counts = [packing.pack_pieces(pieces, 100, 30, exchanges).select("sequence_id").distinct().count() for exchanges in (0, 3)]
    assert counts[1] <= counts[0]
