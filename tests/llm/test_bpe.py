"""Token ids and decoded texts against the tokenizers library, and packed pieces."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quoteflow.llm import bpe, packing
from tests.llm.rows import ODD_TEXTS, text

MORE = ["It's 123 don'T <|endoftext|>x <|startoftext|>", "É è ñ ciónes ßtraße İ", "a" * 70 + "!?!…", "\x1c\x1d tab\tnew space wide", "(x)=[1,2];"]


def test_ids_and_decoded_texts(spark):
    rng = random.Random(6)
    texts = ODD_TEXTS + MORE + [text(rng, n) for n in (5, 50, 4000)]
    df = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    coded = bpe.encode_texts(df, bpe.default_vocabulary())
    rows = {r.doc_id: r for r in bpe.decode_ids(coded, bpe.default_vocabulary()).collect()}
    known = Tokenizer.from_file(bpe.default_vocabulary())
    for i, t in enumerate(texts):
        ids = known.encode(t or "", add_special_tokens=False).ids
        assert rows[i].ids == ids, t
        assert rows[i].decoded == known.decode(ids, skip_special_tokens=False)


def test_forgotten_runs(monkeypatch):
    """An encoder that forgets runs after every slice still knows special tokens, and keeps little."""
    monkeypatch.setattr(bpe, "REMEMBERED", 1)
    with open(bpe.default_vocabulary(), encoding="utf-8") as file:
        encoder = bpe.WordBpe(file.read())
    known, rng = Tokenizer.from_file(bpe.default_vocabulary()), random.Random(9)
    for texts in (MORE, [None, ""], [], [text(rng, 300), "x" * 31 + " " + "y" * 33, *MORE]):
        ids, ends = encoder.encode(pa.array(["unread", *texts], pa.string())[1:])
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [known.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert len(encoder.known) < 500


def test_packed_pieces(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, rng.choice((3, 40, 200, 900)))) for i in range(300)] + [(900, None), (901, ""), (None, "x")]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), bpe.default_vocabulary(), 512).collect()
    by, docs = {}, {}
    for r in out:
        by.setdefault(r.sequence_id, []).append((r.offset, r.length))
        docs.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    assert set(docs) == {i for i, _ in rows} and docs[900] == docs[901] == [(0, 0, 1)]
    for parts in by.values():
        ends = np.cumsum([0, *[length for _, length in sorted(parts)]])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 512
    for parts in docs.values():
        assert [p[:2] for p in sorted(parts)] == [(k, 512 * k) for k in range(len(parts))]
        assert all(length == 512 for _, _, length in sorted(parts)[:-1])
    assert len(by) <= 1.02 * sum(r.length for r in out) / 512 + 1
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), bpe.default_vocabulary()).collect() == []
