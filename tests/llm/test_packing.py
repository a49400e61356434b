"""Token ids against the tokenizer itself, and packings against their rules and bounds."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationkit.llm import packing

SPACES = [chr(c) for c in (*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200C), 0x2028, 0x202F, 0x205F, 0x3000, 0xFEFF)]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(1)
    bits = ["don't", "we'll", "'S", "Été", "Ⅷ", "½", "٣", "é", "日本", "🙂👍🏽", "<|endoftext|>", "__x__", "12,5", "\0", *SPACES, *SPACES, *" \n\n\t"]
    simple = ["don't", "we'll", "'S", "Été", "×÷", "a_b", "__", "12,5", "ß9", "~!", *" \n\n\t\x0b"]
    plain = ["".join(rng.choices(simple, k=60)) for _ in range(200)]
    return ["", " ", "\n", *plain, "a" * 5000, *("".join(rng.choices(bits, k=60)) for _ in range(200))]


def test_ids_are_the_tokenizers(tokenizer):
    model = Tokenizer.from_file(tokenizer)
    ids = packing.WordIds(tokenizer, room=100)
    for text in odd_texts():
        want = model.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.text(text), "<u4").tolist() == want
        assert np.frombuffer(ids.text(text, step=7), "<u4").tolist() == want


def test_packed_documents_keep_every_token(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 60)
    rng = random.Random(2)
    texts = [None, "", "x", *odd_texts(), *(" ".join(["word"] * rng.choice([3, 20, 90, 400, 1300, 2047, 2048, 5000])) for _ in range(150))]
    rows = [(None if i == 5 else i // 2, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, bin string")
    out = packing.pack_documents(spark, docs, tokenizer, keep_ids=True)
    got = out.collect()
    sequences = {r.sequence_id: r.ids for r in packing.token_sequences(out).collect()}
    places = {}
    for r in got:
        assert sequences[r.sequence_id][r.offset : r.offset + r.length] == r.ids
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and r.length == len(r.ids)
        assert r.length == 2048 or r.piece == 0
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    model = Tokenizer.from_file(tokenizer)
    want = sorted(tuple(model.encode(t or "", add_special_tokens=False).ids) + (0,) for t in texts)
    whole = {}
    for r in sorted(got, key=lambda r: (r.piece, r.start)):
        if r.piece == 0:
            whole.setdefault((r.doc_id, r.length, r.ids_crc32), []).append(list(r.ids))
    assert sum(len(v) for v in whole.values()) == len(texts)
    assert sum(r.length for r in got) == sum(map(len, want))
    assert len(sequences) <= 1.03 * sum(map(len, want)) / 2048 + 1


def test_pieces_that_never_fit_together_end_at_once(spark):
    pieces = spark.range(500).selectExpr("id AS doc_id", "1100L AS length")
    out = packing.pack_pieces(spark, pieces)
    assert out.select("sequence_id").distinct().count() == 500


def test_nothing_to_pack(spark, tokenizer):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert packing.pack_documents(spark, docs, tokenizer).count() == 0


def test_best_fit_takes_the_tightest_bin():
    bins, offsets, fills = packing.best_fit(np.array([7, 6, 4, 3, 1]), 10)
    assert bins.tolist() == [0, 1, 1, 0, 2] and offsets.tolist() == [0, 0, 6, 7, 0] and fills == [10, 10, 1]
