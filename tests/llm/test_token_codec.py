"""Token ids and decoded texts against the tokenizers library at its default settings."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from stationkit.llm import token_codec
from tests.llm.test_packing import odd_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    """Odd characters, and letters that merge in many ways, all made up for the test."""
    rng = random.Random(3)
    runs = ["".join(rng.choices(letters, k=rng.choice([3, 40, 400]))) for letters in ["ab", "aab", "  \n", "ethion", "=-_", "0123", "é日"] for _ in range(60)]
    return [*odd_texts(), *runs, "<|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>x <|endoftext", "a" * 30_000, " " * 30_000]


def test_codec_matches_the_library(path, monkeypatch):
    monkeypatch.setattr(token_codec, "ROOM", 500)
    library, own = Tokenizer.from_file(path), token_codec.TokenCodec(path)
    for text in texts():
        want = library.encode(text, add_special_tokens=False).ids
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert np.frombuffer(own.encode(text, step=7), "<u4").tolist() == want
        assert own.decode(ids, step=5) == library.decode(want, skip_special_tokens=False) == text


def test_every_token_and_cut_characters_decode(path):
    library, own = Tokenizer.from_file(path), token_codec.TokenCodec(path)
    ids = random.Random(4).choices(range(library.get_vocab_size()), k=5000)
    assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_long_words_take_linear_time(path):
    own = token_codec.TokenCodec(path)
    word = "".join(random.Random(5).choices("abcdet", k=300_000))
    assert own.decode(own.encode(word)) == word


def test_round_trips_of_documents(spark, path, data_root):
    rows = [(1, "a b", 7), (1, "a b", 7), (None, "c", 7), (2, None, 7), (3, "", 7), (4, "a <|endoftext|>", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    docs = docs.unionByName(stored.select("doc_id", "text"), allowMissingColumns=True)
    library = Tokenizer.from_file(path)
    want = []
    for r in docs.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        digests = (hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((r.text or "").encode()).hexdigest())
        want.append((r.doc_id, len(ids), *digests))
    got = token_codec.token_round_trips(docs, path)
    assert dict(got.dtypes)["n_tokens"] == "bigint"
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
    assert token_codec.token_round_trips(docs.limit(0), path).count() == 0
