"""The streaming encoder against the tokenizers library, and exact round trips."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from catalog_sync.llm.byte_pairs import Codec, byte_pair_codec, byte_pair_round_trip

# Invented texts: long runs without a break, odd white space, marks and a special token.
TEXTS = [
    "",
    " ",
    "I don't know, they'll say  so.\n\n  Perhaps\t\tnot ",
    "a" * 1000 + " " * 700 + "\n\n  x",
    "=-" * 900,
    "before<|endoftext|> after",
    "x　　y\x1c\x1d z\x85 w​",
    "ééé" * 400,
    "🙂" * 300,
    "一二三" * 500,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_ids_as_the_library(path):
    with open(path, encoding="utf-8") as file:
        codec = Codec(file.read())
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    rng = random.Random(3)
    mixed = ["".join(rng.choice("aeinst .,'\n0123éß中🙂") for _ in range(200)) for _ in range(200)]
    for text in TEXTS + mixed:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text


def test_columns(spark, path):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([None, *TEXTS])], "n int, text string")
    encode, decode = byte_pair_codec(df, path)
    rows = df.select("text", encode("text").alias("ids")).select("text", "ids", decode("ids").alias("back")).collect()
    assert all(r.back == (r.text or "") for r in rows)
    assert df.where("n < 0").select(encode("text")).collect() == []


def test_round_trip_in_one_pass(spark, path):
    df = spark.createDataFrame([(i, t) for i, t in enumerate([None, *TEXTS] * 20)], "n int, text string").repartition(2)
    encode, _ = byte_pair_codec(df, path)
    both = byte_pair_round_trip(df, path)
    rows = df.select("text", both("text").alias("both"), encode("text").alias("ids")).collect()
    assert len(rows) == 220
    assert all(r.both.decoded == (r.text or "") and r.both.token_ids == r.ids for r in rows)
    assert df.where("n < 0").select(both("text")).collect() == []
