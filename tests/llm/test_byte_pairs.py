"""Byte-pair encoding against the tokenizer library, and back to the same text."""

import os
import random
import sys

import numpy as np
import pytest
import tiktoken

from tabforge.llm.byte_pairs import BytePairCodec, _Pieces
from tabforge.llm.queries import byte_pair_tokens
from tabforge.llm.tokenizing import SPLIT


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def pieces(path):
    with open(path, "rb") as file:
        return _Pieces(file.read())


def made_up_texts():
    draw = random.Random(5)
    letters = "abcdeSTÉéßΣσς'’123²½,.;#<|>_́  Ᲊ₝中한🙂 \n\t\r\x1c\x85''stmdrevell"
    texts = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(3000)]
    for letter_set in ("a", "ab", "etaoinshrdlu", "0123456789", "中文字符的一是不", "=-", " ", "\n"):
        texts += ["".join(draw.choices(letter_set, k=n)) for n in (1, 255, 256, 257, 5000)]
    return [*texts, "", " ", "<|endoftext|>", "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))]


def test_ids_equal_those_of_the_library(pieces):
    library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=pieces.ranks, special_tokens={})
    texts = made_up_texts()
    for text, ids in zip(texts, pieces.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert pieces.decode(ids) == text.encode()


def test_a_million_blanks(pieces):
    text = "a" + " " * 1_500_000 + "b c" * 600_000
    assert pieces.decode(pieces.encode([text])[0]) == text.encode()


def test_rows_of_any_kind(spark, path):
    rows = [(1, "One two", "x"), (1, None, None), (None, "", "y"), (2, " é\r\n", "z")]
    codec = BytePairCodec.load(spark, path)
    found = codec.decode(codec.encode(spark.createDataFrame(rows, "doc_id long, text string, ids string"))).collect()
    assert sorted((r.id or 0, bytes(r.decoded).decode()) for r in found) == [(0, ""), (1, ""), (1, "One two"), (2, " é\r\n")]
    assert codec.encode(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_every_document_decodes_to_its_text(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    found = byte_pair_tokens(spark, sf001).join(texts.selectExpr("doc_id", "sha2(coalesce(text, ''), 256) AS want"), "doc_id")
    assert found.where("decoded_sha256 = want AND n_tokens > 0").count() == texts.count()
