"""Word-wise encoding against the tokenizer itself."""

import os
import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabforge.llm.tokenizing import WordEncoder


def test_word_encoder_equals_the_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    draw = random.Random(5)
    # Made-up texts: cases, accents, Greek final letters, signs, unusual blanks, characters unknown to older libraries.
    letters = "abcdeSTÉéßΣσς'’123²½,.;#<|>_́  Ᲊ₝中한🙂 \n\t"
    texts = ["".join(draw.choices(letters, k=draw.randrange(40))) for _ in range(5000)]
    texts += ["", " ", "a" * 3000, "ΟΔΟΣ İstanbul", "don't DON'T we'll'", "end<|endoftext|>start <|ENDOFTEXT|>"]
    texts += [" ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(1, 14))) for _ in range(20_000))]
    tokenizer = Tokenizer.from_file(path)
    found = [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder.load(spark, path).encode(pa.array([*texts, None]))]
    assert found == [*[e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)], []]
