"""Token ids of whole texts, with words encoded once per worker."""

from __future__ import annotations

import base64
import functools
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

if TYPE_CHECKING:
    import tiktoken

_CACHED_BYTES = 96 << 20
_ENTRY_BYTES = 200  # of a remembered word, besides four times its letters
_LONG_WORD = 500
_TEXTS_AT_ONCE = 256


def _bytes_by_letter() -> dict[str, int]:
    """The letter for each byte in byte-level vocabularies: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted({*range(256)}.difference(prints))
    return {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(others)}


class _WordIds:
    """Token ids of the words met so far, as little-endian 32-bit numbers.

    The vocabulary is also loaded as byte ranks, with a blank for the mark that
    ends a word, since ranks encode many short words about eight times faster.
    Names of special tokens, very long words and characters that Python does
    not know go to the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        mark, letters = parts["model"]["end_of_word_suffix"], _bytes_by_letter()
        ranks = {}
        for token, rank in parts["model"]["vocab"].items():
            if all(token != special["content"] for special in parts["added_tokens"]):
                body = token.removesuffix(mark)
                ranks[bytes(letters[c] for c in body) + b" " * (body != token)] = rank
        self.known: dict[bytes, bytes] = {}
        self._room = _CACHED_BYTES
        self._tokenizer = Tokenizer.from_str(definition)
        self._ranks = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + r"|\n")
        self._line_end = ranks[b"\n "]

    def learn(self, met: set[bytes]) -> None:
        """Encode those of the words that are not known; the others go once the memory is full."""
        words = met.difference(self.known)
        self._room -= 4 * sum(map(len, words)) + _ENTRY_BYTES * len(words)
        if self._room < 0:
            self.known.clear()
            words, self._room = met, _CACHED_BYTES
        # Libraries disagree about characters that only the newest Unicode versions know.
        new = {c for c in set(b"".join(words).decode()) if unicodedata.category(c) == "Cn"}
        rare = [w for w in words if len(w) > _LONG_WORD or b"<|" in w or (new and not new.isdisjoint(w.decode()))]
        for word, found in zip(rare, self._tokenizer.encode_batch_fast([w.decode() for w in rare], add_special_tokens=False)):
            self.known[word] = array("I", found.ids).tobytes()
        plain = [*words.difference(rare)]
        # The tokenizer lowers letter by letter, so a sigma that ends a word is no exception.
        text = unicodedata.normalize("NFC", b"\n".join([*plain, b""]).decode()).replace("\u03a3", "\u03c3").lower()
        ids = self._ranks.encode_to_numpy(" ".join([*self._split.findall(text), ""]), disallowed_special=())
        ends = np.flatnonzero(ids == self._line_end)
        data = ids.astype("<u4").tobytes()
        for word, start, end in zip(plain, [0, *(4 * ends + 4).tolist()], (4 * ends).tolist()):
            self.known[word] = data[start:end]


_word_ids = functools.cache(_WordIds)


@dataclass(frozen=True)
class WordEncoder:
    """Encodes texts with a lower-casing byte-pair tokenizer that marks word ends.

    Such a tokenizer drops blanks, so blank-separated words are independent of
    each other: each worker encodes a word once and remembers it, and starts
    anew when about 96 MB of them are known. The file is read on the driver and sent along,
    so executors need no copy of it.
    """

    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WordEncoder:
        with open(path, encoding="utf-8") as file:
            return cls(spark.sparkContext.broadcast(file.read()))

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null text has none."""
        ids = _word_ids(self.definition.value)
        known = ids.known
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            bodies = [t or b"" for t in texts[at : at + _TEXTS_AT_ONCE].cast(pa.binary()).to_pylist()]
            # The tokenizer ignores case, except in the names of special tokens.
            split = [(t if b"<|" in t else t.lower()).split() for t in bodies]
            ids.learn(set().union(*split))
            for words in split:
                yield b"".join([known[w] for w in words])


#: Splits a text before byte-pair encoding: contractions, words, numbers, signs, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a whole text, however many blanks follow each other.

    The pattern's search for the end of a long run of blanks runs out of stack.
    Such a run is one piece but for its last blank, which belongs to what
    follows, so it is taken out and encoded by itself.
    """
    parts, at = [], 0
    for run in _BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts.append(encoding.encode_to_numpy(text[at : run.start()], disallowed_special=()))
        parts.append(np.array(encoding._encode_single_piece(text[run.start() : end]), dtype=np.uint32))
        at = end
    parts.append(encoding.encode_to_numpy(text[at:], disallowed_special=()))
    return np.concatenate(parts) if len(parts) > 1 else parts[0]


@functools.cache
def byte_encoding(ranks: bytes) -> tuple[object, np.ndarray]:
    """A byte-level encoding from the text of its rank file, and each token's bytes."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, dtype=np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), sizes
