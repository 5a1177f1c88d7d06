"""Token counts of the sections of a text, from one encoding of the whole text.

Encoding sections one by one gives other tokens than a model will see, and
their sum differs from the text's. Here the text is encoded once. The tokens'
character spans are then joined to the sections, and a token that crosses a
boundary is allocated by a stated rule, so the counts add up to the total.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.tokenizing import byte_encoding, encode_text
from tabforge.session import ship_package

Rule = Literal["first", "last", "most"]


def allocate(bounds: np.ndarray, ends: np.ndarray, rule: Rule) -> np.ndarray:
    """Tokens of each section, from section starts and token ends in bytes.

    ``first`` gives a token to the section of its first byte, ``last`` to that
    of its last byte, and ``most`` to the section that holds most of it (to the
    earlier one if two hold as much). Empty sections get none.
    """
    starts = np.concatenate([[0], ends])[:-1].astype(np.int64)
    first = np.searchsorted(bounds, starts, side="right") - 1
    last = np.searchsorted(bounds, ends - 1, side="right") - 1
    owner = last if rule == "last" else first.copy()
    if rule == "most":
        edges = np.append(bounds, ends[-1] if len(ends) else 0)
        for token in np.flatnonzero(first != last):
            inside = slice(first[token], last[token] + 1)
            held = np.minimum(edges[1:][inside], ends[token]) - np.maximum(edges[:-1][inside], starts[token])
            owner[token] += held.argmax()
    return np.bincount(owner, minlength=len(bounds))


def section_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", starts_col: str | None = None, rule: Rule = "first") -> DataFrame:
    """(id, section, start, end, n_tokens) for every section of every text.

    ``starts_col`` holds the code point at which each section starts, 0 first
    and ascending, as for fields that were joined into one text. Without it,
    or where it is null or empty, sections are the lines, each with its line
    feed. A start beyond the text's end counts as its end. A null or empty text has one empty section. ``start`` and ``end``
    are in code points.
    """
    spark = docs.sparkSession
    with open(ranks_path, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())

    def sections(data: np.ndarray, chars: np.ndarray, given: list[int] | None) -> np.ndarray:
        if given:
            return np.searchsorted(chars, np.minimum(given, chars[-1]), side="left")
        lines = np.flatnonzero(data == 10) + 1
        return np.concatenate([[0], lines[lines < len(data)]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = byte_encoding(ranks.value)
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "").to_pylist()
            given = batch.column(2).to_pylist() if starts_col else [None] * len(texts)
            for at in range(0, len(texts), 512):
                ids, found = [], []
                for doc, text, starts in zip(batch.column(0)[at : at + 512].to_pylist(), texts[at : at + 512], given[at : at + 512]):
                    data = np.frombuffer(text.encode(), dtype=np.uint8)
                    chars = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
                    whole = np.append(chars, len(text))
                    bounds = sections(data, whole, starts)
                    tokens = encode_text(encoding, text)
                    counts = allocate(bounds, np.cumsum(sizes[tokens]), rule)
                    begins = whole[bounds]
                    ids.append(np.full(len(bounds), doc))
                    found.append(np.stack([np.arange(len(bounds)), begins, np.append(begins[1:], len(text)), counts]))
                columns = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids).astype(np.int64)), *[pa.array(c.astype(np.int64)) for c in columns]],
                    names=["id", "section", "start", "end", "n_tokens"],
                )

    ship_package(spark)
    columns = [F.col(id_col).cast("long"), F.col(text_col), *([F.col(starts_col)] if starts_col else [])]
    return docs.select(*columns).mapInArrow(run, "id long, section long, start long, end long, n_tokens long")
