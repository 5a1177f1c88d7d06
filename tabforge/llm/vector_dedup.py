"""Near-duplicate vectors by int8 tile products with proven error bounds.

Every pair of vectors meets in one tile. A tile multiplies the quantised
vectors; each vector carries the length of its quantisation error, which
bounds how far a quantised cosine can be from the true one. Only pairs that
the bound leaves undecided are computed again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.llm.components import connected_components
from tabforge.llm.tables import stored
from tabforge.session import ship_package

_ROUNDING = 1e-9


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, dims, unit, codes, scale, error) of the vectors that can have a cosine."""
    for batch in batches:
        rows = []
        for key, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            if key is None or not values.is_valid or values.values.null_count or not len(values.values):
                continue
            v = np.asarray(values.values, dtype=np.float64)
            top = np.abs(v).max()
            if not np.isfinite(top) or top == 0:
                continue
            v = v / top
            v /= np.sqrt(v @ v)
            scale = np.abs(v).max() / 127
            codes = np.rint(v / scale).astype(np.int8)
            rows.append((key, len(v), v.tobytes(), codes.tobytes(), scale, np.linalg.norm(v - codes * scale)))
        if rows:
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=["id", "dims", "unit", "codes", "scale", "error"]), preserve_index=False
            )


def _tile_labels(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest position that each of ``n`` positions reaches over links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


@dataclass(frozen=True)
class NearVectors:
    """Links between vectors whose cosine is at least ``cosine``.

    Null and zero vectors, and those with null or non-finite components, are
    linked with nothing; so are vectors of different lengths. A tile holds two
    blocks of about ``block`` vectors and returns one row for each linked
    vector, however many links it has.
    """

    cosine: float = 0.95
    block: int = 4096
    strip: int = 512

    def _tile(self, rows: pd.DataFrame) -> pd.DataFrame:
        """Number of links and a component label for each linked vector of a tile."""
        rows = rows.sort_values("id", ignore_index=True)
        left, right = rows.index[rows.block == rows.tile_a].to_numpy(), rows.index[rows.block == rows.tile_b].to_numpy()
        one_block = bool(rows.tile_a[0] == rows.tile_b[0])
        unit = np.frombuffer(b"".join(rows.unit), dtype=np.float64).reshape(len(rows), -1)
        kind = np.float32 if unit.shape[1] * 127 * 127 < 1 << 24 else np.float64  # either holds the sums exactly
        codes = np.frombuffer(b"".join(rows.codes), dtype=np.int8).reshape(len(rows), -1).astype(kind)
        scale, error = rows.scale.to_numpy(), rows.error.to_numpy()
        count, found = np.zeros(len(rows), dtype=np.int64), []
        columns, worst = codes[right].T.copy(), error[right].max(initial=0)
        for at in range(0, len(left), self.strip):
            part = left[at : at + self.strip]
            product = codes[part] @ columns
            # |a.b - a'.b'| <= |a - a'| |b| + |a'| |b - b'|, with |b| = 1 and |a'| <= 1 + |a - a'|
            slack = error[part] + (1 + error[part]) * worst + _ROUNDING
            least = (self.cosine - slack) / scale[part]
            i, j = np.nonzero(product >= (least[:, None] / scale[right]).astype(np.float64))
            near = product[i, j] * scale[part[i]] * scale[right[j]]
            i, j = part[i], right[j]
            sure = near - error[i] - (1 + error[i]) * error[j] - _ROUNDING >= self.cosine
            for k in range(0, len(i), 1 << 16):
                open_ = k + np.flatnonzero(~sure[k : k + (1 << 16)])
                sure[open_] = np.einsum("ij,ij->i", unit[i[open_]], unit[j[open_]]) >= self.cosine
            keep = sure & ((i < j) if one_block else True)
            i, j = i[keep], j[keep]
            count += np.bincount(i, minlength=len(rows)) + np.bincount(j, minlength=len(rows))
            if len(i):  # a strip's labels stand for its links
                label = _tile_labels(i, j, len(rows))
                moved = np.flatnonzero(label != np.arange(len(rows)))
                found.append((moved, label[moved]))
        if found:
            label = _tile_labels(*map(np.concatenate, zip(*found)), len(rows))
        else:
            label = np.arange(len(rows))
        ids, linked = rows.id.to_numpy(), np.flatnonzero(count)
        return pd.DataFrame({"id": ids[linked], "n_links": count[linked], "root": ids[label[linked]]})

    def groups(self, vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
        """(id, n_links, component_id) of every vector."""
        ship_package(vectors.sparkSession)
        ready = vectors.select(F.col(id_col).cast("long").alias("id"), vector_col).mapInArrow(
            _unit_vectors, "id long, dims long, unit binary, codes binary, scale double, error double"
        )
        ready = stored(ready, "unit-vectors")
        blocks = max(1, -(-ready.count() // self.block))
        block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        tiles = (
            ready.withColumn("block", block)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
            .withColumn("tile_a", F.least("block", "other")).withColumn("tile_b", F.greatest("block", "other")).drop("other")
        )
        tile = self._tile
        linked = stored(
            tiles.groupBy("dims", "tile_a", "tile_b").applyInPandas(lambda rows: tile(rows), "id long, n_links long, root long"),
            "tile-links",
        )
        counts = linked.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        found = connected_components(linked, "id", "root")
        return (
            vectors.select(F.col(id_col).alias("id")).join(counts, "id", "left").join(found, "id", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
        )
