"""Fitted cleaning: sparse-column removal, deduplication, imputation, capping,
label encoding and scaling.

``Preprocessor.fit_transform`` runs, in order: drop columns missing on more
than ``drop_threshold`` of all rows (repeats counted), remove repeated rows,
fill numeric features with medians and text features with modes (of the
deduplicated rows), cap numeric features at 1.5·IQR fences of the filled
values, encode text as 0-based ranks of the sorted distinct values, and scale
numeric features by the mean and population std of the capped values.

``PreprocessModel.transform`` applies the stored state to new rows: it drops
the remembered columns, fills, encodes (unseen values become −1) and scales,
but neither deduplicates nor caps. ``fit_transform(df)`` therefore differs
from ``fit(df).transform(df)``.

The fit makes a fixed number of passes whatever the width: missing rates;
deduplication (persisted); medians and value counts; quartiles of the filled
values; moments of the capped values. Statistics reach the driver as
scalars. Vocabularies stay a distributed (column, value, code) table; only
small ones are inlined as literal maps, and the others are joined in the way
that Spark chooses by their size in bytes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabforge.functions.columns import as_double_or_null, is_numeric_type, is_string_type, q
from tabforge.functions.ranking import dense_codes
from tabforge.operators.cleaning import missing_rates, sparse_columns
from tabforge.operators.profile import long_values, most_frequent
from tabforge.operators.quantiles import approx_quantiles, exact_quantiles
from tabforge.session import settled

log = logging.getLogger(__name__)

INLINE_VOCAB_LIMIT = 256

STATE_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("role", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("median", T.DoubleType()),
        T.StructField("mode", T.StringType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("scale", T.DoubleType()),
        T.StructField("vocabulary", T.ArrayType(T.StringType())),
    ]
)


@dataclass
class PreprocessState:
    """Everything a fit learns; see ``to_table`` for its stored layout.

    ``fences`` (the capping bounds) are kept in memory only: the stored table
    has no place for them, so a state rebuilt from a table has none.
    """

    target: str
    columns: list[str]
    roles: dict[str, str]
    medians: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    fences: dict[str, tuple[float, float]] = field(default_factory=dict)
    vocab_sizes: dict[str, int] = field(default_factory=dict)
    inline_vocab: dict[str, list[str]] = field(default_factory=dict)
    vocabulary: DataFrame | None = None

    def cols(self, role: str) -> list[str]:
        return [c for c in self.columns if self.roles[c] == role]

    @property
    def dropped(self) -> list[str]:
        return self.cols("dropped")

    @property
    def numeric(self) -> list[str]:
        return self.cols("numeric")

    @property
    def categorical(self) -> list[str]:
        return self.cols("categorical")

    def vocabulary_table(self) -> DataFrame:
        """(column_name, value, code) for every categorical column."""
        return self.vocabulary

    def to_table(self, spark: SparkSession) -> DataFrame:
        """The state as one row per input column, vocabularies as sorted arrays."""
        meta = spark.createDataFrame(
            [
                (
                    c,
                    self.roles[c],
                    i,
                    self.medians.get(c),
                    self.modes.get(c),
                    self.means.get(c),
                    self.scales.get(c),
                )
                for i, c in enumerate(self.columns)
            ],
            "column_name string, role string, position int, median double, mode string, mean double, scale double",
        )
        if self.vocabulary is None:
            return meta.withColumn("vocabulary", F.lit(None).cast("array<string>"))
        arrays = self.vocabulary.groupBy("column_name").agg(
            F.sort_array(F.collect_list(F.struct("code", "value"))).alias("_pairs")
        ).select("column_name", F.transform("_pairs", lambda p: p["value"]).alias("vocabulary"))
        return (
            meta.join(arrays, "column_name", "left")
            .orderBy("position")
            .select([f.name for f in STATE_SCHEMA.fields])
        )

    @classmethod
    def from_table(cls, state: DataFrame, target: str | None = None) -> "PreprocessState":
        """Rebuild a state from its table; vocabularies stay distributed."""
        meta = (
            state.select(
                "column_name",
                "role",
                "position",
                "median",
                "mode",
                "mean",
                "scale",
                F.size("vocabulary").alias("_size"),
            )
            .orderBy("position")
            .collect()
        )
        columns = [r["column_name"] for r in meta]
        roles = {r["column_name"]: r["role"] for r in meta}
        tgt = target or next((r["column_name"] for r in meta if r["role"] == "target"), None)
        st = cls(target=tgt, columns=columns, roles=roles)
        for r in meta:
            c = r["column_name"]
            if r["role"] == "numeric":
                st.medians[c] = r["median"]
                st.means[c] = 0.0 if r["mean"] is None else r["mean"]
                scale = r["scale"]
                st.scales[c] = 1.0 if scale is None or scale == 0 else scale
            elif r["role"] == "categorical":
                st.modes[c] = r["mode"]
                st.vocab_sizes[c] = max(int(r["_size"]), 0)
        st.vocabulary = state.where(F.col("role") == "categorical").select(
            "column_name", F.posexplode("vocabulary").alias("code", "value")
        ).select("column_name", "value", F.col("code").cast("bigint").alias("code"))
        st.load_inline_vocab()
        return st

    def load_inline_vocab(self) -> None:
        small = [c for c in self.categorical if self.vocab_sizes.get(c, 0) <= INLINE_VOCAB_LIMIT]
        self.inline_vocab = {c: [] for c in small}
        if not small or self.vocabulary is None:
            return
        rows = self.vocabulary.where(F.col("column_name").isin(small)).collect()
        pairs: dict[str, list[tuple[int, str]]] = {c: [] for c in small}
        for r in rows:
            pairs[r["column_name"]].append((r["code"], r["value"]))
        self.inline_vocab = {c: [v for _, v in sorted(p)] for c, p in pairs.items()}


def _roles(df: DataFrame, target: str, id_cols: list[str], dropped: list[str]) -> dict[str, str]:
    roles = {}
    for f in df.schema.fields:
        if f.name in id_cols:
            roles[f.name] = "passthrough"
        elif f.name == target:
            roles[f.name] = "target"
        elif f.name in dropped:
            roles[f.name] = "dropped"
        elif is_numeric_type(f.dataType) or isinstance(f.dataType, T.BooleanType):
            roles[f.name] = "numeric"
        elif is_string_type(f.dataType):
            roles[f.name] = "categorical"
        else:
            roles[f.name] = "passthrough"
    return roles


def _numeric_value(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType
    if isinstance(dt, T.BooleanType):
        return q(c).cast("double")
    return as_double_or_null(c, dt)


def _encode(df: DataFrame, st: PreprocessState, unseen: int | None) -> DataFrame:
    """Replace categorical values (already filled) by their codes."""
    out = df
    for c in st.categorical:
        if c not in out.columns:
            continue
        tmp = f"_code_{st.columns.index(c)}"
        if c in st.inline_vocab:
            vocab = st.inline_vocab[c]
            if vocab:
                mapping = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i).cast("bigint"))])
                code = F.try_element_at(mapping, q(c))
            else:
                code = F.lit(None).cast("bigint")
            if unseen is not None:
                code = F.when(q(c).isNotNull(), F.coalesce(code, F.lit(unseen).cast("bigint")))
            out = out.withColumn(tmp, code)
        else:
            # A shuffle would send all missing values to one task. They match no
            # code, so a second key, 0 for every value, spreads them by their rows.
            table = st.vocabulary.where(F.col("column_name") == c).select(
                F.col("value").alias(f"_v_{tmp}"), F.pmod("code", F.lit(1)).alias(f"_z_{tmp}"), F.col("code").alias(tmp)
            )
            row = F.xxhash64(*[q(f.name) for f in out.schema.fields if isinstance(f.dataType, T.AtomicType)])
            out = out.withColumn(f"_s_{tmp}", F.when(q(c).isNull(), row).otherwise(F.lit(0).cast("bigint")))
            keys = (q(c) == F.col(f"_v_{tmp}")) & (F.col(f"_s_{tmp}") == F.col(f"_z_{tmp}"))
            out = out.join(table, keys, "left").drop(f"_v_{tmp}", f"_z_{tmp}", f"_s_{tmp}")
            if unseen is not None:
                out = out.withColumn(tmp, F.when(q(c).isNotNull(), F.coalesce(F.col(tmp), F.lit(unseen).cast("bigint"))))
        out = out.withColumn(c, F.col(tmp)).drop(tmp)
    return out


def _fill_exprs(df: DataFrame, st: PreprocessState) -> dict[str, Column]:
    exprs = {}
    for c in st.numeric:
        if c in df.columns:
            exprs[c] = F.coalesce(_numeric_value(df, c), F.lit(st.medians[c]))
    for c in st.categorical:
        if c in df.columns:
            exprs[c] = F.coalesce(q(c).cast("string"), F.lit(st.modes[c]))
    return exprs


class PreprocessModel:
    """Applies a fitted ``PreprocessState`` to new rows."""

    def __init__(self, state: PreprocessState):
        self.state = state

    @classmethod
    def from_table(cls, table: DataFrame, target: str | None = None) -> "PreprocessModel":
        return cls(PreprocessState.from_table(table, target))

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop, fill, encode (unseen values −1) and scale; no dedup, no capping.

        One projection plus, for large vocabularies only, a join.
        """
        st = self.state
        missing_feats = [c for c in st.numeric + st.categorical if c not in df.columns]
        if missing_feats:
            raise ValueError(f"feature columns absent from the input: {', '.join(missing_feats)}")
        fills = _fill_exprs(df, st)
        keep = [c for c in df.columns if st.roles.get(c) != "dropped"]
        filled = df.select(*[fills[c].alias(c) if c in fills else q(c) for c in keep])
        encoded = _encode(filled, st, unseen=-1)
        out = []
        for c in st.columns:
            if c not in keep:
                continue
            if st.roles[c] == "numeric":
                out.append(((q(c) - F.lit(st.means[c])) / F.lit(st.scales[c])).alias(c))
            else:
                out.append(q(c))
        extra = [q(c) for c in keep if c not in st.roles]
        return encoded.select(*out, *extra)


class Preprocessor:
    """Fits the cleaning steps on a labelled table."""

    def __init__(
        self,
        target: str = "target",
        id_cols: list[str] | tuple = (),
        drop_threshold: float = 0.5,
        approximate: bool = False,
    ):
        self.target = target
        self.id_cols = list(id_cols)
        self.drop_threshold = drop_threshold
        self.approximate = approximate
        self.model: PreprocessModel | None = None
        self.deduplicated: DataFrame | None = None

    def _quantiles(self, df: DataFrame, cols: list[str], probs: list[float]) -> dict:
        if self.approximate:
            return approx_quantiles(df, cols, probs)
        return exact_quantiles(df, cols, probs)

    def fit_transform(self, df: DataFrame) -> DataFrame:
        """Fit on ``df`` and return its cleaned, deduplicated, capped rows."""
        if self.target not in df.columns:
            raise ValueError(f"target column {self.target!r} is not in the table")
        rates = missing_rates(df)
        dropped = sparse_columns(rates, self.drop_threshold, [self.target, *self.id_cols])
        roles = _roles(df, self.target, self.id_cols, dropped)
        st = PreprocessState(target=self.target, columns=list(df.columns), roles=roles)
        if dropped:
            log.info("dropping sparse columns: %s", ", ".join(dropped))

        kept = df.drop(*dropped)
        dedup = settled(kept.dropDuplicates(), "distinct-rows")
        self.deduplicated = dedup
        num, cat = st.numeric, st.categorical

        # Medians of the deduplicated rows.
        num_vals = dedup.select(*[_numeric_value(dedup, c).alias(c) for c in num])
        medians = self._quantiles(num_vals, num, [0.5])
        for c in num:
            if medians[c][0] is None:
                raise ValueError(f"numeric feature {c!r} has no value to fill with")
            st.medians[c] = medians[c][0]

        # Modes and vocabularies from one distributed value count.
        if cat:
            counts = long_values(dedup, cat).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
            tops = {r["column_name"]: r for r in most_frequent(counts).collect()}
            for c in cat:
                if c not in tops or tops[c]["top"] is None:
                    raise ValueError(f"categorical feature {c!r} has no value to fill with")
                st.modes[c] = tops[c]["top"]
                st.vocab_sizes[c] = int(tops[c]["n_unique"])
            st.vocabulary = dense_codes(counts, "column_name", "value").select(
                "column_name", "value", F.col("code").cast("bigint").alias("code")
            ).persist()
            st.load_inline_vocab()

        # Fences from the filled values; moments of the capped values.
        fills = _fill_exprs(dedup, st)
        filled = dedup.select(*[fills[c].alias(c) if c in fills else q(c) for c in dedup.columns])
        quart = self._quantiles(filled, num, [0.25, 0.75])
        capped_exprs = {}
        for c in num:
            q1, q3 = quart[c]
            iqr = q3 - q1
            lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
            st.fences[c] = (lo, hi)
            capped_exprs[c] = F.when(q(c) < F.lit(lo), F.lit(lo)).when(q(c) > F.lit(hi), F.lit(hi)).otherwise(q(c))
        if num:
            capped = filled.select(*[capped_exprs[c].alias(c) for c in num])
            row = capped.agg(
                *[F.avg(c).alias(f"m{i}") for i, c in enumerate(num)],
                *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(num)],
            ).collect()[0]
            for i, c in enumerate(num):
                st.means[c] = row[f"m{i}"]
                s = row[f"s{i}"]
                st.scales[c] = 1.0 if s is None or s == 0 else s

        self.model = PreprocessModel(st)
        out = filled.select(
            *[
                ((capped_exprs[c] - F.lit(st.means[c])) / F.lit(st.scales[c])).alias(c) if c in capped_exprs else q(c)
                for c in filled.columns
            ]
        )
        return _encode(out, st, unseen=None).select(*[q(c) for c in filled.columns])

    def fit(self, df: DataFrame) -> PreprocessModel:
        self.fit_transform(df)
        return self.model

    def transform(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            raise RuntimeError("the preprocessor must be fitted before transform")
        return self.model.transform(df)

    @property
    def state(self) -> PreprocessState:
        if self.model is None:
            raise RuntimeError("the preprocessor has not been fitted")
        return self.model.state
