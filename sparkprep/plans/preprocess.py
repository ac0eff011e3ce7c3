"""Settings-driven preparation of a table: the draft stage, then per numeric fill strategy the
imputed, transformed (binned and trimmed) and scaled stages, each written partitioned by
strategy. In train/test mode every statistic is fitted on train rows and applied to both.

The draft (target coding, expansions of JSON, radix, text, vector, mixed and date columns,
sparse-column and unlabelled-row removal) is computed once. All strategies then go through the
stages together, told apart by a column: each statistic is fitted for all of them in one
aggregate and each stage is written once, so the number of jobs does not depend on theirs.
"""

from __future__ import annotations

import json
import os
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_numeric, parse_radix, value
from ..functions.ordered import group_quantiles
from ..functions.stats import iqr_fences
from ..operators import clean, encode, expand, impute, infer, numeric, profile, sampling
from ..session import file_system_of
from ..sources.sinks import stage_sink


@dataclass
class Spec:
    """Preparation settings (the whole user-facing API of the preparation job)."""

    y_col: str
    id_cols: list[str] = field(default_factory=list)
    keep_col: list[str] | None = None
    date_col: list[str] = field(default_factory=list)          # timestamps or date text
    date_formats: list[str] = field(default_factory=lambda: ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm", "yyyy-MM-dd"])
    time_col: list[str] = field(default_factory=list)           # time-of-day text
    dict_col: list[str] = field(default_factory=list)           # JSON objects
    vector_col: dict[str, int] = field(default_factory=dict)    # list literal -> dimension
    non_dec_col: list[str] = field(default_factory=list)        # binary / hex / decimal text
    sentence_col: list[str] = field(default_factory=list)       # free text
    mixed: dict[str, tuple[int, int]] = field(default_factory=dict)
    discrete_threshold: int = 10
    null_threshold: float = 0.8
    null_imp: list[str] = field(default_factory=lambda: ["mean", "median", "max", "min"])
    ohe: list[str] = field(default_factory=list)
    discretiser: list[str] = field(default_factory=list)
    discretiser_type: str = "equalfrequency"
    sentinels: list[float] = field(default_factory=list)        # numbers that stand for a missing value
    log: list[str] = field(default_factory=list)                # replaced by ln(1 + x)
    outlier: list[str] = field(default_factory=list)
    iqr: float = 1.5
    scale: str = "minmax"
    test_size: float | None = None
    pca_components: int = 3
    embedding_dim: int = 8
    seed: int = 0

    @classmethod
    def from_dict(cls, d: dict) -> "Spec":
        return cls(**d)

    def save(self, path: str) -> None:
        """Write the settings as a JSON file."""
        system, target = file_system_of(path)
        system.create_dir(os.path.dirname(target), recursive=True)
        with system.open_output_stream(target) as out:
            out.write(json.dumps(asdict(self), indent=1).encode())

    @classmethod
    def load(cls, path: str) -> "Spec":
        system, target = file_system_of(path)
        with system.open_input_stream(target) as file:
            return cls.from_dict(json.loads(file.read()))


def draft(df: DataFrame, spec: Spec) -> tuple[DataFrame, DataFrame]:
    """Target coding, split, expansions and column removal shared by every strategy.

    The split comes first, so that nothing is learnt from test rows.
    """
    if spec.keep_col:
        df = df.select(*spec.keep_col)
    if spec.sentinels:
        numbers = [c for c in df.columns if is_numeric(df.schema[c].dataType) and c not in (spec.y_col, *spec.id_cols)]
        df = df.withColumns({c: F.when(~F.col(c).isin(spec.sentinels), F.col(c)) for c in numbers})
    df, codes = encode.encode_label(df, spec.y_col, "_y")
    df = clean.drop_null_target(df.drop(spec.y_col).withColumnRenamed("_y", spec.y_col), spec.y_col)
    if spec.test_size is not None:
        df = sampling.split_stratified(df, spec.y_col, spec.id_cols[0], spec.test_size, spec.seed)
    else:
        df = df.withColumn("split", F.lit("full"))
    for c in spec.dict_col:
        df = expand.flatten_json(df, c, expand.fit_json_types(_fit_on(df, spec), c))
    for c in spec.non_dec_col:
        df = df.withColumn(f"dec_{c}", parse_radix(F.col(c))).drop(c)
    for c in spec.sentence_col:
        df = expand.embed_text(df, c, dim=spec.embedding_dim)
    for c, dim in spec.vector_col.items():
        df = expand.vector_pca(df, c, dim, spec.pca_components, fit_on=_fit_on(df, spec))
    for c, (a, b) in spec.mixed.items():
        df = expand.split_mixed(df, c, a, b)
    moments = infer.fit_moments(_fit_on(df, spec), [*spec.date_col, *spec.time_col], spec.date_formats)
    df = infer.moment_features(df, moments, spec.date_formats)
    _kept, report = clean.drop_sparse_columns(_fit_on(df, spec), spec.null_threshold, keep=[spec.y_col, "split", *spec.id_cols])
    return df.drop(*(r["column"] for r in report.filter("not kept").collect())), codes


def roles(df: DataFrame, spec: Spec) -> dict[str, list[str]]:
    """Column roles after expansion: discrete, continuous and categorical features."""
    out = {"discrete": [], "continuous": [], "categorical": []}
    features = [c for c in df.columns if c not in (spec.y_col, "split", *spec.id_cols)]
    for c, role in profile.column_roles(df, features, spec.discrete_threshold).items():
        out[role].append(c)
    return out


def _fit_on(df: DataFrame, spec: Spec) -> DataFrame:
    return df.filter(F.col("split") == "train") if spec.test_size is not None else df


def prepare(df: DataFrame, spec: Spec, root: str) -> DataFrame:
    """Run the whole preparation; returns the scaled rows of every strategy."""
    spark: SparkSession = df.sparkSession
    base, _ = draft(df, spec)
    base = base.checkpoint(eager=True)
    stage_sink(base, root, "draft")
    r = roles(_fit_on(base, spec), spec)
    numeric_cols = [c for c in r["discrete"] + r["continuous"] if is_numeric(base.schema[c].dataType)]
    cats = r["categorical"]
    fit = _fit_on(base, spec)
    # categorical fill, one-hot and ordinal codes do not depend on the numeric strategy
    cat = impute.impute_categorical(base, cats)
    fit_cat = impute.impute_categorical(fit, cats)
    for c in [c for c in spec.ohe if c in cats]:
        levels = encode.fit_onehot(fit_cat, c)
        cat = encode.encode_onehot(cat, c, categories=levels)
        fit_cat = encode.encode_onehot(fit_cat, c, categories=levels)
    for c in [c for c in cats if c not in spec.ohe]:
        codes = encode.fit_ordered(fit_cat, c, spec.y_col)
        cat, fit_cat = encode.coded(cat, c, codes, c), encode.coded(fit_cat, c, codes, c)
    fills = impute.fit_numeric_fill(fit, numeric_cols, spec.null_imp)
    variants = F.array(*[F.struct(F.lit(s).alias("strategy"), *[F.lit(fills[s][c]).cast("double").alias(f"_fill_{i}") for i, c in enumerate(numeric_cols)]) for s in spec.null_imp])
    filled = {c: F.coalesce(value(cat, c), F.col(f"_fill_{i}")).alias(c) for i, c in enumerate(numeric_cols)}
    imputed = cat.select("*", F.inline(variants)).select(*[filled.get(c, F.col(c)) for c in cat.columns], "strategy")
    imputed = _staged(imputed, spec, root, "imputed")
    whole = {c for c in numeric_cols if isinstance(base.schema[c].dataType, T.IntegralType)}
    trans = _staged(_trimmed(_logged(_binned(imputed, spec, whole), spec), spec), spec, root, "trans")
    feats = [c for c in trans.columns if c not in (spec.y_col, "split", "strategy", *spec.id_cols) and is_numeric(trans.schema[c].dataType)]
    return _staged(_scaled(trans, spec, feats), spec, root, "scaled")


def _staged(df: DataFrame, spec: Spec, root: str, stage: str) -> DataFrame:
    """Write one stage of all strategies and go on from what was written."""
    written = df.sparkSession.read.parquet(stage_sink(df, root, stage))
    return written.where(F.col("strategy").isin(spec.null_imp))


def _own(fitted: dict[str, Column]) -> Column:
    """The expression of each row's own strategy."""
    return F.coalesce(*[F.when(F.col("strategy") == s, e) for s, e in fitted.items()])


def _quantiles(df: DataFrame, spec: Spec, cols: list[str], probs: list[float]) -> dict[str, dict[str, list[float]]]:
    """Quantiles of each column by strategy, fitted together; a column without values has none."""
    found: dict[str, dict[str, list[float]]] = {c: {s: [None] * len(probs) for s in spec.null_imp} for c in cols}
    for r in group_quantiles(_fit_on(df, spec), cols, ["strategy"], probs).collect():  # one row a strategy and column
        found[r["column"]][r["strategy"]] = r["quantiles"]
    return found


def _binned(df: DataFrame, spec: Spec, whole: set[str]) -> DataFrame:
    """Replace columns by bin codes; ``equalfixed`` drops the ones digit of whole-number columns and makes fractions whole."""
    cols, kind = spec.discretiser, spec.discretiser_type
    if not cols:
        return df
    if kind in ("equalfrequency", "equalwidth"):
        found = _quantiles(df, spec, cols, [j / 10 for j in range(11)] if kind == "equalfrequency" else [0.0, 1.0])
        edges = numeric.inner_edges if kind == "equalfrequency" else lambda ends: numeric.width_edges(*ends)
        return df.withColumns({c: _own({s: numeric.count_below(value(df, c), edges(q)).cast("double") for s, q in found[c].items()}) for c in cols})
    if kind != "equalfixed":
        raise ValueError(f"unknown discretiser: {kind}")
    parts = [c for c in cols if c not in whole]
    least = [F.min(F.when(value(df, c) > 0, value(df, c))).alias(c) for c in parts]
    rows = _fit_on(df, spec).groupBy("strategy").agg(*least).collect() if parts else []
    codes = {c: numeric.bin_fixed_int(F.floor(F.abs(value(df, c)))).cast("double") * F.signum(value(df, c)) for c in cols if c in whole}
    codes |= {c: _own({r["strategy"]: numeric.scale_by_ten(value(df, c), numeric.tens(r[c])).cast("bigint").cast("double") for r in rows}) for c in parts}
    return df.withColumns(codes)


def _logged(df: DataFrame, spec: Spec) -> DataFrame:
    return df.withColumns({c: F.log1p(value(df, c)) for c in spec.log}) if spec.log else df


def _trimmed(df: DataFrame, spec: Spec) -> DataFrame:
    """Drop the rows of each strategy that lie outside its own fences."""
    inside = F.lit(True)
    for c, found in (_quantiles(df, spec, spec.outlier, [0.25, 0.75]) if spec.outlier else {}).items():
        fences = {s: iqr_fences(*q, spec.iqr) for s, q in found.items()}
        low, high = (_own({s: F.lit(f[i]) for s, f in fences.items()}).cast("double") for i in (0, 1))
        inside &= F.coalesce((value(df, c) >= low) & (value(df, c) <= high), F.lit(True))
    return df.where(inside)


def _scaled(df: DataFrame, spec: Spec, feats: list[str]) -> DataFrame:
    """Scale by each strategy's own statistics, a table of one row a strategy; a constant column gives 0."""
    if spec.scale not in ("minmax", "standard"):
        raise ValueError(f"unknown scaler: {spec.scale}")
    first, second = (F.min, F.max) if spec.scale == "minmax" else (F.avg, F.stddev_pop)
    stats = [f(value(df, c)).alias(f"_{name}{i}") for i, c in enumerate(feats) for name, f in (("a", first), ("b", second))]
    joined = df.join(F.broadcast(_fit_on(df, spec).groupBy("strategy").agg(*stats)), "strategy")
    out = {}
    for i, c in enumerate(feats):
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        width = b - a if spec.scale == "minmax" else b
        out[c] = F.when(width == 0, F.when(value(df, c).isNotNull(), F.lit(0.0))).otherwise((value(df, c) - a) / width).alias(c)
    return joined.select(*[out.get(c, F.col(c)) for c in df.columns])


LOAN_SPEC = dict(
    y_col="loan_status", id_cols=["app_id"], date_col=["submitted_at", "applied_on"], time_col=["call_time"],
    dict_col=["attrs"], vector_col={"profile_vec": 8}, non_dec_col=["branch_code"], sentence_col=["memo"],
    mixed={"cabin": (0, 1)}, ohe=["home_status"], discretiser=["age"], discretiser_type="equalfrequency",
    outlier=["income"], iqr=1.5, scale="minmax",
)


def loan_auto_preprocess(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The loan table prepared once per numeric fill strategy, all rows in one 'full' split."""
    from ..session import read_table, work_path

    spec = Spec.from_dict(dict(LOAN_SPEC))
    return prepare(read_table(spark, data_dir, "loan_applications"), spec, out_path or work_path(spark, "loan_prepared"))


def loan_auto_preprocess_split(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The same preparation in train/test mode: stratified 80/20 split, every fit on train."""
    from ..session import read_table, work_path

    spec = Spec.from_dict(dict(LOAN_SPEC, test_size=0.2))
    return prepare(read_table(spark, data_dir, "loan_applications"), spec, out_path or work_path(spark, "loan_prepared_split"))
