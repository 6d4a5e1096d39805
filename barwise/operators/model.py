"""Model fitting, scoring and evaluation on Spark.

All work that grows with the data runs in Spark: per-partition moment matrices of
`[1, x, y]` (vectorised with NumPy inside `mapInPandas`, one small matrix per fold per
partition), summed with a grouped aggregate.  The driver only sees `folds x (p + 2)^2` numbers
and runs the penalty path on them.  Scoring is a single linear projection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import penalized as P
from barwise.functions.columns import div
from barwise.functions.sizing import broadcast_if_small
from barwise.operators.factors import prediction_deciles
from barwise.schema import FACTOR_COLUMNS, LABEL

MODELS = {"ridge": 0.0, "elastic_net": 0.5, "lasso": 1.0}
# Tie-break order of the model comparison, best first.
SELECTION_ORDER = ["weighted", "simple", "ridge", "elastic_net", "lasso"]


def random_folds(df: DataFrame, k: int = 10, seed: int = 42) -> DataFrame:
    """Fold id from a seeded hash of the row key: reproducible and independent of partitioning."""
    return df.withColumn("fold", F.pmod(F.xxhash64("ticker", "date", F.lit(seed)), F.lit(k)).cast("int"))


def ordered_folds(df: DataFrame, k: int = 10) -> DataFrame:
    """fold = (position - 1) mod k for rows sorted by (date, ticker), computed without a global sort.

    A row's position is the number of rows on earlier dates (a running sum over one row per
    date) plus its ticker rank within its own date.
    """
    per_date = df.groupBy("date").agg(F.count("*").alias("_n"))
    per_date = per_date.withColumn(
        "_before", F.sum("_n").over(Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)))
    per_date = broadcast_if_small(per_date.select("date", F.coalesce("_before", F.lit(0)).alias("_before")))
    w = Window.partitionBy("date").orderBy("ticker")
    out = df.join(per_date, "date").withColumn("_pos", F.col("_before") + F.row_number().over(w))
    return out.withColumn("fold", F.pmod(F.col("_pos") - 1, F.lit(k)).cast("int")).drop("_before", "_pos")


def _moments_partition(features: list[str], label: str, k: int, shift: np.ndarray):
    p = len(features)
    iu = np.triu_indices(p + 2)

    def run(batches):
        acc = np.zeros((k, p + 2, p + 2))
        for pdf in batches:
            if pdf.empty:
                continue
            a = np.empty((len(pdf), p + 2))
            a[:, 0] = 1.0
            a[:, 1:p + 1] = pdf[features].to_numpy(dtype=float) - shift[:p]
            a[:, p + 1] = pdf[label].to_numpy(dtype=float) - shift[p]
            folds = pdf["fold"].to_numpy()
            for f in np.unique(folds):
                sub = a[folds == f]
                acc[int(f)] += sub.T @ sub
        rows = []
        for f in range(k):
            if acc[f, 0, 0] > 0:
                rows.append(pd.DataFrame({"fold": f, "i": np.arange(iu[0].size), "v": acc[f][iu]}))
        if rows:
            yield pd.concat(rows, ignore_index=True)

    return run


@dataclass
class FoldMoments:
    folds: list
    shift_x: np.ndarray
    shift_y: float
    features: list = field(default_factory=list)

    @property
    def total(self) -> P.Moments:
        return P.Moments(sum(f.m for f in self.folds))


def fold_moments(df: DataFrame, features=FACTOR_COLUMNS, label: str = LABEL, k: int = 10) -> FoldMoments:
    """Per-fold moment matrices of [1, x, y], measured from the column means for stability.

    `df` needs a `fold` column in 0..k-1.  Rows with a missing value must be removed first.
    """
    features = list(features)
    means = df.agg(*[F.avg(F.col(c).cast("double")).alias(c) for c in features + [label]]).first()
    shift = np.array([0.0 if means[c] is None else float(means[c]) for c in features + [label]])
    p = len(features)
    parts = df.select("fold", *features, label).mapInPandas(
        _moments_partition(features, label, k, shift), "fold int, i int, v double")
    summed = parts.groupBy("fold", "i").agg(F.sum("v").alias("v")).collect()
    iu = np.triu_indices(p + 2)
    mats = [np.zeros((p + 2, p + 2)) for _ in range(k)]
    for r in summed:
        mats[r["fold"]][iu[0][r["i"]], iu[1][r["i"]]] = r["v"]
    for m in mats:
        m[np.tril_indices(p + 2, -1)] = m.T[np.tril_indices(p + 2, -1)]
    return FoldMoments([P.Moments(m) for m in mats if m[0, 0] > 0], shift[:p], float(shift[p]), features)


@dataclass
class LinearFit:
    model: str
    alpha: float
    lam: float
    intercept: float
    coef: dict
    kkt: float = 0.0

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [(self.model, "(intercept)", float(self.intercept), float(self.lam))]
        rows += [(self.model, f, float(c), float(self.lam)) for f, c in self.coef.items()]
        return spark.createDataFrame(rows, "model string, feature string, coefficient double, lambda double")


def cv_path(fm: FoldMoments, alpha: float, n_lambda: int = 100, ratio: float = 1e-4):
    """Penalty path from all rows, then the K-fold curve on it."""
    st = P.standardise(fm.total)
    path = P.lambda_path(P.lambda_max(st, alpha), n_lambda, ratio)
    return P.cross_validate(fm.folds, alpha, path)


def cv_table(spark: SparkSession, cv: P.CVResult) -> DataFrame:
    rows = [(float(cv.lambdas[i]), float(cv.cvm[i]), float(cv.cvsd[i]), i == cv.i_min, i == cv.i_1se)
            for i in range(cv.lambdas.size)]
    return spark.createDataFrame(rows, "lambda double, cvm double, cvsd double, is_min boolean, is_1se boolean")


def fit_cv(fm: FoldMoments, model: str, alpha: float | None = None) -> LinearFit:
    """Cross-validated fit with the one-standard-error penalty, solved on all rows."""
    a = MODELS[model] if alpha is None else alpha
    cv = cv_path(fm, a)
    lam = float(cv.lambdas[cv.i_1se])
    b0, coef, kkt = P.fit(fm.total, a, lam, fm.shift_x, fm.shift_y, cv.lambdas)
    return LinearFit(model, a, lam, b0, dict(zip(fm.features, coef.tolist())), kkt)


def fit_fixed(fm: FoldMoments, alpha: float, lam: float, model: str = "fixed") -> LinearFit:
    b0, coef, kkt = P.fit(fm.total, alpha, lam, fm.shift_x, fm.shift_y)
    return LinearFit(model, alpha, lam, b0, dict(zip(fm.features, coef.tolist())), kkt)


def predict(fit: LinearFit) -> Column:
    """The fit as one linear Column expression."""
    e = F.lit(float(fit.intercept))
    for f, c in fit.coef.items():
        if c != 0.0:
            e = e + F.col(f) * F.lit(float(c))
    return e


def _prediction(panel: DataFrame, fit: LinearFit) -> Column:
    """A fit's prediction for the rows of a panel, which may hold it already."""
    name = f"pred_{fit.model}"
    return F.col(name) if name in panel.columns else predict(fit).alias(name)


def predictions(panel: DataFrame, fits: list[LinearFit], label: str = LABEL) -> DataFrame:
    """Keys, label and each fit's prediction."""
    return panel.select("ticker", "date", label, *[_prediction(panel, f) for f in fits])


def pearson(x: Column, y: Column) -> Column:
    """Pooled Pearson correlation; null (not an error) when either side is constant."""
    return div(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def model_ic(test: DataFrame, fits: list[LinearFit], label: str = LABEL) -> DataFrame:
    """Pooled test IC of each fit, all in one aggregation pass."""
    scored = test.select(label, *[_prediction(test, f) for f in fits])
    aggs = [pearson(F.col(f"pred_{f.model}"), F.col(label)).alias(f.model) for f in fits]
    row = scored.agg(F.count("*").alias("_n"), *aggs)
    stack = ", ".join(f"'{f.model}', `{f.model}`" for f in fits)
    return row.selectExpr(f"stack({len(fits)}, {stack}) as (model, ic)", "_n as n_rows")


def blend_weights(ics: dict) -> dict:
    """max(ic, 0) normalised to sum to 1; a null ic counts as 0; all zero gives equal weights."""
    pos = {m: max(v, 0.0) if v is not None else 0.0 for m, v in ics.items()}
    s = sum(pos.values())
    if s <= 0:
        return {m: 1.0 / len(pos) for m in pos}
    return {m: v / s for m, v in pos.items()}


def ensemble_blend(test: DataFrame, fits: list[LinearFit], weights: dict, label: str = LABEL) -> DataFrame:
    out, names = predictions(test, fits, label), [f"pred_{f.model}" for f in fits]
    simple = sum((F.col(n) for n in names), F.lit(0.0)) / len(names)
    weighted = sum((F.col(f"pred_{f.model}") * F.lit(float(weights[f.model])) for f in fits), F.lit(0.0))
    return out.withColumns({"pred_simple": simple, "pred_weighted": weighted})


def model_selection(blend: DataFrame, label: str = LABEL) -> DataFrame:
    """Five candidates by pooled test IC; highest wins, ties and nulls by the fixed order."""
    aggs = [pearson(F.col(f"pred_{m}"), F.col(label)).alias(m) for m in SELECTION_ORDER]
    row = blend.agg(*aggs)
    stack = ", ".join(f"'{m}', {i}, `{m}`" for i, m in enumerate(SELECTION_ORDER))
    long = row.selectExpr(f"stack({len(SELECTION_ORDER)}, {stack}) as (model, priority, ic)")
    w = Window.orderBy(F.col("ic").desc_nulls_last(), F.col("priority"))
    return long.withColumn("selected", F.row_number().over(w) == 1).select("model", "ic", "selected")


def ensemble_fit(fits: list[LinearFit], weights: dict) -> LinearFit:
    """The IC-weighted blend folded into one linear fit."""
    intercept = sum(weights[f.model] * f.intercept for f in fits)
    feats = list(fits[0].coef)
    coef = {c: sum(weights[f.model] * f.coef[c] for f in fits) for c in feats}
    return LinearFit("ensemble", float("nan"), float("nan"), intercept, coef)


def ensemble_score(panel: DataFrame, ensemble: LinearFit, factors=FACTOR_COLUMNS, keep=()) -> DataFrame:
    """predicted_return, after the columns `keep`, for rows with every factor present; one projection."""
    ok = panel.dropna(subset=list(factors))
    return ok.select("ticker", "date", *keep, predict(ensemble).alias("predicted_return"))


def decile_analysis(scored: DataFrame, score: str, label: str = LABEL, scale: float = 12.0) -> DataFrame:
    d = prediction_deciles(scored, score)
    return (d.groupBy("decile")
            .agg((F.avg(label) * F.lit(scale)).alias("mean_actual"), F.count("*").alias("n_obs")))


def decile_signals(scored: DataFrame, score: str, label: str = LABEL) -> DataFrame:
    d = prediction_deciles(scored, score).filter(F.col("decile").isin(1, 10))
    pos = F.when(F.col("decile") == 10, F.lit(1)).otherwise(F.lit(-1))
    return d.select("ticker", "date", "decile", pos.alias("position"), label)


def long_short_spread(signals: DataFrame, label: str = LABEL) -> DataFrame:
    g = signals.groupBy("date").agg(
        F.avg(F.when(F.col("position") == 1, F.col(label))).alias("long_mean"),
        F.avg(F.when(F.col("position") == -1, F.col(label))).alias("short_mean"),
        F.count(F.when(F.col("position") == 1, 1)).alias("_nl"),
        F.count(F.when(F.col("position") == -1, 1)).alias("_ns"))
    g = g.filter((F.col("_nl") > 0) & (F.col("_ns") > 0))
    return g.select("date", "long_mean", "short_mean", (F.col("long_mean") - F.col("short_mean")).alias("spread"))
