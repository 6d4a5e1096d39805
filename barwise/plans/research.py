"""Research job: factors, preparation, three cross-validated fits, blends and comparison."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.operators import model as M
from barwise.operators.preprocess import (
    bounds_dict,
    clip_bounds_apply,
    clip_bounds_fit,
    complete_cases,
    label_outlier_trim,
    winsorize_by_date,
)
from barwise.plans.panels import model_panels
from barwise.schema import FACTOR_COLUMNS, LABEL
from barwise.session import materialize


@dataclass
class Research:
    train: DataFrame
    test: DataFrame    # keys, label and each fit's prediction
    bounds: dict
    fits: list
    ics: dict
    weights: dict

    def ensemble(self) -> M.LinearFit:
        return M.ensemble_fit(self.fits, self.weights)


def train_models(clean: DataFrame, split_date="2020-01-01", seed: int = 42, k: int = 10) -> Research:
    """Fit ridge, elastic net and lasso on clean bars with 10-fold CV (seeded hash folds) and blend them."""
    train, test, b = model_panels(clean, split_date)
    fm = M.fold_moments(M.random_folds(train, k, seed), FACTOR_COLUMNS, LABEL, k)
    fits = [M.fit_cv(fm, m) for m in M.MODELS]
    # Judging the fits takes their predictions only, so the wide test rows are not written.
    test = materialize(M.predictions(test, fits), "test-predictions")
    ic_rows = M.model_ic(test, fits).collect()
    ics = {r["model"]: r["ic"] for r in ic_rows}
    if all(v is None for v in ics.values()):
        # No comparison possible on the test rows: fall back to in-sample ICs.
        ics = {r["model"]: r["ic"] for r in M.model_ic(train, fits).collect()}
    weights = M.blend_weights(ics)
    return Research(train, test, b, fits, ics, weights)


def write_research(spark: SparkSession, r: Research, out_dir: str) -> None:
    """Test predictions, the decile table, coefficients, blend weights and clip bounds."""
    blend = M.ensemble_blend(r.test, r.fits, r.weights)
    (blend.select("ticker", "date", F.col(LABEL).alias("actual_return"),
                  F.col("pred_weighted").alias("predicted_return"))
     .write.mode("overwrite").parquet(f"{out_dir}/test_predictions"))
    M.decile_analysis(blend, "pred_weighted").write.mode("overwrite").parquet(f"{out_dir}/deciles")
    save_model(spark, r.fits, r.weights, r.bounds, out_dir, r.ics)
    spark.createDataFrame([(r.train.count(), r.test.count())], "train_rows long, test_rows long").write.mode(
        "overwrite").parquet(f"{out_dir}/row_counts")


# The fixed momentum score as a model, so that books on it are saved and continued like any other.
MOMENTUM = M.LinearFit("momentum", float("nan"), float("nan"), 0.0, {"tech_mom_21d": 1.0})


def save_model(spark: SparkSession, fits: list, weights: dict, bounds: dict, out_dir: str, ics: dict | None = None) -> None:
    """Freeze a model: coefficients, blend weights and clip bounds."""
    coef = None
    for f in fits:
        d = f.to_df(spark)
        coef = d if coef is None else coef.unionByName(d)
    coef.write.mode("overwrite").parquet(f"{out_dir}/coefficients")
    spark.createDataFrame([(m, float(w), (ics or {}).get(m)) for m, w in weights.items()],
                          "model string, weight double, ic double").write.mode("overwrite").parquet(
        f"{out_dir}/blend_weights")
    spark.createDataFrame([(f, lo, hi) for f, (lo, hi) in bounds.items()],
                          "factor string, q01 double, q99 double").write.mode("overwrite").parquet(
        f"{out_dir}/clip_bounds")


def load_model(spark: SparkSession, out_dir: str) -> tuple[M.LinearFit, dict]:
    """The blend of a frozen model as one fit, and its clip bounds."""
    fits = {}
    for row in spark.read.parquet(f"{out_dir}/coefficients").collect():
        fit = fits.setdefault(row["model"], M.LinearFit(row["model"], M.MODELS.get(row["model"], 0.0),
                                                        row["lambda"], 0.0, {}))
        if row["feature"] == "(intercept)":
            fit.intercept = row["coefficient"]
        else:
            fit.coef[row["feature"]] = row["coefficient"]
    weights = {r["model"]: r["weight"] for r in spark.read.parquet(f"{out_dir}/blend_weights").collect()}
    bounds = {r["factor"]: (r["q01"], r["q99"]) for r in spark.read.parquet(f"{out_dir}/clip_bounds").collect()}
    return M.ensemble_fit(list(fits.values()), weights), bounds


def walk_forward(spark: SparkSession, bars: DataFrame, prepared: DataFrame, out_dir: str, min_train: int = 100, horizon: int = 21,
                 seed: int = 42, k: int = 10) -> DataFrame:
    """Refit the models for each calendar year on earlier rows only, and judge them on that year.

    Rows train for a year if they and the end of their label, `horizon` rows on, lie before it.  `bars` are
    the keys of the liquid panel and `prepared` its imputed rows.  Years with fewer than `min_train` training rows are left out.
    Returns (test_year, model, n_train, n_test, ic); `simple` is the mean of the three predictions.  Each year's
    test predictions, coefficients and clip bounds are written under `out_dir`.
    """
    ends = bars.select("ticker", "date", F.lead("date", horizon).over(Window.partitionBy("ticker").orderBy("date")).alias("label_end"))
    rows = materialize(prepared.join(ends, ["ticker", "date"]).withColumn("year", F.year("date")), "walk-forward")
    needed, out = [LABEL, *FACTOR_COLUMNS], []
    usable = lambda part: complete_cases(label_outlier_trim(part.withColumn("split", F.lit("own"))), needed)
    # One pass for each year: a history has few of them.
    for year in sorted(r["year"] for r in rows.select("year").distinct().collect()):
        start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
        train = materialize(winsorize_by_date(usable(rows.where((F.col("date") < start) & (F.col("label_end") < start)))), "walk-forward-train")
        n_train = train.count()
        if n_train < min_train:
            continue
        bounds = bounds_dict(clip_bounds_fit(train))
        test = materialize(clip_bounds_apply(usable(rows.where(F.col("year") == year)), bounds), "walk-forward-test")
        n_test = test.count()
        if not n_test:
            continue
        fm = M.fold_moments(M.random_folds(train, k, seed), FACTOR_COLUMNS, LABEL, k)
        fits = [M.fit_cv(fm, m) for m in M.MODELS]
        equal = {m: 1.0 / len(fits) for m in M.MODELS}
        blend = M.ensemble_blend(test, fits, equal).drop("pred_weighted")
        save_model(spark, fits, equal, bounds, f"{out_dir}/test_year={year}")
        blend.write.mode("overwrite").parquet(f"{out_dir}/test_year={year}/test_predictions")
        ics = blend.agg(*[M.pearson(F.col(f"pred_{m}"), F.col(LABEL)).alias(m) for m in [*M.MODELS, "simple"]]).first()
        out += [(year, m, n_train, n_test, ics[m]) for m in [*M.MODELS, "simple"]]
    return spark.createDataFrame(out, "test_year int, model string, n_train long, n_test long, ic double")
