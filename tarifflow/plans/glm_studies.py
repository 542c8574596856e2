"""Studies of the pricing GLM's choices: variance power, exposure weights, large-loss cap, fit and repricing."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarifflow.functions.caps import CAPS, LARGE_LOSS, UNCAPPED
from tarifflow.operators.factor_pairs import factor_pair_sums
from tarifflow.operators.linear import Target, fit_ols, fit_tweedie_glms, with_predictions
from tarifflow.operators.oneway import factor_key
from tarifflow.operators.ordered import gini_index as gini_operator
from tarifflow.operators.ordered import gini_indices
from tarifflow.operators.tweedie import profile_powers
from tarifflow.plans.exploration import factor_edges
from tarifflow.plans.features import model_design
from tarifflow.plans.linear_models import POWER, glm_model, model_rows, ols_model
from tarifflow.plans.portfolio import modelling, modelling_with_premium
from tarifflow.plans.splitting import test_table, train_table
from tarifflow.plans.tariff import TARGET, attach_scalar, flat_premium
from tarifflow.sources.tables import CATEGORICAL_FACTORS, NUMERIC_FACTORS, RATING_FACTORS

POWERS = [round(1.2 + 0.05 * i, 2) for i in range(15)]


@contextmanager
def _cached(rows: DataFrame) -> Iterator[DataFrame]:
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield rows
    finally:
        rows.unpersist()


def _glm_rate(spark: SparkSession, data_dir: str) -> Column:
    fit = glm_model(spark, data_dir)
    return F.exp(fit.design.linear_predictor(fit.beta))


def tweedie_power_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likelihood of capped pure premium under fifteen variance powers, each at its own best dispersion.

    The means are those of the GLM fitted at power 1.85, so the profile compares powers, not fits.
    """
    rows = model_rows(modelling(spark, data_dir)).select(TARGET, _glm_rate(spark, data_dir).alias("mu"))
    with _cached(rows) as rows:
        return profile_powers(rows, TARGET, "mu", POWERS)


def compare_exposure_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Premium balance and Gini indices of least squares and the GLM, fitted with and without exposure weights."""
    design = model_design(spark, data_dir)
    with _cached(model_rows(modelling(spark, data_dir))) as rows:
        ols = fit_ols(rows, design, TARGET, "Exposure")
        glm, = fit_tweedie_glms(rows, design, [Target(TARGET, "Exposure")], POWER)
    predicted = with_predictions(
        model_rows(modelling(spark, data_dir)), design,
        {"glm_none": glm_model(spark, data_dir).beta, "glm_exposure": glm.beta},
        {"ols_none": ols_model(spark, data_dir).beta, "ols_exposure": ols.beta})
    table = modelling(spark, data_dir)
    names = [(m, w) for m in ("ols", "glm") for w in ("none", "exposure")]
    priced = attach_scalar(predicted, table.agg(flat_premium(table).alias("flat"))).select(
        "IDpol", "Exposure", TARGET, "flat", *(f"{m}_{w}" for m, w in names))
    key = ["model", "weighting"]
    with _cached(priced) as priced:
        long = priced.select("IDpol", "Exposure", TARGET, "flat", F.explode(F.array(*(
            F.struct(F.lit(m).alias("model"), F.lit(w).alias("weighting"), F.col(f"{m}_{w}").alias("pred"))
            for m, w in names))).alias("s")).select("IDpol", "Exposure", TARGET, "flat", "s.*")
        sums = long.groupBy(*key).agg(F.sum(F.col(TARGET) * F.col("Exposure")).alias("actual_loss"),
                                      F.sum(F.col("pred") * F.col("Exposure")).alias("pred_loss"))
        ginis = gini_indices(long, TARGET, "flat", "pred", "IDpol", {"gini": None, "gini_exposure": "Exposure"}, key)
        defined = lambda c: F.when(F.col("actual_loss") != 0, c)
        found = sums.join(ginis, key).select(
            *key, "actual_loss", "pred_loss", defined(F.col("pred_loss") / F.col("actual_loss")).alias("balance"),
            defined(F.col("gini")).alias("gini"), defined(F.col("gini_exposure")).alias("gini_exposure"))
        return spark.createDataFrame(found.collect(), found.schema)  # four rows


def compare_caps_on_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """GLMs fitted to the losses under every large-loss cap and uncapped, compared on the holdout.

    The sixteen fits share each pass over the training side. All are judged by the same Gini index: of their
    predictions against a flat premium, for losses capped at one million.
    """
    scenarios = {cap.label: f"pure_premium_capped_{cap.label}" for cap in CAPS} | {UNCAPPED: "pure_premium_uncapped"}
    targets = {label: F.greatest(F.col(column), F.lit(0.0)).alias(f"y_{label}") for label, column in scenarios.items()}
    train = train_table(spark, data_dir)
    design = model_design(spark, data_dir, train, scope="train")
    with _cached(train.dropna(subset=RATING_FACTORS).select(*RATING_FACTORS, *targets.values())) as rows:
        fits = fit_tweedie_glms(rows, design, [Target(f"y_{label}") for label in targets], POWER)
    test = test_table(spark, data_dir).select("IDpol", "Exposure", TARGET, *RATING_FACTORS, *targets.values())
    predicted = with_predictions(test, design, {f"pred_{label}": fit.beta for label, fit in zip(targets, fits)})
    predicted = predicted.where(F.col(f"pred_{UNCAPPED}").isNotNull())
    priced = predicted.select("IDpol", "Exposure", TARGET, *(f"{kind}_{label}" for label in targets for kind in ("y", "pred")))
    with _cached(priced) as priced:
        long = priced.select("IDpol", "Exposure", TARGET, F.lit(1.0).alias("flat"), F.explode(F.array(*(
            F.struct(F.lit(label).alias("cap_label"), F.col(f"y_{label}").alias("y"), F.col(f"pred_{label}").alias("pred"))
            for label in targets))).alias("s")).select("IDpol", "Exposure", TARGET, "flat", "s.*")
        sums = long.groupBy("cap_label").agg(
            F.count("*").alias("policies"), F.sum(F.col("y") * F.col("Exposure")).alias("actual_loss"),
            F.sum(F.col("pred") * F.col("Exposure")).alias("pred_loss"))
        gini = gini_operator(long, TARGET, "flat", "pred", "IDpol", ["cap_label"]).select("cap_label", "gini")
        found = sums.join(gini, "cap_label", "left").select(
            "cap_label", "policies", "actual_loss", "pred_loss",
            F.when(F.col("actual_loss") != 0, F.col("pred_loss") / F.col("actual_loss")).alias("balance"), "gini")
        return spark.createDataFrame(found.collect(), found.schema)  # sixteen rows


def glm_fit_by_factor_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual and GLM-predicted loss per pair of levels of every two rating factors, itself included."""
    edges = factor_edges(spark, data_dir)
    levels = dict(zip(CATEGORICAL_FACTORS, map(list, model_design(spark, data_dir).levels)))
    levels |= {f: [str(i) for i in range(1, len(edges[f]))] for f in NUMERIC_FACTORS if edges[f] and len(edges[f]) > 1}
    rows = modelling(spark, data_dir).dropna(subset=RATING_FACTORS).where("Exposure > 0")
    single = [f for f in RATING_FACTORS if f not in levels]  # a number that is the same everywhere
    if single and (first := rows.select(*(F.col(f).cast("string") for f in single)).first()):
        levels |= {f: [first[f]] for f in single}
    named = rows.select(
        *(factor_key(f, edges)[0].cast("string").alias(f) for f in RATING_FACTORS),
        F.lit(1.0).alias("policies"), F.col("Exposure").alias("exposure"), F.col(LARGE_LOSS.loss_column).alias("actual_loss"),
        (_glm_rate(spark, data_dir) * F.col("Exposure")).alias("pred_loss"))
    measures = ["policies", "exposure", "actual_loss", "pred_loss"]
    sums = factor_pair_sums(named, {f: levels[f] for f in RATING_FACTORS if f in levels}, measures)
    return sums.withColumns({"policies": F.col("policies").cast("long"), "ratio": F.try_divide("actual_loss", "pred_loss")})


def reprice_book_with_glm(spark: SparkSession, data_dir: str) -> DataFrame:
    """The GLM's price of every policy in force, scaled so that the book brings in as much premium as now."""
    book = modelling_with_premium(spark, data_dir).where("annual_premium > 0").select(
        "IDpol", "Exposure", "annual_premium", _glm_rate(spark, data_dir).alias("glm_rate"))
    priced = F.col("glm_rate").isNotNull()
    scale = book.agg(F.try_divide(F.sum(F.when(priced, F.col("annual_premium") * F.col("Exposure"))),
                                  F.sum(F.col("glm_rate") * F.col("Exposure"))).alias("scale"))
    new = F.col("scale") * F.col("glm_rate")
    return attach_scalar(book, scale).select("IDpol", "annual_premium", "glm_rate", new.alias("new_premium"),
                                             (new / F.col("annual_premium") - 1).alias("change"))
