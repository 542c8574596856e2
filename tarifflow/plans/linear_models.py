"""Least-squares and Tweedie GLM pricing models: fits, diagnostics, evaluation, quote pricing."""

from __future__ import annotations

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tarifflow.functions.distributions import normal_quantile
from tarifflow.operators.linear import (
    GlmFit,
    OlsFit,
    complete_rows,
    fit_ols,
    fit_tweedie_glm,
    ols_diagnostics as diagnostics_operator,
)
from tarifflow.operators.ordered import gini_index as gini_operator
from tarifflow.operators.ordered import lift_table as lift_operator
from tarifflow.operators.ordered import row_positions
from tarifflow.plans.features import align_categories, model_design
from tarifflow.plans.portfolio import modelling
from tarifflow.plans.tariff import TARGET, attach_scalar, flat_premium
from tarifflow.plans.workspace import remembered
from tarifflow.runtime import output_path, write_table
from tarifflow.sources.tables import CATEGORICAL_FACTORS, NUMERIC_FACTORS, RATING_FACTORS

POWER = 1.85
MODEL_COLUMNS = ["IDpol", "Exposure", TARGET] + CATEGORICAL_FACTORS + NUMERIC_FACTORS


def model_rows(table: DataFrame) -> DataFrame:
    """Complete rows with the columns the linear models read."""
    return complete_rows(table, RATING_FACTORS).select(*MODEL_COLUMNS)


def ols_model(spark: SparkSession, data_dir: str, table: DataFrame | None = None,
              scope: str = "all") -> OlsFit:
    def build() -> OlsFit:
        rows = model_rows(table if table is not None else modelling(spark, data_dir))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_ols(rows, model_design(spark, data_dir, table, scope), TARGET)
        finally:
            rows.unpersist()
    return remembered(spark, f"ols_{scope}", data_dir, build)


def glm_model(spark: SparkSession, data_dir: str, table: DataFrame | None = None,
              scope: str = "all") -> GlmFit:
    def build() -> GlmFit:
        rows = model_rows(table if table is not None else modelling(spark, data_dir))
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return fit_tweedie_glm(rows, model_design(spark, data_dir, table, scope), TARGET, POWER)
        finally:
            rows.unpersist()
    return remembered(spark, f"glm_{scope}", data_dir, build)


COEF_SCHEMA = ("term string, estimate double, std_error double, t_stat double, p_value double, "
               "ci_low double, ci_high double")


def ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted least-squares coefficients with t tests and 95% intervals."""
    return spark.createDataFrame(ols_model(spark, data_dir).coefficients(), COEF_SCHEMA)


def ols_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, degrees of freedom, R-squared, F test, log-likelihood, AIC and BIC of the fit."""
    s = ols_model(spark, data_dir).statistics()
    return spark.createDataFrame(
        [s], "n bigint, df_model bigint, df_resid bigint, r_squared double, adj_r_squared double, "
             "f_stat double, f_p_value double, log_likelihood double, aic double, bic double")


def ols_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted value, residual, leverage, studentized residual and Cook's distance per policy."""
    rows = model_rows(modelling(spark, data_dir))
    return diagnostics_operator(rows, ols_model(spark, data_dir), TARGET)


@pandas_udf(DoubleType())
def _normal_quantile(p: pd.Series) -> pd.Series:
    return pd.Series(normal_quantile(p.to_numpy(dtype=float)))


def ols_qq_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted studentized residuals against standard normal quantiles at ``i / (n + 1)``."""
    diag = ols_diagnostics(spark, data_dir).select("IDpol", "student_resid")
    ranked = row_positions(diag, ["student_resid", "IDpol"], with_count=True)
    prob = F.col("position") / (F.col("position_count") + 1).cast("double")
    return ranked.select("position", "IDpol", prob.alias("prob"),
                         _normal_quantile(prob).alias("theoretical"),
                         F.col("student_resid").alias("sample"))


def top_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five policies with the largest Cook's distance."""
    diag = ols_diagnostics(spark, data_dir)
    order = [F.desc("cooks"), F.asc("IDpol")]
    top = diag.orderBy(*order).limit(5)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "IDpol", "leverage", "student_resid", "cooks")


def lowest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lowest least-squares fitted values."""
    rows = model_rows(modelling(spark, data_dir))
    fit = ols_model(spark, data_dir)
    scored = rows.select("IDpol", fit.design.linear_predictor(fit.beta).alias("fitted"))
    order = [F.asc("fitted"), F.asc("IDpol")]
    return scored.orderBy(*order).limit(10).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "IDpol", "fitted")


def negative_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of fitted policies priced below zero, as a percentage rounded half to even."""
    rows = model_rows(modelling(spark, data_dir))
    fit = ols_model(spark, data_dir)
    fitted = fit.design.linear_predictor(fit.beta)
    agg = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if(fitted < 0).alias("negative"))
    return agg.select(F.col("rows").cast("long").alias("rows"),
                      F.col("negative").cast("long").alias("negative"),
                      (F.bround(F.col("negative") / F.col("rows"), 3) * 100.0).alias("share_pct"))


def _with_flat(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    table = modelling(spark, data_dir)
    return attach_scalar(rows, table.agg(flat_premium(table).alias("flat")))


def ols_gini_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered Gini of the least-squares predictions against the flat premium."""
    fit = ols_model(spark, data_dir)
    rows = model_rows(modelling(spark, data_dir)).withColumn(
        "pred", fit.design.linear_predictor(fit.beta))
    return gini_operator(_with_flat(spark, data_dir, rows), TARGET, "flat", "pred", "IDpol")


GLM_COEF_SCHEMA = ("term string, estimate double, std_error double, z_stat double, p_value double, "
                   "ci_low double, ci_high double, relativity double")


def tweedie_glm_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweedie GLM (power 1.85, log link) coefficients, z tests, intervals and relativities."""
    return spark.createDataFrame(glm_model(spark, data_dir).coefficients(), GLM_COEF_SCHEMA)


def tweedie_glm_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, degrees of freedom, deviance, Pearson chi-square, dispersion and convergence."""
    s = glm_model(spark, data_dir).statistics()
    return spark.createDataFrame(
        [s], "n bigint, df_model bigint, df_resid bigint, deviance double, pearson_chi2 double, "
             "dispersion double, converged boolean")


def _glm_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = glm_model(spark, data_dir)
    return model_rows(modelling(spark, data_dir)).withColumn(
        "pred", F.exp(fit.design.linear_predictor(fit.beta)))


def glm_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lift table of the GLM's predictions on the rows it was fitted on."""
    return lift_operator(_glm_scored(spark, data_dir), TARGET, "pred", "Exposure", "IDpol")


def glm_gini_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered Gini of the GLM's predictions against the flat premium."""
    return gini_operator(_with_flat(spark, data_dir, _glm_scored(spark, data_dir)),
                         TARGET, "flat", "pred", "IDpol")


def glm_relativities_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relativity and 95% interval of every level of the categorical factors; reference levels are 1."""
    model = glm_model(spark, data_dir)
    terms = {(factor, level): (row[1], row[5], row[6]) for (_, factor, level), row
             in zip(model.design.terms, model.coefficients()) if level is not None}
    rows = [(factor, level, i == 0, *terms.get((factor, level), (0.0, 0.0, 0.0)))
            for factor, levels in zip(model.design.categorical, model.design.levels) for i, level in enumerate(levels)]
    found = spark.createDataFrame(rows, "factor string, level string, is_reference boolean, "
                                        "estimate double, low double, high double")
    levels = F.explode(F.array(*[F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("level"))
                                 for c in CATEGORICAL_FACTORS]))
    exposure = (model_rows(modelling(spark, data_dir)).select("Exposure", levels.alias("_l"))
                .groupBy("_l.factor", "_l.level").agg(F.sum("Exposure").alias("exposure")))
    return exposure.join(found, ["factor", "level"]).select(
        "factor", "level", "is_reference", "exposure", F.exp("estimate").alias("relativity"),
        F.exp("low").alias("ci_low"), F.exp("high").alias("ci_high"))


def price_new_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price aligned quote requests with the GLM: yearly rate and premium for the term; written."""
    fit = glm_model(spark, data_dir)
    quotes = align_categories(spark, data_dir)
    rate = F.exp(fit.design.linear_predictor(fit.beta))
    priced = quotes.select("quote_id", rate.alias("rate"), "weight")
    out = priced.select("quote_id", "rate", (F.col("rate") * F.col("weight")).alias("premium"))
    path = output_path(spark, "priced_quotes")
    write_table(out, path)
    return spark.read.parquet(path)

