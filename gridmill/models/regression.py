"""Least-squares regression: fit, summarise, score and evaluate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridmill.models.features import assembler
from gridmill.models.pipelines import fit_pipeline
from gridmill.operators.relational import drop_nulls


def linear_regression(label: str = "label", features: str = "features") -> LinearRegression:
    """Ordinary least squares with an intercept and no regularisation.

    With few features Spark solves the normal equations from one distributed
    pass of sufficient statistics, so the fit is exact and scales with rows.
    """
    return LinearRegression(labelCol=label, featuresCol=features, regParam=0.0, elasticNetParam=0.0,
                            fitIntercept=True, solver="normal")


def fit_linear_regression(df: DataFrame, label: str, features: Sequence[str]) -> PipelineModel:
    """Fit assembly and regression as one reusable pipeline; incomplete rows are dropped first."""
    complete = drop_nulls(df, [label, *features])
    return fit_pipeline([assembler(features), linear_regression(label)], complete)


def regression_summary(model: PipelineModel) -> dict:
    """Training R², coefficients, intercept and fitted row count of a fitted regression pipeline."""
    lr = model.stages[-1]
    summary = lr.summary
    return {"coefficients": [float(c) for c in lr.coefficients], "intercept": float(lr.intercept),
            "r2": float(summary.r2), "rows": int(summary.numInstances)}


def r2_score(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Coefficient of determination of ``prediction`` against ``label``, as a one-row aggregate."""
    y, p = F.col(label).cast("double"), F.col(prediction)
    stats = scored.agg(F.sum((y - p) * (y - p)).alias("sse"), F.var_pop(y).alias("var"), F.count(F.lit(1)).alias("n"))
    return stats.select((F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"))
