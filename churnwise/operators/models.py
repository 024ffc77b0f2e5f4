"""Churn classifiers as Spark ML pipelines.

Preprocessing is fitted inside every fit (so cross-validation refits it per
fold): exact-median imputation with population z-scores for numeric
features, one indicator per sorted training country, and class weights
computed from the rows being fitted.  The three families are logistic
regression with balanced weights and an L2 penalty expressed through ``C``,
a balanced random forest and gradient-boosted trees with positives weighted
by the class ratio.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import product

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.operators.joint_fits import (
    ALL,
    BoostedFit,
    LogisticFit,
    Preparation,
    fit_boosted,
    fit_logistics,
    leaves,
    quantile_cuts,
    to_shards,
)
from churnwise.operators.stats import exact_quantiles, long_measures

LABEL = "is_churned"
ID = "customer_id"
FEATURES = "features"
WEIGHT = "weight"
FAMILIES = ["logistic_regression", "random_forest", "boosted_trees"]


def feature_roles(df: DataFrame) -> tuple[list[str], list[str]]:
    """Model inputs by type: numeric columns and string (categorical) columns."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name in (ID, LABEL):
            continue
        if isinstance(f.dataType, T.StringType):
            categorical.append(f.name)
        elif isinstance(f.dataType, T.NumericType):
            numeric.append(f.name)
    return numeric, categorical


class _ScalerParams(HasInputCols, HasOutputCol):
    medians = Param(Params._dummy(), "medians", "fitted medians", TypeConverters.toListFloat)
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations", TypeConverters.toListFloat)


class MedianImputeScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median imputation then population z-scores.

    The median is exact (the mean of the two middle values for an even count);
    a zero deviation leaves the centred value unscaled.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputeScalerModel":
        cols = self.getInputCols()
        found = exact_quantiles(long_measures(df, cols), ["measure"], "x", [0.5]).collect()  # one row per input
        known = {r["measure"]: r["_q"][0] for r in found}
        medians = [float(known.get(c, 0.0)) for c in cols]
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(cols, medians)]
        mom = df.agg(*[F.avg(x).alias(f"a{i}") for i, x in enumerate(filled)],
                     *[F.stddev_pop(x).alias(f"s{i}") for i, x in enumerate(filled)]).first()
        return MedianImputeScalerModel(inputCols=cols, outputCol=self.getOutputCol(), medians=medians,
                                       means=[float(mom[f"a{i}"]) for i in range(len(cols))],
                                       stds=[float(mom[f"s{i}"] or 0.0) for i in range(len(cols))])


class MedianImputeScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCol=None, medians=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def scaled_columns(self) -> list[F.Column]:
        out = []
        for c, med, mean, std in zip(self.getInputCols(), self.getOrDefault("medians"),
                                     self.getOrDefault("means"), self.getOrDefault("stds")):
            v = F.coalesce(F.col(c).cast("double"), F.lit(med)) - F.lit(mean)
            out.append(v / F.lit(std) if std else v)
        return out

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), array_to_vector(F.array(*self.scaled_columns())))


class _WeightParams(HasLabelCol, HasOutputCol):
    mode = Param(Params._dummy(), "mode", "'balanced' or 'boosting'", TypeConverters.toString)
    weight0 = Param(Params._dummy(), "weight0", "weight of label 0", TypeConverters.toFloat)
    weight1 = Param(Params._dummy(), "weight1", "weight of label 1", TypeConverters.toFloat)


class ClassWeigher(Estimator, _WeightParams, DefaultParamsReadable, DefaultParamsWritable):
    """Per-row class weights from the label counts of the rows being fitted.

    balanced: n / (2 * n_class); boosting: negatives 1, positives n_neg / n_pos.
    """

    @keyword_only
    def __init__(self, *, labelCol=LABEL, outputCol=WEIGHT, mode="balanced"):
        super().__init__()
        self._setDefault(labelCol=LABEL, outputCol=WEIGHT, mode="balanced")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ClassWeightsModel":
        c = df.agg(F.count_if(F.col(self.getLabelCol()) == 0).alias("n0"),
                   F.count_if(F.col(self.getLabelCol()) == 1).alias("n1")).first()
        w0, w1 = class_weight_values(c["n0"], c["n1"], self.getOrDefault("mode"))
        return ClassWeightsModel(labelCol=self.getLabelCol(), outputCol=self.getOutputCol(),
                                 mode=self.getOrDefault("mode"), weight0=w0, weight1=w1)


class ClassWeightsModel(Model, _WeightParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, labelCol=LABEL, outputCol=WEIGHT, mode="balanced", weight0=1.0, weight1=1.0):
        super().__init__()
        self._setDefault(labelCol=LABEL, outputCol=WEIGHT, mode="balanced", weight0=1.0, weight1=1.0)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        y = F.col(self.getLabelCol())
        return df.withColumn(self.getOutputCol(), F.when(y == 1, F.lit(self.getOrDefault("weight1")))
                             .otherwise(F.lit(self.getOrDefault("weight0"))))


def class_weight_values(n0: int, n1: int, mode: str) -> tuple[float, float]:
    n = n0 + n1
    if mode == "balanced":
        return (n / (2.0 * n0) if n0 else 0.0), (n / (2.0 * n1) if n1 else 0.0)
    return 1.0, (n0 / n1 if n1 else 1.0)


class _LogisticParams(Params):
    weights = Param(Params._dummy(), "weights", "one coefficient per input, then the intercept",
                    TypeConverters.toListFloat)


def _with_probability(df: DataFrame, margin: F.Column) -> DataFrame:
    p = 1 / (1 + F.exp(-margin))
    return df.withColumn("probability", array_to_vector(F.array(1 - p, p)))


class LogisticChurnModel(Model, _LogisticParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted logistic regression on the assembled features."""

    @keyword_only
    def __init__(self, *, weights=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def coefficients(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("weights")[:-1])

    @property
    def intercept(self) -> float:
        return self.getOrDefault("weights")[-1]

    def _transform(self, df: DataFrame) -> DataFrame:
        *coefficients, intercept = self.getOrDefault("weights")
        terms = F.zip_with(vector_to_array(FEATURES), F.array(*map(F.lit, coefficients)), lambda x, b: x * b)
        return _with_probability(df, F.aggregate(terms, F.lit(intercept), lambda total, term: total + term))


class _TreesParams(Params):
    depth = Param(Params._dummy(), "depth", "depth of every tree", TypeConverters.toInt)
    splitInputs = Param(Params._dummy(), "splitInputs", "input of each node, tree by tree; -1 in leaves",
                        TypeConverters.toListInt)
    cuts = Param(Params._dummy(), "cuts", "greatest value that goes left, per node", TypeConverters.toListFloat)
    values = Param(Params._dummy(), "values", "score added by each node as a leaf", TypeConverters.toListFloat)
    gains = Param(Params._dummy(), "gains", "mean gain of the splits on each input", TypeConverters.toListFloat)


class BoostedChurnModel(Model, _TreesParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted boosted trees on the assembled features."""

    @keyword_only
    def __init__(self, *, depth=None, splitInputs=None, cuts=None, values=None, gains=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault("gains"))

    def _transform(self, df: DataFrame) -> DataFrame:
        depth, width = self.getOrDefault("depth"), len(self.getOrDefault("gains"))
        inputs, cuts, values = (np.array(self.getOrDefault(p)).reshape(-1, 2 << depth)
                                for p in ("splitInputs", "cuts", "values"))

        @F.pandas_udf("double")
        def margin(features: pd.Series) -> pd.Series:
            x = np.array(features.tolist(), float).reshape(len(features), width)
            total = np.zeros(len(x))
            for tree in range(len(inputs)):
                total += values[tree][leaves(x, inputs[tree], cuts[tree], depth)]
            return pd.Series(total)

        return _with_probability(df.withColumn("_margin", margin(vector_to_array(FEATURES))), F.col("_margin")) \
            .drop("_margin")


def boosted_model(fit: BoostedFit, rounds: int, prepared: Preparation, width: int) -> BoostedChurnModel:
    """The first ``rounds`` trees of a fit, with their cuts on the scale of the assembled features."""
    trees = fit.trees[:rounds]
    inputs, cuts, values, gains = (np.concatenate([getattr(t, a) for t in trees])
                                   for a in ("input", "cut", "value", "gain"))
    split = inputs >= 0
    numeric = split & (inputs < len(prepared.means))
    at = inputs[numeric]
    cuts[numeric] = (cuts[numeric] - prepared.means[at]) / np.where(prepared.stds > 0, prepared.stds, 1.0)[at]
    splits = np.bincount(inputs[split], minlength=width)
    mean_gain = np.bincount(inputs[split], gains[split], width) / np.maximum(splits, 1)
    return BoostedChurnModel(depth=fit.depth, splitInputs=inputs.tolist(), cuts=cuts.tolist(),
                             values=values.tolist(), gains=mean_gain.tolist())


class JointRows:
    """Model inputs laid out for fits that are grown together, with what each fold's training part determines.

    These fits run thousands of short jobs, so ``shards`` may ask for fewer partitions than ``rows`` has.
    """

    def __init__(self, rows: DataFrame, numeric: list[str], categorical: list[str], folds: list[int],
                 shards: int | None = None):
        self.preprocessing = Pipeline(stages=preprocessing(numeric, categorical, "balanced")).fit(rows)

        def prepare(fold: int) -> Preparation:
            part = rows.filter(F.col("fold") != fold)
            scaler = (self.preprocessing.stages[0] if fold == ALL else
                      MedianImputeScaler(inputCols=numeric, outputCol="_num").fit(part))
            n = part.agg(F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1)).first()
            return Preparation(*(np.array(scaler.getOrDefault(p)) for p in ("medians", "means", "stds")), tuple(n))

        with ThreadPoolExecutor(max_workers=len(folds) + 1) as pool:
            cuts = pool.submit(quantile_cuts, rows, numeric)
            self.prepared = dict(zip([*folds, ALL], pool.map(prepare, [*folds, ALL])))
        self.width = len(input_names(self.preprocessing, numeric, categorical))
        self.cuts = cuts.result() + [np.array([0.5])] * (self.width - len(numeric))
        inputs = F.concat(F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(float("nan"))) for c in numeric]),
                          *[vector_to_array(f"_{c}_vec") for c in categorical])
        ready = self.preprocessing.transform(rows).withColumn("_inputs", inputs)
        self.shards = to_shards(ready.coalesce(shards) if shards else ready, "fold", LABEL, "_inputs")

    def logistic(self, fits: list[LogisticFit]) -> list[LogisticFit]:
        return fit_logistics(self.shards, self.prepared, fits, self.width)

    def boosted(self, fits: list[BoostedFit], rounds: int) -> list[BoostedFit]:
        return fit_boosted(self.shards, self.prepared, fits, self.cuts, rounds)


def preprocessing(numeric: list[str], categorical: list[str], weight_mode: str) -> list:
    """Scaler, country indexer and encoder, assembler and class weigher stages."""
    stages: list = [MedianImputeScaler(inputCols=numeric, outputCol="_num")]
    parts = ["_num"]
    for c in categorical:
        stages += [StringIndexer(inputCol=c, outputCol=f"_{c}_idx", handleInvalid="keep",
                                 stringOrderType="alphabetAsc"),
                   OneHotEncoder(inputCol=f"_{c}_idx", outputCol=f"_{c}_vec", dropLast=True)]
        parts.append(f"_{c}_vec")
    stages.append(VectorAssembler(inputCols=parts, outputCol=FEATURES))
    stages.append(ClassWeigher(labelCol=LABEL, outputCol=WEIGHT, mode=weight_mode))
    return stages


# Settings of each family's grid search, in grid order.
GRIDS = {
    "logistic_regression": {"C": [0.01, 0.1, 1.0, 10.0]},
    "random_forest": {"n_estimators": [100, 200], "max_depth": [6, 12]},
    "boosted_trees": {"n_estimators": [100, 150], "learning_rate": [0.05, 0.1], "max_depth": [4, 6]},
}


def candidates(family: str) -> list[dict]:
    grid = GRIDS[family]
    return [dict(zip(grid, values)) for values in product(*grid.values())]


def forest(trees: int, depth: int, seed: int = 42) -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=LABEL, weightCol=WEIGHT, seed=seed, numTrees=trees,
                                  maxDepth=depth, featureSubsetStrategy="sqrt", maxBins=32, impurity="gini")


def churn_probability(predictions: DataFrame | None = None) -> F.Column:
    """Class-1 probability from the model's probability vector."""
    return vector_to_array(F.col("probability"))[1]


def input_names(model, numeric: list[str], categorical: list[str]) -> list[str]:
    """Model input names: ``num__<column>`` then ``cat__<column>_<value>`` per category."""
    names = [f"num__{c}" for c in numeric]
    for stage in model.stages:
        if hasattr(stage, "labels") and stage.getOutputCol().endswith("_idx"):
            col = stage.getInputCol()
            names += [f"cat__{col}_{v}" for v in stage.labels]
    return names


def classifier_stage(model):
    return model.stages[-1]


def test_size(n: int, fraction: float = 0.25) -> int:
    return math.ceil(fraction * n)
