"""Churn model jobs: split, preprocessing, tuning, scoring, persistence, explanations.

One training run per customer matrix does the expensive work (16 candidates x
5 folds plus three refits) and stores everything it produces under a folder
named by a fingerprint of the matrix: split, cross-validation table, fitted
pipelines, hold-out scores, metrics, ROC curves, odds ratios and gains.  The
other model jobs read those stored results, and a run interrupted after some
families resumes with the remaining ones.
"""

from __future__ import annotations

import datetime as dt
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.columns import HOLDOUT_DAYS
from churnwise.operators import evaluation as E
from churnwise.operators import features as FE
from churnwise.operators import models as M
from churnwise.operators.joint_fits import leaves
from churnwise.operators.sampling import hash_rank
from churnwise.plans.customers import customer_matrix, prepared
from churnwise.session import output_path
from churnwise.sources.paths import files_fingerprint
from churnwise.sources.sinks import current_version, read_table, record_metrics, save_model, write_and_reload, write_table
from churnwise.sources.tables import read_cadence_policy

SEED = 42
TEST_FRACTION = 0.25
FOLDS = 5


def fit_parallelism(spark: SparkSession) -> int:
    """Concurrent model fits: ``spark.churnwise.fitParallelism``, else the default
    parallelism, between 4 and 32 (more concurrent fits than cores did not help on
    small matrices, where fits are bound by job scheduling)."""
    value = spark.conf.get("spark.churnwise.fitParallelism", None)
    return int(value) if value else min(32, max(4, spark.sparkContext.defaultParallelism))



def auc_evaluator() -> BinaryClassificationEvaluator:
    """Exact ROC AUC (no down-sampling of the curve) on the churn probability."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=M.LABEL,
                                         metricName="areaUnderROC", numBins=0)
LOGISTIC_C = 1.0



def stratified_split(cm: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """``split`` = 'test' for ceil(fraction * n) customers, each label within one of its share.

    Customers are ordered by a seeded hash of their id within each label, so
    the split does not depend on partitioning.
    """
    counts = {r[M.LABEL]: r["n"] for r in cm.groupBy(M.LABEL).agg(F.count(F.lit(1)).alias("n")).collect()}
    n1, n0 = counts.get(1, 0), counts.get(0, 0)
    total_test = math.ceil(test_fraction * (n0 + n1))
    t1 = min(n1, math.ceil(test_fraction * n1))
    t0 = total_test - t1
    ranked = hash_rank(cm, [M.ID], M.LABEL, seed)
    limit = F.when(F.col(M.LABEL) == 1, F.lit(t1)).otherwise(F.lit(t0))
    return ranked.withColumn("split", F.when(F.col("_rank") <= limit, "test").otherwise("train")).drop("_rank")


def assign_folds(train: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Stratified folds: customers of each label dealt round-robin in hash order."""
    ranked = hash_rank(train, [M.ID], M.LABEL, seed + 1)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % folds).cast("int")).drop("_rank")


ROWS_PER_PARTITION = 50_000
FOREST_ROWS = 10_000  # per partition: a deep forest needs over a minute of computing for 40,000 rows
# Part of the stored-run folder name; change it when the stored results change meaning.
TRAINING_LAYOUT = "v2"


def sized(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Repartition a model input by customer, about ``rows_per_partition`` rows per task.

    Every boosting round and every solver step is a Spark job over the cached
    training rows; with few rows, fewer partitions mean less scheduling per
    job, and with many rows the work still spreads over the cluster.
    """
    parts = max(1, math.ceil(df.count() / rows_per_partition))
    return df.repartition(parts, M.ID).sortWithinPartitions(M.ID)


def matrix_fingerprint(cm: DataFrame) -> str:
    """Content fingerprint of the matrix: row count and an order-free hash sum."""
    row = cm.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*cm.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{row['n']}-{abs(int(row['h'] or 0)) % (10 ** 16):016d}"


class TrainingRun:
    """Stored results of tuning and evaluating the three families on one matrix.

    Given ``later``, a matrix of a later time, every customer of ``cm`` is used for
    training and those of ``later`` for the test.  Otherwise a part of ``cm`` is held out.
    """

    def __init__(self, spark: SparkSession, cm: DataFrame, root: str, later: DataFrame | None = None):
        self.spark = spark
        self.cm = cm
        self.later = later
        self.numeric, self.categorical = M.feature_roles(cm)
        self.path = "-".join([f"{root}/training/{TRAINING_LAYOUT}", *(matrix_fingerprint(m) for m in (cm, later) if m is not None)])

    def _p(self, *parts: str) -> str:
        return "/".join([self.path, *parts])

    def split(self) -> DataFrame:
        path = self._p("split")
        if not current_version(self.spark, path):
            write_table(stratified_split(self.cm).select(M.ID, M.LABEL, "split"), path)
        return read_table(self.spark, path)

    def _rows(self, split: str) -> DataFrame:
        if self.later is not None:
            return self.cm if split == "train" else self.later
        ids = self.split().filter(F.col("split") == split).select(M.ID)
        return self.cm.join(ids, M.ID, "left_semi")

    def family(self, family: str) -> dict:
        """Tune, refit, score and save one family unless already stored."""
        done = self._p(family, "summary")
        if not current_version(self.spark, done):
            self.train([family])
        return read_table(self.spark, done).first().asDict()

    def train(self, families: list[str] = M.FAMILIES) -> None:
        """Cross-validate every (candidate, fold) of the families not stored yet,
        then refit, score and save each family's winner.

        Imputation, scaling and class weights are fitted again on each fold's training part.
        """
        todo = [f for f in families if not current_version(self.spark, self._p(f, "summary"))]
        if not todo:
            return
        train = sized(assign_folds(self._rows("train")), FOREST_ROWS).cache()
        shards = math.ceil(train.rdd.getNumPartitions() * FOREST_ROWS / ROWS_PER_PARTITION)
        joint = M.JointRows(train, self.numeric, self.categorical, list(range(FOLDS)), shards)
        search = {"logistic_regression": self._search_logistic, "random_forest": self._search_forest,
                  "boosted_trees": self._search_boosted}

        def finish(family):
            aucs, refit = search[family](joint, train)
            self._finish_family(family, aucs, refit, joint)

        with ThreadPoolExecutor(max_workers=len(todo)) as pool:
            list(pool.map(finish, todo))
        joint.shards.unpersist()
        train.unpersist()

    def _search_logistic(self, joint: M.JointRows, train: DataFrame):
        grid = M.candidates("logistic_regression")
        fits = {(i, k): M.LogisticFit(c["C"], k) for i, c in enumerate(grid) for k in [*range(FOLDS), M.ALL]}
        joint.logistic(list(fits.values()))
        weights, prepared = {key: fit.best for key, fit in fits.items()}, joint.prepared

        def held_out(fold, x, i):
            b = weights[i, fold]
            return prepared[fold].scale(x) @ b[:-1] + b[-1]

        return (self._fold_aucs(joint, held_out, len(grid)),
                lambda best: M.LogisticChurnModel(weights=weights[best, M.ALL].tolist()))

    def _search_boosted(self, joint: M.JointRows, train: DataFrame):
        """Candidates that differ only in rounds share one fit: fewer rounds are its first trees."""
        grid = M.candidates("boosted_trees")
        keys = [(c["learning_rate"], c["max_depth"]) for c in grid]
        rounds = [c["n_estimators"] for c in grid]
        fits = joint.boosted([M.BoostedFit(*key, k) for key in dict.fromkeys(keys) for k in [*range(FOLDS), M.ALL]],
                             max(rounds))
        fits = {((fit.rate, fit.depth), fit.fold): fit for fit in fits}
        trees = self.spark.sparkContext.broadcast({key: [t.plain() for t in fit.trees] for key, fit in fits.items()})
        prepared = joint.prepared

        def held_out(fold, x, i):
            x = prepared[fold].fill(x)
            return sum(value[leaves(x, *splits)] for value, *splits in trees.value[keys[i], fold][:rounds[i]])

        return (self._fold_aucs(joint, held_out, len(grid)),
                lambda best: M.boosted_model(fits[keys[best], M.ALL], rounds[best], prepared[M.ALL], joint.width))

    def _fold_aucs(self, joint: M.JointRows, held_out, n: int) -> dict:
        """ROC AUC of each (candidate, fold); ``held_out`` scores a fold's rows by a candidate fitted without them."""
        def scores(shard):
            for fold in range(FOLDS):
                rows = shard.fold == fold
                if rows.any():
                    found = np.stack([held_out(fold, shard.inputs[rows], i) for i in range(n)], axis=1)
                    yield from zip([fold] * len(found), shard.label[rows].tolist(), found.tolist())

        scored = self.spark.createDataFrame(joint.shards.flatMap(scores),
                                            f"fold int, {M.LABEL} double, scores array<double>").cache()

        def auc(key):
            i, k = key
            rows = scored.filter(F.col("fold") == k).select(M.LABEL, F.col("scores")[i].alias("probability"))
            return key, auc_evaluator().evaluate(rows)

        with ThreadPoolExecutor(max_workers=fit_parallelism(self.spark)) as pool:
            aucs = dict(pool.map(auc, [(i, k) for i in range(n) for k in range(FOLDS)]))
        scored.unpersist()
        return aucs

    def _search_forest(self, joint: M.JointRows, train: DataFrame):
        """Forests need few jobs each, so every fold and setting is fitted on its own, several at a time.

        That keeps all cores busy.  Each fit's rows are gathered in few partitions, since every partition
        sends histograms of all tree nodes.  The last fit runs alone, on rows that are spread.
        """
        parts = joint.shards.getNumPartitions()
        grid = M.candidates("random_forest")
        stages = M.preprocessing(self.numeric, self.categorical, "balanced")

        def ready(k):
            rows = train.filter(F.col("fold") != k)
            model = Pipeline(stages=stages).fit(rows)
            return model.transform(rows).coalesce(parts).cache(), model.transform(train.filter(F.col("fold") == k))

        def auc(key):
            i, k = key
            rows, held_out = folds[k]
            model = M.forest(grid[i]["n_estimators"], grid[i]["max_depth"], SEED).fit(rows)
            return key, auc_evaluator().evaluate(model.transform(held_out))

        with ThreadPoolExecutor(max_workers=fit_parallelism(self.spark)) as pool:
            folds = list(pool.map(ready, range(FOLDS)))
            keys = [(i, k) for i in reversed(range(len(grid))) for k in range(FOLDS)]  # the longest fits first
            aucs = dict(pool.map(auc, keys))
        for rows, _ in folds:
            rows.unpersist()
        return aucs, lambda best: M.forest(grid[best]["n_estimators"], grid[best]["max_depth"], SEED).fit(
            joint.preprocessing.transform(train))

    def _finish_family(self, family: str, aucs: dict, refit, joint: M.JointRows) -> None:
        labels = [", ".join(f"{k}={v}" for k, v in c.items()) for c in M.candidates(family)]
        means = [sum(aucs[i, k] for k in range(FOLDS)) / FOLDS for i in range(len(labels))]
        best = max(range(len(labels)), key=lambda i: (means[i], -i))
        write_table(self.spark.createDataFrame(
            [(family, lab, float(auc), i == best) for i, (lab, auc) in enumerate(zip(labels, means))],
            "model_family string, params string, cv_auc double, is_best boolean"), self._p(family, "cv"))
        model = PipelineModel(stages=[*joint.preprocessing.stages, refit(best)])
        save_model(model, self._p(family, "model"), self.spark)
        test = self._rows("test")
        scored = score(model, test).withColumn("model_family", F.lit(family))
        scored = write_and_reload(scored.select("model_family", M.ID, M.LABEL, "probability", "prediction"),
                                  self._p(family, "scores"))
        auc = E.roc_auc(scored, "probability", M.LABEL).first()["roc_auc"]
        report = {r["label"]: r for r in E.classification_report(scored, M.LABEL, "prediction").collect()}
        write_table(E.roc_curve(scored, "probability", M.LABEL), self._p(family, "roc_curve"))
        names = M.input_names(model, self.numeric, self.categorical)
        clf = M.classifier_stage(model)
        if family == "boosted_trees":
            write_table(feature_gains(self.spark, clf, names), self._p(family, "gains"))
        if family == "logistic_regression":
            write_table(odds_ratios(self.spark, clf, names), self._p(family, "odds_ratios"))
        summary = {"model_family": family, "best_params": labels[best], "roc_auc": auc,
                   "churn_recall": report["1"]["recall"], "churn_f1": report["1"]["f1"],
                   "test_customers": scored.count()}
        record_metrics(self.spark, self._p("metrics"), family, summary)
        write_table(self.spark.createDataFrame([summary], "model_family string, best_params string, roc_auc double, "
                                                          "churn_recall double, churn_f1 double, test_customers long"),
                    self._p(family, "summary"))

    def results(self) -> DataFrame:
        self.train()
        rows = [self.family(f) for f in M.FAMILIES]
        return self.spark.createDataFrame(rows, "model_family string, best_params string, roc_auc double, "
                                                "churn_recall double, churn_f1 double, test_customers long")

    def table(self, family: str, name: str) -> DataFrame:
        self.family(family)
        return read_table(self.spark, self._p(family, name))

    def model(self, family: str) -> PipelineModel:
        self.family(family)
        return PipelineModel.load(current_version(self.spark, self._p(family, "model")))


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Churn probability and class (probability > 0.5) per row."""
    out = model.transform(rows).withColumn("_p1", M.churn_probability(None))
    return (out.withColumn("probability", F.col("_p1"))
               .withColumn("prediction", F.when(F.col("_p1") > 0.5, 1).otherwise(0)).drop("_p1"))


def odds_ratios(spark: SparkSession, lr_model, names: list[str]) -> DataFrame:
    """Coefficient and odds ratio per input, ranked by |coefficient| (per standard
    deviation for scaled numeric inputs)."""
    coef = [float(x) for x in lr_model.coefficients.toArray()]
    if len(coef) != len(names):
        raise ValueError(f"{len(coef)} coefficients for {len(names)} model inputs")
    df = spark.createDataFrame(list(zip(names, coef)), "feature string, coefficient double")
    return rank_by(df.withColumn("odds_ratio", F.exp("coefficient")), F.abs("coefficient"))


def feature_gains(spark: SparkSession, tree_model, names: list[str]) -> DataFrame:
    """Normalised importance per input, zeros kept, ranked by gain."""
    imp = [float(x) for x in tree_model.featureImportances.toArray()]
    if len(imp) != len(names):
        raise ValueError(f"{len(imp)} importances for {len(names)} model inputs")
    total = sum(imp) or 1.0
    df = spark.createDataFrame([(n, v / total) for n, v in zip(names, imp)], "feature string, gain double")
    return rank_by(df, F.col("gain"))


def rank_by(df: DataFrame, key: F.Column) -> DataFrame:
    """1-based rank by descending key, ties by feature name (one row per model input)."""
    from pyspark.sql import Window
    w = Window.partitionBy(F.lit(0)).orderBy(key.desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def training_run(spark: SparkSession, data_dir: str) -> TrainingRun:
    return TrainingRun(spark, customer_matrix(spark, data_dir), output_path(spark, data_dir))


# ---- jobs -----------------------------------------------------------------

def split_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """75/25 train / test split of customers keeping churn proportions."""
    return stratified_split(customer_matrix(spark, data_dir)).select(M.ID, M.LABEL, "split")


def impute_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed, standardised numeric features per customer (long form);
    the fitted medians, means and deviations are saved."""
    cm = customer_matrix(spark, data_dir)
    numeric, _ = M.feature_roles(cm)
    model = M.MedianImputeScaler(inputCols=numeric, outputCol="_num").fit(cm)
    save_model(model, output_path(spark, data_dir, "numeric_scaler"), spark)
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), x.alias("scaled"))
                      for c, x in zip(numeric, model.scaled_columns())])
    return cm.select(M.ID, F.inline(pairs))


def country_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each customer's country among the sorted fitted countries."""
    from pyspark.ml.feature import StringIndexer
    cm = customer_matrix(spark, data_dir)
    model = StringIndexer(inputCol="country", outputCol="_idx", handleInvalid="keep",
                          stringOrderType="alphabetAsc").fit(cm)
    k = len(model.labels)
    out = model.transform(cm)
    return out.select(M.ID, "country", F.when(F.col("_idx") < k, F.col("_idx")).cast("int").alias("category_index"),
                      F.lit(k).cast("int").alias("categories"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: count, balanced weight and boosting weight."""
    cm = customer_matrix(spark, data_dir)
    counts = cm.groupBy(M.LABEL).agg(F.count(F.lit(1)).alias("customers"))
    c = {r[M.LABEL]: r["customers"] for r in counts.collect()}  # at most two labels
    b0, b1 = M.class_weight_values(c.get(0, 0), c.get(1, 0), "balanced")
    g0, g1 = M.class_weight_values(c.get(0, 0), c.get(1, 0), "boosting")
    y = F.col(M.LABEL)
    return counts.select(M.LABEL, "customers",
                         F.when(y == 1, F.lit(b1)).otherwise(F.lit(b0)).alias("balanced_weight"),
                         F.when(y == 1, F.lit(g1)).otherwise(F.lit(g0)).alias("boosting_weight"))


def _all_customers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, M.JointRows, list[str]]:
    """Every customer as a training row, and the names of the model inputs."""
    cm = customer_matrix(spark, data_dir)
    numeric, categorical = M.feature_roles(cm)
    rows = sized(cm.withColumn("fold", F.lit(0)))
    joint = M.JointRows(rows, numeric, categorical, [])
    return rows, joint, M.input_names(joint.preprocessing, numeric, categorical)


def fit_logistic(spark: SparkSession, data_dir: str, C: float = LOGISTIC_C) -> DataFrame:
    """Balanced L2 logistic regression on all customers: coefficients and intercept."""
    _, joint, names = _all_customers(spark, data_dir)
    fit, = joint.logistic([M.LogisticFit(C, M.ALL)])
    return spark.createDataFrame(list(zip([*names, "(intercept)"], fit.best.tolist())), "feature string, coefficient double")


def fit_forest(spark: SparkSession, data_dir: str, trees: int = 100, depth: int = 6) -> DataFrame:
    """Balanced random forest on all customers: normalised importance per input."""
    rows, joint, names = _all_customers(spark, data_dir)
    model = M.forest(trees, depth, SEED).fit(joint.preprocessing.transform(rows))
    return feature_gains(spark, model, names).withColumnRenamed("gain", "importance")


def fit_boosted(spark: SparkSession, data_dir: str, rounds: int = 100, rate: float = 0.1,
                depth: int = 4) -> DataFrame:
    """Gradient-boosted trees (positives weighted by the class ratio) on all customers:
    normalised importance per input."""
    _, joint, names = _all_customers(spark, data_dir)
    fit, = joint.boosted([M.BoostedFit(rate, depth, M.ALL)], rounds)
    model = M.boosted_model(fit, rounds, joint.prepared[M.ALL], joint.width)
    return feature_gains(spark, model, names).withColumnRenamed("gain", "importance")


def logistic_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio per input of the all-customer logistic fit, strongest first."""
    coef = fit_logistic(spark, data_dir).filter(F.col("feature") != "(intercept)")
    return rank_by(coef.withColumn("odds_ratio", F.exp("coefficient")), F.abs("coefficient")) \
        .select("feature", "coefficient", "odds_ratio", "rank")


def tune_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean five-fold ROC AUC of every candidate of the three grids."""
    run = training_run(spark, data_dir)
    run.train()
    parts = [run.table(f, "cv") for f in M.FAMILIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_churn_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, refit and evaluate the three families; one row per family."""
    return training_run(spark, data_dir).results()


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out churn probability and class from each family's winner."""
    run = training_run(spark, data_dir)
    run.train()
    parts = [run.table(f, "scores") for f in M.FAMILIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model_family", M.ID, M.LABEL, "probability", "prediction")


def boosted_feature_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importance per input of the winning boosted-tree model."""
    return training_run(spark, data_dir).table("boosted_trees", "gains").select("feature", "gain", "rank")


def save_and_reload_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each family's winner, load it back and compare hold-out scores."""
    run = training_run(spark, data_dir)
    test = run._rows("test")
    rows = []
    for family in M.FAMILIES:
        fitted = run.table(family, "scores")  # as scored when the model was fitted
        model = run.model(family)
        reloaded = PipelineModel.load(save_model(model, output_path(spark, data_dir, "saved_models", family), spark))
        a = fitted.select(M.ID, F.col("probability").alias("p1"), F.col("prediction").alias("c1"))
        b = score(reloaded, test).select(M.ID, F.col("probability").alias("p2"), F.col("prediction").alias("c2"))
        cmp = a.join(b, M.ID).agg(F.count(F.lit(1)).alias("n"), F.max(F.abs(F.col("p1") - F.col("p2"))).alias("d"),
                                  F.count_if(F.col("c1") != F.col("c2")).alias("diff")).first()
        rows.append((family, cmp["n"], float(cmp["d"] or 0.0), cmp["diff"] == 0))
    return spark.createDataFrame(rows, "model_family string, rows_scored long, max_abs_difference double, "
                                       "predictions_equal boolean")


def score_active_customers(spark: SparkSession, data_dir: str, family: str = "logistic_regression") -> DataFrame:
    """Current churn risk of every customer from features as of the last day of the log.

    ``family`` picks the model; only that family is trained if nothing is stored yet.
    The scores table is written, replacing an earlier one.
    """
    run = training_run(spark, data_dir)
    clean = prepared(spark, data_dir)
    latest = FE.latest_invoice_date(clean)
    feats = FE.customer_features(clean, latest, read_cadence_policy(spark, data_dir))
    scored = score(run.model(family), feats.withColumn(M.LABEL, F.lit(0)))
    out = scored.select(M.ID, "recency", "probability", F.col("prediction").cast("int"))
    return write_and_reload(out, output_path(spark, data_dir, "active_scores"))


def churn_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and hold-out risk decile: customers, churners, churn rate, lift
    over the overall rate and cumulative share of churners captured."""
    scores = score_customers(spark, data_dir)
    return E.lift_by_decile(scores, "model_family", "probability", M.LABEL)


def out_of_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifiers on an earlier snapshot and test them on the customers of the next period.

    The earlier snapshot lies as far before the usual one as that lies before the log's end.
    Its labels come from lines up to the usual snapshot, so nothing of the test period
    reaches the training.  Fails if the earlier customers have one label only.
    """
    clean, policy = prepared(spark, data_dir), read_cadence_policy(spark, data_dir)
    out = output_path(spark, data_dir, f"out-of-time-{files_fingerprint(spark, clean, policy)}")
    if not current_version(spark, f"{out}/earlier_matrix"):
        known = FE.history(clean, FE.snapshot_of(clean))
        earlier = FE.snapshot_of(clean) - dt.timedelta(days=HOLDOUT_DAYS)
        write_table(FE.customer_matrix(known, earlier, policy), f"{out}/earlier_matrix")
    train, test = read_table(spark, f"{out}/earlier_matrix"), customer_matrix(spark, data_dir)
    sides = [m.agg(F.count(F.lit(1)), F.count_if(F.col(M.LABEL) == 1)).first() for m in (train, test)]
    if sides[0][1] in (0, sides[0][0]):
        raise ValueError("the customers of the earlier snapshot have one churn label only; nothing can be learned from them")
    names = ["train_customers", "train_churned", "test_customers", "test_churned"]
    counts = [F.lit(n).cast("long").alias(name) for name, n in zip(names, [*sides[0], *sides[1]])]
    return TrainingRun(spark, train, out, later=test).results().select(
        "model_family", "best_params", "roc_auc", "churn_recall", "churn_f1", *counts)
