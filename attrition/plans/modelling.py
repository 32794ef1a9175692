"""Training, scoring and evaluation jobs.

``train_models`` fits both classifiers once on the training split of the
feature table.  The design matrix is checkpointed (to the shared checkpoint
folder) so both fits and all scoring read the same materialised rows.  A
trained run is kept per Spark application and state of the input files, so the many
reports derived from one run do not refit.
"""

from __future__ import annotations

import logging
import math
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.operators import analyses as A
from attrition.operators import evaluation as E
from attrition.operators import explain as X
from attrition.operators import features as FE
from attrition.operators import models as M
from attrition.operators.partitions import in_even_parts
from attrition.plans.pipeline import features_in_plan
from attrition.sources import tables as T
from attrition.sources.activity import current_activity
from attrition.sources.model_store import save_model, saved_model
from attrition.sources.sinks import export_csv
from attrition.sources.storage import dataset_root, write_snapshot

log = logging.getLogger(__name__)

LR_ROWS_PER_PARTITION = 200_000

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"


@dataclass
class TrainingRun:
    enc: M.Encoding
    matrix: DataFrame
    stats: DataFrame
    weights: DataFrame
    logistic: object
    forest: object
    train_rows: int
    _scores: DataFrame | None = None

    def test_scores(self) -> DataFrame:
        """Both models' scores on every test row (model, customer_id, ...).

        Scored once per run and checkpointed (one row per test customer and
        model): the metrics, class reports, tiers and exports all read the
        same materialised scores instead of re-running both models.
        """
        if self._scores is None:
            self._scores = self._score_both().checkpoint(eager=True)
        return self._scores

    def _score_both(self) -> DataFrame:
        test = M.test_rows(self.matrix)
        logistic = M.churn_probability(self.logistic, M.standardize(test, self.stats, self.enc), "z")
        forest = M.churn_probability(self.forest, test, "features")
        return (logistic.select(F.lit(LOGISTIC).alias("model"), *_score_columns())
                .unionByName(forest.select(F.lit(FOREST).alias("model"), *_score_columns())))

    def logistic_scores(self) -> DataFrame:
        return self.test_scores().filter(F.col("model") == LOGISTIC)

    def forest_scores(self) -> DataFrame:
        return self.test_scores().filter(F.col("model") == FOREST)


def _score_columns():
    return ["customer_id", F.col("label").alias("actual_churned"), "churn_probability", "predicted"]


def fit(features: DataFrame) -> TrainingRun:
    """Encode, weight, standardise and fit both models on the training split.

    The feature rows are checkpointed first: the card levels and the design
    matrix both read them, and the checkpoint cuts a long lineage.
    """
    features = features.checkpoint(eager=True)
    enc = M.card_levels(features)
    matrix = M.design_matrix(features, enc).checkpoint(eager=True)
    stats = M.scaling_stats(matrix, enc).checkpoint(eager=True)
    weights = M.class_weights(matrix).checkpoint(eager=True)
    n_train = weights.agg(F.sum("rows")).first()[0]
    if not n_train:
        raise ValueError("no training rows")
    train = in_even_parts(M.with_weights(M.train_rows(matrix), weights), n_train).cache()
    total_weight = train.agg(F.sum("weight")).first()[0]
    # L-BFGS runs one distributed pass per iteration, so tiny partitions only
    # add per-task overhead: size them at about LR_ROWS_PER_PARTITION rows.
    lr_parts = max(1, math.ceil(n_train / LR_ROWS_PER_PARTITION))
    lr_train = M.standardize(train, stats, enc).coalesce(lr_parts).cache()
    # Its many short passes leave cores idle, which the forest uses meanwhile.
    with ThreadPoolExecutor(1) as pool:
        fitting = pool.submit(M.fit_logistic, lr_train, total_weight)
        forest = M.fit_forest(train, enc.size)
        logistic = fitting.result()
    lr_train.unpersist()
    train.unpersist()
    return TrainingRun(enc, matrix, stats, weights, logistic, forest, n_train)


_RUNS: dict[tuple[str, ...], TrainingRun] = {}


def input_version(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """A digest per input table of its files' names and times, so new data is noticed."""
    file = F.xxhash64("_metadata.file_path", "_metadata.file_modification_time", "_metadata.file_size")
    return tuple(str(spark.read.parquet(T.table_path(data_dir, name)).select(file.alias("file")).distinct()
                     .agg(F.sum(F.col("file").cast("decimal(20,0)"))).first()[0])
                 for name in ("customers", "churn_labels", "monthly_activity"))


def train_models(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The run of this application on the stored data; trained anew when that changes."""
    key = (spark.sparkContext.applicationId, *input_version(spark, data_dir))
    if key not in _RUNS:
        _RUNS[key] = fit(features_in_plan(spark, data_dir))
    return _RUNS[key]


def model_dir(spark: SparkSession, data_dir: str) -> str:
    return f"{dataset_root(spark, data_dir)}/models"


# Query jobs --------------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature rows, checkpointed: the card levels and the design matrix
    both read them, so they are computed once."""
    return features_in_plan(spark, data_dir).checkpoint(eager=True)


def model_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(spark, data_dir)
    return M.design_matrix(feats, M.card_levels(feats))


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(spark, data_dir)
    enc = M.card_levels(feats)
    return M.scaling_stats(M.design_matrix(feats, enc), enc)


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = _features(spark, data_dir)
    return M.class_weights(M.design_matrix(feats, M.card_levels(feats)))


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_models(spark, data_dir)
    return M.logistic_coefficients(run.logistic, run.enc, spark)


def logistic_churn_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_models(spark, data_dir).logistic_scores().drop("model")


def model_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_models(spark, data_dir).test_scores()


def model_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_counts(model_test_scores(spark, data_dir))


def model_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.class_report(model_confusion_counts(spark, data_dir))


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of both models for the churn class, after writing the
    three result files of the run, its confusion counts and its class report."""
    run = train_models(spark, data_dir)
    confusion = E.confusion_counts(run.test_scores())
    metrics = E.model_comparison(confusion)
    folder = model_dir(spark, data_dir)
    write_exports(spark, run, metrics, folder)
    write_snapshot(confusion, f"{folder}/confusion_counts")
    write_snapshot(E.class_report(confusion), f"{folder}/class_report")
    return metrics


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = train_models(spark, data_dir)
    return M.feature_importance(run.forest, run.enc, spark)


def forest_tree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tree_summary(train_models(spark, data_dir).forest, spark)


def churn_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest scores of test customers with their action tier, also written as CSV."""
    tiers = risk_tiers(spark, data_dir)
    export_csv(tiers, f"{model_dir(spark, data_dir)}/scoring-{uuid.uuid4().hex}/churn_risk_predictions")
    return tiers


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.risk_tiers(train_models(spark, data_dir).forest_scores())


def risk_tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.tier_distribution(risk_tiers(spark, data_dir))


def tier_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.tier_churn_rate(risk_tiers(spark, data_dir))


def churn_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn against mean forest probability per probability decile
    of the test split, to check that the tier thresholds mean what they say."""
    return E.calibration_by_decile(train_models(spark, data_dir).forest_scores())


def monthly_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probability and action tier of every customer as of each of
    their activity rows.

    Features are rebuilt as of every row (rolling six-row windows, one
    pass) and scored with the trained forest.  Customers missing a numeric
    input (such as age) are not scored, as in scoring.
    """
    run = train_models(spark, data_dir)
    ca = current_activity(T.monthly_activity(spark, data_dir))
    rolling = (FE.rolling_activity_features(ca)
               .join(T.customers(spark, data_dir).select("customer_id", "age", "card_type"), "customer_id", "left")
               .withColumn("is_churned", F.lit(0))
               .withColumn("dataset_split", F.lit("all")))
    scored = M.churn_probability(run.forest, M.design_matrix(rolling, run.enc, keep=("activity_month",)), "features")
    return scored.select("customer_id", "activity_month", "churn_probability",
                         E.risk_tier("churn_probability").alias("risk_tier"))


def tier_transition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month movement of customers between action tiers:
    customers per (month, tier at their previous row, tier at this row)."""
    return E.tier_transitions(monthly_tiers(spark, data_dir))


def rule_segment_vs_model_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    ca = current_activity(T.monthly_activity(spark, data_dir))
    return E.rule_segment_vs_model_tier(churn_risk_scoring(spark, data_dir), A.risk_segments(ca))


def saved_forest(spark: SparkSession, data_dir: str) -> tuple[RandomForestClassificationModel, M.Encoding]:
    """The forest that scores customers month after month, with its encoding:
    trained and saved on first use, loaded from the shared folder afterwards."""
    store = f"{model_dir(spark, data_dir)}/forest"
    known = saved_model(spark, store)
    if known is None:
        run = train_models(spark, data_dir)
        save_model(spark, run.forest, store, levels=list(run.enc.levels))
        return run.forest, run.enc
    return RandomForestClassificationModel.load(known["path"]), M.Encoding(tuple(known["levels"]))


def customer_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each feature raised or lowered every scored customer's churn probability."""
    run = train_models(spark, data_dir)
    path = save_model(spark, run.forest, f"{model_dir(spark, data_dir)}/explained_forest", levels=list(run.enc.levels))
    return X.explain(M.test_rows(run.matrix), X.read_leaves(spark, path), run.enc.names)


def write_exports(spark: SparkSession, run: TrainingRun, metrics: DataFrame, out_root: str) -> dict[str, str]:
    """Write metrics, importances and risk predictions as CSV with headers.

    Each call writes a new run folder; the two small reports are single
    files, predictions stay one file per task.
    """
    import uuid
    run_dir = f"{out_root}/exports/run-{uuid.uuid4().hex[:12]}"
    paths = {
        "model_comparison_metrics": export_csv(metrics, f"{run_dir}/model_comparison_metrics", single_file=True),
        "feature_importance": export_csv(
            M.feature_importance(run.forest, run.enc, spark).orderBy(F.col("importance").desc()),
            f"{run_dir}/feature_importance", single_file=True),
        "churn_risk_predictions": export_csv(E.risk_tiers(run.forest_scores()),
                                             f"{run_dir}/churn_risk_predictions"),
    }
    log.info("exports written to %s", run_dir)
    return paths


def churn_model_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three result files and list them with their row counts."""
    run = train_models(spark, data_dir)
    metrics = E.model_comparison(E.confusion_counts(run.test_scores()))
    paths = write_exports(spark, run, metrics, model_dir(spark, data_dir))
    parts = [spark.read.option("header", True).csv(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("export"), F.lit(p).alias("path"), "rows")
             for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
