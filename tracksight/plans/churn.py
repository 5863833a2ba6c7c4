"""Next-month churn model: dataset, training, scoring, evaluation, explanation.

Rows are the labelled panel with history features: 84 lags (28 columns × 3),
28 four-row averages, two recency columns and the 28 base columns.  The look-
ahead columns ``next_eom_equity`` and ``target`` are never features.  Dates
are split chronologically; ``test`` dates tune early stopping and the
decision threshold and ``validation`` dates are the final hold-out.

Every training run writes under the workspace: the tagged feature table, the
model, its ordered feature list, NULL sentinels and threshold, and the scored
rows.  Jobs that only use a model load the one saved for the same data
folder and settings, and train it when there is none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tracksight.operators import panel as P
from tracksight.operators.boosting import BoostedModel, BoostingParams, fit_boosted
from tracksight.operators.evaluation import (
    auc_of_scores, best_f1_threshold, metric_columns, precision_recall_curve, roc_curve,
)
from tracksight.operators.splitting import TEST, TRAIN, VALIDATION, chronological_split, tag_rows
from tracksight.operators.tree_shap import TreeExplainer, explain_long, gain_importance, saved_tree_nodes
from tracksight.plans.panel import loaded_panel, prepare_panel
from tracksight.session import workspace
from tracksight.sources.parquet import read_table

KEYS = (P.ACCOUNT, P.SNAPSHOT)
#: Weight of positive training rows in the two model variants.
FULL_WEIGHT, LAGS_WEIGHT = 1.5, 2.5
#: Bumped whenever features or training change, so older saved runs are not reused.
MODEL_VERSION = 2


def _tag(*parts: object) -> str:
    return hashlib.sha1("|".join(map(str, (MODEL_VERSION, *parts))).encode()).hexdigest()[:12]


def _run_path(spark: SparkSession, data_dir: str, *settings: object) -> str:
    """Folder of the run for these settings and the present rows of account_snapshots.

    The rows enter as their number and the sum of their hashes, so a changed
    table gets a run of its own.
    """
    rows = read_table(spark, data_dir, "account_snapshots")
    state = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return workspace(spark, "churn", _tag(data_dir, *state, *settings), "run")


@dataclass(frozen=True)
class ChurnDataset:
    df: DataFrame
    all_features: tuple[str, ...]
    lag_features: tuple[str, ...]


def churn_dataset(spark: SparkSession, data_dir: str, root: str) -> ChurnDataset:
    """Labelled rows with features and split, written under ``root`` and read back.

    Each run keeps its own copy, so runs with other settings never overwrite
    the rows a model was trained on.
    """
    path = f"{root}/dataset"
    labelled = prepare_panel(spark, data_dir, f"{root}/labelled")
    feats, catalog, recency = P.panel_features(labelled)
    split = chronological_split(labelled, P.SNAPSHOT)
    tag_rows(feats, split, P.SNAPSHOT).write.mode("overwrite").parquet(path)
    df = spark.read.parquet(path)
    every = tuple(sorted({*catalog.lag_names(), *catalog.average_names(), *recency,
                          *P.NUMERIC_COLUMNS}))
    lags = tuple(sorted(catalog.lag_names()))
    return ChurnDataset(df, every, lags)


def _check_features(features) -> None:
    leaks = {P.NEXT_EQUITY, P.TARGET} & set(features)
    if leaks:
        raise ValueError(f"look-ahead columns cannot be features: {sorted(leaks)}")


@dataclass
class ChurnRun:
    model: BoostedModel
    scored: DataFrame
    dataset: ChurnDataset
    path: str


def fit_and_tune(spark: SparkSession, train: DataFrame, test: DataFrame, features: Sequence[str], path: str,
                 positive_weight: float | None, params: BoostingParams) -> BoostedModel:
    """Fit on ``train``, stop early and pick the threshold on ``test``, and save the model under ``path``."""
    weight = (F.when(F.col(P.TARGET) == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
              if positive_weight else F.lit(1.0))
    model = fit_boosted(spark, train.withColumn("__weight", weight), test, features, P.TARGET, path, "__weight", params)
    tune = model.probability(test).select(F.col("churn_probability").alias("score"),
                                          F.col(P.TARGET).alias("label"))
    model.threshold = float(best_f1_threshold(tune).first()["threshold"])
    model.save_metadata(spark)
    return model


def train_churn(spark: SparkSession, data_dir: str, lags_only: bool = False,
                positive_weight: float | None = FULL_WEIGHT,
                params: BoostingParams = BoostingParams()) -> ChurnRun:
    """Fit on train dates, stop early and pick the threshold on test dates, score all rows."""
    path = _run_path(spark, data_dir, lags_only, positive_weight, params)
    ds = churn_dataset(spark, data_dir, path)
    features = ds.lag_features if lags_only else ds.all_features
    _check_features(features)
    df = ds.df
    model = fit_and_tune(spark, df.where(F.col("split") == TRAIN), df.where(F.col("split") == TEST),
                         features, path, positive_weight, params)
    scored = _score(model, df)
    scored.write.mode("overwrite").parquet(f"{path}/scored")
    return ChurnRun(model, spark.read.parquet(f"{path}/scored"), ds, path)


def _score(model: BoostedModel, df: DataFrame) -> DataFrame:
    p = model.probability(df.select(*dict.fromkeys([*KEYS, "split", P.TARGET, *model.features])))
    return p.select(*KEYS, "split", P.TARGET, "churn_probability",
                    (F.col("churn_probability") >= F.lit(model.threshold)).cast("int")
                    .alias("predicted"))


def load_or_train(spark: SparkSession, data_dir: str, lags_only: bool = False,
                  positive_weight: float | None = FULL_WEIGHT,
                  params: BoostingParams = BoostingParams()) -> ChurnRun:
    """The run saved for these data and settings, or a new one."""
    path = _run_path(spark, data_dir, lags_only, positive_weight, params)
    try:
        model = BoostedModel.load(spark, path)
        scored = spark.read.parquet(f"{path}/scored")
        ds_df = spark.read.parquet(f"{path}/dataset")
    except AnalysisException:
        return train_churn(spark, data_dir, lags_only, positive_weight, params)
    lags = tuple(sorted(c for c in model.features if "_lag_" in c))
    return ChurnRun(model, scored, ChurnDataset(ds_df, model.features, lags), path)


# ------------------------------------------------------------------ reports


def split_report(scored: DataFrame, splits=(TRAIN, VALIDATION)) -> DataFrame:
    """Counts, metrics and both AUCs per split for the saved predictions."""
    rows = scored.where(F.col("split").isin(list(splits)))
    counts = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col(P.TARGET) == 1) & (F.col("predicted") == 1)).alias("tp"),
        F.count_if((F.col(P.TARGET) != 1) & (F.col("predicted") == 1)).alias("fp"),
        F.count_if((F.col(P.TARGET) == 1) & (F.col("predicted") != 1)).alias("fn"),
        F.count_if((F.col(P.TARGET) != 1) & (F.col("predicted") != 1)).alias("tn"))
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    hard = F.when((tp + fn == 0) | (tn + fp == 0), F.lit(None).cast("double")) \
        .otherwise((tp / (tp + fn) + tn / (tn + fp)) / 2)
    m = metric_columns()
    report = counts.select("split", "rows", "tp", "fp", "fn", "tn", m["accuracy"].alias("accuracy"),
                           m["precision"].alias("precision"), m["recall"].alias("recall"),
                           m["f1"].alias("f1"), hard.alias("auc_hard"))
    auc = auc_of_scores(rows.select("split", F.col("churn_probability").alias("score"),
                                    F.col(P.TARGET).alias("label")))
    return report.join(auc, "split", "left")


def explainer_for(spark: SparkSession, model: BoostedModel) -> TreeExplainer:
    nodes, weights = saved_tree_nodes(spark, f"{model.path}/model")
    # MLlib's margin m gives probability sigmoid(2m): log-odds are twice the tree sum.
    return TreeExplainer(nodes, weights, scale=2.0)


def attributions(spark: SparkSession, run: ChurnRun) -> DataFrame:
    """Long-form TreeSHAP attributions of the log-odds on the validation rows."""
    val = run.dataset.df.where(F.col("split") == VALIDATION)
    return explain_long(val, KEYS, run.model.features, run.model.fills,
                        explainer_for(spark, run.model))


def top_attributions(attr: DataFrame, k: int = 20) -> DataFrame:
    per = attr.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    ranked = per.orderBy(F.desc("mean_abs_attribution"), F.asc("feature")).limit(k)
    w = Window.orderBy(F.desc("mean_abs_attribution"), F.asc("feature"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "feature",
                         "mean_abs_attribution")


def top_gain(spark: SparkSession, model: BoostedModel, k: int = 25) -> DataFrame:
    nodes, _ = saved_tree_nodes(spark, f"{model.path}/model")
    gains = gain_importance(nodes, model.features)
    total = float(gains["gain"].sum()) or 1.0
    gains = gains.assign(gain_share=gains["gain"] / total) \
        .sort_values(["gain", "feature"], ascending=[False, True]).head(k).reset_index(drop=True)
    gains["rank"] = range(1, len(gains) + 1)
    return spark.createDataFrame(gains[["rank", "feature", "gain_share"]],
                                 "rank int, feature string, gain_share double")


# --------------------------------------------------------------------- jobs


def train_churn_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all 142 features with positives weighted 1.5; score every row."""
    return train_churn(spark, data_dir).scored


def train_churn_model_lags_only_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the 84 lag features with positives weighted 2.5; score every row."""
    return train_churn(spark, data_dir, lags_only=True, positive_weight=LAGS_WEIGHT).scored


def churn_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: train (weight 1.5), report train and validation, write explanations.

    A run saved for the same data and settings is reused: training is
    deterministic, so it is the model this job would fit.
    """
    run = load_or_train(spark, data_dir)
    out = f"{run.path}/report"
    attr = attributions(spark, run)
    attr.write.mode("overwrite").parquet(f"{out}/attributions")
    attr = spark.read.parquet(f"{out}/attributions")
    top_attributions(attr).write.mode("overwrite").parquet(f"{out}/top_attributions")
    top_gain(spark, run.model).write.mode("overwrite").parquet(f"{out}/top_gain")
    val = run.scored.where(F.col("split") == VALIDATION).select(
        F.col("churn_probability").alias("score"), F.col(P.TARGET).alias("label"))
    roc_curve(val).write.mode("overwrite").parquet(f"{out}/validation_roc")
    return split_report(run.scored)


def tree_shap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form TreeSHAP attributions of the saved churn model on validation rows."""
    return attributions(spark, load_or_train(spark, data_dir))


def shap_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features with the largest mean absolute attribution."""
    return top_attributions(tree_shap_job(spark, data_dir))


def gain_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 features with the largest share of total split gain."""
    return top_gain(spark, load_or_train(spark, data_dir).model)


def score_active_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accounts with at least 25 in equity at the latest month with the saved model."""
    run = load_or_train(spark, data_dir)
    saved = BoostedModel.load(spark, run.path)
    panel = loaded_panel(spark, data_dir)
    feats, _, _ = P.panel_features(P.exclude_gap_accounts(panel))
    latest = panel.select(F.max(P.SNAPSHOT)).scalar()
    active = feats.where((F.col(P.SNAPSHOT) == latest) & (F.col(P.EQUITY) >= F.lit(P.ACTIVE_EQUITY)))
    cols = list(dict.fromkeys([*KEYS, P.EQUITY, *saved.features]))
    scored = saved.probability(active.select(*cols)).select(
        *KEYS, P.EQUITY, "churn_probability",
        (F.col("churn_probability") >= F.lit(saved.threshold)).cast("int").alias("predicted"))
    path = f"{run.path}/active_scores"
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def churn_threshold_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, precision, recall and F1 on the test dates at every threshold the model could use."""
    test = load_or_train(spark, data_dir).scored.where(F.col("split") == TEST)
    curve = precision_recall_curve(test, "churn_probability", P.TARGET)
    positives = test.select(F.count_if(F.col(P.TARGET) == 1)).scalar()
    return curve.select("threshold", "tp", "fp", "precision", "recall",
                        (2 * F.col("tp") / (F.col("tp") + F.col("fp") + positives)).alias("f1"))
