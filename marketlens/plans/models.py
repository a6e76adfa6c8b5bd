"""Model jobs: feature rows, per-series fits, scores, residual views and forecasts.

Two model families are compared per series:

* valuation models - price on P/E, dividend yield and P/B;
* technical models - ln(1 + price) on 5/10-row moving means and
  volatilities of price (these include the same day's price, so their
  scores measure same-day fit, not forecasting skill).

Least squares and k-nearest neighbours are also available as Spark-native
operators (aggregated normal equations, per-series neighbour search); the
five-model comparison fits every model per series inside one
``applyInPandas`` call, because MLlib fits a single model per DataFrame.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators import forecast as FC
from marketlens.operators import models as M
from marketlens.operators import trees as TR
from marketlens.operators.neighbours import nearest_target_mean
from marketlens.operators.regressors import predictions
from marketlens.sources.storage import checkpointed
from marketlens.sources.tables import load_market

PRED_COLUMNS = ["series_id", "obs_date", "actual", "predicted"]
Z_VALUATION = [f"z_{c}" for c in M.VALUATION_FEATURES]


# --- feature rows -----------------------------------------------------------------


def valuation_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable valuation rows: P/E, yield and P/B features with price as target."""
    return M.valuation_features(load_market(spark, data_dir)).drop("price")


def technical_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling mean / volatility features with target ln(1 + price), series of 30+ rows."""
    return M.technical_features(load_market(spark, data_dir)).drop("price")


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: usable technical rows and whether there are at least 30."""
    return M.history_counts(load_market(spark, data_dir))


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded hold-out of a fifth of each series' usable valuation rows."""
    rows = M.valuation_features(load_market(spark, data_dir))
    return M.assign_split(rows).select("series_id", "obs_date", "is_test")


def _standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = M.valuation_features(load_market(spark, data_dir))
    return M.standardize(rows, M.VALUATION_FEATURES)


def feature_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series z-scores of the valuation features (population deviation, 1 where 0)."""
    return _standardized(spark, data_dir).select("series_id", "obs_date", *Z_VALUATION)


# --- stand-in in-sample predictions ------------------------------------------------


def _linear_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _standardized(spark, data_dir)
    coefs = M.fit_linear(rows, Z_VALUATION)
    pred = M.linear_predict(rows, coefs, Z_VALUATION)
    return pred.select("series_id", "obs_date", F.col("price").alias("actual"), "predicted")


def _knn_in_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _standardized(spark, data_dir)
    pred = M.knn_predict(rows.select("series_id", "obs_date", *Z_VALUATION, "target"), Z_VALUATION)
    actual = rows.select("series_id", "obs_date", F.col("price").alias("actual"))
    return actual.join(pred, ["series_id", "obs_date"]).select(*PRED_COLUMNS)


def linear_fit_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample least-squares fit of price on standardized ratios, per series."""
    return _linear_in_sample(spark, data_dir)


def knn_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample 5-nearest-neighbour price per series (a row is its own neighbour)."""
    return _knn_in_sample(spark, data_dir)


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear and KNN in-sample predictions as one long table with residuals."""
    lin = _linear_in_sample(spark, data_dir).withColumn("model", F.lit("linear"))
    knn = _knn_in_sample(spark, data_dir).withColumn("model", F.lit("knn"))
    return M.residuals(lin.unionByName(knn))


def test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, predicted and residual per model, series and day."""
    return stand_in_predictions(spark, data_dir).select("model", "series_id", "obs_date", "actual", "predicted", "residual")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, MAE, RMSE and R^2 per series and model."""
    return M.regression_metrics(stand_in_predictions(spark, data_dir))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models per series ranked by RMSE, metrics rounded to 2 places."""
    return M.leaderboard(M.regression_metrics(stand_in_predictions(spark, data_dir)))


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard unpivoted to (series, model, metric, score)."""
    return M.metrics_long(model_leaderboard(spark, data_dir))


def model_pair_comparison(spark: SparkSession, data_dir: str, base: str = "linear", other: str = "knn") -> DataFrame:
    """Two models' predictions and residuals side by side per series and day."""
    if base == other:
        raise ValueError("base and other must be different models")
    preds = stand_in_predictions(spark, data_dir)
    b = preds.where(F.col("model") == base).select(
        "series_id", "obs_date", "actual", F.col("predicted").alias("base_predicted"), F.col("residual").alias("base_residual")
    )
    o = preds.where(F.col("model") == other).select(
        "series_id", "obs_date", F.col("predicted").alias("other_predicted"), F.col("residual").alias("other_residual")
    )
    return b.join(o, ["series_id", "obs_date"]).select(
        "series_id", "obs_date", "actual", "base_predicted", "other_predicted", "base_residual", "other_residual"
    )


def residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """30 equal-width residual bins per series and model."""
    return M.residual_histogram(stand_in_predictions(spark, data_dir), bins)


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian KDE of residuals on a 200-point grid per series and model."""
    return M.residual_density(stand_in_predictions(spark, data_dir))


def residual_sigma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population deviation of in-sample residuals per series and model."""
    return M.residual_sigma(stand_in_predictions(spark, data_dir))


# --- scenarios and the linear forecast ---------------------------------------------


def future_calendar(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Next H calendar days after each series' last observation."""
    last = load_market(spark, data_dir).groupBy("series_id").agg(F.max("obs_date").alias("obs_date"))
    return FC.future_calendar(last, horizon).select("series_id", "step", "date")


def drift_scenario(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Last usable ratios drifted linearly over the next H days."""
    last = FC.latest_rows(M.valuation_features(load_market(spark, data_dir)))
    return FC.drift_scenario(last, horizon).select("series_id", "step", "date", *M.VALUATION_FEATURES)


def noise_scenario(spark: SparkSession, data_dir: str, horizon: int = 7, seed: int = 42) -> DataFrame:
    """Last rolling features scaled by independent 2% Gaussian noise per day."""
    last = FC.latest_rows(M.technical_features(load_market(spark, data_dir)))
    out = FC.noise_scenario(last, horizon, M.TECHNICAL_FEATURES, seed=seed)
    return out.select("series_id", "step", "date", *M.TECHNICAL_FEATURES)


def linear_drift_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """In-sample linear valuation model scored on the drift scenario, with a 1.96 sigma band."""
    rows = M.valuation_features(load_market(spark, data_dir))
    stats = M.scaling_stats(rows, M.VALUATION_FEATURES)
    train = M.apply_scaling(rows, stats, M.VALUATION_FEATURES)
    coefs = M.fit_linear(train, Z_VALUATION)
    fitted = M.linear_predict(train, coefs, Z_VALUATION)
    sigma = fitted.groupBy("series_id").agg(F.stddev_pop(F.col("target") - F.col("predicted")).alias("sigma"))
    scenario = FC.drift_scenario(FC.latest_rows(rows), horizon)
    scored = M.linear_predict(M.apply_scaling(scenario, stats, M.VALUATION_FEATURES), coefs, Z_VALUATION)
    out = FC.with_band(scored.join(sigma, "series_id"))
    return out.select("series_id", "step", "date", "predicted", "lower", "upper", "sigma")


def forecast_path(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Last actual point followed by the linear drift forecast, per series."""
    rows = M.valuation_features(load_market(spark, data_dir))
    anchors = FC.latest_rows(rows.select("series_id", "obs_date", "price")).withColumn("model", F.lit("linear"))
    fc = linear_drift_forecast(spark, data_dir, horizon).withColumn("model", F.lit("linear"))
    return FC.forecast_path(fc, anchors)


# --- tree models, in sample ----------------------------------------------------------


def decision_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully grown regression tree, in sample, per series.

    A tree grown until its leaves are pure, with exact splits, predicts for a
    training row the mean price of the rows sharing its feature values (no
    split can separate them).  That is a window average over
    (series, features), computed exactly without building the tree.
    """
    rows = M.valuation_features(load_market(spark, data_dir))
    same = Window.partitionBy("series_id", *M.VALUATION_FEATURES)
    return rows.select("series_id", "obs_date", F.col("price").alias("actual"), F.avg("price").over(same).alias("predicted"))


def _in_sample_tree_model(kind: str):
    def fit_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[Z_VALUATION].to_numpy(dtype=float)
        y = pdf["target"].to_numpy(dtype=float)
        if kind == "random_forest":
            pred = TR.predict_forest(TR.fit_forest(x, y, 100, seed=42), x)
        else:
            pred = TR.predict_boosting(TR.fit_boosting(x, y, 100, 3, 0.1), x)
        return pd.DataFrame({"series_id": pdf["series_id"], "obs_date": pdf["obs_date"], "actual": y, "predicted": pred})

    return fit_predict


def random_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree random forest (bootstrap, all features per split), in sample, per series."""
    rows = _standardized(spark, data_dir).select("series_id", "obs_date", *Z_VALUATION, "target")
    return M.spread_groups(rows).groupBy("series_id").applyInPandas(_in_sample_tree_model("random_forest"), "series_id string, obs_date date, actual double, predicted double")


def gradient_boosting_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 stages, depth 3, rate 0.1), in sample, per series."""
    rows = _standardized(spark, data_dir).select("series_id", "obs_date", *Z_VALUATION, "target")
    return M.spread_groups(rows).groupBy("series_id").applyInPandas(_in_sample_tree_model("gradient_boosting"), "series_id string, obs_date date, actual double, predicted double")


# --- per-series model comparison and forecasts --------------------------------------

VALUATION_MODELS = ["linear", "decision_tree", "random_forest", "gradient_boosting", "knn"]
TECHNICAL_MODELS = ["random_forest", "decision_tree", "knn"]
SCORED_SCHEMA = "series_id string, model string, role string, obs_date date, step int, price double, actual double, predicted double"


def _fit_models(models: list[str], features: list[str], n_trees: int = 100):
    """Per-series function: fit every model on training rows, score all rows."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["role", "obs_date", "step"], kind="stable")
        train = pdf[pdf["role"] == "train"].sort_values("obs_date", kind="stable")
        if train.empty:
            return pd.DataFrame(columns=["series_id", "model", "role", "obs_date", "step", "price", "actual", "predicted"])
        raw, target = train[features].to_numpy(dtype=float), train["target"].to_numpy(dtype=float)
        out = []
        for name, pred in predictions(models, raw, target, pdf[features].to_numpy(dtype=float), n_trees):
            out.append(
                pd.DataFrame(
                    {
                        "series_id": pdf["series_id"].to_numpy(),
                        "model": name,
                        "role": pdf["role"].to_numpy(),
                        "obs_date": pdf["obs_date"].to_numpy(),
                        "step": pdf["step"].to_numpy(),
                        "price": pdf["price"].to_numpy(dtype=float),
                        "actual": pdf["target"].to_numpy(dtype=float),
                        "predicted": pred,
                    }
                )
            )
        return pd.concat(out, ignore_index=True)

    return run


def _scored(rows: DataFrame, features: list[str], models: list[str], scenario: DataFrame | None) -> DataFrame:
    split = M.assign_split(rows)
    labelled = split.select(
        "series_id", "obs_date", *features, "target", "price",
        F.when(F.col("is_test"), F.lit("test")).otherwise(F.lit("train")).alias("role"),
        F.lit(None).cast("int").alias("step"),
    )
    if scenario is not None:
        labelled = labelled.unionByName(
            scenario.select(
                "series_id", F.col("date").alias("obs_date"), *features,
                F.lit(None).cast("double").alias("target"), F.lit(None).cast("double").alias("price"),
                F.lit("scenario").alias("role"), F.col("step").cast("int"),
            )
        )
    scored = M.spread_groups(labelled).groupBy("series_id").applyInPandas(_fit_models(models, features), SCORED_SCHEMA)
    # the fits feed several branches (sizes, metrics, residual deviation,
    # scenario rows): keep their output instead of refitting per branch
    return checkpointed(scored)


def _comparison(scored: DataFrame, actual_col, pred_col) -> DataFrame:
    sizes = scored.groupBy("series_id", "model").agg(
        F.count_if(F.col("role") == "train").cast("int").alias("n_train"),
        F.count_if(F.col("role") == "test").cast("int").alias("n_test"),
    )
    test = scored.where(F.col("role") == "test").select("series_id", "model", actual_col.alias("actual"), pred_col.alias("predicted"))
    metrics = M.regression_metrics(test).drop("n")
    out = sizes.join(metrics, ["series_id", "model"], "left")
    return M.rank_by_rmse(out, "rmse_rank").select("series_id", "model", "n_train", "n_test", "mae", "rmse", "r2", "rmse_rank")


def compare_valuation_models(market: DataFrame) -> DataFrame:
    """Five regressors of price on valuation ratios per series of ``market`` rows."""
    return _comparison(_valuation_scored(market), F.col("actual"), F.col("predicted"))


def valuation_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five regressors of price on valuation ratios per series, scored on a held-out fifth."""
    return compare_valuation_models(load_market(spark, data_dir))


def technical_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three regressors of ln(1 + price) on rolling features, scored in price units."""
    # predictions map back to price units; the delivered price is the actual
    return _comparison(_technical_scored(load_market(spark, data_dir)), F.col("price"), F.expm1("predicted"))


def _forecast(scored: DataFrame, log_space: bool) -> DataFrame:
    train = scored.where(F.col("role") == "train")
    sigma = train.groupBy("series_id", "model").agg(F.stddev_pop(F.col("actual") - F.col("predicted")).alias("sigma"))
    fc = scored.where(F.col("role") == "scenario").join(sigma, ["series_id", "model"])
    return FC.with_band(fc, log_space=log_space)


def valuation_forecast(spark: SparkSession, data_dir: str, horizon: int = 7) -> DataFrame:
    """Per series and model: price over the next H days from drifted ratios, with a sigma band."""
    return forecast_valuation(load_market(spark, data_dir), horizon)


def _valuation_scored(market: DataFrame, scenario_of=None) -> DataFrame:
    rows = M.require_min_rows(M.valuation_features(market), M.MIN_VALUATION_ROWS)
    return _scored(rows, M.VALUATION_FEATURES, VALUATION_MODELS, scenario_of and scenario_of(FC.latest_rows(rows)))


def _technical_scored(market: DataFrame, scenario_of=None) -> DataFrame:
    rows = M.technical_features(market)
    return _scored(rows, M.TECHNICAL_FEATURES, TECHNICAL_MODELS, scenario_of and scenario_of(FC.latest_rows(rows)))


def valuation_models(market: DataFrame, horizon: int = 7) -> tuple[DataFrame, DataFrame]:
    """Comparison and forecasts of the valuation models for every series of ``market`` rows, from one fit."""
    rows = M.require_min_rows(M.valuation_features(market), M.MIN_VALUATION_ROWS)
    scenario = FC.drift_scenario(FC.latest_rows(rows), horizon)
    scored = _scored(rows, M.VALUATION_FEATURES, VALUATION_MODELS, scenario)
    ahead = scenario.select("series_id", "step", "date", *M.VALUATION_FEATURES)
    forecasts = _forecast(scored, log_space=False).join(ahead, ["series_id", "step"]).select(
        "series_id", "model", "step", "date", *M.VALUATION_FEATURES, "predicted", "lower", "upper", "sigma"
    )
    return _comparison(scored, F.col("actual"), F.col("predicted")), forecasts


def forecast_valuation(market: DataFrame, horizon: int = 7) -> DataFrame:
    """Drift-scenario forecasts with bands for every series of ``market`` rows."""
    return valuation_models(market, horizon)[1]


def _noisy(horizon: int, seed: int):
    return lambda last: FC.noise_scenario(last, horizon, M.TECHNICAL_FEATURES, seed=seed)


def technical_forecast(spark: SparkSession, data_dir: str, horizon: int = 7, seed: int = 42) -> DataFrame:
    """Per series and model: price over H days from noisy rolling features, asymmetric log band."""
    out = _forecast(_technical_scored(load_market(spark, data_dir), _noisy(horizon, seed)), log_space=True)
    return out.select("series_id", "model", "step", F.col("obs_date").alias("date"), "predicted", "lower", "upper", "sigma")


def technical_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technical models per series ranked by held-out error, R^2 to four places."""
    test = _held_out(_technical_scored(load_market(spark, data_dir)), log_space=True)
    return M.leaderboard(M.regression_metrics(test), r2_digits=4)


def _held_out(scored: DataFrame, log_space: bool) -> DataFrame:
    """Predictions for test rows, in price units, beside the delivered price."""
    predicted = F.expm1("predicted") if log_space else F.col("predicted")
    test = scored.where(F.col("role") == "test")
    return test.select("series_id", "model", "obs_date", F.col("price").alias("actual"), predicted.alias("predicted"))


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the valuation and the technical models predict for the days that they were not fitted on."""
    market = load_market(spark, data_dir)
    valuation = _held_out(_valuation_scored(market), log_space=False).withColumn("family", F.lit("valuation"))
    technical = _held_out(_technical_scored(market), log_space=True).withColumn("family", F.lit("technical"))
    both = M.residuals(valuation.unionByName(technical))
    return both.select("family", "series_id", "model", "obs_date", "actual", "predicted", "residual")


def _paths(scored: DataFrame, log_space: bool) -> DataFrame:
    """Each model's forecast, led by the last row that its series was modelled on."""
    known = scored.where(F.col("role") != "scenario").groupBy("series_id", "model")
    anchors = known.agg(F.max("obs_date").alias("obs_date"), F.max_by("price", "obs_date").alias("price"))
    return FC.forecast_path(_forecast(scored, log_space).withColumn("date", F.col("obs_date")), anchors)


def model_forecast_paths(spark: SparkSession, data_dir: str, horizon: int = 7, seed: int = 42) -> DataFrame:
    """The line from the last actual price into the forecast, for every valuation and technical model."""
    market = load_market(spark, data_dir)
    valuation = _paths(_valuation_scored(market, lambda last: FC.drift_scenario(last, horizon)), log_space=False)
    technical = _paths(_technical_scored(market, _noisy(horizon, seed)), log_space=True)
    both = valuation.withColumn("family", F.lit("valuation")).unionByName(technical.withColumn("family", F.lit("technical")))
    return both.select("family", "series_id", "model", "step", "date", "predicted", "lower", "upper", "sigma")


def pooled_valuation_model_comparison(
    spark: SparkSession,
    data_dir: str,
    tree_depth: int = 20,
    forest_depth: int = 12,
    tree_bins: int = 128,
    forest_bins: int = 64,
    boosting_bins: int = 128,
) -> DataFrame:
    """One MLlib model per algorithm over all series' training rows, scored per series.

    The depths bound the single tree and the forest; MLlib allows depths up to
    30, at a far longer run.  The bins are the split points tried per feature:
    128 for the tree and for boosting, 64 for the forest.
    Features are standardized with pooled training statistics.  The nearest
    neighbours of a row come from all series and are exact.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor

    rows = M.require_min_rows(M.valuation_features(load_market(spark, data_dir)), M.MIN_VALUATION_ROWS)
    split = M.assign_split(rows)
    stats = split.agg(
        *[F.avg(F.when(~F.col("is_test"), F.col(c))).alias(f"_m_{c}") for c in M.VALUATION_FEATURES],
        *[F.stddev_pop(F.when(~F.col("is_test"), F.col(c))).alias(f"_sd_{c}") for c in M.VALUATION_FEATURES],
    )
    # one row of pooled statistics, joined on a constant key and broadcast
    scaled = split.withColumn("_k", F.lit(1)).join(F.broadcast(stats.withColumn("_k", F.lit(1))), "_k")
    scaled = scaled.withColumns(
        {
            f"z_{c}": (F.col(c) - F.col(f"_m_{c}")) / F.when(F.col(f"_sd_{c}") == 0, 1.0).otherwise(F.col(f"_sd_{c}"))
            for c in M.VALUATION_FEATURES
        }
    )
    data = VectorAssembler(inputCols=Z_VALUATION, outputCol="features").transform(scaled).select(
        "series_id", "obs_date", "is_test", "features", *Z_VALUATION, F.col("target").alias("label")
    )
    data = checkpointed(data)
    train = data.where(~F.col("is_test"))
    test = data.where(F.col("is_test"))
    estimators = {
        "linear": LinearRegression(solver="normal", regParam=0.0),
        "decision_tree": DecisionTreeRegressor(maxDepth=tree_depth, maxBins=tree_bins, seed=42),
        "random_forest": RandomForestRegressor(numTrees=100, maxDepth=forest_depth, featureSubsetStrategy="all", maxBins=forest_bins, seed=42),
        "gradient_boosting": GBTRegressor(maxIter=100, maxDepth=3, stepSize=0.1, maxBins=boosting_bins, seed=42),
    }
    near = nearest_target_mean(train.withColumn("target", F.col("label")), test, Z_VALUATION)
    preds = near.select("series_id", F.lit("knn").alias("model"), F.col("label").alias("actual"), "predicted")
    for name, est in estimators.items():
        p = est.fit(train).transform(test).select(
            "series_id", F.lit(name).alias("model"), F.col("label").alias("actual"), F.col("prediction").alias("predicted")
        )
        preds = preds.unionByName(p)
    per_series = M.regression_metrics(preds)
    overall = M.regression_metrics(preds.withColumn("series_id", F.lit("*")))
    out = per_series.unionByName(overall)
    return out.select("series_id", "model", F.col("n").cast("int").alias("n_test"), "mae", "rmse", "r2")
