"""Models of load: burst risk, load regimes and short-term load forecasts.

Features come from the snapshot log with ordinary aggregations and joins;
training runs in MLlib, so it is distributed like any other Spark job.
Quality is measured on a held-out part of the data, and the reported model
is the one that was measured, so each model is trained once.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadscope.functions.time import epoch_floor
from loadscope.operators.snapshots import distinct_snapshots
from loadscope.session import stored

SEED = 7
# Held-out data is whole stretches of this many seconds, so that neighbouring samples are never on both sides.
HOLD_OUT_SECONDS = 120


def held_out(df: DataFrame, time: str, fraction: float) -> tuple[DataFrame, DataFrame]:
    """Training and test rows, split by a hash of the stretch of time that ``time`` falls into."""
    draw = F.pmod(F.xxhash64(F.floor(F.unix_timestamp(time) / HOLD_OUT_SECONDS)), F.lit(1000))
    return df.where(draw >= 1000 * fraction), df.where(draw < 1000 * fraction)


def session_mix(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshots with ``tokens``: one ``app=`` and one ``wait=`` token per session."""
    snaps = distinct_snapshots(
        snapshots, "load_avg_1m", "active_query_count",
        F.col("queries.application_name").alias("_apps"), F.col("queries.wait_event_type").alias("_waits"),
    )
    tokens = F.concat(
        F.transform("_apps", lambda a: F.concat(F.lit("app="), F.coalesce(a, F.lit("(none)")))),
        F.transform("_waits", lambda w: F.concat(F.lit("wait="), F.coalesce(w, F.lit("(none)")))),
    )
    return snaps.select("source", "hostname", "timestamp", "load_avg_1m", "active_query_count",
                        tokens.alias("tokens"), "_waits")


def burst_risk_model(snapshots: DataFrame, threshold: float = 30.0, test_fraction: float = 0.2) -> DataFrame:
    """Logistic model of P(load > threshold) from per-application and per-wait-type session counts.

    Returns one row per feature with its weight (log-odds per session), the
    intercept, and the held-out area under the ROC curve.
    """
    label = (F.col("load_avg_1m") > F.lit(float(threshold))).cast("double").alias("label")
    data = session_mix(snapshots).select("timestamp", "tokens", label)
    names = data.select(F.explode("tokens")).distinct().count()
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="features", vocabSize=max(1, names), minDF=1.0)
    logistic = LogisticRegression(maxIter=100, regParam=0.01, elasticNetParam=0.0)
    pipeline = Pipeline(stages=[vectorizer, logistic])
    train, test = held_out(data, "timestamp", test_fraction)
    # The reported weights are those of the model the held-out score belongs
    # to; a refit on all snapshots would double the training passes.
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    vocabulary = model.stages[0].vocabulary
    weights = model.stages[1].coefficients.toArray().tolist()
    spark = snapshots.sparkSession
    rows = [(term.split("=", 1)[0], term.split("=", 1)[1], float(w)) for term, w in zip(vocabulary, weights)]
    rows.append(("intercept", None, float(model.stages[1].intercept)))
    out = spark.createDataFrame(rows, "feature_kind string, feature string, weight double")
    kinds = {"app": "application", "wait": "wait_event_type", "intercept": "intercept"}
    kind_map = F.create_map(*[F.lit(x) for kv in kinds.items() for x in kv])
    return out.select(
        kind_map[F.col("feature_kind")].alias("feature_kind"), "feature", "weight",
        F.exp("weight").alias("odds_ratio"), F.lit(float(auc)).alias("held_out_auc"),
    )


REGIMES = ["calm", "busy", "burst"]


def load_regime_clusters(snapshots: DataFrame, k: int = 3) -> DataFrame:
    """Labels every snapshot with a regime found by k-means on load and session mix.

    Load and session count are scaled by the host's own mean and spread, so
    hosts with different normal levels share regimes; the lock-wait and
    CPU shares describe the mix.  Clusters are named by mean load, lowest
    first ('calm', 'busy', 'burst' for three).
    """
    snaps = distinct_snapshots(snapshots, "load_avg_1m", "active_query_count",
                               F.col("queries.wait_event_type").alias("_waits"))
    per_host = snaps.groupBy("hostname").agg(
        F.avg("load_avg_1m").alias("_ml"), F.stddev_pop("load_avg_1m").alias("_sl"),
        F.avg("active_query_count").alias("_mq"), F.stddev_pop("active_query_count").alias("_sq"),
    )
    per_host = stored(per_host, "host-levels")
    n = F.greatest(F.size("_waits"), F.lit(1))
    feats = snaps.join(per_host, "hostname").select(
        "source", "hostname", "timestamp", "load_avg_1m", "active_query_count",
        ((F.col("load_avg_1m") - F.col("_ml")) / F.when(F.col("_sl") > 0, F.col("_sl")).otherwise(1.0)).alias("load_z"),
        ((F.col("active_query_count") - F.col("_mq")) / F.when(F.col("_sq") > 0, F.col("_sq")).otherwise(1.0)).alias("count_z"),
        (F.size(F.filter("_waits", lambda w: w == "Lock")) / n).alias("lock_share"),
        (F.size(F.filter("_waits", lambda w: w == "CPU")) / n).alias("cpu_share"),
    )
    assembler = VectorAssembler(inputCols=["load_z", "count_z", "lock_share", "cpu_share"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    labelled = model.transform(feats)
    centers = model.stages[2].clusterCenters()
    order = sorted(range(len(centers)), key=lambda i: centers[i][0])
    names = REGIMES if k == len(REGIMES) else [f"regime_{r}" for r in range(k)]
    regime_of = F.create_map(*[x for rank, cid in enumerate(order) for x in (F.lit(cid), F.lit(names[rank]))])
    return labelled.select(
        "source", "hostname", "timestamp", "load_avg_1m", "active_query_count",
        F.col("cluster").cast("int").alias("cluster"), regime_of[F.col("cluster")].alias("regime"),
    )


HORIZONS = [1, 2, 3, 4, 5]
LAGS = [1, 5]


def minute_profile(snapshots: DataFrame) -> DataFrame:
    """Per host and minute: mean load, mean sessions and the share of sessions waiting on locks."""
    snaps = distinct_snapshots(snapshots, "load_avg_1m", "active_query_count",
                               F.col("queries.wait_event_type").alias("_waits"))
    locks = F.size(F.filter("_waits", lambda w: w == "Lock"))
    return snaps.groupBy("source", "hostname", epoch_floor("timestamp", 60).alias("minute")).agg(
        F.avg("load_avg_1m").alias("load"),
        F.avg("active_query_count").alias("sessions"),
        (F.sum(locks) / F.greatest(F.sum("active_query_count"), F.lit(1))).alias("lock_share"),
    )


def _shifted(minutes: DataFrame, value: str, by_minutes: int, name: str) -> DataFrame:
    return minutes.select("hostname", (F.col("minute") + F.make_dt_interval(mins=F.lit(by_minutes))).alias("minute"),
                          F.col(value).alias(name))


def forecast_features(minutes: DataFrame) -> DataFrame:
    """Each host-minute with lagged loads, joined on shifted minutes instead of a per-host window."""
    feats = minutes
    for lag in LAGS:
        feats = feats.join(_shifted(minutes, "load", lag, f"load_lag{lag}"), ["hostname", "minute"], "left")
    for lag in LAGS:
        feats = feats.withColumn(f"load_lag{lag}", F.coalesce(f"load_lag{lag}", "load"))
    return feats


def load_forecast(snapshots: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Forecasts each host's one-minute load for the five minutes after its latest minute.

    A linear model over the current and lagged minute loads, sessions, lock
    share and the horizon is trained on host-minutes with a known future;
    its error on the held-out rest is reported beside that of carrying the
    current load forward.
    """
    minutes = minute_profile(snapshots)
    feats = forecast_features(minutes)
    horizon = F.explode(F.array(*[F.lit(int(h)) for h in HORIZONS])).alias("horizon_min")
    expanded = feats.select("*", horizon)
    futures = minutes.select("hostname", F.col("minute").alias("target_minute"), F.col("load").alias("label"))
    target = F.col("minute") + F.make_dt_interval(mins=F.col("horizon_min"))
    training = expanded.withColumn("target_minute", target).join(futures, ["hostname", "target_minute"])
    inputs = ["load", *[f"load_lag{lag}" for lag in LAGS], "sessions", "lock_share", "horizon_min"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    regression = LinearRegression(maxIter=50, regParam=0.01, labelCol="label")
    pipeline = Pipeline(stages=[assembler, regression])
    train, test = held_out(training, "target_minute", test_fraction)
    model = pipeline.fit(train)
    scored = model.transform(test)
    rmse = RegressionEvaluator(metricName="rmse", labelCol="label").evaluate(scored)
    persistence = RegressionEvaluator(metricName="rmse", labelCol="label", predictionCol="load").evaluate(scored)
    latest = feats.groupBy("hostname").agg(F.max("minute").alias("minute"))
    now = feats.join(latest, ["hostname", "minute"]).select("*", horizon)
    predicted = model.transform(now)
    return predicted.select(
        "source", "hostname", F.col("minute").alias("as_of_minute"), "horizon_min",
        (F.col("minute") + F.make_dt_interval(mins=F.col("horizon_min"))).alias("forecast_minute"),
        F.col("prediction").alias("forecast_load"),
        F.lit(float(rmse)).alias("held_out_rmse"), F.lit(float(persistence)).alias("persistence_rmse"),
    )
