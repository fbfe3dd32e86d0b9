"""Models learn something real: held-out quality beats chance and naive baselines."""

from loadscope.plans import models


def test_burst_risk_model(spark, data_root):
    rows = models.burst_risk_model(spark, f"{data_root}/sf0.01").collect()
    kinds = {r.feature_kind for r in rows}
    assert {"application", "wait_event_type", "intercept"} <= kinds
    assert rows[0].held_out_auc > 0.8


def test_load_regimes_are_ordered_by_load(spark, data_root):
    df = models.load_regime_clusters(spark, f"{data_root}/sf0.01")
    means = {r.regime: r.m for r in df.groupBy("regime").agg({"load_avg_1m": "avg"}).withColumnRenamed(
        "avg(load_avg_1m)", "m").collect()}
    assert set(means) == {"calm", "busy", "burst"}
    assert means["burst"] > means["calm"]


def test_load_forecast(spark, data_root):
    rows = models.load_forecast(spark, f"{data_root}/sf0.01").collect()
    assert sorted({r.horizon_min for r in rows}) == [1, 2, 3, 4, 5]
    assert all(r.forecast_load == r.forecast_load for r in rows)
    assert rows[0].held_out_rmse < rows[0].persistence_rmse
