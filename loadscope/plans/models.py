"""Model jobs over the snapshot log."""

from __future__ import annotations

from loadscope.operators import models
from loadscope.sources.tables import read_table


def burst_risk_model(spark, data_dir):
    """Feature weights of a model of high load from the session mix."""
    return models.burst_risk_model(read_table(spark, data_dir, "snapshots"))


def load_regime_clusters(spark, data_dir):
    """Every snapshot labelled calm, busy or burst."""
    return models.load_regime_clusters(read_table(spark, data_dir, "snapshots"))


def load_forecast(spark, data_dir):
    """Each host's load forecast for the next five minutes."""
    return models.load_forecast(read_table(spark, data_dir, "snapshots"))
