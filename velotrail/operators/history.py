"""Training history tables: route-time metric runs and power-model search trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotrail.sources.tables import nan_as_null

# In stored route-time metrics the ``mae_*`` pair holds root mean squared error.
RMSE_RENAMES = {"mae_mean": "rmse_mean", "mae_std": "rmse_std"}
RUN_COLUMNS = ("model", "r2_score_mean", "r2_score_std", "mse_mean", "mse_std", "rmse_mean", "rmse_std", "timestamp")


def latest_run(runs: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Rows of the newest run: those whose ``time_col`` equals the table's greatest value.

    The greatest value is a one-row aggregate, so the semi join broadcasts exactly one row.
    """
    newest = runs.agg(F.max(time_col).alias("__newest"))
    return runs.join(F.broadcast(newest), F.col(time_col) == F.col("__newest"), "left_semi")


def with_rmse_names(runs: DataFrame) -> DataFrame:
    return runs.withColumnsRenamed(RMSE_RENAMES)


def best_models(runs: DataFrame, score: str = "r2_score_mean") -> DataFrame:
    """Rows of the newest run with the greatest non-null ``score``; ties are all kept."""
    scored = latest_run(runs).filter(F.col(score).isNotNull())
    top = scored.agg(F.max(score).alias("__top"))
    return scored.join(F.broadcast(top), F.col(score) == F.col("__top"), "left_semi")


TRIAL_PARAMS = ("learning_rate", "sequence_length", "lstm_units", "dense_units", "dropout", "l2_reg",
                "augmentation_methods", "scaler_type")


def trial_losses(trials: DataFrame) -> DataFrame:
    """Per completed trial: its lowest validation loss over epochs (NULL and NaN ignored) and its parameters."""
    done = trials.filter(F.col("state") == "COMPLETE")
    return done.groupBy("trial").agg(
        F.min(nan_as_null(F.col("val_loss"))).alias("val_loss"),
        *[F.first(p).alias(p) for p in TRIAL_PARAMS],
    ).filter(F.col("val_loss").isNotNull())


def best_trial(trials: DataFrame) -> DataFrame:
    """The completed trial with the lowest loss, ties to the smallest trial number; no row if none."""
    return trial_losses(trials).orderBy("val_loss", "trial").limit(1).select("trial", "val_loss", *TRIAL_PARAMS)
