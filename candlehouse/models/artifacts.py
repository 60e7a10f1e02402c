"""Training run artifacts: the fitted model and its evaluation metrics."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from candlehouse.layouts import Layout
from candlehouse.sources.table import Table

METRICS = Layout(
    "metrics",
    {"metric": "string", "model": "double", "baseline": "double", "examples": "bigint"},
)


def save_and_reload(model: PipelineModel, folder: str) -> PipelineModel:
    """Save `model` in a new run's `folder` and reload it, so that scoring uses exactly the persisted model."""
    model.save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def write_metrics(metrics: DataFrame, folder: str) -> None:
    """Write one row per metric, with the model and baseline values on held-out examples."""
    Table(metrics.sparkSession, folder, METRICS).replace(metrics)
