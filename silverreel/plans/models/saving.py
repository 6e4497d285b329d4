"""Persistence helpers for trained models and their evaluation metrics."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from silverreel.sources.tables import publish_parquet

log = logging.getLogger(__name__)

# Models are trained on films released before this date and tested on those released on or after it.
TEST_START_DATE = "2010-01-01"


def new_model_path(name: str, out_dir: str) -> str:
    """Return a unique directory path for a model, alongside those of previous runs."""
    return f"{out_dir}/{name}_models/{uuid.uuid4().hex}"


def report_quality(
    metrics: DataFrame, name: str, out_dir: str, model_path: str | None = None
) -> None:
    """Publish and log a single row of evaluation metrics as ``<name>_quality``, with ``model_path`` if given."""
    if model_path:
        metrics = metrics.withColumn("model_path", lit(model_path))
    log.info(
        "%s on held-out films: %s",
        name,
        publish_parquet(metrics, f"{name}_quality", out_dir).first().asDict(),
    )
