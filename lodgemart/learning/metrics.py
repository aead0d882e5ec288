"""Reporting of model evaluation metrics on held-out data."""

import logging

from lodgemart.operators.frames import create_local_df
from lodgemart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def report_metrics(warehouse: Warehouse, model: str, **metrics: float | None) -> None:
    """Log a model's metrics and write them to the table ``<model>_metrics``."""
    log.info(
        "%s: %s", model, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    rows = [
        (name, None if value is None else float(value))
        for name, value in metrics.items()
    ]
    metrics_df = create_local_df(warehouse.spark, rows, "metric string, value double")
    warehouse.replace(f"{model}_metrics", metrics_df.coalesce(1))
