"""Log a job's summary metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

logger = logging.getLogger("tastegrid.report")


def report(title: str, metrics: DataFrame) -> list[Row]:
    """Collect, log and return an aggregate. Its row count must be small and bounded, such as one row per split."""
    rows = metrics.collect()
    for row in rows:
        logger.info(
            "%s: %s",
            title,
            ", ".join(f"{name}={value}" for name, value in row.asDict().items()),
        )
    return rows
