"""Job reports: short summaries that are logged and persisted as small tables.

Reports go to the `growthcast` logger, one JSON object per line, and to a JSON Lines file under the
directory set by `spark.growthcast.reports`, which defaults to a location in the shared folder.
"""

import json
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from growthcast.frames import create_local_df
from growthcast.sources.filesystem import list_names, write_text
from growthcast.workspace import get_shared_folder

REPORTS_CONF_KEY = "spark.growthcast.reports"

logger = logging.getLogger("growthcast")


def _get_report_dir(spark: SparkSession, title: str) -> str:
    root = spark.conf.get(REPORTS_CONF_KEY, None)
    root = (
        root
        or f"{get_shared_folder(spark)}/growthcast/reports-{spark.sparkContext.applicationId}"
    )
    return f"{root}/{title.lower().replace(' ', '_')}"


def _write_report(spark: SparkSession, title: str, rows: list[dict]) -> None:
    lines = [json.dumps(row, default=str) for row in rows]
    for row, line in zip(rows, lines):
        logger.info("%s: %s", title, line, extra={"title": title, "report": row})
    file_name = f"{time.time_ns()}-{uuid.uuid4().hex[:8]}.json"
    write_text(spark, f"{_get_report_dir(spark, title)}/{file_name}", "\n".join(lines))


def report_values(spark: SparkSession, title: str, **values: object) -> None:
    """Report a single row. The log record exposes `title` and `report` attributes to handlers."""
    _write_report(spark, title, [values])


def report(title: str, summary_df: DataFrame) -> DataFrame:
    """Collect and report a summary. Its row count must be bounded by config, not by data volume.

    Returns the collected rows as a local DataFrame that can be reused without recomputation.
    """
    rows = summary_df.collect()
    _write_report(summary_df.sparkSession, title, [row.asDict() for row in rows])
    return create_local_df(
        summary_df.sparkSession, rows, summary_df.schema.toNullable().toDDL()
    )


def load_report(spark: SparkSession, title: str, history: bool = False) -> DataFrame:
    """Load the latest report with this title, or all of them with `history`. Raise if none exist."""
    report_dir = _get_report_dir(spark, title)
    if not (file_names := list_names(spark, report_dir)):
        raise FileNotFoundError(f"Nothing has been reported in {report_dir}")
    return spark.read.json(report_dir if history else f"{report_dir}/{max(file_names)}")
