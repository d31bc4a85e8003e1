"""The maintained results table of submitted model scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.results import results_from_log
from ..session import job_dir
from ..sources.tables import RatingTables


def upsert_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the score log in submission order and write the results table."""
    t = RatingTables(spark, data_dir)
    path = job_dir(spark, "results", t.path("score_log")) + "/results"
    results_from_log(t.score_log()).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


UPSERT_RESULT_SQL = """
SELECT method, rmse, entry_id, (row_number() OVER (ORDER BY submitted_at, entry_id))::INT AS position
FROM (SELECT *, row_number() OVER (PARTITION BY method ORDER BY submitted_at DESC, entry_id DESC) AS rn
      FROM score_log) WHERE rn = 1
"""
