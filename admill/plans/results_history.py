"""All stored check results as one typed table, whatever columns and number types their files have."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admill.sinks.tables import cast_to
from admill.sources.results import qualified, read_check_results

HISTORY_DDL = (
    "channel string, run_date date, check string, check_level string, constraint string, metric double, "
    "constraint_status string, constraint_message string, metric_version int"
)


def gather_results_history(spark: SparkSession, store: str, root: str, target: str) -> DataFrame:
    """Writes the results below ``store/root`` to ``target`` and returns them; ``result_key`` is a file's path below ``store``."""
    base = qualified(spark, store).rstrip("/") + "/"
    results = read_check_results(spark, f"{base}{root}", None, HISTORY_DDL)
    key = F.substring("result_key", len(base) + 1, 1 << 30)
    typed = cast_to(results.withColumn("result_key", key), f"result_key string, {HISTORY_DDL}")
    typed.write.mode("overwrite").parquet(target)
    return spark.read.schema(typed.schema).parquet(target)
