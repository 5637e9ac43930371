"""Source readiness checks that run before a load."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, lit

from tillhouse.operators.frames import union_tagged
from tillhouse.schemas import ID_COLUMN, TIMESTAMP
from tillhouse.sources.inputs import read_raw

log = logging.getLogger(__name__)


def should_load(
    sources: Mapping[str, DataFrame], rule: Callable[[Iterable[bool]], bool] = all
) -> bool:
    """Return whether the load should run. By default, every source must be non-empty.

    An empty source should skip the load rather than fail it. Reads at most one row per source.
    """
    has_rows = {name: not df.isEmpty() for name, df in sources.items()}
    if empty_sources := [name for name, non_empty in has_rows.items() if not non_empty]:
        log.warning("no rows in %s", ", ".join(empty_sources))
    return rule(has_rows.values())


def load_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each source's row count, duplicate count, and ID and timestamp ranges.

    Callers should skip the load unless ``all_ready`` is true.
    """

    def compute_metrics(name: str, df: DataFrame) -> DataFrame:
        modified_at = (
            col("modified_at")
            if "modified_at" in df.columns
            else lit(None).cast(TIMESTAMP)
        )
        n_rows = coalesce(F.sum("n_copies"), lit(0))
        distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("n_copies"))
        return distinct_rows.agg(
            n_rows.alias("n_rows"),
            (n_rows - count("*")).alias("n_repeats"),
            F.min(ID_COLUMN[name]).alias("min_id"),
            F.max(ID_COLUMN[name]).alias("max_id"),
            F.min(modified_at).alias("min_modified_at"),
            F.max(modified_at).alias("max_modified_at"),
            (n_rows > 0).alias("has_rows"),
        )

    sources = read_raw(spark, source_dir).by_name()
    source_metrics = union_tagged(
        {name: compute_metrics(name, df) for name, df in sources.items()}, "table_name"
    )
    return source_metrics.withColumn(
        "all_ready", bool_and("has_rows").over(Window.partitionBy())
    )
