"""Declared schemas and readers for the stored tables of simulation output.

Raw text files are kept as line tables (``path, line_no, line``): one row per
line of a trace, log, index, grid state or model file.  Catalog tables
describe runs, grids and materials.  Every reader declares its schema, so no
scan infers types and Parquet prunes columns and pushes filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "trace_lines": LINES,
    "log_index": LINES,
    "log_lines": LINES,
    "val_lines": LINES,
    "model_lines": LINES,
    "test_run_lines": LINES,
    "grid_specs": T.StructType(
        [
            T.StructField("grid_id", T.StringType()),
            T.StructField("n_rows", T.IntegerType()),
            T.StructField("n_cols", T.IntegerType()),
            T.StructField("default_mu", T.DoubleType()),
            T.StructField("intensity", T.DoubleType()),
        ]
    ),
    "obstacles": T.StructType(
        [
            T.StructField("grid_id", T.StringType()),
            T.StructField("row", T.IntegerType()),
            T.StructField("col", T.IntegerType()),
            T.StructField("material", T.StringType()),
            T.StructField("mu", T.DoubleType()),
        ]
    ),
    "materials": T.StructType(
        [
            T.StructField("material", T.StringType()),
            T.StructField("mu", T.DoubleType()),
        ]
    ),
    "sim_runs": T.StructType(
        [
            T.StructField("run_id", T.StringType()),
            T.StructField("kind", T.StringType()),
            T.StructField("model_path", T.StringType()),
            T.StructField("trace_path", T.StringType()),
            T.StructField("log_index_path", T.StringType()),
            T.StructField("grid_id", T.StringType()),
            T.StructField("agents", T.IntegerType()),
            T.StructField("mean_gap_s", T.DoubleType()),
            T.StructField("mean_service_s", T.DoubleType()),
            T.StructField("report_period_s", T.DoubleType()),
            T.StructField("link_delay_s", T.DoubleType()),
            T.StructField("submitted_at", T.TimestampType()),
        ]
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table, ``<data_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"
