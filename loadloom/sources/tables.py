"""Long-format input tables, each stored as a ``<name>.parquet`` file or directory under the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadloom.columns import TS, ZONE
from loadloom.functions.numeric import all_not_null_sql, quoted

# The columns that the library reads from each table.
SCHEMAS = {
    "load_readings": "zone_id bigint, utc_timestamp timestamp_ntz, load_actual double, received_at timestamp_ntz",
    "weather_readings": (
        "zone_id bigint, utc_timestamp timestamp_ntz, temperature double, radi_direct double, radi_diffuse double"
    ),
    "load_corrections": (
        "correction_id bigint, zone_id bigint, utc_timestamp timestamp_ntz, load_actual double, "
        "issued_at timestamp_ntz, reason string"
    ),
    "load_forecasts": "zone_id bigint, issued_at timestamp_ntz, utc_timestamp timestamp_ntz, load_forecast double",
    "grid_zones": "zone_id bigint, country string",
    "holiday_calendar": "country string, holiday_date date",
    "gap_masks": "mask_id bigint, zone_id bigint, start_ts timestamp_ntz, gap_size int",
    "model_runs": (
        "run_id bigint, experiment_name string, zone_id bigint, started_at timestamp_ntz, run_status string, "
        "params struct<max_depth: int, learning_rate: double, n_estimators: int, subsample: double>, "
        "mae double, mape double, importances array<struct<feature: string, importance: bigint>>"
    ),
}


def normalize_nulls(df: DataFrame) -> DataFrame:
    """Convert NaN to NULL and drop rows with a NULL zone or timestamp.

    Without the explicit filter, joins would infer it for only some branches of a plan, and branches that
    differ cannot reuse the same scan and shuffle.
    """
    valid_df = df.filter(
        all_not_null_sql(name for name in (*ZONE, TS) if name in df.columns)
    )
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    return valid_df.withColumns(
        {name: expr(f"nanvl({quoted(name)}, NULL)") for name in double_cols}
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, normalizing missing values to NULL."""
    return normalize_nulls(
        spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
    )
