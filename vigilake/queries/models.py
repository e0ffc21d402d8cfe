"""Model-based queries that score new records against historical data and cluster their errors."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.dates import reporting_lag
from vigilake.functions.rules import is_valid
from vigilake.models.deliveries import DeliveryHabits
from vigilake.models.error_profiles import cluster_profiles, build_error_profiles
from vigilake.models.lag import LagModel
from vigilake.models.severity import SeverityModel
from vigilake.queries.sandbox import read_history
from vigilake.sources.tables import read_table


def predict_high_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new record's probability of high severity, to triage records with an invalid severity."""
    model = SeverityModel.fit(read_table(spark, data_dir, "processed_history"))
    return model.predict(_read_raw_records(spark, data_dir)).select(
        "file_id", "line_no", "high_probability"
    )


def predict_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid new record's actual reporting lag and the expected lag for its study and severity."""
    model = LagModel.fit(read_table(spark, data_dir, "processed_history"))
    predictions_df = model.predict(
        _read_raw_records(spark, data_dir).filter(is_valid())
    )
    return predictions_df.select(
        "file_id", "line_no", reporting_lag().alias("days_to_report"), "expected_days"
    )


def cluster_study_error_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group studies into five clusters by their validation error profiles."""
    return cluster_profiles(
        build_error_profiles(_read_raw_records(spark, data_dir))
    ).drop("profile")


def detect_unusual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each new file against its studies' baseline volume, rejections, severities, terms and lags."""
    return DeliveryHabits.fit(*read_history(spark, data_dir)).assess(
        _read_raw_records(spark, data_dir)
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_adverse_events")
