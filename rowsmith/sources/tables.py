"""Readers for the raw tables, each with the schema the jobs rely on.

Every reader takes the table's path. Reading with an explicit schema avoids an inference scan,
and selecting only the needed columns lets the Parquet scan prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()


def _schema(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ACCESS_LOG = _schema([("log_file", S), ("line_no", L), ("line", S)])

TICKET_COLUMNS = (
    "plate_id registration_state plate_type issue_date violation_code vehicle_body_type "
    "vehicle_make issuing_agency street_code1 street_code2 street_code3 "
    "vehicle_expiration_date violation_location violation_precinct issuer_precinct "
    "issuer_code issuer_command issuer_squad violation_time time_first_observed "
    "violation_county violation_in_front_of_or_opposite house_number street_name "
    "intersecting_street date_first_observed law_section sub_division violation_legal_code "
    "days_parking_in_effect from_hours_in_effect to_hours_in_effect vehicle_color "
    "unregistered_vehicle vehicle_year meter_number feet_from_curb violation_post_code "
    "violation_description no_standing_or_stopping_violation hydrant_violation "
    "double_parking_violation"
).split()
# 43 columns: the ticket number, then 42 text fields in source order.
PARKING_TICKETS = _schema([("summons_number", L)] + [(c, S) for c in TICKET_COLUMNS])

FINE_CODES = _schema([("code", S), ("label", S), ("fine", S)])

CLICK_EVENTS = _schema(
    [("event_id", L)]
    + [(c, S) for c in (
        "user_id timestamp session_id event_type product_id category price device_type "
        "traffic_source"
    ).split()]
)

FLAGS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
COMMENTS_TRAIN = _schema([("id", S), ("comment_text", S)] + [(f, I) for f in FLAGS])
COMMENTS_TEST = _schema([("id", S), ("comment_text", S)])
COMMENT_TEST_LABELS = _schema([("id", S)] + [(f, I) for f in FLAGS])

HEART_COLUMNS = (
    "male age education current_smoker cigs_per_day bp_meds prevalent_stroke prevalent_hyp "
    "diabetes tot_chol sys_bp dia_bp bmi heart_rate glucose ten_year_chd"
).split()
HEART_STUDY = _schema([("patient_id", L)] + [(c, S) for c in HEART_COLUMNS])

CENSUS_COLUMNS = (
    "age workclass fnlwgt education education_num marital_status occupation relationship "
    "race sex capital_gain capital_loss hours_per_week native_country income"
).split()
CENSUS = _schema([("record_id", L)] + [(c, S) for c in CENSUS_COLUMNS])

SCHEMAS: dict[str, T.StructType] = {
    "access_log": ACCESS_LOG,
    "parking_tickets": PARKING_TICKETS,
    "fine_codes": FINE_CODES,
    "click_events": CLICK_EVENTS,
    "comments_train": COMMENTS_TRAIN,
    "comments_test": COMMENTS_TEST,
    "comment_test_labels": COMMENT_TEST_LABELS,
    "heart_study": HEART_STUDY,
    "census_train": CENSUS,
    "census_test": CENSUS,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table, with an explicit schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables from a folder of Parquet tables, by name."""
    return read_parquet(spark, table_path(base_dir, name), SCHEMAS.get(name))
