"""Declared schemas of the inputs and of the four stored tables."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(*base_schemas: StructType, **types: DataType) -> StructType:
    """Build a schema from the base schemas' fields, followed by the given nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in types.items()]
    )


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


EVENT_SCHEMA = columns(
    message_from=LONG,
    message_to=LONG,
    message_ts=TEXT,
    reaction_from=LONG,
    user=LONG,
    subscription_channel=LONG,
    datetime=TEXT,
    message=TEXT,
)
_RECORD_SCHEMA = columns(
    event_id=LONG, event=EVENT_SCHEMA, event_type=TEXT, lat=DOUBLE, lon=DOUBLE
)

STAGE_SCHEMA = columns(_RECORD_SCHEMA, date=DATE)
GAZETTEER_SCHEMA = columns(id=LONG, city=TEXT, lat=DOUBLE, lng=DOUBLE, timezone=TEXT)
CAMPAIGNS_SCHEMA = columns(
    campaign_id=LONG,
    title=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    radius_km=DOUBLE,
    start_date=DATE,
    end_date=DATE,
)

EVENTS_CITY_SCHEMA = columns(
    _RECORD_SCHEMA, dist=DOUBLE, city=TEXT, timezone=TEXT, date=DATE
)
DM_USER_SCHEMA = columns(
    user_id=LONG,
    act_city=TEXT,
    home_city=TEXT,
    travel_count=LONG,
    travel_array=ArrayType(TEXT),
    local_time=TIME,
)
DM_REGION_SCHEMA = columns(
    month=DATE,
    week=DATE,
    region_id=TEXT,
    week_message=LONG,
    week_reaction=LONG,
    week_subscription=LONG,
    week_user=LONG,
    month_message=LONG,
    month_reaction=LONG,
    month_subscription=LONG,
    month_user=LONG,
)
DM_REC_SYS_SCHEMA = columns(
    user_left=LONG,
    user_right=LONG,
    processed_dttm=TimestampType(),
    zone_id=TEXT,
    local_time=TIME,
)
