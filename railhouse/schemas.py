"""The shapes of the train feed: its JSON message, its log and the three zones.

All times are UTC and stored without a zone, so no result depends on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from railhouse.layout import MessageLayout, record

TEXT, FLAG = StringType(), BooleanType()
INTEGER = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()

# The fields of one train as the feed spells them.
TRAIN_JSON = record(
    trainNumber=LONG,
    departureDate=TEXT,
    operatorUICCode=LONG,
    operatorShortCode=TEXT,
    trainType=TEXT,
    trainCategory=TEXT,
    commuterLineID=TEXT,
    runningCurrently=FLAG,
    cancelled=FLAG,
    version=LONG,
    timetableType=TEXT,
    timetableAcceptanceDate=TEXT,
    timeTableRows=ArrayType(
        record(
            stationShortCode=TEXT,
            stationUICCode=LONG,
            countryCode=TEXT,
            type=TEXT,
            trainStopping=FLAG,
            commercialStop=FLAG,
            commercialTrack=TEXT,
            cancelled=FLAG,
            scheduledTime=TEXT,
            liveEstimateTime=TEXT,
            estimateSource=TEXT,
            actualTime=TEXT,
            differenceInMinutes=LONG,
            causes=ArrayType(
                record(
                    categoryCode=TEXT,
                    detailedCategoryCode=TEXT,
                    categoryCodeId=LONG,
                    detailedCategoryCodeId=LONG,
                )
            ),
            trainReady=record(source=TEXT, accepted=FLAG, timestamp=TEXT),
        )
    ),
)
TIMETABLE_FIELD = "timeTableRows"

# Fields whose name in snake case would be unclear, or would clash, in a flat row.
COLUMN_NAMES = {
    "cancelled": "train_cancelled",
    "version": "train_version",
    "timeTableRows.type": "row_type",
    "timeTableRows.trainReady.source": "ready_source",
    "timeTableRows.trainReady.timestamp": "ready_timestamp",
}

TRAIN_MESSAGE = MessageLayout.of(TRAIN_JSON, TIMETABLE_FIELD, COLUMN_NAMES)
TIMETABLE = TRAIN_MESSAGE.array_column
TRAIN_FIELDS = tuple(TRAIN_MESSAGE.parent_columns)
STOP_FIELDS = tuple(TRAIN_MESSAGE.element_schema.names)

ARRIVAL, DEPARTURE = "ARRIVAL", "DEPARTURE"

# One train on one day.
RUN = ("train_number", "departure_date")
# What identifies an arrival or a departure, in the order in which it is hashed.
NATURAL_KEY = ("train_number", "station_short_code", "scheduled_time", "row_type")
STOP_ID = "train_travel_id"
# The day under which a stop is stored. It follows from the id.
KEY_DAY = "key_day"

LOG_POSITION = ("msg_partition", "msg_offset")
# Of two messages, or two stop rows, the greater in these columns is the later.
MESSAGE_ORDER = ("message_timestamp", *LOG_POSITION)
LOG_ORDER = (*MESSAGE_ORDER, "row_index")

# The texts that the standard zone stores as typed values. Other times stay text.
CONVERTED_FIELDS = {
    "departure_date": DATE,
    "scheduled_time": TIME,
    "live_estimate_time": TIME,
    "actual_time": TIME,
}

RESPONSES = record(
    fetch_id=LONG, fetched_at=TIME, http_status=INTEGER, response_body=TEXT
)

LOG = record(
    msg_offset=LONG,
    msg_partition=INTEGER,
    topic=TEXT,
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    message_timestamp=TIME,
    timestamp_type=INTEGER,
)

# A Parquet log of published responses also says where each message came from.
PUBLISHED_LOG = StructType([*LOG, *record(fetch_id=LONG, element_index=INTEGER)])

MESSAGES = record(
    msg_partition=INTEGER, msg_offset=LONG, message_timestamp=TIME, json_value=TEXT
)

LANDING = record(message_timestamp=TIME, json_value=TEXT)

_FLAT_FIELDS = {
    **{name: TRAIN_MESSAGE.column_schema[name].dataType for name in TRAIN_FIELDS},
    "message_timestamp": TIME,
    **{name: TRAIN_MESSAGE.element_schema[name].dataType for name in STOP_FIELDS},
}

STOP_ROWS = record(
    msg_partition=INTEGER, msg_offset=LONG, row_index=INTEGER, **_FLAT_FIELDS
)

STANDARD = record(train_travel_id=TEXT, **(_FLAT_FIELDS | CONVERTED_FIELDS))

# Stored with each standard row for the sake of later merges; readers do not see them.
MERGE_COLUMNS = record(key_day=DATE, msg_partition=INTEGER, msg_offset=LONG)
STORED_STANDARD = StructType([*STANDARD, *MERGE_COLUMNS])

QUALITY = record(
    data_quality_generation_time=TIME,
    total_train_travel_records=LONG,
    missing_values=MapType(TEXT, LONG),
    duplicate_records=LONG,
    anomalies=MapType(TEXT, LONG),
)
