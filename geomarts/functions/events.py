"""Column expressions for the actor, timestamp and recipient fields of staged events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The event types that the marts count.
EVENT_TYPES = ("message", "reaction", "subscription")

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"


def actor_id() -> Column:
    """Return the id of the user who wrote, reacted or subscribed, regardless of `event_type`."""
    return F.coalesce("event.message_from", "event.reaction_from", "event.user")


def parse_time(text: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss[.ffffff]` as a UTC `timestamp_ntz`; null for any other input."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def event_time() -> Column:
    """Return the event timestamp. A malformed `datetime` does not fall back to `message_ts`."""
    return parse_time(F.coalesce("event.datetime", "event.message_ts"))


def with_actor_and_time(events: DataFrame) -> DataFrame:
    """Set `user_id` to the actor and add the event time as `ts`; either may be null."""
    # Unlike a projection, a generator stops a downstream filter on `ts` from repeating the parse.
    parsed_ts = F.explode_outer(F.array(event_time()))
    return events.withColumn("user_id", actor_id()).withColumn("ts", parsed_ts)


def message_time() -> Column:
    """Return the time the message was sent, using only `message_ts`."""
    return parse_time(F.col("event.message_ts"))


def is_direct_message() -> Column:
    """Check whether the event has a sender and a different recipient."""
    return F.col("event.message_from") != F.col("event.message_to")


def count_event_type(event_type: str) -> Column:
    """Return an aggregate that counts the rows with exactly this `event_type`."""
    return F.count_if(F.col("event_type") == event_type)
