"""Narrow secondary indexes on `events_city`, used to find the rows an incremental batch affects.

They live in a hidden subdirectory of the table and are replaced along with it. Index rows are
append-only and written before the events themselves, and duplicate or stale rows are harmless, so
an interrupted merge needs no rollback.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geomarts.functions.events import actor_id, is_direct_message
from geomarts.sources.schemas import DATE, DOUBLE, EVENT_SCHEMA, LONG, TEXT, columns
from geomarts.sources.tables import Table

_HEADER_SCHEMA = StructType(
    [field for field in EVENT_SCHEMA if field.name != "message"]
)
_ACTOR_INDEX_SCHEMA = columns(
    user_id=LONG,
    event_id=LONG,
    event=columns(_HEADER_SCHEMA, message=LONG),
    event_type=TEXT,
    **dict.fromkeys(("lat", "lon", "dist"), DOUBLE),
    city=TEXT,
    timezone=TEXT,
    date=DATE,
)


def header_hash() -> Column:
    """Hash the event header, so duplicates match without the message body being read."""
    return F.xxhash64(*(f"event.{name}" for name in _HEADER_SCHEMA.names)).alias("hash")


def event_payload_date() -> Column:
    """Return the date in the event payload, if any. It is the same for all duplicates."""
    return F.substring(
        F.coalesce("event.datetime", "event.message_ts"), 1, 10
    ).try_cast("date")


class EventIndexes:
    """The three secondary indexes of an `events_city` table.

    `misfiled` locates the few events whose partition date differs from their payload date.
    `by_actor` stores the events by user, with the message body replaced by its hash. `senders`
    maps each user to those who have sent them a direct message.
    """

    def __init__(self, events: Table):
        def make_index(name: str, schema: StructType, **layout) -> Table:
            return Table(
                events.spark, f"{events.path}/_state/{name}", schema, (), **layout
            )

        self._events = events
        self.misfiled = make_index("misfiled", columns(hash=LONG, date=DATE))
        self.by_actor = make_index("by_actor", _ACTOR_INDEX_SCHEMA, by_user=True)
        self.senders = make_index(
            "senders", columns(user_id=LONG, sender=LONG), by_user=True
        )

    def _entries(self, events: DataFrame) -> list[tuple[Table, DataFrame]]:
        date_mismatches = events.filter(
            ~F.col("date").eqNullSafe(event_payload_date())
        ).select(header_hash(), "date")
        with_hashed_body = F.col("event").withField(
            "message", F.xxhash64("event.message")
        )
        actor_events = events.withColumns(
            {"user_id": actor_id(), "event": with_hashed_body}
        )
        received = events.filter(is_direct_message()).selectExpr(
            "event.message_to AS user_id", "event.message_from AS sender"
        )
        return [
            (self.misfiled, date_mismatches.distinct()),
            (self.by_actor, actor_events.dropna(subset="user_id")),
            (self.senders, received.distinct()),
        ]

    def write(self, events: DataFrame, about: int | None = None) -> None:
        """Overwrite the indexes with the entries for `events`.

        Passing an estimated row count as `about` avoids a shuffle, at the cost of more files.
        """
        for table, entries in self._entries(events):
            table.write(entries, about)

    def append(self, events: DataFrame, about: int | None = None) -> None:
        for table, entries in self._entries(events):
            table.append(entries, about)

    def build(self) -> None:
        """Rebuild the indexes from the stored events."""
        events = self._events.read()
        self.write(events, about=events.count())

    def ensure(self) -> "EventIndexes":
        """Build the indexes from the stored events if any is missing or invalidated."""
        if not all(
            table.is_complete()
            for table in (self.misfiled, self.by_actor, self.senders)
        ):
            self.build()
        return self
