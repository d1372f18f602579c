"""Synthetic social network dataset covering every known data quality issue in the stage layer."""

import random
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

from tests.support import (
    ALDER,
    BIRCH,
    CEDAR,
    CITIES,
    DATE_LINE,
    NAN,
    NOWHERE,
    message,
    reaction,
    resent,
    stage_row,
    subscription,
    write_raw_tables,
)

SERVICE_ACCOUNT = 999
CLOSED_ACCOUNTS = [3, 13, 36, 123_456]
FIRST_DAY = date(2025, 1, 15)
STAGE_DAYS = 33
DELIVERY_DAYS = 4

FAR_NORTH = (78.2, 15.6)
ISLAND = (0.0, 0.0)
OUTPOST = (-30.0, 135.0)
GAZETTEER = [
    *CITIES,
    (5, "0123", *FAR_NORTH, "Mars/Olympus"),
    (6, "Île d'Or/Süd 5%", *ISLAND, "Asia/Kathmandu"),
    (7, "alder", -34.4, 150.9, None),
    (8, "Shadow", *BIRCH, "Australia/Melbourne"),
    (9, "Birch", -31.9, 115.9, "Australia/Perth"),
    (10, "Lost", None, 10.0, "UTC"),
    (11, " ", NAN, 10.0, "utc"),
]
NEXT_GAZETTEER = [
    (1, "Alder Bay", *ALDER, "Australia/Sydney"),
    (3, "Cedar", *CEDAR, "America/Toronto"),
    (12, "Edge West", -16.8, -179.99, "Pacific/Fiji"),
    *GAZETTEER[3:],
]
CAMPAIGNS = [
    (1, "Corner shop", *ALDER, 0.6, None, None),
    (2, "Coast", *BIRCH, 900.0, date(2025, 2, 1), None),
    (3, "Ferry", -16.8, -179.999, 2.0, None, date(2025, 3, 1)),
    (4, "Over", *CEDAR, 5.0, date(2025, 1, 20), date(2025, 1, 25)),
    (5, "Backwards", *CEDAR, 5.0, date(2025, 2, 5), date(2025, 2, 1)),
    (6, "No centre", None, 151.2, 5.0, None, None),
    *(
        (7 + n, "No area", *ALDER, km, None, None)
        for n, km in enumerate((0.0, -1.0, NAN, None))
    ),
]

_HOME_POSITIONS = [ALDER] * 5 + [
    BIRCH,
    BIRCH,
    CEDAR,
    DATE_LINE,
    DATE_LINE,
    FAR_NORTH,
    ISLAND,
]
_TRAVEL_DESTINATIONS = [ALDER, BIRCH, CEDAR, (-34.4, 150.9), (-31.9, 115.9)]
_EDGE_CASE_POSITIONS = [NOWHERE] * 6 + [
    (None, 151.2),
    (91.0, 0.0),
    (NAN, NAN),
    (90.0, 0.0),
    (0.0, 180.0),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "2025-02-30 10:00:00",
    "2025-02-01T10:00:00",
    "2001-01-01 00:00:07",
]


def _jitter_position(
    position: tuple, rng: random.Random, max_offset_deg: float = 0.006
) -> tuple:
    lat, lon = (
        coord + rng.uniform(-max_offset_deg, max_offset_deg) for coord in position
    )
    return round(lat, 5), round((lon + 180) % 360 - 180, 5)


def _generate_daily_events(
    day: date, home_by_user: dict[int, tuple], rng: random.Random
) -> list[dict]:
    """Generate one day of events for all users. Users 1-14 are active daily; 1 and 2 relocate."""
    rows = []
    user_ids = list(home_by_user)
    day_index = (day - FIRST_DAY).days
    for user_id in user_ids:
        if (
            user_id > 14
            and rng.random() < 0.6
            or user_id > 44
            and day_index < STAGE_DAYS
        ):
            continue
        home = BIRCH if user_id in (1, 2) and day_index > 1 else home_by_user[user_id]
        positions = [home] + [
            _jitter_position(rng.choice(_TRAVEL_DESTINATIONS), rng)
        ] * (rng.random() < 0.15)
        for position in positions + [home_by_user[user_id]] * (user_id == 2):
            event_time = datetime(day.year, day.month, day.day, 23, 20) + timedelta(
                seconds=rng.choice(
                    [0, rng.randrange(2400), -rng.randrange(80_000) / 1.25]
                )
            )
            event_ts = str(event_time)
            event_type_draw = rng.random()
            if event_type_draw < 0.55:
                recipient_id = (
                    user_id + rng.choice([-2, -1, 1, 2, 0]) if user_id % 11 else None
                )
                rows.append(message(user_id, recipient_id, event_ts, position))
                if recipient_id in home_by_user and rng.random() < 0.4:
                    reply_ts = str(
                        event_time + timedelta(seconds=rng.choice([0, 90, 3600, 3601]))
                    )
                    rows.append(
                        message(
                            recipient_id,
                            user_id,
                            reply_ts,
                            home_by_user[recipient_id],
                            "héllo\n'again'",
                        )
                    )
            elif event_type_draw < 0.75:
                rows.append(reaction(user_id, event_ts, position))
            else:
                rows.append(
                    subscription(
                        user_id, rng.choice([1, 1, *range(1, 10)]), event_ts, position
                    )
                )
    sent_ts = f"{day} 08:00:00"
    return rows + [
        message(SERVICE_ACCOUNT, user_id, sent_ts, CEDAR)
        for user_id in rng.sample(user_ids, 4)
    ]


def _generate_relocation_events(user_id: int, days: list[date]) -> list[dict]:
    """Generate events for overlapping stays in two home cities and a stop far from any city."""
    stays = (
        ("06", ALDER, days[:28]),
        ("12", OUTPOST, days[3:5]),
        ("18", BIRCH, days[4:32]),
    )
    return [
        reaction(user_id, f"{day} {hour}:00:00", position)
        for hour, position, stay_days in stays
        for day in stay_days
    ]


def _corrupt_row(row: dict, rng: random.Random) -> dict:
    corruption_draw = rng.random()
    if corruption_draw < 0.05:
        return row | dict(zip(("lat", "lon"), rng.choice(_EDGE_CASE_POSITIONS)))
    if corruption_draw < 0.06:
        field = rng.choice(["datetime", "message_ts"])
        return row | {
            "event": row["event"] | {field: rng.choice(_EDGE_CASE_TIMESTAMPS)}
        }
    if corruption_draw < 0.075:
        return row | {
            "event_type": rng.choice([None, "Message", "reaction ", "repost"])
        }
    return row


@cache
def town_events() -> tuple[list[dict], list[dict]]:
    """Return the stage rows and the next delivery's rows, cached to keep IDs stable across calls."""
    rng = random.Random(11)
    home_by_user = {
        user_id: _jitter_position(_HOME_POSITIONS[user_id % len(_HOME_POSITIONS)], rng)
        for user_id in range(1, 49)
    }
    home_by_user[13] = home_by_user[25] = home_by_user[37]
    days = [FIRST_DAY + timedelta(days=n) for n in range(STAGE_DAYS + DELIVERY_DAYS)]
    rows = [
        _corrupt_row(row, rng)
        for day in days
        for row in _generate_daily_events(day, home_by_user, rng)
    ]
    rows += [
        stage_row("message", ALDER, days[0]),
        stage_row("message", BIRCH, days[1]) | {"event": None},
        stage_row(None, NOWHERE, days[2]) | {"event": None},
        subscription(3, None, f"{days[3]} 09:00:00"),
        reaction(70, f"{days[4]} 09:00:00"),
        message(71, 3, f"{days[5]} 09:00:00", NOWHERE),
    ]
    for row in rng.sample(rows, 60):
        partition_date = min(
            row["date"] + timedelta(days=rng.choice([0, 0, 3, 20])), days[-1]
        )
        rows.append(
            resent(row, rng.choice([None, ALDER, BIRCH, NOWHERE]), date=partition_date)
        )
    rows += rng.sample(rows, 30)

    rng.shuffle(rows)
    stage_mask = [
        row["date"] < days[STAGE_DAYS] and rng.random() < 0.96 for row in rows
    ]
    stage_rows = [row for row, is_staged in zip(rows, stage_mask) if is_staged]
    delivery_rows = [row for row, is_staged in zip(rows, stage_mask) if not is_staged]
    return (
        stage_rows + _generate_relocation_events(72, days),
        delivery_rows + stage_rows[:5],
    )


def write_town(output_dir: Path) -> str:
    """Write the synthetic dataset's raw tables and return their directory."""
    stage_rows, delivery_rows = town_events()
    rng = random.Random(5)
    villages = [
        (
            100 + n,
            f"Village {n % 90}",
            *_jitter_position(_HOME_POSITIONS[n % len(_HOME_POSITIONS)], rng),
            "UTC",
        )
        for n in range(99)
    ]
    return write_raw_tables(
        output_dir,
        geo_events=stage_rows,
        geo_events_delta=delivery_rows,
        geo_t=GAZETTEER,
        geo_t_next=NEXT_GAZETTEER,
        geo_localities=[
            *villages,
            *GAZETTEER,
            (99, "Outpost", *_jitter_position(OUTPOST, rng), "UTC"),
        ],
        ad_campaigns=CAMPAIGNS,
        closed_accounts=list(enumerate([*CLOSED_ACCOUNTS, CLOSED_ACCOUNTS[0], None])),
    )
