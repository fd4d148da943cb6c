"""Edge cases for every input table. All accounts, IP addresses and malformed text are synthetic."""

import json
import random
from collections.abc import Iterator
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.functions.rules import CATEGORY_SWITCH, CLICK_RATIO, EVENT_RATE
from clickloom.functions.times import DAY, HOUR
from clickloom.schemas import ACTIVITY_TOPIC, PROBE_TOPIC
from clickloom.sources.click_csv import HEADER
from tests.helpers import T0, as_bytes, at, event_json

Rows = Iterator[tuple]

# The last two sort one way by code point and the other way in UTF-16.
PRODUCTS = [None, None, "", "lamp", "lamp", "Lamp", "lamp ", "rake", "～", "\U0001f4a1"]
CLICK_TYPES = [
    None,
    "open details",
    "open details",
    "check stock",
    "add to cart",
    "upvote",
]
PAUSES = [0, 0, 0, 0.001, 0.999, 1, 7, 59, 61, 299, 299.999, 300, 300.5, 301, 901, HOUR]


def write_edge_case_tables(sample_dir: Path, output_dir: Path) -> None:
    """Append edge cases to each sample table and write it to ``output_dir`` in random row order."""
    rng = random.Random(7)
    edge_cases = {
        "shop_events": shop_events(rng),
        "activity_events": activity_events(rng),
        "topic_messages": topic_messages(rng),
        "shop_file_lines": shop_file_lines(),
        "activity_file_lines": activity_file_lines(),
        "alert_history": alert_history(rng),
        "ip_verdicts": [
            ("quiet", True, date(2025, 3, 20)),
            ("flood", False, date(2025, 3, 25)),
        ],
    }
    for name, rows in edge_cases.items():
        base = pq.read_table(sample_dir / f"{name}.parquet")
        records = [dict(zip(base.schema.names, row, strict=True)) for row in rows]
        combined = pa.concat_tables([base, pa.Table.from_pylist(records, base.schema)])
        shuffled = combined.take(rng.sample(range(len(combined)), len(combined)))
        pq.write_table(shuffled, output_dir / f"{name}.parquet")


def shop_events(rng: random.Random) -> Rows:
    def make_click(
        user: str | None, category: str | None, second: float | None, product: str
    ) -> tuple:
        export_day = date(2025, 3, 12) + timedelta(rng.randrange(4))
        return category, product, user, at(second), rng.choice(CLICK_TYPES), export_day

    # Ties, duplicates, nulls and gaps right at the thresholds, spanning midnight and the Unix epoch.
    for user, second in [
        (None, -9000),
        ("", -9000),
        ("odd", -9000),
        ("ancient", -T0 - 9000),
    ]:
        for _ in range(150):
            second += rng.choice(PAUSES)
            event_time = None if rng.random() < 0.03 else second
            row = make_click(
                user,
                rng.choice([None, "", "odd", "odd"]),
                event_time,
                rng.choice(PRODUCTS),
            )
            yield from [row] * rng.choice([1, 1, 1, 2, 4])
    # A user with two multi-hour sessions, each with more products than a small session can hold.
    for start in (-2 * HOUR, 5 * HOUR):
        for _ in range(1200):
            second = start + round(rng.uniform(0, 4 * HOUR), rng.choice([0, 3, 6]))
            yield make_click(
                "guest", "garden tools", second, f"tool {rng.randrange(90)}"
            )
    yield from (make_click("loyal", "odd", hour * HOUR, "rake") for hour in range(5))
    yield make_click("timeless", "only nulls", None, "rake")


def activity_events(rng: random.Random) -> Rows:
    for event_id, (event_type, ip, second, category) in enumerate(
        _generate_traffic(rng)
    ):
        delay = rng.choice([0, 0, 0, 1.5, 59, 120, 300, 30 * HOUR])
        arrival = at(max(second or 0, -HOUR) + delay)
        yield event_id * 1009, event_type, ip, (
            None if second is None else T0 + second
        ), category, arrival


def _generate_traffic(rng: random.Random) -> Rows:
    event_types = ["click", "click", "click", "view", "Click", None]
    # High-activity IPs, two of them with the same digits, spanning midnight and the Unix epoch.
    for ip in (None, "", "1.23.4.5", "12.3.4.5", "01.2.3.4", "1.2.3.4\n", "fe80::1"):
        for midpoint in (0, DAY, -T0):
            for _ in range(150):
                second = (
                    None if rng.random() < 0.02 else midpoint + rng.randrange(-700, 700)
                )
                yield rng.choice(event_types), ip, second, rng.choice(
                    [None, 1, 1, 1, *range(8)]
                )
    # Bursts just under, at and over the rate limit.
    for minute, size in enumerate([1000, 1001, 1500]):
        yield from (
            ("view", "flood", 30 * HOUR + 60 * minute + n % 3, n % 5)
            for n in range(size)
        )
    # A click ring connected as a chain, with a group of identically behaving IPs at one end.
    for edge in range(9):
        members = [f"ring {edge}", f"ring {edge + 1}"] + [
            f"twin {n}" for n in range(3) if not edge
        ]
        for ip in members:
            yield from [
                ("click", ip, 2 * HOUR + 60 * (3 * edge + n), 9) for n in range(3)
            ] * 4
    yield from (("click", f"9.9.9.{host}", 3 * HOUR, 9) for host in range(6))
    # View-to-click delays just inside and just outside the attribution window.
    for ip, delay in (("prompt", 0), ("patient", 300), ("tardy", 301), ("eager", -1)):
        yield from [
            ("view", ip, 4 * HOUR + 17, 9),
            ("click", ip, 4 * HOUR + 17 + delay, 9),
        ]


def topic_messages(rng: random.Random) -> Rows:
    arrivals = [
        (
            max(second, 0) + rng.choice([0, 2, 200]),
            event_json(event_type, ip, T0 + second, category),
        )
        for event_type, ip, second, category in _generate_traffic(rng)
        if second is not None
    ]
    times = [
        -1,
        0,
        T0 + 60,
        T0 + 61,
        (T0 + 60) * 1000,
        (T0 + 60) * 1000 + 1,
        10**11,
        2**63 - 1,
    ]
    edge_cases = [event_json("view", "edge", time) for time in times]
    edge_cases += [json.dumps(text) for text in edge_cases] + [
        json.dumps(json.dumps(edge_cases[1]))
    ]
    edge_cases += [
        None,
        b"",
        b" \t\r\n",
        b"\xff{}",
        b"[{}]",
        b"{} x",
        f" {edge_cases[1]} ,\n",
        f"{edge_cases[1]},,",
    ]
    for index, (second, payload) in enumerate(
        arrivals + [(0, text) for text in edge_cases]
    ):
        for topic in (ACTIVITY_TOPIC, PROBE_TOPIC)[: 2 if second < 600 else 1]:
            offset = index + (index // 1000) * 400_000
            yield from [(topic, 7, offset, at(second), as_bytes(payload))] * rng.choice(
                [1, 1, 2]
            )


def shop_file_lines() -> Rows:
    lines = [
        HEADER,
        r'"a, b","12\" rake", u1 ,2025-03-05T10:00:00.123456,upvote',
        '"",,"",2025-03-05 10:00:00,',
        "odd,rake,u1,2025-02-30 10:00:00,upvote",
        "odd,rake,u1,2025-03-05,upvote",
        "odd,rake,u1,2025-03-05 10:00:00Z,upvote",
        "odd,rake,u1,2025-03-05 24:00:00,upvote",
        "odd,rake,u1,2025-03-09 02:30:00,upvote",
        "odd,rake,u1,2025-03-05 10:00:00,upvote,",
        "#odd,rake,u1,2025-03-05 10:00:00",
        ",,,,",
        "   ",
        "\t",
        "odd,ra\rke,u1,2025-03-05 10:00:00,upvote",
        HEADER,
    ]
    yield from (
        ("odd.csv", line_number, text) for line_number, text in enumerate(lines, 1)
    )
    yield "header only.csv", 1, HEADER
    yield from [("blank header.csv", 1, ""), ("blank header.csv", 5, lines[1])]


def activity_file_lines() -> Rows:
    lines = [
        "",
        " ",
        '\ttab "quote" \\ / \x01 \x7f ü',
        "[]",
        event_json("view", "x", 1) + ",,",
    ]
    for time in (-30, T0, T0 * 1000 + 999, 10**11 - 1, T0 * 10**6):
        lines += [event_json("click", "clock", time) + ","] * 4
    for name in ("007", "a b+c%20=d.json", "ü/nested.json"):
        yield from (
            (name, 1 + index + index // 7, text) for index, text in enumerate(lines)
        )
    yield "marked.json", 1, "\ufeff{}"


def alert_history(rng: random.Random) -> Rows:
    alert_types = [CATEGORY_SWITCH, EVENT_RATE, CLICK_RATIO]
    for ip, days in [
        ("1.23.4.5", (-7, -6, -5, -3, 0, 1)),
        ("12.3.4.5", (-7,)),
        (None, (0,)),
    ]:
        for day in days:
            for _ in range(20):
                ts = T0 + day * DAY + rng.randrange(-600, 600, 40)
                yield ip, rng.choice(alert_types), rng.choice(
                    [ts, ts * 1000 + 999]
                ), None
