"""Generate test datasets containing edge-case rows.

All data is synthetic, including the email addresses and malformed payloads.
Timestamps cluster around the jobs' thresholds to produce many ties and near-boundary values.
"""

import datetime
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

URLS = [
    "https://www.shop.xa/a.html?x=1&x=1&y&=z&&k=a=b#top?no=1",
    "https://www.shop.xb/b.html",
    "https://www.shop.xb/c.html?",
    "https://www.shop.xg/d.html#part",
    "https://WWW.Shop.XA:8443/a.html",
    "https://guest@shop.xe./",
    "https://shop.xa?x=1.5",
    "https://bücher.example/ü?ä=ö",
    "https://search.example/find?q=ring",
    "https://mail.example",
    "//shop.zz/a",
    "shop.xa/a/b.html",
    "file:///a",
    "about:blank",
    "?only=query",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2023-02-29 01:00:00",
    "2024-03-14 24:00:00",
    "2024-03-14T08:31:22",
    "2024-03-14 08:31:22\n",
    " 2024-03-14 08:31:22",
    "2024-03-14",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "0001-01-01 00:00:00",
    "1582-10-10 12:00:00",
    "1969-12-31 23:59:59",
    "1970-1-1 0:00:00",
    "2024-3-10 2:30:00",
    "2036-02-07 06:28:16",
    "9999-12-31 23:59:59",
]
EVENT_GAPS_SECONDS = [
    0,
    0,
    0,
    1,
    1,
    2,
    5,
    59,
    60,
    1799,
    1800,
    1801,
    3600,
    86_400,
    604_800,
]
PRODUCTS = ["70001", "70001", "7", "10", " 7", "", "undefined", "é", "￮", "😀", None]
AGENTS = [
    "Safari/1 Mobile/2 iPad",
    "a.b*c Windows",
    "aXbbc",
    "chrome/1 linux",
    "-",
    "",
    None,
]
COLLECTIONS = ["view_product_detail"] * 3 + [
    "add_to_cart",
    "checkout",
    "CHECKOUT",
    None,
]
STONE_OPTION = {
    "option_label": "stone",
    "option_id": "1",
    "value_label": "星",
    "value_id": "2",
}
OPTIONS = [
    [STONE_OPTION],
    [STONE_OPTION, None, STONE_OPTION],
    [{**STONE_OPTION, "value_label": None}],
    [None],
    [],
    None,
]
# Synthetic payloads, intentionally malformed.
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"timed out",
    b'[{"local_time": "2024-03-14 10:00:00"}]',
    b'{"local_time": "2024-03-14 10:00:00", "id": "cut',
    b'{"local_time": "2024-03-14 10:00:00"} and more',
    b'{"local_time": "2024-03-14 10:00:00"}{"id": "second"}',
    b'{"local_time": "2024-03-14 10:00:00", "ip": "\xff\xfe"}',
    b"{'local_time': '2024-03-14 10:00:00'}",
]
MISTYPED_FIELDS = [
    {"store_id": "85"},
    {"store_id": "n/a"},
    {"store_id": 12.5},
    {"store_id": 2**63},
    {"product_id": 70001},
    {"local_time": 20240314},
    {"api_version": 1, "ID": "upper", "consent": {"id": "nested"}},
    {"show_recommendation": True},
    {"option": STONE_OPTION},
    {"option": ""},
    {"option": [1, STONE_OPTION]},
    {"option": [{"option_id": 7}]},
]
TABLES = (
    "product_views view_messages country_tlds agent_rules stored_products stored_referrers"
    " stored_countries stored_dates stored_agents stored_stores stored_hourly_facts"
    " stored_daily_facts stored_store_facts mended_messages"
).split()


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    """Copy each source table to the target directory with edge-case rows appended."""
    rng = random.Random(seed)
    edge_case_rows = {
        "product_views": _generate_events(rng),
        "view_messages": _generate_messages(rng),
        **_build_stored_rows(),
    }
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        records = [
            (
                row
                if isinstance(row, dict)
                else dict(zip(table.column_names, row, strict=True))
            )
            for row in edge_case_rows[name]
        ]
        edge_case_table = pa.Table.from_pylist(records, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )


def write_empty_tables(source_dir: Path, target_dir: Path) -> None:
    """Write an empty copy of each source table, preserving its schema."""
    for name in TABLES:
        empty_table = pq.read_schema(source_dir / f"{name}.parquet").empty_table()
        pq.write_table(empty_table, target_dir / f"{name}.parquet")


def _generate_events(rng: random.Random) -> list[dict]:
    events = []
    for visit in range(60):
        device_id = rng.choice(
            ["busy", "busy", "busy", "", None, f"d{visit}", f"d{visit % 9}"]
        )
        event_time = datetime.datetime(
            2024, 3, rng.choice([3, 9, 10, 13, 14]), rng.choice([1, 23]), 30
        )
        gaps = EVENT_GAPS_SECONDS[:7] if visit % 5 == 0 else EVENT_GAPS_SECONDS
        for _ in range(15):
            event_time += datetime.timedelta(seconds=rng.choice(gaps))
            epoch_seconds = int(
                event_time.replace(tzinfo=datetime.timezone.utc).timestamp()
            )
            event = {
                "id": rng.choice(["reused", "", None, *[f"e{len(events)}"] * 9]),
                "time_stamp": rng.choice(
                    [str(epoch_seconds + skew) for skew in (0, 450, 451, -450)]
                    + ["NaN"]
                ),
                "user_agent": rng.choice(AGENTS),
                "device_id": device_id,
                "store_id": rng.choice([1, 1, 2, 10, 0, -4, None]),
                "local_time": rng.choice(
                    [str(event_time)] * 90 + INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS
                ),
                "current_url": rng.choice(URLS),
                "referrer_url": rng.choice(URLS),
                # These email addresses are synthetic test data.
                "email_address": rng.choice(
                    [f" P{visit // 3}@Mail.example", " ", *[None] * 9]
                ),
                "collection": rng.choice(COLLECTIONS),
                "product_id": rng.choice(PRODUCTS),
                "option": rng.choice(OPTIONS),
            }
            events += [event] * rng.choice([1] * 9 + [3])
    return events


def _generate_messages(rng: random.Random) -> list[tuple]:
    payloads = list(MALFORMED_PAYLOADS)
    for event in _generate_events(rng):
        record = {**event, **rng.choice([{}] * 50 + MISTYPED_FIELDS)}
        json_text = json.dumps(
            record, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
        )
        payloads.append(json_text.encode())
    rng.shuffle(payloads)
    start = datetime.datetime(2024, 3, 10, tzinfo=datetime.timezone.utc)
    messages, offset = [], 0
    for payload in payloads:
        offset += rng.choice([1] * 20 + [2, 1_000, 2**25])
        quarter_hours = rng.randrange(800)
        delay = datetime.timedelta(
            minutes=15 * quarter_hours, microseconds=rng.choice([0, -1])
        )
        messages.append((rng.choice([40] * 9 + [41]), offset, start + delay, payload))
    return messages


def _build_stored_rows() -> dict[str, list[tuple]]:
    base_key = 9_000_000_000
    return {
        "country_tlds": [
            ('The "Isles", Upper', " .zz"),
            ("Nowhere", "none"),
            ("Deep", " .xa.yy"),
        ],
        "agent_rules": [
            (1, "browser", "a.b*c", None, "Literal"),
            (2, "device", "iPad", "", "Tablet"),
        ],
        "stored_products": [
            (base_key, "7"),
            (base_key + 1, "7"),
            (base_key + 2, None),
            (base_key + 3, ""),
        ],
        "stored_referrers": [
            (base_key, "Search.Example."),
            (base_key + 1, "me@search.example:80?x"),
            (base_key + 2, ""),
            (base_key + 3, None),
        ],
        "stored_countries": [(base_key, "zz", "Retired Name")],
        # Simulate an interrupted load that wrote only three of the day's hourly rows.
        "stored_dates": [(base_key + hour, 2024, 3, 14, hour) for hour in (0, 1, 2)],
        "stored_agents": [(base_key, "Other", "Other")],
        "stored_stores": [(base_key, None)],
        "stored_store_facts": [
            (base_key, base_key),
            (None, base_key),
            (1, base_key),
            (1, None),
            (-1, -1),
        ]
        * 2,
        "mended_messages": [(base_key, 40, -1, None), (base_key + 1, 99, 0, b"{}")],
        "stored_hourly_facts": [
            (base_key, base_key, base_key),
            (base_key + 1, None, base_key),
            (None, -1, -1),
        ]
        * 2,
        "stored_daily_facts": [
            (base_key, base_key + n % 2, base_key + n, 25) for n in range(5)
        ]
        + [(None,) * 4],
    }
