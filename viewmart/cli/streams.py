"""Registry of streaming jobs for the ``stream`` and ``show`` commands."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewmart.cli.settings import Settings
from viewmart.streaming import archive, carts, dedupe, monitors, reports, sessions


class StreamJob(NamedTuple):
    """Callables that start a streaming job and read its output."""

    start: Callable[[Settings], StreamingQuery]
    read: Callable[[Settings], DataFrame]


JOBS = {
    "archive": StreamJob(
        lambda s: archive.start_archive(*s.topic(), s.args.target),
        lambda s: archive.read_archive(s.spark, s.args.target),
    ),
    "daily-rankings": StreamJob(
        lambda s: reports.daily_rankings(s.countries()).start(*s.topic(), s.target()),
        lambda s: s.target().read(reports.DAILY_RANKINGS),
    ),
    "store-rankings": StreamJob(
        lambda s: reports.start_store_rankings(*s.topic(), s.target(), s.countries()),
        lambda s: s.target().read(reports.STORE_RANKINGS),
    ),
    "product-hours": StreamJob(
        lambda s: reports.product_hours().start(*s.topic(), s.target()),
        lambda s: reports.product_hours().read(s.target()),
    ),
    "agent-hours": StreamJob(
        lambda s: reports.agent_hours(s.agents()).start(*s.topic(), s.target()),
        lambda s: reports.agent_hours().read(s.target()),
    ),
    "store-windows": StreamJob(
        lambda s: monitors.store_windows().start(*s.topic(), s.target()),
        lambda s: monitors.store_windows().read(s.target()),
    ),
    "arrival-delays": StreamJob(
        lambda s: monitors.arrival_delays().start(*s.topic(), s.target()),
        lambda s: monitors.arrival_delays().read(s.target()),
    ),
    "sessions": StreamJob(
        lambda s: sessions.session_pieces().start(*s.topic(), s.target()),
        lambda s: sessions.read_sessions(s.target()),
    ),
    "dedupe": StreamJob(
        lambda s: dedupe.start_dedupe(*s.topic(), s.target()),
        lambda s: dedupe.read_deduplicated_events(s.target()),
    ),
    "cart-pairs": StreamJob(
        lambda s: carts.start_cart_matching(*s.topic(), s.args.target, s.args.max_wait),
        lambda s: carts.read_pairs(s.spark, s.args.target),
    ),
}

TABLES = (
    dedupe.FIRST_EVENTS,
    dedupe.CORRECTIONS,
    reports.DAILY_RANKINGS,
    reports.STORE_RANKINGS,
)
LIVE_TABLES = (
    monitors.store_windows(),
    monitors.arrival_delays(),
    reports.product_hours(),
    reports.agent_hours(),
    reports.daily_rankings(),
    sessions.session_pieces(),
)
