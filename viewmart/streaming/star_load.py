"""Main streaming job: incrementally load the star schema from the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewmart.streaming.runner import StreamSettings, start_foreach_batch
from viewmart.warehouse.loader import StarLoader


def start_star_load(
    messages: DataFrame, settings: StreamSettings, loader: StarLoader
) -> StreamingQuery:
    """Load each micro-batch into the warehouse: new dimension members first, then facts.

    The query is stateless, so an event is loaded under its event date however late it arrives. A
    failed batch is replayed after a restart and committed exactly once.
    """
    return start_foreach_batch(
        messages, loader.warehouse, settings, loader.load_messages
    )
