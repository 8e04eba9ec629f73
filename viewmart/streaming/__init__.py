"""Structured Streaming jobs over the event topic.

Each ``start_...`` function takes a stream of messages, ``StreamSettings`` and a sink, and
returns the running query. Every job processes messages exactly once across failures and
restarts, and accepts arbitrarily late events.
"""
