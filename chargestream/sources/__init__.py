"""Readers for the event topic and the keyed stores."""

from chargestream.sources.events import (
    EVENT_LINE_SCHEMA,
    read_event_lines,
    read_store,
    read_table,
    read_topic,
    read_topic_stream,
)

__all__ = ["EVENT_LINE_SCHEMA", "read_event_lines", "read_store", "read_table", "read_topic", "read_topic_stream"]
