"""Continuous versions of the weather jobs (Structured Streaming)."""

from demandscore.streaming.weather_stream import (
    classified_marks,
    latest_stream,
    start_latest_stream,
    start_marks_stream,
    stored_latest,
    stored_marks,
    window_counts,
)

from demandscore.streaming.window_stream import emitted_counts, finish_windows, start_window_stream

__all__ = [
    "classified_marks",
    "emitted_counts",
    "finish_windows",
    "latest_stream",
    "start_latest_stream",
    "start_marks_stream",
    "start_window_stream",
    "stored_latest",
    "stored_marks",
    "window_counts",
]
