"""Structured Streaming: announced and noticed files, their inventory, and one load per announced file."""

__all__ = [
]
