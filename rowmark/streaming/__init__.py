"""Structured Streaming support for file sources.

Column functions, selections, ``lookup`` against a static table and ``resample`` without empty
periods work on streams unchanged. This package adds the source, sinks and stateful operators.
"""
