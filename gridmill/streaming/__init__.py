"""Structured Streaming: sources, stateful running aggregates and sinks with checkpoints."""
