"""Structured Streaming jobs: continuous ingestion, scoring and field metrics.

Each job reads files as they land, keeps its progress (and any state) in a
checkpoint folder under the storage root, and writes through a sink that is
idempotent per micro-batch, so a stopped job restarts from its checkpoint
without losing or repeating output.
"""
