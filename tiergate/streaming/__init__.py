"""Structured Streaming jobs for the quality gate and its monitors.

Late messages must never be dropped, so operator state cannot be bounded by a watermark. Instead, the
jobs store their state in bucketed tables at the destination and commit it together with their
results. This makes them idempotent across restarts, replayed micro-batches and duplicate deliveries,
and the results do not depend on micro-batch boundaries or message order.
"""
