"""Structured Streaming jobs over transactions as they land.

All of them read the landing folder with the declared ``tran_log`` schema,
keep their progress and state in a checkpoint folder, and write through
sinks that are idempotent per micro-batch, so a stop and restart from the
checkpoint neither loses nor repeats output.
"""
