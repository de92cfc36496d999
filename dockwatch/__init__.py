"""Receiving-damage monitoring on Spark.

The library finds goods damaged on receipt at fulfilment centres, prices the
damage at each item's latest purchase cost, detects incidents above a cost
threshold (in batch or as a stream), records them in an append-only ledger and
produces alert digests as tables.  Around that core it offers the table
operators a data team needs on the same warehouse data: joins, windows,
reshaping, statistics, sampling, file sources and sinks, and table changes.

Every operator is a function from DataFrames to a DataFrame; ``*_job``
functions load the tables from a folder and call them.
"""

from dockwatch.config import DetectionConfig

__all__ = ["DetectionConfig"]
