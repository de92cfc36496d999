"""Small hand-built tables that hit each boundary of the detection rule.

All rows are made up for the tests.  Items are numeric text so the product
attribute join (integer part number as text) can match them:
1001 = A, 1002 = B, 1003 = C, 1004 = D.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

from dockwatch.config import DetectionConfig
from dockwatch.schemas import SOURCES

AS_OF = dt.datetime(2025, 5, 26, 12, 0, 0)
CFG = DetectionConfig(as_of=AS_OF)
A, B, C, D = "1001", "1002", "1003", "1004"


def ts(day: int, h: int, m: int = 0, s: int = 0) -> dt.datetime:
    return dt.datetime(2025, 5, day, h, m, s)


def tran(tran_id, item, qty, at, wh="FC01", order="RS1", tran_type="183", reason="11"):
    return (
        tran_id, wh, order, item, tran_type, reason, qty, at.date(), at, "E0001", None, None, at + dt.timedelta(minutes=5)
    )


def base_transactions() -> list[tuple]:
    rows = []
    n = 0

    def add(*args, **kw):
        nonlocal n
        n += 1
        rows.append(tran(n, *args, **kw))

    add(A, 51, ts(26, 1))                        # just over: 51 x 20 = 1020
    add(A, 50, ts(26, 2))                        # exactly 1000: not an incident
    add(A, 30, ts(26, 3), reason="11")           # reasons merge: 60 x 20 = 1200
    add(A, 30, ts(26, 3), reason="12")
    add(A, 30, ts(26, 4, 0, 0))                  # a second apart: two groups of 600
    add(A, 30, ts(26, 4, 0, 1))
    add(B, 50, ts(26, 5))                        # tied costs 10 and 12
    add(C, 30, ts(26, 6))                        # two profile rows
    add(D, 999, ts(26, 7))                       # no cost
    add(A, 60, ts(25, 12))                       # on the look-back bound
    add(A, 60, ts(25, 11, 59, 59))               # one second too old
    add(A, 60, ts(27, 0))                        # future-dated
    add(A, 60, ts(26, 8), wh="DC01")             # filtered out, one way each
    add(A, 60, ts(26, 8), order="RS2")
    add(A, 60, ts(26, 8), order="PO3")
    add(A, 60, ts(26, 8), order="rs4")
    add(A, 60, ts(26, 8), order="RS9")
    add(A, 60, ts(26, 8), tran_type="151")
    add(A, 60, ts(26, 8), reason="99")
    return rows


def tables(spark, transactions=None, ledger=None) -> SimpleNamespace:
    """A table set with the shape of the source folder, built from literals."""
    d = dt.datetime
    data = {
        "tran_log": transactions if transactions is not None else base_transactions(),
        "warehouses": [
            ("FC01", "FC", "Test FC", "PA", "America/New_York", dt.date(2020, 1, 1)),
            ("DC01", "DC", "Test DC", "PA", "America/New_York", dt.date(2020, 1, 1)),
        ],
        "reasons": [
            ("11", "RECEIPT DAMAGED", "Wet", dt.date(2020, 1, 1)),
            ("12", "RECEIPT DAMAGED", "Pests", dt.date(2020, 1, 1)),
            ("99", "OTHER", "Other", dt.date(2020, 1, 1)),
        ],
        "po_headers": [
            ("RS1", 1, "PO", d(2023, 12, 1), d(2024, 1, 1), "OPEN"),
            ("RS2", 1, "PO", d(2023, 12, 1), d(2023, 12, 31), "OPEN"),
            ("PO3", 1, "PO", d(2024, 12, 1), d(2025, 1, 1), "OPEN"),
            ("rs4", 1, "PO", d(2024, 12, 1), d(2025, 1, 1), "OPEN"),
        ],
        "po_lines": [
            ("X1", 1, A, d(2025, 1, 1), 5, 10),
            ("X2", 1, A, d(2025, 2, 1), 20, 10),
            ("X2", 2, A, d(2025, 2, 1), 20, 10),
            ("X3", 1, B, d(2025, 2, 1), 10, 10),
            ("X3", 2, B, d(2025, 2, 1), 12, 10),
            ("X4", 1, C, d(2025, 2, 1), 20, 10),
            ("X5", 1, D, d(2025, 2, 1), None, 10),
        ],
        "fiscal_calendar": [],
        "products": [(C, 3, "Item C", "Maker", "Parent", "Cat", "Class", 20, "ACTIVE")],
        "product_attributes": [(int(C), "BOX", d(2024, 1, 1))],
        "item_uom": [
            ("FC01", C, "EA", 1.0, 1.0, 1.0, 0.5),
            ("FC01", C, "CS", 2.0, 2.0, 2.0, 4.0),
        ],
        "item_location_snapshot": [],
        "item_location_vendor": [],
        "damage_ledger": ledger or [],
    }
    frames = {}
    for name, rows in data.items():
        schema = SOURCES[name]
        fixed = [tuple(_coerce(v, f.dataType) for v, f in zip(row, schema.fields)) for row in rows]
        frames[name] = spark.createDataFrame(fixed, schema)
    return SimpleNamespace(**frames)


def _coerce(value, kind):
    from decimal import Decimal

    from pyspark.sql.types import DecimalType

    if value is not None and isinstance(kind, DecimalType):
        return Decimal(str(value))
    return value
