"""Every path and value of JSON texts, at any depth."""

from __future__ import annotations

import json
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOUND = "array<struct<path:string,value_type:string,value:string>>"
TYPES = {dict: "object", list: "array", str: "string", Decimal: "number", bool: "boolean", type(None): "null"}


def no_constant(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def parsed(text: str | None) -> tuple[bool, object]:
    """Whether a text is one JSON value, and the value. Numbers keep all their digits."""
    try:
        return True, json.loads(text, parse_float=Decimal, parse_int=Decimal, parse_constant=no_constant)
    except (TypeError, ValueError, ArithmeticError, RecursionError):
        return False, None


def as_text(value: object) -> str | None:
    """A scalar as text; null for all other values."""
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, Decimal):
        digits = format(value, "f")
        return digits.rstrip("0").rstrip(".") if "." in digits else digits
    if isinstance(value, str):
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return None


def flattened(value: object, below: str = "") -> Iterator[tuple[str, str, str | None]]:
    """(path, type, text) of everything inside ``value`` and below the path ``below``, in the order of the text."""
    waiting = [("", value)]
    while waiting:
        path, value = waiting.pop()
        if path.startswith(below) and (path[len(below) :][:1] in (".", "[") if below else path):
            yield path, TYPES[type(value)], as_text(value)
        if isinstance(value, dict):
            inside = [(f"{path}.{name}" if path else name, v) for name, v in value.items()]
        elif isinstance(value, list):
            inside = [(f"{path}[{i}]", v) for i, v in enumerate(value)]
        else:
            continue
        waiting += reversed(inside)


def json_paths(rows: DataFrame, column: str, below: str = "", outer: bool = False) -> DataFrame:
    """One row for each object member and array element in a JSON column, besides the other columns of ``rows``.

    ``path`` joins member names by dots and has array positions in brackets, such as
    ``photos[0].id``. It starts at the document's root, also where only what lies ``below`` a path is
    wanted. Texts that are no JSON value give nothing, as do those nested deeper than
    Python's parser goes, some thousand levels. With ``outer``, a row that would give nothing gives one with nulls.
    """

    @F.arrow_udf(FOUND)
    def paths(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            valid, value = parsed(text)
            found.append([dict(zip(("path", "value_type", "value"), f)) for f in flattened(value, below)] if valid else [])
        return pa.array(found, pa.list_(pa.struct([(name, pa.string()) for name in ("path", "value_type", "value")])))

    others = [c for c in rows.columns if c != column]
    return rows.select(*others, (F.inline_outer if outer else F.inline)(paths(F.col(column))))


def tran_props_paths(tran_log: DataFrame, below: str = "", outer: bool = False) -> DataFrame:
    """Every path and value of the scanner JSON, so that new or changed device fields are noticed."""
    return json_paths(tran_log.select("tran_id", "load_ts", "tran_props"), "tran_props", below, outer)


def tran_props_paths_job(spark, base_dir: str) -> DataFrame:
    from dockwatch.sources.tables import read_table

    return tran_props_paths(read_table(spark, base_dir, "tran_log"))
