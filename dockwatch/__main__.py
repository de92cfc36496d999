"""Command line: run detection or a full alert run against a folder of source tables.

    python -m dockwatch detect    --tables DIR --out DIR [--as-of TS] [--mode faithful|dedup]
    python -m dockwatch alert-run --tables DIR --store DIR [--as-of TS] [--mode faithful|dedup]
    python -m dockwatch backfill  --tables DIR --store DIR --first TS --last TS

``--store`` is the ledger folder on shared storage; it is seeded from the
``damage_ledger`` table of ``--tables`` the first time it is used.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from dockwatch.config import DetectionConfig
from dockwatch.operators.damage import damage_incidents
from dockwatch.plans.alert_run import damage_alert_run, ledger_backfill_daily
from dockwatch.session import build_session
from dockwatch.sources.ledger_store import LedgerStore
from dockwatch.sources.tables import Tables


def _config(args) -> DetectionConfig:
    cfg = DetectionConfig(mode=args.mode)
    if args.as_of:
        cfg = cfg.with_(as_of=dt.datetime.fromisoformat(args.as_of))
    return cfg


def _store(spark, args, t: Tables, cfg: DetectionConfig) -> LedgerStore:
    store = LedgerStore(spark, args.store, cfg.notify_threshold)
    store.seed(t.damage_ledger)
    return store


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dockwatch")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("detect", "alert-run", "backfill"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--as-of", help="run time, ISO format (default 2025-07-01T00:00:00)")
        p.add_argument("--mode", default="faithful", choices=["faithful", "dedup"])
        if name == "detect":
            p.add_argument("--out", required=True, help="folder to write the incidents to")
        else:
            p.add_argument("--store", required=True, help="ledger folder on shared storage")
        if name == "backfill":
            p.add_argument("--first", required=True)
            p.add_argument("--last", required=True)
    args = parser.parse_args(argv)

    spark = build_session()
    t = Tables(spark, args.tables)
    cfg = _config(args)
    if args.command == "detect":
        damage_incidents(t, cfg).write.mode("errorifexists").parquet(args.out)
        print(json.dumps({"written": args.out}))
    elif args.command == "alert-run":
        result = damage_alert_run(spark, t, _store(spark, args, t, cfg), cfg)
        print(
            json.dumps(
                {
                    "run_id": result.run_id,
                    "inserted": result.inserted,
                    "pending": result.pending,
                    "pending_total": result.pending_total,
                    "status": result.status,
                }
            )
        )
    else:
        first, last = dt.datetime.fromisoformat(args.first), dt.datetime.fromisoformat(args.last)
        rows = ledger_backfill_daily(spark, t, _store(spark, args, t, cfg), first, last, cfg)
        print(json.dumps({"appended": rows.count()}))


if __name__ == "__main__":
    main()
