"""Run one job by name and write its result.

    python -m riskframe.run high_risk_feed --root /data/warehouse --output /data/out/feed

Jobs are the public functions ``job(spark, root)`` of the ``riskframe.plans``
modules and ``riskframe.streaming.jobs``. ``--list`` prints their names. The
result is written with Spark (Parquet by default), or shown when no output is
given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

import riskframe.plans as plans
from riskframe.session import build_session


def jobs() -> dict:
    """Map of job name to function, from the plans and streaming modules."""
    modules = [importlib.import_module(f"riskframe.plans.{m.name}")
               for m in pkgutil.iter_modules(plans.__path__) if m.name.endswith("_jobs")]
    modules.append(importlib.import_module("riskframe.streaming.jobs"))
    found = {}
    for module in modules:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", None) == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
                    and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a riskframe job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="where to write the result; shown when omitted")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
