"""Run one job from the command line.

    python -m tambo --list
    python -m tambo JOB BASE [--out PATH] [--format parquet|csv] [--show N]

``BASE`` is the folder holding the stored tables (``<table>.parquet``). The
result is written to ``--out`` (Parquet by default), or its first rows are
printed with ``--show``. Jobs are the functions of ``tambo.plans`` that take
``(spark, base)``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import tambo.plans
from tambo.session import build_session


def jobs() -> dict[str, object]:
    """Every job of ``tambo.plans``, by name."""
    found = {}
    for info in pkgutil.iter_modules(tambo.plans.__path__):
        module = importlib.import_module(f"tambo.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tambo", description="Run one tambo job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--show", type=int, default=0)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.base:
        parser.error(f"unknown job {args.job!r} or missing BASE; use --list")
    spark = build_session(app=f"tambo-{args.job}")
    df = registry[args.job](spark, args.base)
    if args.out:
        writer = df.write.mode("overwrite")
        writer.parquet(args.out) if args.format == "parquet" else writer.option("header", True).csv(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
