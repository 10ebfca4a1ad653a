"""Run one job from the command line (``python -m orderflow`` or ``spark-submit``).

    python -m orderflow breach_summary /data/landed --show 20
    python -m orderflow breach_rollup /data/landed --param as_of="2026-04-01 00:00:00" --out /data/marts/breaches
    python -m orderflow --list

Jobs are the functions of ``orderflow.plans`` taking ``(spark, root, **params)``. With ``--out``
the result is written as Parquet to a new folder; otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderflow.plans import commerce, fulfilment, ingest, maintenance, stream_jobs

MODULES = (fulfilment, commerce, ingest, maintenance, stream_jobs)


def jobs() -> dict:
    """Every public job function of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def _parse_param(text: str):
    key, _, value = text.partition("=")
    if value.startswith("[") and value.endswith("]"):
        return key, [v.strip() for v in value[1:-1].split(",") if v.strip()]
    if value.lstrip("-").isdigit():
        return key, int(value)
    return key, value


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run one job and show or write its result."""
    parser = argparse.ArgumentParser(prog="orderflow", description="Run one orderflow job.")
    parser.add_argument("job", nargs="?", help="job name, e.g. breach_summary")
    parser.add_argument("root", nargs="?", help="folder holding the landed tables as <name>.parquet")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value; lists as [a,b]")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root; see --list")

    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"orderflow-{args.job}").getOrCreate()
    params = dict(_parse_param(p) for p in args.param)
    result = available[args.job](spark, args.root, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
