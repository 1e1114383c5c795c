"""Run a sluice job from a shell and store its result.

    python -m sluice list
    python -m sluice run comedy_total_profit --data /data/landing --out /data/out/comedies
    python -m sluice run stocks_csv_ingest --data /data/landing --out /data/out/stocks --format json

``--data`` is the folder of landing tables; the result is written to ``--out`` as Parquet
(default), JSON or CSV, replacing what the folder held.  Jobs that need a database connection
take it from the session settings ``sluice.jdbc.*`` (pass them with ``spark-submit --conf``).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import audit, cars, lessons, movies, quarantine, stocks, texts

_MODULES = (cars, movies, stocks, texts, quarantine, audit, lessons)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan modules that takes ``(spark, folder)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters.values())
            takes_folder = [p.name for p in params[:2]] == ["spark", "folder"]
            rest_optional = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if takes_folder and rest_optional and signature.return_annotation == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job and store its result")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of landing tables")
    run.add_argument("--out", required=True, help="folder for the result")
    run.add_argument("--format", choices=["parquet", "json", "csv"], default="parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {summary[0] if summary else ''}")
        return
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m sluice list`")
    # A batch run from a shell: no web UI.
    spark = (
        SparkSession.builder.appName(f"sluice-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = available[args.job](spark, args.data)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)


if __name__ == "__main__":
    main()
