"""Run a job from the command line.

    python -m dugout daily_incremental_run --root /data/landed --warehouse /data/warehouse
    python -m dugout reconcile_batter_metrics --root /data/landed --as-of 2027-01-10 --show 50
    python -m dugout duplicate_key_groups --root /data/landed --output /data/reports/dups
    python -m dugout load_pitch_days --root /data/landed --warehouse /data/warehouse \\
        --set days=2024-04-01,2024-04-02
    python -m dugout ad_hoc_sql --root /data/landed --set "statement=SELECT count(*) FROM teams"

``--set name=value`` gives any other parameter of the job.
A job's result is shown (``--show N``) or written as Parquet (``--output``).
The daily run and the check suite exit with status 1 when an audit fails, after their rows
are shown or written; the run's other writes stay.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from datetime import date

from dugout.plans import audits, jobs
from dugout.session import build_session


# Jobs whose verdict rows decide the exit status.
GATED = ("daily_check_suite", "daily_incremental_run")


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and inspect.signature(fn).return_annotation in ("DataFrame", "pyspark.sql.DataFrame")
    )


def _value(text: str, annotation: str):
    """The text of a parameter as the type its job declares."""
    if annotation.startswith("Sequence[date]"):
        return [date.fromisoformat(day) for day in text.split(",")]
    if annotation.startswith("dict"):
        return json.loads(text)
    if annotation.startswith("bool"):
        return {"true": True, "false": False}[text.lower()]
    kinds = {"date": date.fromisoformat, "int": int, "float": float}
    return kinds.get(annotation.split(" ")[0], str)(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m dugout", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--warehouse", help="folder of the stored tables (jobs that write)")
    parser.add_argument("--as-of", type=date.fromisoformat, help="run day (default: today)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("dugout").setLevel(logging.INFO)

    spark = build_session(app_name=f"dugout-{args.job}", master=args.master)
    fn = getattr(jobs, args.job)
    accepted = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in accepted:
        kwargs["as_of"] = args.as_of
    if args.warehouse and "warehouse" in accepted:
        kwargs["warehouse"] = args.warehouse
    for name, _, text in (setting.partition("=") for setting in args.set):
        if name not in accepted or name in ("spark", "root"):
            parser.error(f"{args.job} has no parameter {name!r}")
        kwargs[name] = _value(text, str(accepted[name].annotation))
    result = fn(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return int(args.job in GATED and bool(audits.failed_checks(result)))


if __name__ == "__main__":
    sys.exit(main())
