"""Run one job from the command line.

    python -m starmetrics JOB SOURCE_DIR [--output PATH] [--show N] [--master URL]
                          [--conf KEY=VALUE ...] [--warehouse NAMESPACE=LOCATION]

JOB is a function of ``starmetrics.jobs`` (``warehouse_build``,
``regional_revenue``, ``by_brand`` and so on); ``--list`` prints them.  The
result is written as Parquet to ``--output`` or its first rows are shown.

With ``--warehouse``, ``warehouse_build`` stores its tables at that place, for the
days from ``--calendar FIRST LAST``; all other jobs read the build stored there.
``metric_query`` answers a question of your own:

    python -m starmetrics metric_query SOURCE_DIR --measures "Total Net Amount" aov
        --dimensions "Customer Region" "Ship Year" --where "`Ship Year` > 1995"
        --order-by "total_net_amount desc" --limit 10
"""

from __future__ import annotations

import argparse
import inspect

from starmetrics import jobs
from starmetrics.session import build_session


def job_names() -> list[str]:
    names = []
    for name, value in vars(jobs).items():
        if name.startswith("_") or not callable(value) or inspect.isclass(value):
            continue
        params = list(inspect.signature(value).parameters)
        if params == ["spark", "source_dir"] and value.__module__ == jobs.__name__:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starmetrics", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--conf", action="append", default=[])
    parser.add_argument("--warehouse", metavar="NAMESPACE=LOCATION",
                        help="where warehouse_build stores its tables and other jobs read them")
    parser.add_argument("--calendar", nargs=2, metavar=("FIRST", "LAST"), default=jobs.DEFAULT_CALENDAR,
                        help="days of the calendar that warehouse_build stores with --warehouse")
    for option in ("--dimensions", "--measures", "--order-by"):
        parser.add_argument(option, nargs="+", default=[], help="for metric_query")
    parser.add_argument("--where", help="for metric_query")
    parser.add_argument("--limit", type=int, help="for metric_query")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return
    if args.job not in (*job_names(), "metric_query"):
        parser.error(f"unknown job {args.job!r}; use --list")
    if not args.source_dir:
        parser.error("SOURCE_DIR is required")
    if args.warehouse and "=" not in args.warehouse:
        parser.error("--warehouse takes NAMESPACE=LOCATION")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(master=args.master, conf=conf)
    namespace, _, location = (args.warehouse or "").partition("=")
    if location and args.job == "warehouse_build":
        result = jobs.build_named_warehouse(spark, args.source_dir, location, namespace, args.calendar)
    else:
        if location:
            jobs.open_stored_warehouse(spark, args.source_dir, location, namespace)
        asked = (args.dimensions, args.measures, args.where, args.order_by, args.limit) if args.job == "metric_query" else ()
        result = getattr(jobs, args.job)(spark, args.source_dir, *asked)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
