"""Run one report or streaming job from the command line.

    python -m bazaar commerce.revenue_by_market /data/marketplace --show 20
    python -m bazaar activity.funnel_daily /data/marketplace --out /reports/funnel
    python -m bazaar --list
    python -m bazaar stream jobs.dedup_events /landing /out/first_copies /ckpt/first_copies
    python -m bazaar stream windows.tumbling_counts /landing /out/tumbling /ckpt/tumbling --every "1 minute"

A report is named ``<module>.<function>`` of ``bazaar.plans``.  With ``--out``
the result is written as Parquet (overwriting the folder); otherwise the
first rows are printed.  A streaming job is named ``<module>.<function>`` of
``bazaar.streaming`` and takes its folders in order; it processes what is
available and stops, or with ``--every`` runs until interrupted.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import bazaar.plans
from bazaar.session import build_session


def _reports():
    for mod in pkgutil.iter_modules(bazaar.plans.__path__):
        if mod.name == "common":
            continue
        module = importlib.import_module(f"bazaar.plans.{mod.name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                yield f"{mod.name}.{name}", fn


def _stream_jobs():
    for mod_name in ("jobs", "windows", "event_table", "market_sales"):
        module = importlib.import_module(f"bazaar.streaming.{mod_name}")
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[0] == "spark" and "checkpoint_dir" in params:
                yield f"{mod_name}.{name}", fn


def stream_main(argv) -> None:
    parser = argparse.ArgumentParser(prog="bazaar stream")
    parser.add_argument("job", nargs="?", help="<module>.<function>, e.g. jobs.dedup_events")
    parser.add_argument("folders", nargs="*", help="the job's folders, in order")
    parser.add_argument("--every", help="run continuously at this interval, e.g. '1 minute'")
    parser.add_argument("--files-per-batch", type=int, help="most files of a micro-batch; default: all that landed")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the streaming jobs")
    args = parser.parse_args(argv)
    jobs = dict(_stream_jobs())
    if args.list or not args.job:
        for name, fn in sorted(jobs.items()):
            params = [p for p in inspect.signature(fn).parameters if p not in ("spark", "every", "files_per_batch")]
            print(f"{name:40s} {' '.join(params)}")
        return
    if args.job not in jobs:
        parser.error("give a job from --list")
    spark = build_session(master=args.master)
    handle = jobs[args.job](spark, *args.folders, every=args.every, files_per_batch=args.files_per_batch)
    if args.every:
        for query in handle if isinstance(handle, tuple) else (handle,):
            query.awaitTermination()


def main(argv=None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0] == "stream":
        stream_main(argv[1:])
        return
    parser = argparse.ArgumentParser(prog="bazaar", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("report", nargs="?", help="<module>.<function>, e.g. commerce.revenue_by_market")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    reports = dict(_reports())
    if args.list or not args.report:
        for name, fn in sorted(reports.items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:50s} {doc[0] if doc else ''}")
        return
    if args.report not in reports or not args.base_dir:
        parser.error("give a report from --list and the data folder")
    spark = build_session(master=args.master)
    result = reports[args.report](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
