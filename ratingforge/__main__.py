"""Run one job over a folder of raw tables and write its result.

    python -m ratingforge JOB --input FOLDER --output PATH [--format parquet] [--master local[8]]
                          [--checkpoint-dir SHARED] [--work-dir SHARED]
    python -m ratingforge --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect

JOB_MODULES = ("warehouse", "catalogue", "profiling", "training", "recommend", "events", "io",
               "retrain", "discovery", "live_model")


def jobs() -> dict:
    """Every public function of the job modules that takes (spark, folder) and returns a
    DataFrame."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"ratingforge.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "folder"] and \
                    str(sig.return_annotation) == "DataFrame" and attr != "stream_source":
                found[attr] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="ratingforge", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("--input", help="folder of raw tables")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints (spark.checkpoint.dir)")
    parser.add_argument("--work-dir", default=None,
                        help="folder for files that jobs write (ratingforge.work.dir)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    available = jobs()
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:28s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in available or not args.input or not args.output:
        parser.error("give a known JOB, --input and --output (see --list)")
    from ratingforge.session import build_session
    extra = {}
    if args.checkpoint_dir:
        extra["spark.checkpoint.dir"] = args.checkpoint_dir
    if args.work_dir:
        extra["ratingforge.work.dir"] = args.work_dir
    spark = build_session(f"ratingforge-{args.job}", master=args.master, extra=extra)
    available[args.job](spark, args.input).write.mode("errorifexists").format(args.format) \
        .save(args.output)
    spark.stop()


if __name__ == "__main__":
    main()
