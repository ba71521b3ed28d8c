"""Run one peakreel job from the command line.

    python -m peakreel program_ranking --root /data/tables --day 20230904 --show 20
    python -m peakreel daily_highlight_manifests --root /data/tables --day 20230904 --n 5 \
        --checkpoint-dir hdfs:///shared/checkpoints --out hdfs:///highlights/daily
"""

from __future__ import annotations

import argparse
import inspect

from peakreel.catalog import JOBS
from peakreel.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="peakreel", description="Run a peakreel job over a folder of tables.")
    parser.add_argument("job", choices=sorted(JOBS), help="job name")
    parser.add_argument("--root", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--day", help="day folder (yyyyMMdd) for daily jobs; default: latest day in the log")
    parser.add_argument("--n", type=int, help="number of top programs, for jobs that take it")
    parser.add_argument("--k", type=int, help="clips per title, for jobs that take it")
    parser.add_argument("--pattern", help="day-folder pattern ('*', '?') for span jobs")
    parser.add_argument("--catalog", help="catalogue CSV, for jobs over the raw log layout")
    parser.add_argument("--flat-files", action="store_true", default=None, help="--root holds flat <id>.json manifests")
    parser.add_argument("--out", help="output folder for jobs that write")
    parser.add_argument("--write", help="also write the returned table as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and default outputs")
    args = parser.parse_args(argv)

    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    options = {"day": args.day, "n": args.n, "k": args.k, "pattern": args.pattern, "out_dir": args.out,
               "catalog_csv": args.catalog, "flat_files": args.flat_files}
    kwargs = {k: v for k, v in options.items() if v is not None and k in accepted}
    result = job(spark, args.root, **kwargs)
    if args.write:
        result.write.mode("overwrite").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
