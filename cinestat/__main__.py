"""Command line: run one catalogue query over a data folder.

    python -m cinestat QUERY DATA_DIR [--show N] [--out PATH] [--master URL]

The result is shown (``--show``) or written as Parquet to a new folder
(``--out``; an existing folder is never replaced).  Jobs
that write their own outputs keep them under the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse

from cinestat.plans import catalog, feed, jobs, storage
from cinestat.session import build_session
from cinestat.streaming import jobs as streams

MODULES = (catalog, storage, feed, jobs, streams)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cinestat", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="query name, e.g. clean_catalog or top_franchises")
    parser.add_argument("data_dir", help="folder holding film_records, film_feed and film_requests")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new folder instead")
    parser.add_argument("--master", help="Spark master URL (default: the session's)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = find_query(args.query)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=60)


if __name__ == "__main__":
    main()
