"""Run one named query over a table folder from the command line.

    python -m postpulse QUERY TABLE_FOLDER [--out PATH] [--show N]

QUERY is any function of :mod:`postpulse.plans.queries` taking
``(spark, table_folder)``. With ``--out`` the result is written as parquet;
otherwise its first rows are printed. The session uses the settings of
:func:`postpulse.session.build_session`; ``spark.checkpoint.dir`` must name a
folder every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect

from postpulse.plans import queries
from postpulse.session import build_session


def available() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(queries, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == queries.__name__ and params[:2] == ["spark", "root"]:
            names.append(name)
    return names


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postpulse", description=__doc__.splitlines()[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    df = getattr(queries, args.query)(spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
