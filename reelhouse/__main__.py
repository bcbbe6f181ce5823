"""Run one catalogue query from the command line.

    python -m reelhouse full_refresh /data/catalogue
    python -m reelhouse genre_metrics /data/catalogue --out /data/out/genre_metrics

The session takes its master and settings from the environment (for example
``spark-defaults.conf``). Without ``--out`` the first rows are shown; with it
the full result is written as Parquet to that folder (which must not exist
yet).
"""

from __future__ import annotations

import argparse
import inspect

from reelhouse import catalogue
from reelhouse.session import build_session


def available() -> list[str]:
    return sorted(
        name
        for name, fn in vars(catalogue).items()
        if inspect.isfunction(fn)
        and fn.__module__ == catalogue.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelhouse", description="Run one catalogue query.")
    parser.add_argument("query", choices=available())
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    spark = build_session()
    result = getattr(catalogue, args.query)(spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
