"""Run one of the restaurant group's queries or jobs: ``python -m rowmark NAME INPUT [OUTPUT]``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from rowmark.errors import RowmarkError
from rowmark.restaurant.catalog import get_description, get_queries, get_write_jobs
from rowmark.session import get_session
from rowmark.sources.tables import save


def _parser() -> argparse.ArgumentParser:
    sections = {
        "queries": get_queries(),
        "jobs, which need an output": get_write_jobs(),
    }
    listing = "\n\n".join(
        "\n".join(
            [
                f"{title}:",
                *(
                    f"  {name}: {get_description(func)}"
                    for name, func in entries.items()
                ),
            ]
        )
        for title, entries in sections.items()
    )
    parser = argparse.ArgumentParser(
        prog="rowmark",
        description="Run one of the restaurant group's queries or jobs.",
        epilog=listing.replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("name", help="one of the queries or jobs below")
    parser.add_argument("input", help="the folder of raw tables, or of export files")
    parser.add_argument(
        "output", nargs="?", help="where to store the result; else it is shown"
    )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace a stored result"
    )
    parser.add_argument(
        "--every", help="keep a stream running at this interval, e.g. '1 minute'"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    query = get_queries().get(args.name)
    job = get_write_jobs().get(args.name)
    if not query and not job:
        parser.error(f"there is no query or job {args.name!r}; --help lists them")
    if job and not args.output:
        parser.error(f"{args.name} needs an output")
    options = {name: getattr(args, name) for name in ("overwrite", "every")}
    options = {name: value for name, value in options.items() if value}
    for name in options.keys() - inspect.signature(job or save).parameters.keys():
        parser.error(f"{args.name} does not take --{name}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rowmark").setLevel(logging.INFO)
    spark = get_session(args.name)
    try:
        if job:
            job(spark, args.input, args.output, **options)
        elif args.output:
            save(query(spark, args.input), args.output, **options)
        else:
            query(spark, args.input).show()
    except (RowmarkError, FileExistsError) as error:
        parser.exit(1, f"rowmark: {error}\n")


if __name__ == "__main__":
    main()
