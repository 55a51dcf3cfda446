"""The command line: `python -m milkrun <command>`, or the same through `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from milkrun.catalog import JOBS, get_job_description
from milkrun.plans.refresh import LAYERS, run_refresh
from milkrun.quality.violations import report_contract
from milkrun.schemas import MUNICIPALITIES, RAW_TABLES
from milkrun.session import build_session
from milkrun.sources.csv_files import LINE_BREAK_TABLES
from milkrun.sources.extract import Extract
from milkrun.sources.loads import LoadStore
from milkrun.sources.warehouse import Warehouse
from milkrun.streaming import ingest, service
from milkrun.streaming.backfill import BATCH_BYTES, await_queries
from milkrun.streaming.pickups import ALERTS
from milkrun.synthetic.dataset import SEED, generate_dataset
from milkrun.synthetic.demo import build_demo
from milkrun.synthetic.facts import FIRST_DAY
from milkrun.synthetic.registers import default_municipalities

_ROWS_SHOWN = 50
_MAX_CELL_WIDTH = 40

# Options of `run`, each passed on to the jobs that have a parameter of that name.
_JOB_OPTIONS = {
    "as_of": datetime.fromisoformat,
    "since": datetime.fromisoformat,
    "cutoff": date.fromisoformat,
    "seed": int,
    "loads": int,
    "batch_bytes": int,
    "milk_price": float,
}


def _show(rows: DataFrame) -> None:
    rows.show(_ROWS_SHOWN, truncate=_MAX_CELL_WIDTH)


@contextmanager
def _override_multiline_tables(tables: Sequence[str] | None) -> Iterator[None]:
    """Name the tables with line breaks for one command, and leave the session as it was."""
    if tables is None:
        yield
        return
    settings = build_session().conf
    before = settings.get(LINE_BREAK_TABLES, None)
    settings.set(LINE_BREAK_TABLES, ",".join(tables))
    try:
        yield
    finally:
        if before is None:
            settings.unset(LINE_BREAK_TABLES)
        else:
            settings.set(LINE_BREAK_TABLES, before)


def _generate(args: argparse.Namespace) -> None:
    """Write a made-up raw data set as CSV."""
    sizes = (args.producers, args.vehicles, args.pickups)
    _show(
        generate_dataset(
            build_session(), args.raw_dir, *sizes, args.seed, None, args.first_day
        )
    )


def _demo(args: argparse.Namespace) -> None:
    """Build a whole made-up warehouse for the 30 days before a date."""
    sizes = (args.producers, args.vehicles, args.pickups)
    _show(
        build_demo(
            build_session(), args.out_dir, args.as_of, *sizes, args.seed
        ).orderBy(1)
    )


def _check(args: argparse.Namespace) -> None:
    """Run the data contract. Exits with status 1 if any rule is broken."""
    spark = build_session()
    extract = Extract(spark, args.data_dir)
    listed = (
        extract.municipalities
        if extract.has(MUNICIPALITIES)
        else default_municipalities(spark)
    )
    tables = {**extract.tables(*RAW_TABLES), MUNICIPALITIES: listed}
    broken = report_contract(Warehouse(spark, args.out_dir), tables, args.as_of).filter(
        "failed > 0"
    )
    if rules := broken.count():
        _show(broken.orderBy("table_name", "column_name", "rule_name"))
        raise SystemExit(f"{rules} rules are broken")


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the raw, silver and gold tables from CSV."""
    options = {"through": args.through, "infer": args.infer, "database": args.database}
    _show(run_refresh(build_session(), args.raw_dir, args.out_dir, **options))


def _ingest(args: argparse.Namespace) -> None:
    """Ingest the pickup CSV files that have landed in a folder, each exactly once."""
    spark = build_session()
    store = LoadStore(spark, args.out_dir)
    lines = ingest.read_line_stream(spark, args.inbox, batch_bytes=args.batch_bytes)
    await_queries(ingest.start_ingest(store, lines, args.every))
    _show(store.read(ingest.LEDGER))


def _watch(args: argparse.Namespace) -> None:
    """Turn the pickup and lot files that land into raw rows, silver pickups and alerts."""
    spark = build_session()
    store = LoadStore(spark, args.out_dir)
    producers = Extract(spark, args.data_dir).producers
    options = {"every": args.every, "batch_bytes": args.batch_bytes}
    await_queries(
        service.start_service(
            store, args.pickup_inbox, args.lot_inbox, producers, **options
        )
    )
    _show(store.read(ALERTS).orderBy("priority"))


def _list(_: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in JOBS.items():
        print(f"{name:32} {get_job_description(job)}")


def _run(args: argparse.Namespace) -> None:
    """Run one job, store its result as the table `result`, and show the first rows."""
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    options = {name: getattr(args, name) for name in _JOB_OPTIONS if name in args}
    if refused := options.keys() - accepted:
        raise SystemExit(f"{args.job} does not take {', '.join(sorted(refused))}")
    if "out_dir" in accepted:
        options["out_dir"] = args.out_dir
    spark = build_session()
    _show(
        Warehouse(spark, args.out_dir).replace(
            "result", job(spark, args.data_dir, **options)
        )
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="milkrun", description="Spark jobs for milk collection."
    )
    commands = parser.add_subparsers(required=True)

    def command(action, *folders: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        for folder in folders:
            sub.add_argument(folder)
        return sub

    generate = command(_generate, "raw_dir")
    demo = command(_demo, "out_dir")
    generate.add_argument("--first-day", type=datetime.fromisoformat, default=FIRST_DAY)
    demo.add_argument("--as-of", type=datetime.fromisoformat, required=True)
    for name, default in (
        ("producers", 50),
        ("vehicles", 15),
        ("pickups", 500),
        ("seed", SEED),
    ):
        for made_up in (generate, demo):
            made_up.add_argument(f"--{name}", type=int, default=default)

    check = command(_check, "data_dir", "out_dir")
    check.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )

    refresh = command(_refresh, "raw_dir", "out_dir")
    refresh.add_argument(
        "--through", choices=LAYERS, default="gold", help="last layer to build"
    )
    refresh.add_argument(
        "--infer", action="store_true", help="take column types from the data"
    )
    refresh.add_argument(
        "--database", help="register the tables in this catalog database"
    )

    for watcher in (
        command(_ingest, "inbox", "out_dir"),
        command(_watch, "pickup_inbox", "lot_inbox", "data_dir", "out_dir"),
    ):
        watcher.add_argument(
            "--every", help='keep watching at this interval, such as "1 minute"'
        )
        watcher.add_argument("--batch-bytes", type=int, default=BATCH_BYTES)

    command(_list)

    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir")
    run.add_argument("out_dir")
    for name, parse in _JOB_OPTIONS.items():
        run.add_argument(
            f"--{name.replace('_', '-')}", type=parse, default=argparse.SUPPRESS
        )

    for reader in (check, refresh, run):
        reader.add_argument(
            "--line-breaks",
            nargs="*",
            metavar="TABLE",
            help="the CSV tables whose fields may hold line breaks (default: all but the pickups);"
            " a large file of any other table is read in parallel",
        )
        reader.add_argument(
            "--no-line-breaks", dest="line_breaks", action="store_const", const=[]
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("milkrun").setLevel(logging.INFO)
    args = _parser().parse_args(arguments)
    try:
        with _override_multiline_tables(getattr(args, "line_breaks", None)):
            args.action(args)
    except FileNotFoundError as missing:
        raise SystemExit(str(missing)) from None
