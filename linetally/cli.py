"""The command line. The exit status is 0 for success, 1 for a failed run, 2 for bad arguments."""

import argparse
import logging
import signal
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linetally.jobs.answers import ask, write_answer
from linetally.jobs.batch import DEFAULT_PATTERN, BatchArguments, run_and_report
from linetally.jobs.publisher import publish_files
from linetally.jobs.repair import lost_counts, repair_store
from linetally.operators.top_lists import DEFAULT_TOP_SIZE, stored_top_lists
from linetally.plans import all_queries
from linetally.scaling.ordering import validate_top_size
from linetally.settings import MANY_SMALL_FILES, default_settings, file_listing_settings
from linetally.sources.filesystem import FileSystem
from linetally.sources.store import Store
from linetally.sources.text_files import TextFiles
from linetally.sources.topics import (
    DEFAULT_TOPIC,
    Broker,
    FolderBroker,
    KafkaBroker,
    validate_topic,
)
from linetally.streaming.file_feed import start_file_feed
from linetally.streaming.micro_batches import DEFAULT_BATCH_PERIOD_MS, StreamOptions
from linetally.streaming.text_job import start_text_job

# Subcommands validate their arguments and return a callable, so bad input fails before Spark starts.
Command = Callable[[SparkSession], None]

_log = logging.getLogger("linetally")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        command = args.command(args)
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    try:
        builder = SparkSession.builder.appName("linetally").config(
            "spark.ui.enabled", "false"
        )
        command(builder.getOrCreate())
    except Exception:
        _log.exception("the run failed")
        return 1
    return 0


def _build_batch_command(given: argparse.Namespace) -> Command:
    arguments = BatchArguments(
        given.files_path, given.pattern, given.top_size, given.cache_level
    )
    return lambda spark: _print_report(
        run_and_report(spark, arguments, Store.at(spark, given.store))
    )


def _stream(given: argparse.Namespace) -> Command:
    validate_topic(given.topic)
    checkpoint = given.checkpoint or f"{given.store}/checkpoints/{given.topic}"
    options = StreamOptions(checkpoint, given.batch_period_ms, given.until_caught_up)

    def run(spark: SparkSession) -> None:
        broker = _create_broker(spark, given)
        store = Store.at(spark, given.store)
        with default_settings(spark, file_listing_settings(spark)):
            _await_termination(
                start_text_job(broker, store, options, given.topic, given.skip_backlog)
            )

    return run


def _build_top_command(given: argparse.Namespace) -> Command:
    validate_top_size(given.top_size)

    def run(spark: SparkSession) -> None:
        _print_report(
            stored_top_lists(_open_existing_store(spark, given.store), given.top_size)
        )

    return run


def _publish(given: argparse.Namespace) -> Command:
    validate_topic(given.topic)

    def run(spark: SparkSession) -> None:
        files = TextFiles(spark, given.files_path, given.pattern)
        broker = _create_broker(spark, given)
        if given.kafka:
            broker.send(files.lines(), given.topic)
            return
        receipts = publish_files(files, broker, given.topic)
        _log.info("the topic %s holds %d files", given.topic, receipts.count())

    return run


def _build_feed_command(given: argparse.Namespace) -> Command:
    validate_topic(given.topic)
    options = StreamOptions(
        given.checkpoint, given.batch_period_ms, given.until_caught_up
    )

    def run(spark: SparkSession) -> None:
        path = given.files_path
        broker = _create_broker(spark, given)
        with default_settings(spark, MANY_SMALL_FILES | file_listing_settings(spark)):
            _await_termination(
                start_file_feed(path, broker, options, given.topic, given.pattern)
            )

    return run


def _build_sql_command(given: argparse.Namespace) -> Command:
    def run(spark: SparkSession) -> None:
        store = _open_existing_store(spark, given.store)
        if given.output:
            write_answer(store, given.statement, given.output)
        else:
            _print_all_rows(ask(store, given.statement))

    return run


def _build_repair_command(given: argparse.Namespace) -> Command:
    def run(spark: SparkSession) -> None:
        store = _open_existing_store(spark, given.store)
        repair_store(store)
        quarantine = lost_counts(store)
        _log.info(
            "%d words without a count are in %s",
            quarantine.read().count(),
            quarantine.path,
        )

    return run


def _build_compact_command(given: argparse.Namespace) -> Command:
    return lambda spark: _open_existing_store(spark, given.store).compact()


def _build_query_command(given: argparse.Namespace) -> Command:
    def run(spark: SparkSession) -> None:
        result = all_queries()[given.name](spark, given.data_dir)
        if given.output:
            result.write.parquet(given.output)
        else:
            _print_all_rows(result)

    return run


def _create_broker(spark: SparkSession, given: argparse.Namespace) -> Broker:
    if given.kafka:
        return KafkaBroker(spark, given.kafka, dict(given.kafka_option))
    return FolderBroker(spark, given.topic_folder)


def _print_all_rows(result: DataFrame) -> None:
    """Print all rows as tab-separated values, fetching one partition at a time."""
    print(*result.columns, sep="\t")
    for row in result.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")


def _await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate. SIGINT (Ctrl-C) and SIGTERM stop it without an error."""
    received_signals = []
    previous_handlers = {
        sig: signal.signal(sig, lambda signum, _: received_signals.append(signum))
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not received_signals and not query.awaitTermination(timeout=1):
            continue
        query.stop()
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _open_existing_store(spark: SparkSession, path: str) -> Store:
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"there is no store at {path}")
    return Store.at(spark, path)


def _print_report(report: DataFrame) -> None:
    """Print top-N lists and counters as tab-separated section, place, amount and item."""
    for row in report.orderBy("section", "place", "item").toLocalIterator():
        print(row.section, row.place or "", row.amount, row.item, sep="\t")


def _path(text: str) -> str:
    if not text.strip():
        raise argparse.ArgumentTypeError("the path must not be empty")
    return text


def _build_parser() -> argparse.ArgumentParser:
    def make_parent(name: str, **kwargs) -> argparse.ArgumentParser:
        parent = argparse.ArgumentParser(add_help=False)
        parent.add_argument(name, **kwargs)
        return parent

    files = make_parent(
        "--files-path", required=True, type=_path, help="a file, a folder or a glob"
    )
    store = make_parent(
        "--store", required=True, type=_path, help="the folder of the three tables"
    )
    top_size = make_parent(
        "--top-size", type=int, default=DEFAULT_TOP_SIZE, help="default: %(default)s"
    )
    output = make_parent(
        "--output", type=_path, help="a new Parquet folder, in place of printing"
    )
    trigger = make_parent(
        "--batch-period-ms", type=int, default=DEFAULT_BATCH_PERIOD_MS
    )
    trigger.add_argument(
        "--until-caught-up", action="store_true", help="stop when nothing is waiting"
    )
    topic = make_parent("--topic", default=DEFAULT_TOPIC, help="default: %(default)s")
    broker = topic.add_mutually_exclusive_group(required=True)
    broker.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")
    broker.add_argument(
        "--topic-folder", type=_path, help="a folder that stands for the broker"
    )
    topic.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )

    parser = argparse.ArgumentParser(prog="linetally", description=__doc__)
    commands = parser.add_subparsers(required=True)

    batch = commands.add_parser(
        "batch", parents=[files, store, top_size], help="count text files"
    )
    batch.add_argument(
        "--pattern", help=f"the names to read; in a folder: {DEFAULT_PATTERN}"
    )
    batch.add_argument(
        "--cache-level", default="NONE", help="a Spark storage level for the lines"
    )
    batch.set_defaults(command=_build_batch_command)

    stream = commands.add_parser(
        "stream", parents=[store, topic, trigger], help="count a topic"
    )
    stream.add_argument(
        "--checkpoint", type=_path, help="default: a folder in the store"
    )
    stream.add_argument(
        "--skip-backlog", action="store_true", help="begin at the topic's end"
    )
    stream.set_defaults(command=_stream)

    top = commands.add_parser(
        "top", parents=[store, top_size], help="print a store's top lists"
    )
    top.set_defaults(command=_build_top_command)

    publish = commands.add_parser(
        "publish", parents=[files, topic], help="send files to a topic"
    )
    publish.add_argument("--pattern", default="*", help="the names to read")
    publish.set_defaults(command=_publish)

    feed = commands.add_parser(
        "feed", parents=[files, topic, trigger], help="publish arriving files"
    )
    feed.add_argument("--pattern", default="*", help="the names to read")
    feed.add_argument(
        "--checkpoint", required=True, type=_path, help="remembers what was sent"
    )
    feed.set_defaults(command=_build_feed_command)

    sql = commands.add_parser("sql", parents=[store, output], help="ask a store in SQL")
    sql.add_argument("statement", help="a query of PhraseSize, WordSize and WordCount")
    sql.set_defaults(command=_build_sql_command)

    compact = commands.add_parser(
        "compact", parents=[store], help="make a store faster to ask"
    )
    compact.set_defaults(command=_build_compact_command)

    repair = commands.add_parser(
        "repair", parents=[store], help="mend what faulty runs have left"
    )
    repair.set_defaults(command=_build_repair_command)

    queries = all_queries()
    query = commands.add_parser(
        "query",
        parents=[output],
        help="run a ready-made query",
        epilog="\n".join(
            f"{n}\n    {q.__doc__.splitlines()[0]}" for n, q in queries.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of those below"
    )
    query.add_argument(
        "--data-dir", required=True, type=_path, help="the folder of the tables"
    )
    query.set_defaults(command=_build_query_command)
    return parser
