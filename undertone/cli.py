"""CLI for the scoring and counting jobs, streaming monitors, archive tools and jobs that read a data directory."""

import argparse
import inspect
import logging
import runpy
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from undertone.models import classifier
from undertone.operators import archive_upkeep, raw_scoring, scorers, scoring
from undertone.operators.word_lists import LIST_NAMES, WordLists
from undertone.plans.catalog import JOBS
from undertone.session import build_session
from undertone.sources import archive, topics
from undertone.sources.object_store import build_s3_settings
from undertone.sources.sinks import BatchLog
from undertone.sources.tables import stream_table
from undertone.sources.word_files import read_word_file
from undertone.streaming import authors, counting, stories, trends
from undertone.streaming.schedule import Schedule, await_all
from undertone.streaming.scoring import start_scoring

MONITORS = {
    "spikes": trends.NegativeSpikes,
    "hashtags": trends.HashtagLeaderboard,
    "stories": stories.EmergingStories,
    "sessions": authors.AuthorSessions,
    "streaks": authors.NegativeStreaks,
    "complaints": authors.ComplaintReplies,
}
_SCORER_CHOICES = "lexicon, raw, model:FOLDER or python:FILE:FUNCTION"


def resolve_scorer(spec: str, lists: WordLists) -> scorers.Scorer:
    """Return the scorer specified by a ``--scorer`` argument."""
    match spec.split(":", 1):
        case ["lexicon"]:
            return scorers.lexicon_scorer(lists)
        case ["raw"]:
            return lambda posts: raw_scoring.score_raw(posts, lists)
        case ["model", model_dir]:
            return classifier.load_scorer(lists.spark, model_dir)
        case ["python", target] if ":" in target:
            script_path, function_name = target.rsplit(":", 1)
            return scorers.python_scorer(runpy.run_path(script_path)[function_name])
    raise ValueError(f"unknown scorer {spec!r}; expected {_SCORER_CHOICES}")


def _build_schedule(args: argparse.Namespace) -> Schedule:
    return Schedule(args.checkpoint, None if args.once else args.every)


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.brokers:
        return topics.read_topics(
            spark, args.brokers, args.topic, args.max_batch_messages
        )
    messages = stream_table(spark, args.data_dir, "messages")
    return (
        messages.filter(messages.topic.isin(args.topic.split(",")))
        if args.topic
        else messages
    )


def _run_score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label the message stream and append it to a CSV archive."""
    lists = WordLists.read(spark, args.word_lists)
    start_scoring(
        _messages(spark, args),
        lists,
        args.output,
        _build_schedule(args),
        scorer=resolve_scorer(args.scorer, lists),
        time="msg_time" if args.event_time else None,
    ).awaitTermination()


def _run_count(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream existing and new CSV archive files and maintain running counts per label and five-minute window."""
    records = archive.stream_records(
        spark,
        args.archive,
        infer_schema=args.infer_schema,
        max_batch_files=args.max_batch_files,
    )
    schedule, queries = _build_schedule(args), []
    if args.form == "table":
        start_query = counting.start_counts_upsert
        sink = counting.counts_table(spark, args.output)
    elif args.form == "chart":
        start_query = counting.start_chart_feed
        sink = BatchLog(spark, args.output, counting.FEED_SCHEMA)
    else:
        start_query = counting.start_counting
        sink = BatchLog(spark, args.output, counting.COUNTS_SCHEMA)
        if not counting.checkpoint_uses_archive_source(spark, schedule):
            preaggregation_query, records = counting.start_preaggregation(
                records, schedule
            )
            queries.append(preaggregation_query)
    await_all(
        *queries,
        start_query(archive.filter_valid_posts(records), sink, schedule),
        counting.start_rejects_log(
            records, args.rejects or f"{args.output.rstrip('/')}-rejects", schedule
        ),
    )


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Label the message stream and run the selected streaming monitor."""
    posts = scoring.labelled_posts(
        _messages(spark, args), WordLists.read(spark, args.word_lists)
    )
    MONITORS[args.monitor](spark, args.output).start(
        posts, _build_schedule(args)
    ).awaitTermination()


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a directory of historical CSV files into the "posts" and "quarantine" tables."""
    archive_upkeep.import_folder(
        spark, args.archive, f"{args.output}/posts", f"{args.output}/quarantine"
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish posts from a CSV archive to a topic."""
    sink = topics.TopicSink(args.brokers, args.output)
    archive_upkeep.republish_posts(
        archive.filter_valid_posts(archive.read_records(spark, args.archive)),
        sink,
        args.topic,
    )


def _run_word_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert published word files to a directory of Parquet word lists."""
    tables = {
        name: read_word_file(spark, name, path)
        for name in LIST_NAMES
        if (path := getattr(args, name))
    }
    lists = WordLists.of(spark, **tables)
    for name in LIST_NAMES:
        lists.table(name).write.parquet(f"{args.output}/{name}.parquet")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on a data directory and show or write its result."""
    result = JOBS[args.job](
        spark, args.data_dir, **({"keep": args.keep} if args.keep else {})
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _add_schedule_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        help="a local folder, or an address such as s3a://bucket/path",
    )
    parser.add_argument(
        "--checkpoint", required=True, help="where the job records its progress"
    )
    parser.add_argument(
        "--every",
        default=Schedule.every,
        help="the interval between batches (%(default)s)",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off what is there, then stop"
    )


def _add_message_source_args(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--brokers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--data-dir", help="stream the messages table of this folder instead"
    )
    parser.add_argument(
        "--topic", help="comma-separated topics; required with --brokers"
    )
    parser.add_argument(
        "--max-batch-messages",
        type=int,
        default=topics.MAX_BATCH_MESSAGES,
        help="the most that one batch takes from the brokers, or 0 for no limit (%(default)s)",
    )
    parser.add_argument(
        "--word-lists", required=True, help="the folder with the word lists"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="undertone", description="Sentiment analytics for streams of short texts."
    )
    parser.add_argument("--s3-endpoint", help="the address of an S3-compatible store")
    parser.add_argument("--s3-region")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action, **options) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, **options
        )
        subparser.set_defaults(action=action)
        return subparser

    score_parser = add_command("score", _run_score)
    _add_message_source_args(score_parser)
    _add_schedule_args(score_parser)
    score_parser.add_argument("--scorer", default="lexicon", help=_SCORER_CHOICES)
    score_parser.add_argument(
        "--event-time",
        action="store_true",
        help="stamp posts with their own time, not the clock's",
    )

    count_parser = add_command("count", _run_count)
    count_parser.add_argument("archive")
    _add_schedule_args(count_parser)
    count_parser.add_argument(
        "--form",
        choices=("log", "table", "chart"),
        default="log",
        help="log every new total, keep a table of the current ones, or feed a bar chart (%(default)s)",
    )
    count_parser.add_argument(
        "--rejects",
        help="where to record the files and records passed over (OUTPUT-rejects)",
    )
    count_parser.add_argument(
        "--infer-schema",
        action="store_true",
        help="take the fields from the files that are there",
    )
    count_parser.add_argument("--max-batch-files", type=int)

    monitor_parser = add_command("monitor", _run_monitor)
    monitor_parser.add_argument("monitor", choices=MONITORS)
    _add_message_source_args(monitor_parser)
    _add_schedule_args(monitor_parser)

    import_parser = add_command("import", _run_import)
    import_parser.add_argument("archive")
    import_parser.add_argument("--output", required=True)

    publish_parser = add_command("publish", _run_publish)
    publish_parser.add_argument("archive")
    publish_parser.add_argument("--topic", required=True)
    sink_group = publish_parser.add_mutually_exclusive_group(required=True)
    sink_group.add_argument("--brokers")
    sink_group.add_argument("--output", help="write the records to this folder instead")

    word_lists_parser = add_command("word-lists", _run_word_lists)
    word_lists_parser.add_argument("--output", required=True)
    for name in LIST_NAMES:
        word_lists_parser.add_argument(
            f"--{name.replace('_', '-')}", metavar="FILE", required=name == "lexicon"
        )

    jobs_help = "\n".join(
        f"{name}\n    {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    run_parser = add_command(
        "run",
        _run,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output",
        help="write the result here as Parquet instead of showing its first rows",
    )
    run_parser.add_argument(
        "--keep",
        help="a folder for the tables and models that the job writes on its way",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if getattr(args, "brokers", None) and not args.topic:
        parser.error("--brokers needs --topic")
    if (
        getattr(args, "keep", None)
        and "keep" not in inspect.signature(JOBS[args.job]).parameters
    ):
        parser.error(f"{args.job} does not take --keep")
    logging.basicConfig()
    logging.getLogger("undertone").setLevel(logging.INFO)
    args.action(
        build_session(
            f"undertone {args.command}",
            build_s3_settings(args.s3_endpoint, args.s3_region),
        ),
        args,
    )
