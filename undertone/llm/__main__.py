"""Run a corpus job on a data directory: ``python -m undertone.llm JOB DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from undertone.llm import jobs
from undertone.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.rule_verdicts,
        jobs.quality_scores,
        jobs.document_languages,
        jobs.deduplicated_lines,
        jobs.simhash_classes,
        jobs.document_fingerprints,
        jobs.repeated_passages,
        jobs.byte_pair_round_trip,
        jobs.stored_tokens,
        jobs.packed_pieces,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="undertone.llm",
        description="Prepare a corpus for training language models.",
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.job), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
