"""Run one corpus job on a folder of tables, and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tillhouse.cli import setting
from tillhouse.llm import jobs
from tillhouse.session import get_spark_session

JOBS = (
    jobs.judge_quality,
    jobs.classify_quality,
    jobs.score_fluency,
    jobs.scan_licenses,
    jobs.link_similar_texts,
    jobs.link_similar_vectors,
    jobs.remove_repeated_passages,
    jobs.plan_source_mix,
    jobs.encode_and_decode,
    jobs.store_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", required=True, help="the folder of the tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        subparser.add_argument(
            "--conf", type=setting, action="append", metavar="KEY=VALUE"
        )
        if job is jobs.store_token_ids:
            subparser.add_argument(
                "--path", required=True, help="a new folder for the token files"
            )

    options = vars(parser.parse_args(argv))
    job, output, master, conf = map(options.pop, ("job", "output", "master", "conf"))
    spark = get_spark_session(f"tillhouse {job.__name__}", master, dict(conf or []))
    job(spark, **options).write.parquet(output)


if __name__ == "__main__":
    main()
