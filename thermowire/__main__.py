"""Run one named job and write its result.

    python -m thermowire JOB TABLES_DIR OUTPUT [--format parquet]
    spark-submit --py-files thermowire.zip thermowire/__main__.py JOB TABLES_DIR OUTPUT

``JOB`` is the name of a job function in ``thermowire.plans`` (for example
``max_temperature_per_device``), ``TABLES_DIR`` the folder holding the input
tables and ``OUTPUT`` where the result is written.
"""

from __future__ import annotations

import argparse

from thermowire.plans import backfill_jobs, delivery_jobs, ingest_jobs, reading_jobs, store_jobs, stream_jobs

_MODULES = (ingest_jobs, reading_jobs, store_jobs, backfill_jobs, delivery_jobs, stream_jobs)


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in _MODULES:
        job = getattr(module, name, None)
        if callable(job) and getattr(job, "__module__", "") == module.__name__ and not name.startswith("_"):
            return job
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="thermowire", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"thermowire-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.tables_dir).write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
