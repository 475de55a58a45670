"""Command-line entry point for the corpus jobs: ``python -m ledgerwatch.llm``."""

from ledgerwatch import cli
from ledgerwatch.jobs import get_module_jobs
from ledgerwatch.llm import queries

cli.run(
    cli.build_jobs_parser(
        get_module_jobs(queries),
        "ledgerwatch.llm",
        "Training data for language models on Apache Spark.",
    )
)
