"""Run the jobs, streams, models and reports on court case timelines."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from docketline.cli import analysis, jobs, streams
from docketline.cli.commands import Commands


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Master, memory and other settings come from ``spark-submit`` or Spark's defaults."""
    parser = argparse.ArgumentParser(prog="docketline", description=__doc__)
    registry = Commands(parser)
    for module in (jobs, streams, analysis):
        module.add_commands(registry)
    options = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("docketline").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"docketline {options.command}").config(
        "spark.ui.enabled", "false"
    )
    options.run(SparkSession.getActiveSession() or builder.getOrCreate(), options)
