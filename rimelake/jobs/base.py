"""Shared job infrastructure: argument parsing, session setup, result logging and exit codes."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NoReturn

from pyspark.sql import SparkSession

from rimelake.reporting import LOG_PREFIX, logger, log_message
from rimelake.session import start_session

EXIT_FAILED, EXIT_USAGE = 1, 2


class UsageError(ValueError):
    """Raised when a job is submitted with an unknown name or an invalid argument."""


class JobArgumentParser(argparse.ArgumentParser):
    """A parser that raises rather than exits, so jobs can be submitted programmatically."""

    def error(self, message: str) -> NoReturn:
        raise UsageError(f"{message}\n{self.format_usage()}")


@dataclass(frozen=True)
class Job:
    """A named Spark job; ``work`` executes it and returns a summary metric for its output."""

    name: str
    summary: str
    declare: Callable[[JobArgumentParser], None]
    work: Callable[[SparkSession, argparse.Namespace], int]

    def submit(
        self, arguments: Sequence[str], spark: SparkSession | None = None
    ) -> int:
        """Parse the arguments and run the job, starting a session if none is provided."""
        parser = JobArgumentParser(
            self.name, description=self.summary, allow_abbrev=False
        )
        self.declare(parser)
        options = parser.parse_args([str(argument) for argument in arguments])
        if spark is None:
            with start_session(self.name) as session:
                return self._run(session, options)
        return self._run(spark, options)

    def main(self, arguments: Sequence[str] | None = None) -> int:
        """Run the job from the command line and return the exit code."""
        try:
            self.submit(sys.argv[1:] if arguments is None else arguments)
        except UsageError as error:
            print(f"{self.name}: {error}", file=sys.stderr)
            return EXIT_USAGE
        except Exception:
            logger.exception("%sJob %s failed", LOG_PREFIX, self.name)
            return EXIT_FAILED
        return 0

    def _run(self, spark: SparkSession, options: argparse.Namespace) -> int:
        result = self.work(spark, options)
        log_message(f"Job {self.name} finished with result {result}")
        return result


def location(text: str) -> str:
    """Validate a path argument, rejecting blank values (e.g. from an unset shell variable)."""
    if not text.strip():
        raise ValueError("a location must not be empty")
    return text


def positive(text: str) -> int:
    """Parse a positive integer argument."""
    if int(text) < 1:
        raise ValueError(f"{text} is not positive")
    return int(text)


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument."""
    name, value = text.split("=", 1)
    return name.strip(), value
