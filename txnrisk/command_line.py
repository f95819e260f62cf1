"""Build a CLI from job functions: each becomes a subcommand, and its parameters after the SparkSession become options."""

import argparse
import inspect
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from txnrisk.session import build_session
from txnrisk.sources.schemas import SchemaError

Job = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


@dataclass(frozen=True)
class CommandLine:
    """Job registry and runner. `option_help` holds every option's help text; `choices` restricts allowed values."""

    program: str
    description: str
    option_help: Mapping[str, str]
    choices: Mapping[str, Collection[str]] = field(default_factory=dict)
    jobs: dict[str, Job] = field(default_factory=dict)

    def job(self, job_fn: Job) -> Job:
        self.jobs[job_fn.__name__.replace("_", "-")] = job_fn
        return job_fn

    def main(self, argv: Sequence[str] | None = None) -> None:
        """Parse the arguments, run the selected job and show the first rows of its result."""
        options = vars(self._parser().parse_args(argv))
        job_name = options.pop("job")
        try:
            self.jobs[job_name](
                build_session(f"{self.program} {job_name}"), **options
            ).show(truncate=40)
        except SchemaError as error:
            raise SystemExit(f"{self.program} {job_name}: {error}") from error

    def _parser(self) -> argparse.ArgumentParser:
        parser = argparse.ArgumentParser(
            prog=self.program, description=self.description
        )
        subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
        for job_name, job_fn in self.jobs.items():
            subparser = subparsers.add_parser(
                job_name, help=job_fn.__doc__, description=job_fn.__doc__
            )
            for param in list(inspect.signature(job_fn).parameters.values())[1:]:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=_PARSERS.get(param.annotation, param.annotation),
                    choices=self.choices.get(param.name),
                    required=param.default is param.empty,
                    default=param.default,
                    help=self.option_help[param.name],
                )
        return parser
