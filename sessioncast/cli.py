"""Command-line interface. See ``python -m sessioncast --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from sessioncast.models.sizes import COMPACT, FULL
from sessioncast.plans import (
    audits,
    cleaning,
    encoding,
    evaluation,
    features,
    fold_models,
    folds,
    forecasts,
    holdout_models,
    late_sessions,
    loading,
    profiling,
    stacking,
    stored_model,
    target_codes,
    tuning,
    two_stage,
    workflow,
)
from sessioncast.runtime import build_session
from sessioncast.sources.parquet import read_parquet, parquet_sink
from sessioncast.streaming import jobs as streaming_jobs

_JOB_MODULES = (
    loading,
    profiling,
    cleaning,
    features,
    encoding,
    folds,
    target_codes,
    holdout_models,
    fold_models,
    tuning,
    two_stage,
    stacking,
    stored_model,
    audits,
    evaluation,
    forecasts,
    workflow,
    late_sessions,
    streaming_jobs,
)
_SIZES = {"compact": COMPACT, "full": FULL}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose only required parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for module in _JOB_MODULES:
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                parameters = inspect.signature(function).parameters.values()
                if [
                    param.name for param in parameters if param.default is param.empty
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _list(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:<32} {inspect.getdoc(job).splitlines()[0]}")


def _load(options: argparse.Namespace) -> None:
    loading.load_exports(
        build_session(), options.csv_dir, options.data_dir, f"{options.split}_sessions"
    )


def _ingest(options: argparse.Namespace) -> None:
    loading.ingest_exports(build_session(), options.csv_dir, options.output_dir)


def _fit(options: argparse.Namespace) -> None:
    stored_model.fit_and_store(
        build_session(), options.data_dir, options.output_dir, _SIZES[options.sizes]
    )


def _score(options: argparse.Namespace) -> None:
    spark = build_session()
    model = stored_model.StoredModel.load(spark, options.model_dir)
    model.score(
        read_parquet(spark, options.sessions), options.id_column, options.output_dir
    )


def _forecast(options: argparse.Namespace) -> None:
    workflow_args = (
        build_session(),
        options.data_dir,
        options.output_dir,
        _SIZES[options.sizes],
    )
    if options.only:
        workflow.Workflow(*workflow_args).run(options.only)
    else:
        workflow.run_all_stages(
            *workflow_args, redo=[options.redo] if options.redo else []
        )


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    optional_kwargs = {"output_dir": options.output_dir, "sizes": _SIZES[options.sizes]}
    job_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result = job(build_session(), options.data_dir, **job_kwargs)
    parquet_sink(result, f"{options.output_dir}/results/{options.job}").show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "sessioncast", description="Revenue forecasts from raw web sessions."
    )
    commands = parser.add_subparsers(required=True)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)

    load = commands.add_parser("load", help="load CSV exports as a raw session table")
    load.set_defaults(command=_load)
    load.add_argument("split", choices=["train", "test"])
    load.add_argument("csv_dir", help="a CSV export, or a folder of them")
    load.add_argument("data_dir", help="the folder of input tables to add it to")

    ingest = commands.add_parser("ingest", help="turn CSV exports into a cleaned table")
    ingest.set_defaults(command=_ingest)
    ingest.add_argument("csv_dir", help="a CSV export, or a folder of them")

    fit = commands.add_parser(
        "fit", help="fit the two-stage model and store it in the output folder"
    )
    fit.set_defaults(command=_fit)

    score = commands.add_parser("score", help="score raw sessions with a stored model")
    score.set_defaults(command=_score)
    score.add_argument("model_dir", help="the output folder of fit")
    score.add_argument("sessions", help="a Parquet table of raw sessions")
    score.add_argument(
        "--id-column", default="row_id", help="the column that identifies a record"
    )

    forecast = commands.add_parser(
        "forecast", help="run or resume the stages from raw sessions to the blend"
    )
    forecast.set_defaults(command=_forecast)
    stages = forecast.add_mutually_exclusive_group()
    stages.add_argument("--only", choices=workflow.STAGES, help="run just this stage")
    stages.add_argument(
        "--redo", choices=workflow.STAGES, help="run this stage and all later ones anew"
    )

    run = commands.add_parser(
        "run", help="run one job and store its result as results/JOB"
    )
    run.set_defaults(command=_run)
    run.add_argument("job", choices=discover_jobs(), metavar="job")

    for command in (forecast, run, fit):
        command.add_argument("data_dir", help="the folder of input tables")
        command.add_argument(
            "--sizes", choices=_SIZES, default="full", help="how large the models are"
        )
    for command in (forecast, run, fit, ingest, score):
        command.add_argument(
            "output_dir", help="the folder for everything that is written"
        )
    return parser
