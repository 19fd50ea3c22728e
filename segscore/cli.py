"""Command-line interface: ``python -m segscore JOB DATA_DIR [options]``.

Each job's keyword arguments become its CLI options, and the first line of its docstring becomes its help text.
"""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from segscore.plans import (
    any_table,
    counselling,
    encoding,
    evaluation,
    global_model,
    information,
    monitoring,
    preparation,
    regression,
    report,
    score_tables,
    scoring,
    segmentation,
    stages,
    terms,
    training,
    uploads,
    validation,
)
from segscore.session import build_session
from segscore.sources.output import Output, new_warehouse_dir
from segscore.streaming import monitoring as live_monitoring
from segscore.streaming import scoring as live_scoring

log = logging.getLogger("segscore")

JOB_MODULES = (
    training,
    stages,
    preparation,
    segmentation,
    encoding,
    regression,
    information,
    evaluation,
    validation,
    report,
    scoring,
    uploads,
    counselling,
    global_model,
    monitoring,
    score_tables,
    terms,
    any_table,
    live_scoring,
    live_monitoring,
)
# Jobs that write to their model directory, and jobs that choose their own persistent output path.
MODEL_TRAINING_JOBS = ("train_model", "train_on_any_table", "term_retrain")
JOBS_WITH_OWN_OUTPUT_PATH = ("score_uploaded_files", "deliver_upload_predictions")


def discover_jobs() -> dict[str, Callable]:
    """Return all functions marked as jobs, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and getattr(member, "is_job", False)
    }


def _parse_json_or_text(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="segscore", description="Predict which students complete a course."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[*]; by default that of spark-submit",
    )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for job_name, job_fn in discover_jobs().items():
        doc = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            job_name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        for param in list(inspect.signature(job_fn).parameters.values())[2:]:
            is_string = param.annotation in (str, str | None)
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=str if is_string else _parse_json_or_text,
                default=param.default,
                help=(
                    None
                    if param.default is None
                    else f"default: {json.dumps(param.default)}"
                ),
            )
        subparser.add_argument(
            "--save-result", metavar="FOLDER", help="also publish the result table here"
        )
    return parser


def _default_output_dirs(
    spark: SparkSession, job_name: str, options: Mapping[str, object]
) -> dict[str, str]:
    """Return a default output directory in the Spark warehouse, unless the user or the job specifies one."""
    option = "model_dir" if job_name in MODEL_TRAINING_JOBS else "output"
    if (
        option not in options
        or options[option]
        or job_name in JOBS_WITH_OWN_OUTPUT_PATH
    ):
        return {}
    output_dir = new_warehouse_dir(spark, job_name)
    log.info("The output goes to %s.", output_dir)
    return {option: output_dir}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code: 0 on success, 1 if any part of it failed."""
    options = vars(build_parser().parse_args(argv))
    job_name, master, show_limit, result_dir = map(
        options.pop, ("job", "master", "show", "save_result")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = build_session(master)
        result_df = discover_jobs()[job_name](
            spark, **options | _default_output_dirs(spark, job_name, options)
        )
        if result_dir:
            result_df = (
                Output(spark, result_dir)
                .publish(**{job_name: result_df})
                .read(job_name)
            )
        result_df.show(show_limit, truncate=60)
    except Exception:
        log.exception("The job %s failed.", job_name)
        return 1
    return 0
