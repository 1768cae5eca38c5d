"""Command-line interface: one subcommand per batch job, plus ``query`` to run analyses on a study directory."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from locusloom.plans import (
    annotate,
    annotation_db,
    association,
    quarantine,
    report,
    variants,
)
from locusloom.queries import call_sets, genome, scans, subjects
from locusloom.session import build_session
from locusloom.sources.tables import preview, write_table

QUERIES = {
    name: function
    for module in (call_sets, genome, subjects, scans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def query(
    spark: SparkSession, name: str, data_dir: str, save_path: str | None = None
) -> DataFrame:
    """Run a named query on a study directory and save or preview the result."""
    result = QUERIES[name](spark, data_dir)
    if save_path:
        return write_table(result, save_path)
    preview(result)
    return result


JOBS = (
    variants.ingest_variants,
    variants.vcf_to_dosages,
    variants.merge_call_sets,
    variants.filter_call_sets,
    annotate.annotate_csv,
    annotation_db.build_annotation_db,
    annotation_db.map_snps_to_genes,
    association.association_scan,
    association.fit_shards,
    report.annotated_scan_report,
    quarantine.quarantine_vcf,
    quarantine.quarantine_gff,
    query,
)

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    bool | None: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    Sequence[str]: {"nargs": "*"},
}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each job parameter after ``spark``. Parameters without a default are required."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if job is query and name == "name":
            subparser.add_argument(
                flag,
                required=True,
                choices=sorted(QUERIES),
                metavar="NAME",
                help="%(choices)s",
            )
        elif default is parameter.empty:
            subparser.add_argument(flag, required=True)
        else:
            type_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            subparser.add_argument(
                flag, default=default, help="default: %(default)s", **type_kwargs
            )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="locusloom", description="Genomics jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    job(build_session(f"locusloom {job.__name__}"), **options)
