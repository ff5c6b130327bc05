"""Command-line interface for batch jobs and reports; see ``python -m cytoweave --help``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame

from cytoweave.plans.atlas_store import (
    BEAD_LABELLING,
    AtlasSettings,
    Labelling,
    run_atlas_storing,
    run_slice_labelling,
)
from cytoweave.plans.atlas_update import run_atlas_update
from cytoweave.plans.bead_analysis import BeadSettings, run_bead_analysis
from cytoweave.plans.cluster_report import ClusterReportSettings, run_cluster_report
from cytoweave.plans.cortex_map import CortexMapSettings, run_cortex_map
from cytoweave.plans.folder_clustering import FolderSettings, run_folder_clustering
from cytoweave.plans.group_summary import run_group_summary
from cytoweave.plans.guided_clustering import ClusteringSettings, run_guided_clustering
from cytoweave.plans.marker_annotation import AnnotationSettings, run_marker_annotation
from cytoweave.plans.settings import apply_overrides
from cytoweave.plans.spot_analysis import SpotSettings, run_spot_analysis
from cytoweave.plans.spot_report import run_spot_report
from cytoweave.plans.type_patterns import PatternSettings, run_type_patterns
from cytoweave.queries.catalog import discover_queries, run_report
from cytoweave.session import get_job_session

# Maps each job name to its entry point and default settings (None if the job has no settings).
JOBS = {
    "guided-clustering": (run_guided_clustering, ClusteringSettings()),
    "spot-analysis": (run_spot_analysis, SpotSettings()),
    "bead-analysis": (run_bead_analysis, BeadSettings()),
    "cluster-report": (run_cluster_report, ClusterReportSettings()),
    "spot-report": (run_spot_report, SpotSettings()),
    "cortex-map": (run_cortex_map, CortexMapSettings()),
    "group-summary": (run_group_summary, None),
    "folder-clustering": (run_folder_clustering, FolderSettings()),
    "marker-annotation": (run_marker_annotation, AnnotationSettings()),
    "type-patterns": (run_type_patterns, PatternSettings()),
    "store-atlas": (run_atlas_storing, AtlasSettings()),
    "update-atlas": (run_atlas_update, None),
    "label-spots": (run_slice_labelling, Labelling()),
    "label-beads": (run_slice_labelling, BEAD_LABELLING),
}

log = logging.getLogger("cytoweave")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job or report, log its start and its completion or failure, and return the exit code."""
    args = _build_parser().parse_args(argv)
    job_kwargs = {} if args.settings is None else {"settings": args.settings}

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    log.info("Job %s started on %s", args.command, args.input)
    start_time = time.monotonic()
    try:
        n_rows = args.run(
            get_job_session(args.command), args.input, args.output, **job_kwargs
        ).count()
    except Exception:
        log.exception(
            "Job %s failed after %.0f s", args.command, time.monotonic() - start_time
        )
        return 1
    log.info(
        "Job %s ended after %.0f s with %d result rows",
        args.command,
        time.monotonic() - start_time,
        n_rows,
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cytoweave", description="Run an analysis or a report, or resume one."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable[..., DataFrame], doc_source: object
    ) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(doc_source)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("input", help="folder with the input")
        subparser.add_argument(
            "output",
            help="folder for the results; a stopped job or stream goes on from there",
        )
        subparser.set_defaults(run=run, settings=None)
        return subparser

    for name, (run, defaults) in JOBS.items():
        job_parser = add_command(name, run, inspect.getmodule(run))
        if defaults is not None:
            help_text = f"JSON file with changes to {defaults}"
            job_parser.add_argument(
                "--settings",
                type=partial(_read_settings, defaults),
                metavar="FILE",
                help=help_text,
            )
    for name, report in discover_queries().items():
        add_command(name.replace("_", "-"), partial(run_report, name), report)
    return parser


def _read_settings(defaults: object, path: str) -> object:
    try:
        return apply_overrides(defaults, json.loads(Path(path).read_text()))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


if __name__ == "__main__":
    sys.exit(main())
