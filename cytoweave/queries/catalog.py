"""Discover queries by name and write their results to an output directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from cytoweave.queries import (
    corrected,
    deconvolution,
    expression,
    loading,
    markers,
    neighborhoods,
    quality,
    residuals,
    slice_clusters,
    streams,
    tissue,
    transfer,
)
from cytoweave.sources.store import save_tables

# Listed in analysis workflow order.
QUERY_MODULES = (
    loading,
    quality,
    expression,
    residuals,
    neighborhoods,
    slice_clusters,
    markers,
    tissue,
    corrected,
    transfer,
    deconvolution,
    streams,
)


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``(spark, data_dir)`` defined in `modules`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run_report(name: str, spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Run a query and save its result as the ``rows`` table in ``<output>/result``.

    Any tables the query itself writes go to ``<output>/stored``.
    """
    query = discover_queries()[name]
    options = (
        {"output": f"{output}/stored"}
        if "output" in inspect.signature(query).parameters
        else {}
    )
    return save_tables(f"{output}/result", rows=query(spark, data_dir, **options))[
        "rows"
    ]
