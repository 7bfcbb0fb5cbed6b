"""Report non-fatal data quality issues found by a job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtstar.sources.scratch import write_parquet

log = logging.getLogger(__name__)


def report(findings: DataFrame, name: str, output_dir: str | None = None) -> int:
    """Return the number of findings and, if there are any, log the count with an example.

    If ``output_dir`` is given, also overwrite its Parquet table ``name`` with all findings.
    """
    example_expr = F.min(F.to_json(F.struct(*findings.columns)))
    if output_dir is None:
        count, example = findings.select(F.count("*"), example_expr).first()
    else:
        output = write_parquet(
            findings, f"{output_dir}/{name}", mode="overwrite", example=example_expr
        )
        count = output.row_count
        example = output.figures["example"]
    if count:
        log.warning("%s: %d, such as %s", name.replace("_", " "), count, example)
    return count
