"""Typed tables written beside the quarantine of what could not be decoded."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stepgate.session import job_folder


def write_decoded(rows: DataFrame, rejects: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Writes ``folder/rows`` and ``folder/quarantine`` and returns both read back.

    The quarantine is written first, so a typed table that exists is complete
    only together with the list of what it lacks. Existing folders are an error.
    """
    back = []
    for name, table in (("quarantine", rejects), ("rows", rows)):
        table.write.mode("error").parquet(f"{folder}/{name}")
        back.append(table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}"))
    return back[1], back[0]


def write_by_run(report: DataFrame, name: str) -> DataFrame:
    """Writes a report with one folder for each run below the checkpoint folder, and returns it read back."""
    path = job_folder(report.sparkSession, name)
    report.write.mode("error").partitionBy("run_id").parquet(path)
    return report.sparkSession.read.schema(report.schema).parquet(path).select(*report.columns)
