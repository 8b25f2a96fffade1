"""Streaming jobs over a folder of table files, run until the input is exhausted.

Each job takes the folder holding the tables and an output root in a shared
location; it streams the table, keeps its checkpoint under
``<root>/checkpoint`` and its output under ``<root>/table`` (plus job-specific
folders), and returns the output table as a DataFrame.  Rerunning with the
same root resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintra.operators.linear import fit_linear
from vintra.operators.samples import graded_samples
from vintra.plans.linear_jobs import ELASTIC_NET
from vintra.sources.tables import read_table
from vintra.streaming import queries as q


def stream_grade_counts(spark: SparkSession, folder: str, root: str) -> DataFrame:
    counts = q.grade_counts_stream(q.table_stream(spark, folder, "wine_samples"))
    q.run_available(q.write_state(counts, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_batch_totals(spark: SparkSession, folder: str, root: str) -> DataFrame:
    totals = q.batch_totals_stream(q.table_stream(spark, folder, "files"))
    q.run_available(q.write_changes(totals, f"{root}/table", f"{root}/checkpoint"))
    return q.latest_rows(spark, f"{root}/table", "batch_id")


def stream_current_scores(spark: SparkSession, folder: str, root: str) -> DataFrame:
    current = q.current_scores_stream(q.table_stream(spark, folder, "drive_scores"))
    q.run_available(q.write_changes(current, f"{root}/table", f"{root}/checkpoint"))
    return q.current_scores_table(q.latest_rows(spark, f"{root}/table", "drive_id"))


def stream_quality_scoring(spark: SparkSession, folder: str, root: str) -> DataFrame:
    fit = fit_linear(graded_samples(read_table(spark, folder, "wine_samples")), ELASTIC_NET)
    scored = q.quality_scoring_stream(q.table_stream(spark, folder, "wine_samples"), fit)
    q.run_available(q.write_rows(scored, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_orphan_files(spark: SparkSession, folder: str, root: str) -> DataFrame:
    orphans = q.orphan_files_stream(q.table_stream(spark, folder, "files"),
                                    read_table(spark, folder, "drives"),
                                    read_table(spark, folder, "drive_scores"),
                                    read_table(spark, folder, "drive_models"))
    q.run_available(q.write_rows(orphans, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_batch_selection(spark: SparkSession, folder: str, root: str,
                           factor: float = 2) -> DataFrame:
    writer, sink = q.batch_selection_stream(
        q.table_stream(spark, folder, "files"), f"{root}/state", f"{root}/checkpoint",
        read_table(spark, folder, "drives"), read_table(spark, folder, "drive_scores"),
        read_table(spark, folder, "drive_models"), factor)
    q.run_available(writer)
    return sink.current(spark).select("batch_id", "n_files", "n_selected", "selected_blocks",
                                      "overhead")
