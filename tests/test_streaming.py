"""Streams over several arriving files end equal to the batch jobs, also across a restart."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import mismatches
from vintra.operators import risk, selection
from vintra.operators.drives import upsert_summary
from vintra.operators.samples import grade_counts
from vintra.sources.tables import read_table
from vintra.streaming import queries as q


def split_into_files(df, folder, name, order_col, parts=3):
    """Write ``df`` as ``parts`` files ordered by ``order_col``, like arriving increments."""
    n = df.count()
    ranked = df.withColumn("_r", F.percent_rank().over(Window.orderBy(order_col)))
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        part = ranked.where((F.col("_r") >= lo) & ((F.col("_r") < hi) if i < parts - 1
                                                  else F.lit(True))).drop("_r")
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}-{i}")
    assert n > 0


@pytest.fixture()
def arriving(spark, small_folder, scratch):
    """Copies of the tables split into increments under one folder per table."""
    def make(name, order_col, parts=3):
        src = read_table(spark, small_folder, name)
        # repeated rows arrive in later increments too
        src = src.unionByName(src.limit(5))
        split_into_files(src, f"{scratch}/in", name, order_col, parts)
        return f"{scratch}/in"
    return make


def run_stream(spark, result, table, checkpoint, complete=True):
    writer = (q.write_state(result, table, checkpoint) if complete
              else q.write_rows(result, table, checkpoint))
    q.run_available(writer)
    return spark.read.parquet(table)


def test_grade_counts_stream(spark, small_folder, scratch, arriving):
    folder = arriving("wine_samples", "received_at")
    stream = q.folder_stream(spark, f"{folder}/wine_samples-*", "wine_samples", 1)
    got = run_stream(spark, q.grade_counts_stream(stream), f"{scratch}/t", f"{scratch}/c").toPandas()
    want = grade_counts(read_table(spark, small_folder, "wine_samples")).drop("share").toPandas()
    assert mismatches(got, want, ["quality"]) == []


def test_current_scores_stream_and_restart(spark, small_folder, scratch, arriving):
    folder = arriving("drive_scores", "loaded_at", parts=4)
    table, ck = f"{scratch}/t", f"{scratch}/c"
    # first run sees only the first two increments, the restart sees the rest
    first = q.folder_stream(spark, f"{folder}/drive_scores-[01]", "drive_scores", 1)
    q.run_available(q.write_changes(q.current_scores_stream(first), table, ck))
    q.compact_changes(spark, table, "drive_id")
    whole = q.folder_stream(spark, f"{folder}/drive_scores-*", "drive_scores", 1)
    q.run_available(q.write_changes(q.current_scores_stream(whole), table, ck))
    got = q.current_scores_table(q.latest_rows(spark, table, "drive_id"))
    want = upsert_summary(read_table(spark, small_folder, "drive_scores")).drop("n_rows")
    assert mismatches(got.toPandas(), want.toPandas(), ["drive_id"]) == []


def test_orphan_stream_writes_each_file_once(spark, small_folder, scratch, arriving):
    folder = arriving("files", "registered_at")
    t = lambda name: read_table(spark, small_folder, name)
    stream = q.folder_stream(spark, f"{folder}/files-*", "files", 1)
    result = q.orphan_files_stream(stream, t("drives"), t("drive_scores"), t("drive_models"))
    got = run_stream(spark, result, f"{scratch}/t", f"{scratch}/c", complete=False).toPandas()
    want = risk.orphan_files(t("files"), t("drives"), t("drive_scores"), t("drive_models"))
    assert mismatches(got, want.toPandas(), ["file_id"]) == []


def test_batch_selection_stream_ends_equal_to_batch(spark, small_folder, scratch, arriving):
    folder = arriving("files", "registered_at")
    t = lambda name: read_table(spark, small_folder, name)
    stream = q.folder_stream(spark, f"{folder}/files-*", "files", 1)
    writer, sink = q.batch_selection_stream(stream, f"{scratch}/state", f"{scratch}/c",
                                            t("drives"), t("drive_scores"), t("drive_models"))
    q.run_available(writer)
    got = sink.current(spark).select("batch_id", "n_files", "n_selected", "selected_blocks",
                                     "overhead")
    walked = selection.risk_walk(risk.eligible_files(t("files"), t("drives"), t("drive_scores"),
                                                     t("drive_models")))
    want = selection.batch_selection_summary(walked, [2]).select(
        "batch_id", "n_files", "n_selected", "selected_blocks", "overhead")
    assert mismatches(got.toPandas(), want.toPandas(), ["batch_id"]) == []


def test_batch_totals_stream_restart_counts_each_file_once(spark, small_folder, scratch, arriving):
    from compare import duck_result
    from vintra.result_sql import sql_for

    folder = arriving("files", "registered_at", parts=4)
    table, ck = f"{scratch}/t", f"{scratch}/c"
    first = q.folder_stream(spark, f"{folder}/files-[01]", "files", 1)
    run_stream(spark, q.batch_totals_stream(first), table, ck)
    whole = q.folder_stream(spark, f"{folder}/files-*", "files", 1)
    got = run_stream(spark, q.batch_totals_stream(whole), table, ck).toPandas()
    want = duck_result(small_folder, sql_for("stream_batch_totals"))
    assert mismatches(got, want, ["batch_id"]) == []


def test_orphan_stream_restart_writes_each_file_once(spark, small_folder, scratch, arriving):
    folder = arriving("files", "registered_at", parts=4)
    t = lambda name: read_table(spark, small_folder, name)
    statics = (t("drives"), t("drive_scores"), t("drive_models"))
    table, ck = f"{scratch}/t", f"{scratch}/c"
    first = q.folder_stream(spark, f"{folder}/files-[01]", "files", 1)
    run_stream(spark, q.orphan_files_stream(first, *statics), table, ck, complete=False)
    whole = q.folder_stream(spark, f"{folder}/files-*", "files", 1)
    got = run_stream(spark, q.orphan_files_stream(whole, *statics), table, ck,
                     complete=False).toPandas()
    assert not got.file_id.duplicated().any()
    want = risk.orphan_files(t("files"), *statics).toPandas()
    assert mismatches(got, want, ["file_id"]) == []


def test_grade_counts_stream_restart_counts_each_sample_once(spark, small_folder, scratch,
                                                              arriving):
    folder = arriving("wine_samples", "received_at", parts=4)
    table, ck = f"{scratch}/t", f"{scratch}/c"
    first = q.folder_stream(spark, f"{folder}/wine_samples-[01]", "wine_samples", 1)
    run_stream(spark, q.grade_counts_stream(first), table, ck)
    whole = q.folder_stream(spark, f"{folder}/wine_samples-*", "wine_samples", 1)
    got = run_stream(spark, q.grade_counts_stream(whole), table, ck).toPandas()
    want = grade_counts(read_table(spark, small_folder, "wine_samples")).drop("share").toPandas()
    assert mismatches(got, want, ["quality"]) == []
