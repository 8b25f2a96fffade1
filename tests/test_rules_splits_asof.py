"""Leak-free splits, forest rules and the ordered merge against plain recomputations; state of the selection sink."""

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F
from vintra.operators import risk, selection
from vintra.operators.samples import graded_samples
from vintra.operators.splits import leak_free_split, with_draw
from vintra.sources.tables import MEASUREMENTS, read_table
from vintra.streaming.selection_sink import BatchSelectionSink


def test_leak_free_split(spark, odd_folder):
    graded = graded_samples(read_table(spark, odd_folder, "wine_samples"))
    # made-up repeats: some samples get the measurements of the sample before them
    repeats = graded.where("sample_id % 3 = 0").withColumn("sample_id", F.col("sample_id") + 10_000_000)
    samples = graded.unionByName(repeats)
    got = leak_free_split(samples).select("sample_id", "group_id", "split").toPandas()
    rows = with_draw(samples).toPandas()
    rows["group_id"] = rows.groupby(list(MEASUREMENTS)).sample_id.transform("min")
    draws = rows.set_index("sample_id").u
    sizes, quota, taken, test = rows.groupby("group_id").size(), math.ceil(0.2 * len(rows)), 0, set()
    for group in sorted(sizes.index, key=lambda g: (draws[g], g)):
        if taken >= quota:
            break
        test.add(group)
        taken += sizes[group]
    want = rows.set_index("sample_id").group_id
    assert got.set_index("sample_id").group_id.sort_index().equals(want.sort_index())
    assert ((got.split == "test") == got.group_id.isin(test)).all() and quota <= taken


def test_leak_free_split_of_nothing(spark, small_folder):
    assert leak_free_split(graded_samples(read_table(spark, small_folder, "wine_samples")).where("false")).count() == 0


def selected_from_scratch(files, statics, factor):
    walk = selection.risk_walk(risk.eligible_files(files, *statics))
    return {r["batch_id"]: (r["n_files"], r["n_selected"], r["selected_blocks"])
            for r in selection.batch_selection_summary(walk, [factor]).collect()}


def test_sink_equals_full_selection_after_every_trigger(spark, odd_folder, scratch):
    t = lambda name: read_table(spark, odd_folder, name)
    statics = (t("drives"), t("drive_scores"), t("drive_models"))
    files = t("files").where("pmod(hash(batch_id), 8) = 0").cache()
    factor = 50
    sink = BatchSelectionSink(scratch, *statics, factor)
    parts = [F.pmod(F.hash("path"), F.lit(5)) < 4, F.pmod(F.hash("path"), F.lit(5)) >= 3]  # the second repeats some files
    seen = files.where("false")
    for epoch, part in enumerate(parts):
        arrived = files.where(part)
        sink(arrived, epoch)
        if epoch == 1:
            sink(arrived, epoch)  # replayed after a failure
        seen = seen.union(arrived)
        got = {r["batch_id"]: (r["n_files"], r["n_selected"], r["selected_blocks"]) for r in sink.current(spark).collect()}
        assert got == selected_from_scratch(seen, statics, factor)


def test_small_trigger_reads_only_its_own_risk_ranges(spark, small_folder, scratch, monkeypatch):
    t = lambda name: read_table(spark, small_folder, name)
    statics = (t("drives"), t("drive_scores"), t("drive_models"))
    files = t("files")
    sink = BatchSelectionSink(scratch, *statics)
    largest = files.groupBy("batch_id").count().orderBy(F.desc("count")).first()[0]
    eligible = risk.eligible_files(files.where(F.col("batch_id") == largest), *statics)
    last = eligible.orderBy("file_id").first()["file_id"]
    sink(files.where(F.col("file_id") != last), 0)
    read, whole = [], BatchSelectionSink.files
    monkeypatch.setattr(BatchSelectionSink, "files", lambda self, s, ranges: read.append(ranges) or whole(self, s, ranges))
    sink(files.where(F.col("file_id") == last), 1)
    assert len(read) == 2 and all(len(ranges) <= 1 for ranges in read)
    assert {r["batch_id"]: (r["n_files"], r["n_selected"], r["selected_blocks"]) for r in sink.current(spark).collect()} == (
        selected_from_scratch(files, statics, 2))
