"""Loaders: text round trips with quarantined lines, idempotent merges and restarts."""

from pyspark.sql import functions as F

from compare import mismatches
from vintra.operators.drives import upsert_summary
from vintra.plans import score_merge
from vintra.sources import delimited, positional, registrations
from vintra.sources.tables import read_table

HEADER = ("Sample ID;received at;Fixed Acidity;volatile acidity;citric acid;residual sugar;"
          "chlorides;free sulfur dioxide;total sulfur dioxide;density;pH;sulphates;alcohol;quality")
GOOD = "1;2026-03-01T10:00:00.5+00:00;7.0;0.27;0.36;20.7;0.045;45;170;1.001;3;0.45;8.8;6"


def write_text(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.mode(
        "overwrite").text(path)


def test_sample_file_round_trip_and_quarantine(spark, scratch):
    # made-up export lines: a good one, its repeat, an ungraded one, and two bad ones
    lines = [HEADER, GOOD, GOOD,
             "2;2026-03-02T11:00:00+02:00;6.3;0.3;0.34;1.6;0.049;14;132;0.994;3.3;0.49;9.5;",
             "3;2026-03-03T00:00:00+00:00;;0.3;0.34;1.6;0.049;14;132;0.994;3.3;0.49;9.5;5",
             "4;2026-03-03T00:00:00+00:00;8.1;abc;0.34;1.6;0.049;14;132;0.994;3.3;0.49;9.5;5"]
    write_text(spark, f"{scratch}/in", lines)
    loaded = delimited.load_wine_samples(spark, f"{scratch}/in", f"{scratch}/out")
    rows = {r["sample_id"]: r for r in loaded.collect()}
    assert sorted(rows) == [1, 2]
    assert rows[1]["fixed_acidity"] == 7.0 and rows[1]["quality"] == 6
    assert rows[2]["quality"] is None
    assert str(rows[2]["received_at"]) == "2026-03-02 09:00:00"
    reasons = {r["sample_id"]: r["reason"] for r in
               spark.read.parquet(f"{scratch}/out/quarantine").collect()}
    assert reasons == {3: "missing fixed_acidity", 4: "unparsable volatile_acidity"}


def test_table_rows_load_like_the_file(spark, small_folder, scratch):
    wine = read_table(spark, small_folder, "wine_samples")
    text = wine.select(*[F.col(c).cast("string").alias(c) for c in wine.columns])
    direct = delimited.clean_samples(delimited.typed_samples(text))
    want = wine.dropDuplicates(["sample_id"]).dropna(subset=list(delimited.MEASUREMENTS))
    assert mismatches(direct.toPandas(), want.toPandas(), ["sample_id"]) == []


def test_score_files(spark, scratch):
    # made-up score lines for two model folders; bad lines are quarantined
    write_text(spark, f"{scratch}/in/MODEL_A", [
        "2026-03-01,10,0.25,0", "2026-03-01,10,0.25,0", "2026-03-02,10,0.5,",
        "2026-03-03,11,,0", "2026-03-03,11,1.5,0", "2026-03-04,11,0.1,7"])
    write_text(spark, f"{scratch}/in/model=MODEL_B", ["2026-03-01,12,0.9,1"])
    got = positional.load_drive_scores(spark, f"{scratch}/in", f"{scratch}/out")
    rows = sorted((r["model"], r["drive_id"], r["score"], r["failed"]) for r in got.collect())
    assert rows == [("MODEL_A", 10, 0.25, 0), ("MODEL_A", 10, 0.5, None), ("MODEL_B", 12, 0.9, 1)]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{scratch}/out/quarantine").collect())
    assert reasons == ["bad_outcome", "empty_score", "score_out_of_range"]
    again = positional.load_drive_scores(spark, f"{scratch}/in", f"{scratch}/out")
    assert again.count() == 3


def test_registration_merge_is_idempotent(spark, small_folder, scratch):
    files = read_table(spark, small_folder, "files")
    first = registrations.load_file_registrations(spark, files, scratch)
    n = first.count()
    quarantined = spark.read.parquet(f"{scratch}/quarantine").count()
    registrations.merge_registrations(files, scratch)
    assert spark.read.parquet(f"{scratch}/files").count() == n
    assert spark.read.parquet(f"{scratch}/quarantine").count() == quarantined
    assert n == files.select("file_id").distinct().count()


def test_score_merge_equals_full_pass_and_restarts(spark, small_folder, scratch):
    scores = read_table(spark, small_folder, "drive_scores")
    # The first run ends in the middle of a month that gets more rows before the second.
    score_merge.upsert_current_scores(spark, scores.where("loaded_at < '2026-04-15'"), scratch)
    got = score_merge.upsert_current_scores(spark, scores, scratch)
    want = upsert_summary(scores)
    assert mismatches(got.toPandas(), want.toPandas(), ["drive_id"]) == []
    commits = spark.read.parquet(f"{scratch}/commits").count()
    score_merge.upsert_current_scores(spark, scores, scratch)
    assert spark.read.parquet(f"{scratch}/commits").count() == commits


def test_model_names_and_models_that_go(spark, scratch):
    # made-up score lines; writers escape the colon in the name of a model= folder
    lines = spark.createDataFrame([("HGST HMS5C", "2026-03-01,10,0.25,0"), ("A:B+C", "2026-03-01,11,0.5,0"),
                                   ("007", "2026-03-01,12,0.75,1")], "model string, value string")
    lines.write.partitionBy("model").text(f"{scratch}/in")
    got = positional.load_drive_scores(spark, f"{scratch}/in", f"{scratch}/out")
    assert {(r["model"], r["drive_id"]) for r in got.collect()} == {("HGST HMS5C", 10), ("A:B+C", 11), ("007", 12)}
    lines.where("model = '007'").write.partitionBy("model").text(f"{scratch}/less")
    got = positional.load_drive_scores(spark, f"{scratch}/less", f"{scratch}/out")
    assert [r["model"] for r in got.collect()] == ["007"]


def test_sample_files_with_their_own_column_order(spark, scratch):
    # made-up export lines, the second file with its columns reversed
    other = GOOD.replace("1;", "2;", 1)
    write_text(spark, f"{scratch}/in/a", [HEADER, GOOD])
    write_text(spark, f"{scratch}/in/b", [";".join(reversed(x.split(";"))) for x in (HEADER, other)])
    loaded = delimited.load_wine_samples(spark, f"{scratch}/in/*", f"{scratch}/out").drop("sample_id")
    rows = loaded.collect()
    assert len(rows) == 2 and rows[0] == rows[1]
