"""The command-line runner lists every job and writes a job's result to a new folder."""

from __future__ import annotations

from threadfold.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = [line.split("\t")[0] for line in lines]
    assert names == sorted(available_jobs())
    assert {"most_liked_questions", "save_users", "streaming_like_counts"} <= set(names)
    assert all(line.split("\t")[1] for line in lines)


def test_writes_a_result(spark, testdata, scratch_dir):
    out = scratch_dir + "/likes"
    assert main(["question_like_counts", str(testdata / "sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["question_id", "num_likes"]
    assert written.count() == spark.read.parquet(str(testdata / "sf0.001/questions.parquet")).select(
        "id"
    ).distinct().count()
