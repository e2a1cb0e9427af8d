"""The name -> job table and the command line."""

from __future__ import annotations

import tempfile

from furrow.__main__ import main
from tests.conftest import data_root


def test_run_writes_a_result(spark):
    out = f"{tempfile.mkdtemp(prefix='cli-', dir='/tmp')}/top"
    main(["run", "crop_top_crops", f"{data_root()}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 5


def test_files_loaded_and_asked_about_answer_like_the_tables(spark):
    folder, root = tempfile.mkdtemp(prefix="cli-", dir="/tmp"), f"{data_root()}/sf0.001"
    spark.read.parquet(f"{root}/crop_records.parquet").write.csv(f"{folder}/csv", header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    main(["load", "crop_records", f"{folder}/csv", folder])
    main(["run", "crop_seasons", folder, "--out", f"{folder}/seasons"])
    main(["ask", "SELECT DISTINCT season FROM Crop_Records", root, "--out", f"{folder}/asked"])
    seasons, asked = (sorted(spark.read.parquet(f"{folder}/{name}").collect()) for name in ("seasons", "asked"))
    assert seasons == asked and seasons
