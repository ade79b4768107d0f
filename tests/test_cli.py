"""The command-line entry lists the jobs and writes a job's result."""

from __future__ import annotations

import pytest

from larder import cli
from larder.sources.files import write_csv
from tests.helpers import same_rows


def test_list_names_every_job(capsys):
    assert cli.main(["--list"]) == 0
    listed = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert listed == [*cli.JOBS, cli.LAND_CSV]
    assert all(line.split(": ", 1)[1] for line in capsys.readouterr().out.splitlines())


def test_run_writes_the_result(spark, data_root, scratch):
    assert cli.main(["display_name", f"{data_root}/sf0.001", "--output", scratch + "/out", "--format", "csv"]) == 0
    written = spark.read.option("header", "true").csv(scratch + "/out")
    assert written.columns == ["author_id", "display_name"]
    assert written.count() == spark.read.parquet(f"{data_root}/sf0.001/author.parquet").count()


def test_a_csv_release_lands_and_can_be_chosen(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    for name in ("nutrient", "food", "branded_food", "food_nutrient"):
        table = spark.read.parquet(f"{base}/{name}.parquet")
        if "release_date" in table.columns:
            table = table.where("release_date = '2022-10-28'").drop("release_date")
        write_csv(table.select(*reversed(table.columns)), f"{scratch}/csv/{name}.csv")
    assert cli.main(["land_csv", f"{scratch}/csv", "--release", "2022-10-28", "--output", f"{scratch}/lake"]) == 0
    for tables, out in ((base, "a"), (f"{scratch}/lake", "b")):
        assert cli.main(["nutrient_profile_by_unit", tables, "--release", "2022-10-28", "--output", f"{scratch}/{out}"]) == 0
    a, b = (spark.read.parquet(f"{scratch}/{x}").collect() for x in "ab")
    assert a and same_rows(a, b)
    with pytest.raises(SystemExit):
        cli.main(["display_name", base, "--release", "2022-10-28"])
