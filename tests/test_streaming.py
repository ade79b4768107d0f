"""Streaming jobs: input arriving in two parts (later rows first), many batches, and a replayed batch."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.plans import api, profile, quality
from larder.sinks.warehouse import load_path
from larder.streaming import jobs, versions

from .helpers import duck_rows, same_rows


def _arrive(spark, base, name, dest, part_filter, parts=3):
    """Append the rows of ``name`` selected by ``part_filter`` to the streamed folder as ``parts`` files."""
    df = spark.read.parquet(f"{base}/{name}.parquet").where(part_filter)
    df.repartition(parts).write.mode("append").parquet(f"{dest}/{name}.parquet")


def _forget_last_commit(checkpoint):
    """Remove the newest batch's commit marker, as if the query stopped before committing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_measurement_landing_survives_restarts(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    src, target, cp = scratch + "/src", scratch + "/table", scratch + "/cp"
    _arrive(spark, base, "food_nutrient", src, F.col("id") % 2 == 0)
    jobs.land_measurement_stream(spark, src, target, cp, max_files_per_trigger=1)
    _arrive(spark, base, "food_nutrient", src, F.col("id") % 2 == 1)
    _arrive(spark, base, "food_nutrient", src, F.col("id") % 5 == 0, parts=1)  # repeats of rows already landed
    jobs.land_measurement_stream(spark, src, target, cp, max_files_per_trigger=1)
    _forget_last_commit(cp)
    jobs.land_measurement_stream(spark, src, target, cp, max_files_per_trigger=1)
    got = spark.read.parquet(target).select(*quality.schemas.FOOD_NUTRIENT.fieldNames()).collect()
    expected = quality.food_nutrient_dedup(spark, base, scratch + "/dedup").collect()
    assert same_rows(got, expected)


def test_payload_stream_keeps_latest_record_whatever_the_order(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    src, sink, cp = scratch + "/src", scratch + "/sink", scratch + "/cp"
    late = F.col("fetched_at") >= F.lit("2023-05-06").cast("timestamp")
    _arrive(spark, base, "api_payload", src, late)
    jobs.normalize_payload_stream(spark, src, sink, cp, max_files_per_trigger=1)
    _arrive(spark, base, "api_payload", src, ~late)
    jobs.normalize_payload_stream(spark, src, sink, cp, max_files_per_trigger=1)
    _forget_last_commit(cp)
    jobs.normalize_payload_stream(spark, src, sink, cp, max_files_per_trigger=1)
    got = jobs.current_payload_nutrients(spark, sink).collect()
    assert same_rows(got, api.payload_nutrients(spark, base).collect())


def test_hourly_counts_count_late_rows_once(spark, data_root, scratch):
    """Each fetch arrives some time under four days after its fetched_at; six arrivals, one file each."""
    base = f"{data_root}/sf0.01"
    src, sink, cp = scratch + "/src", scratch + "/sink", scratch + "/cp"
    delay = F.pmod(F.xxhash64("request_id"), F.lit(4 * 86400 - 60))
    arrives = F.unix_timestamp("fetched_at") + delay
    span = spark.read.parquet(f"{base}/api_payload.parquet").agg(
        F.min(arrives), F.max(arrives)).first()
    lo, hi = span[0], span[1] + 1
    bounds = [lo + (hi - lo) * i // 6 for i in range(7)]
    for i in range(6):
        arrival = (arrives >= bounds[i]) & (arrives < bounds[i + 1])
        _arrive(spark, base, "api_payload", src, arrival, parts=1)
        jobs.hourly_fetch_counts_stream(spark, src, sink, cp, max_files_per_trigger=1)
        if i == 3:
            _forget_last_commit(cp)
    got = jobs.hourly_counts_from_sink(spark, sink).collect()
    here = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    with open(os.path.join(here, "larder", "streaming", "fetch_hourly_counts.sql"), encoding="utf-8") as fh:
        expected = duck_rows(base, fh.read())
    assert same_rows(got, expected)


def test_incremental_profile_equals_batch_profile(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    src, sink, cp = scratch + "/src", scratch + "/sink", scratch + "/cp"
    _arrive(spark, base, "food_nutrient", src, F.col("id") % 2 == 0)
    first = jobs.nutrient_profile_incremental(spark, base, sink=sink, checkpoint=cp, max_files_per_trigger=1,
                                              source=src).count()
    assert first > 0
    _arrive(spark, base, "food_nutrient", src, F.col("id") % 2 == 1)
    jobs.nutrient_profile_incremental(spark, base, sink=sink, checkpoint=cp, max_files_per_trigger=1, source=src)
    _forget_last_commit(glob.glob(cp + "/release_date=*")[0])
    got = jobs.nutrient_profile_incremental(spark, base, sink=sink, checkpoint=cp, max_files_per_trigger=1,
                                            source=src).collect()
    expected = profile.nutrient_profile(spark, base, report_dir=scratch + "/report").collect()
    assert same_rows(got, expected)


def test_continuous_landing_picks_up_new_files(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    src, target, cp = scratch + "/src", scratch + "/table", scratch + "/cp"
    _arrive(spark, base, "food_nutrient", src, F.col("id") % 2 == 0)
    query = jobs.land_measurement_stream(spark, src, target, cp, every="1 second")
    try:
        query.processAllAvailable()
        _arrive(spark, base, "food_nutrient", src, F.col("id") % 2 == 1)
        query.processAllAvailable()
    finally:
        query.stop()
    got = spark.read.parquet(target).select(*quality.schemas.FOOD_NUTRIENT.fieldNames()).collect()
    expected = quality.food_nutrient_dedup(spark, base, scratch + "/dedup").collect()
    assert same_rows(got, expected)


def _table(spark, folder, name, rows):
    """Write made-up rows, given as dicts, as table ``name``; columns that they leave out are NULL."""
    schema = schemas.TABLES[name]
    spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema) \
        .write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_incremental_profile_keeps_releases_apart(spark, scratch):
    """Both releases are made up for the test; the newer one arrives between two runs."""
    src, sink, cp = scratch + "/src", scratch + "/sink", scratch + "/cp"
    old, new = dt.date(2030, 1, 1), dt.date(2030, 7, 1)
    _table(spark, src, "nutrient", [{"id": 1, "name": "Fibre", "unit_name": "G", "nutrient_nbr": 291.0}])
    for day, amount in ((old, 10.0), (new, 20.0)):
        _table(spark, src, "food", [{"fdc_id": "7", "release_date": day}])
        _table(spark, src, "branded_food", [{"fdc_id": "7", "branded_food_category": "Bread", "release_date": day}])
        _table(spark, src, "food_nutrient", [{"id": 1, "fdc_id": 7, "nutrient_id": 291, "amount": amount, "release_date": day}])
        got = jobs.nutrient_profile_incremental(spark, src, sink=sink, checkpoint=cp).collect()
        assert [tuple(r) for r in got] == [("Fibre", "Bread", 1, amount, "G")]


def test_payload_stream_ignores_a_fetch_delivered_again(spark, scratch):
    """The fetch is made up for the test."""
    src, sink, cp = scratch + "/src", scratch + "/sink", scratch + "/cp"
    body = {"fdc_id": 7, "nutrients": [{"name": "Fibre", "nutrient_id": 291, "amount": 1.5, "unitName": "G"}]}
    fetch = {"request_id": 1, "fdc_id": 7, "fetched_at": dt.datetime(2030, 1, 1), "status": 200, "payload": json.dumps(body)}
    for _ in range(2):
        _table(spark, src, "api_payload", [fetch])
        jobs.normalize_payload_stream(spark, src, sink, cp)
        assert [tuple(r) for r in jobs.current_payload_nutrients(spark, sink).collect()] == [(7, "Fibre", 291, None, 1.5, "G")]


def test_sink_that_no_batch_has_reached_is_empty(spark, scratch):
    assert jobs.current_payload_nutrients(spark, scratch + "/none").count() == 0
    assert jobs.hourly_counts_from_sink(spark, scratch + "/none").count() == 0


def test_fetches_arriving_weeks_late_still_count(spark, scratch):
    """The fetches are made up for the test; the last to arrive is the oldest by far."""
    src, sink, cp = scratch + "/src", scratch + "/sink", scratch + "/cp"
    for day in (20, 21, 2):
        _table(spark, src, "api_payload", [{"request_id": day, "fdc_id": 7, "fetched_at": dt.datetime(2030, 1, day), "status": 200}])
        jobs.hourly_fetch_counts_stream(spark, src, sink, cp)
    assert sorted(r.window_start.day for r in jobs.hourly_counts_from_sink(spark, sink).collect()) == [2, 20, 21]


def test_merged_batches_read_the_same_and_are_not_read_again(spark, data_root, scratch, monkeypatch):
    """Batches are merged in threes; the merge before the last batch stops half-way once."""
    base, src = f"{data_root}/sf0.001", scratch + "/src"
    _arrive(spark, base, "api_payload", src, F.lit(True), parts=7)
    publish = versions.publish

    def stops(spark, folder, tables, load_id):
        if load_id.startswith(f"{6:020d}"):
            tables["base"].write.parquet(load_path(folder, "base", load_id))
            raise RuntimeError("stopped before the commit")
        return publish(spark, folder, tables, load_id)

    for run, name in ((jobs.hourly_fetch_counts_stream, "hourly"), (jobs.normalize_payload_stream, "payload")):
        sink, cp = f"{scratch}/{name}", f"{scratch}/{name}-cp"
        monkeypatch.setattr(versions, "publish", stops)
        with pytest.raises(Exception, match="stopped before the commit"):
            run(spark, src, sink, cp, max_files_per_trigger=1, merge_every=3)
        monkeypatch.setattr(versions, "publish", publish)
        run(spark, src, sink, cp, max_files_per_trigger=1, merge_every=3)
        _forget_last_commit(cp)
        run(spark, src, sink, cp, max_files_per_trigger=1, merge_every=3)
        assert sorted(os.listdir(f"{sink}/from=6"))[-1] == "epoch=6"
        with pytest.raises(Exception, match="a new checkpoint needs a new sink"):
            run(spark, src, sink, cp + "-other", merge_every=3)
    assert same_rows(jobs.current_payload_nutrients(spark, f"{scratch}/payload").collect(), api.payload_nutrients(spark, base).collect())
    read = jobs.hourly_counts_from_sink(spark, f"{scratch}/hourly")
    assert same_rows(read.collect(), jobs.fetch_hourly_counts(spark, base).collect())
    parts = {f.split("/hourly/")[1].split("/")[0] for f in read.inputFiles()}
    assert parts == {"base", "from=6"}
