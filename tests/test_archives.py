"""Release archives: which arrived whole, what they unpack to, and how their CSV files are laid out."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from larder import schemas
from larder.plans.archives import RELEASE_FILES, archive_to_report, release_fetch_manifest, release_layout_report
from larder.plans.profile import profile_for_release
from larder.sinks.report import read_report
from larder.sources.archives import COLUMN_TYPES

from .helpers import same_rows

DAY = dt.date(2024, 4, 18)


def _zip(files: dict[str, str]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in files.items():
            archive.writestr(name, text)
    return out.getvalue()


FOOD = 'fdc_id,"note, long",day,amount,none\r\n1,"a ""b""\nc",2024-02-29, 1.5 ,\r\n+2,7,2023-01-01,2e3, \r\n'


@pytest.fixture
def tables(spark, scratch) -> str:
    # Archives made up for the test: a whole one behind a newer broken one, one that leads out of its folder, a cut one.
    good, other, outside = _zip({"r/": "", "r/food.csv": FOOD, "r/read.me": "x"}), _zip({"old.csv": "a\n1\n"}), _zip({"../up.csv": "a\n", "/top": "b", "in.csv": "a,b\n"})
    damaged = bytearray(good)
    damaged[good.index(b"r/food.csv") + 15] ^= 255
    requests = [("a", 0, 200, len(other), other), ("a", 1, 200, len(good), good), ("a", 2, 200, len(good), good[:-9]), ("a", 3, 404, 0, None),
                ("b", 0, 200, len(outside), outside), ("c", 0, 503, 0, None), ("c", 1, 200, len(good), bytes(damaged)),
                ("d", 0, 200, 3, b"zip"), ("e", 0, 200, len(_zip({})), _zip({}))]
    rows = [(i, DAY, url, dt.datetime(2024, 4, 18, hour), status, size, content) for i, (url, hour, status, size, content) in enumerate(requests)]
    spark.createDataFrame(rows, schemas.RELEASE_ARCHIVE).write.parquet(f"{scratch}/release_archive.parquet")
    return scratch


def test_manifest_lists_and_writes_the_files_of_whole_archives(spark, tables):
    target = f"{tables}/unpacked"
    for _ in range(2):  # a rerun overwrites
        got = {(r.url, r.status, r.member, r.member_bytes, r.sha256) for r in release_fetch_manifest(spark, tables, target).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert got == {("a", 200, "r/food.csv", len(FOOD), sha(FOOD)), ("a", 200, "r/read.me", 1, sha("x")), ("b", 200, "in.csv", 4, sha("a,b\n")),
                   ("c", 200, None, None, None), ("d", 200, None, None, None)}
    found = {os.path.relpath(os.path.join(at, f), target) for at, _, files in os.walk(target) for f in files}
    assert found == {f"{sha('a')}/r/food.csv", f"{sha('a')}/r/read.me", f"{sha('b')}/in.csv"}
    with open(f"{target}/{sha('a')}/r/food.csv", newline="") as fh:
        assert fh.read() == FOOD


def test_layout_lists_columns_with_their_types(spark, tables):
    got = {(r.url, r.member, r.position, r.column_name, r.column_type, r.filled) for r in release_layout_report(spark, tables).collect()}
    assert got == {("a", "r/food.csv", 0, "fdc_id", "BIGINT", 2), ("a", "r/food.csv", 1, "note, long", "STRING", 2),
                   ("a", "r/food.csv", 2, "day", "DATE", 2), ("a", "r/food.csv", 3, "amount", "DOUBLE", 2), ("a", "r/food.csv", 4, "none", None, 0),
                   ("b", "in.csv", 0, "a", None, 0), ("b", "in.csv", 1, "b", None, 0)}


def test_each_archive_gets_the_profile_of_its_own_tables(spark, data_root, scratch):
    """Against the profile job over the same archive, landed alone as the release tables."""
    base = f"{data_root}/sf0.001"
    got = archive_to_report(spark, base, f"{scratch}/lake").collect()
    again = archive_to_report(spark, base, f"{scratch}/lake").collect()
    assert got and same_rows(got, again)
    for url in sorted({r.url for r in got})[:2]:
        alone = f"{scratch}/{hashlib.sha256(url.encode()).hexdigest()}"
        for name in RELEASE_FILES:
            table = spark.read.parquet(f"{scratch}/lake/{name}.parquet").where(F.col("url") == url)
            table.select(schemas.TABLES[name].fieldNames()).write.parquet(f"{alone}/{name}.parquet")
        want = profile_for_release(spark, alone).select("name", "branded_food_category", "sample_size", "avg_amount", "unit_name").collect()
        assert same_rows([tuple(r)[2:] for r in got if r.url == url], want)
        report = read_report(spark, f"{scratch}/lake/report/archive={alone.rsplit('/', 1)[1]}").collect()
        assert [r.position for r in report] == list(range(len(want)))


@pytest.mark.parametrize("value, kind", [
    ("-9223372036854775808", "BIGINT"), ("9223372036854775808", "DOUBLE"), ("+0007", "BIGINT"), ("-0", "BIGINT"), ("-", "STRING"), (".5", "DOUBLE"),
    ("1.", "DOUBLE"), (".", "STRING"), ("1e5", "DOUBLE"), ("nan", "STRING"), ("2023-02-29", "STRING"), ("2024-02-29", "DATE"), ("٣", "STRING")])
def test_types_of_single_values(value, kind):
    assert next(t for t, fits in COLUMN_TYPES.items() if fits(value)) == kind
