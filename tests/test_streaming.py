"""The streamed current-contracts table and sector counts survive restarts and replays."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hydrotrust import schemas
from hydrotrust.operators.classify import sector_contracts
from hydrotrust.operators.panel import panel_aggregates
from hydrotrust.operators.risk import add_periods_and_flags
from hydrotrust.sources.tables import read_table
from hydrotrust.sources.tenders import current_contracts, latest_revision
from hydrotrust.streaming.upsert import (
    StreamPaths,
    current_state,
    read_current_contracts,
    read_sector_counts,
    start_tender_stream,
)


def split_feed(source: str, folder: str, parts: int) -> list[str]:
    """Cut the feed into ``parts`` files in row (arrival) order, oldest first."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        files.append(path)
    return files


def run(spark, feed, codes, paths, per_trigger, **options):
    q = start_tender_stream(spark, feed, codes, paths, max_files_per_trigger=per_trigger, **options)
    q.awaitTermination()
    assert q.exception() is None


def _null_safe(row):
    return tuple((x is None, "" if x is None else x) for x in row)


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=_null_safe)


@pytest.fixture(scope="module")
def expected(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    current = current_contracts(read_table(spark, data, "tenders"))
    codes = read_table(spark, data, "cpv_codes")
    sector = sector_contracts(add_periods_and_flags(current).withColumn("cri_integrity", F.lit(0.0)), codes)
    counts = panel_aggregates(sector).select("country", "settlement_name", "year", "count_total", "contract_value_total")
    return data, rows(current, ["contract_id"]), rows(counts, ["country", "settlement_name", "year"])


def check(spark, paths, expected):
    _, want_current, want_counts = expected
    assert rows(read_current_contracts(spark, paths), ["contract_id"]) == want_current
    got = rows(read_sector_counts(spark, paths), ["country", "settlement_name", "year"])
    assert len(got) == len(want_counts)
    for g, w in zip(got, want_counts, strict=True):
        assert g[:4] == w[:4]
        assert abs(g[4] - w[4]) <= 1e-6 * max(1.0, abs(w[4]))


def test_restart_and_batch_sizes_do_not_change_the_result(spark, expected, scratch):
    data, _, _ = expected
    codes = read_table(spark, data, "cpv_codes")
    feed = os.path.join(scratch, "feed")
    staged = os.path.join(scratch, "staged")
    os.makedirs(feed)
    os.makedirs(staged)
    files = split_feed(os.path.join(data, "tenders.parquet"), staged, 6)
    paths = StreamPaths.under(os.path.join(scratch, "out"))
    for f in files[:2]:
        shutil.copy2(f, feed)
    run(spark, feed, codes, paths, per_trigger=1)
    for f in files[2:]:
        shutil.copy2(f, feed)
    run(spark, feed, codes, paths, per_trigger=3)
    check(spark, paths, expected)

    # A failure after writing but before committing replays the last batch.
    commits = os.path.join(paths.checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run(spark, feed, codes, paths, per_trigger=3)
    check(spark, paths, expected)


def test_a_batch_reads_a_snapshot_and_the_changes_since(spark, expected, tmp_path):
    data, contracts, _ = expected
    feed = tmp_path / "feed"
    feed.mkdir()
    split_feed(os.path.join(data, "tenders.parquet"), str(feed), 7)
    paths = StreamPaths.under(str(tmp_path / "out"))
    run(spark, str(feed), read_table(spark, data, "cpv_codes"), paths, 1, batches_per_snapshot=3)
    check(spark, paths, expected)
    assert sorted(os.listdir(paths.snapshots)) == ["before=3", "before=6"]
    state = current_state(spark, paths, 7, every=3)
    assert rows(latest_revision(state).drop("split"), ["contract_id"]) == contracts
    names = state.select(F.input_file_name().alias("name")).distinct().collect()
    files = {r.name.split("/out/")[1].split("/split=")[0] for r in names}
    assert files == {"current_contracts_snapshots/before=6", "current_contracts/batch_id=6"}


def test_single_batch_gives_the_same_tables(spark, expected, scratch):
    data, _, _ = expected
    codes = read_table(spark, data, "cpv_codes")
    paths = StreamPaths.under(os.path.join(scratch, "once"))
    run(spark, os.path.join(data, "tenders.parquet"), codes, paths, per_trigger=None)
    check(spark, paths, expected)


def test_late_file_with_an_old_time_stamp_counts(spark, expected, tmp_path):
    """A file much older than those already seen is still read after a restart."""
    data, contracts, counts = expected
    feed, root = tmp_path / "feed", tmp_path / "out"
    feed.mkdir()
    parts = tmp_path / "parts"
    parts.mkdir()
    first, late = split_feed(os.path.join(data, "tenders.parquet"), str(parts), 2)
    codes = read_table(spark, data, "cpv_codes")
    paths = StreamPaths.under(str(root))
    for path, stamp in ((first, 100_000_000), (late, 1_000_000)):
        target = feed / os.path.basename(path)
        shutil.copy(path, target)
        os.utime(target, (stamp, stamp))
        run(spark, str(feed), codes, paths, 1)
    assert rows(read_current_contracts(spark, paths), ["contract_id"]) == contracts
    found = rows(read_sector_counts(spark, paths), ["country", "settlement_name", "year"])
    assert [r[:4] for r in found] == [r[:4] for r in counts]
    assert [r[4] for r in found] == pytest.approx([r[4] for r in counts])


def deliver(spark, feed, *rows):
    """Add a file of tenders to the feed; each row gives some columns, the others are missing."""
    tenders = [tuple((dict.fromkeys(schemas.TENDERS.fieldNames()) | row).values()) for row in rows]
    spark.createDataFrame(tenders, schemas.TENDERS).coalesce(1).write.mode("append").parquet(feed)


def test_a_first_load_in_one_batch_is_read_without_a_shuffle(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), StreamPaths.under(str(tmp_path / "out"))
    codes = spark.createDataFrame([], schemas.CPV_CODES)

    def titles():
        return sorted(((r.contract_id, r.revision, r.tender_title) for r in table.collect()), key=_null_safe)

    # Repeated rows, a contract without revision or text, and rows without an id.
    again = {"contract_id": 1, "revision": 2, "tender_title": " Water mains "}
    deliver(spark, feed, {"contract_id": 1, "revision": 1, "tender_title": "Mains"}, again, again,
            {"contract_id": 2, "tender_title": " "}, {"revision": 1}, {"revision": 1})
    run(spark, feed, codes, paths, None)
    table = read_current_contracts(spark, paths)
    assert titles() == [(1, 2, "Water mains"), (2, None, None), (None, 1, None)]
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString()

    deliver(spark, feed, {"contract_id": 1, "revision": 1, "tender_title": "Late"}, {"contract_id": 2, "revision": 1},
            {"revision": 3}, {"contract_id": 3, "revision": 1})
    run(spark, feed, codes, paths, None)
    table = read_current_contracts(spark, paths)
    assert titles() == [(1, 2, "Water mains"), (2, 1, None), (3, 1, None), (None, 3, None)]


def test_changes_move_sector_counts_and_a_first_batch_joins_nothing(spark, tmp_path):
    feed, paths = str(tmp_path / "feed"), StreamPaths.under(str(tmp_path / "out"))
    codes = spark.createDataFrame([], schemas.CPV_CODES)
    before_first = spark.range(9).withColumnRenamed("id", "contract_id").join(current_state(spark, paths, 0), "contract_id", "left")
    assert "Join" not in before_first._jdf.queryExecution().optimizedPlan().toString()

    def tender(contract_id, revision, city, title, price=None, year=2020):
        return {"contract_id": contract_id, "revision": revision, "country": "RO", "buyer_city": city,
                "tender_title": title, "tender_finalprice": price, "tender_year": year}

    nameless, without_id = tender(2, 1, None, "Pipes", year=None), tender(None, 1, "Cluj", "Water", 1.0)
    deliver(spark, feed, tender(1, 1, "Arad", "Water", 5.0), nameless, nameless, tender(3, 1, "Arad", "Road"),
            tender(4, 2, "Arad", "Sewer", 4.0), tender(5, None, "Deva", "Water", 6.0), without_id)
    run(spark, feed, codes, paths, None)
    # One contract leaves the sector, one joins it elsewhere, one comes late and one again.  A row without
    # an id is no revision of another one, and a missing revision never replaces a known one.
    deliver(spark, feed, tender(1, 2, "Arad", "Road", 5.0), nameless, tender(3, 2, "Deva", "Sewer", 2.5),
            tender(4, 1, "Deva", "Sewer", 9.0), without_id)
    run(spark, feed, codes, paths, None)
    deliver(spark, feed, tender(4, None, "Deva", "Sewer", 9.0))
    run(spark, feed, codes, paths, None)
    assert rows(read_sector_counts(spark, paths), None) == [
        ("RO", "Arad", 2020, 1, 4.0), ("RO", "Cluj", 2020, 2, 2.0), ("RO", "Deva", 2020, 2, 8.5), ("RO", None, None, 1, 0.0)
    ]
