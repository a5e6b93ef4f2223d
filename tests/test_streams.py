"""Streaming jobs: input split over several micro-batches, a stop and a restart from the
checkpoint, and a replayed micro-batch all give the batch result."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from tributary.plans import balances, customers, files, preferences
from tributary.streaming import jobs
from tributary.streaming.io import ChangelogSink, latest_per_key, read_changelog, read_log_stream

from .helpers import assert_same, rows
from .records import ENVELOPE, log


def _split(src: str, folder: str, parts: int) -> list[str]:
    """Cut a topic dump into files by offset range (arrival order), oldest first."""
    t = pq.read_table(src)
    offsets = sorted(set(t.column("offset").to_pylist()))
    bounds = [offsets[len(offsets) * i // parts] for i in range(parts)] + [offsets[-1] + 1]
    os.makedirs(folder, exist_ok=True)
    paths = []
    import pyarrow.compute as pc
    for i in range(parts):
        mask = pc.and_(pc.greater_equal(t.column("offset"), bounds[i]), pc.less(t.column("offset"), bounds[i + 1]))
        p = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(t.filter(mask), p)
        paths.append(p)
    return paths


def _stage(paths, folder, upto):
    """Copy the first ``upto`` parts into the stream's input folder, oldest first."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        dst = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(dst):
            with open(p, "rb") as a, open(dst, "wb") as b:
                b.write(a.read())
            # The file source takes new files oldest first; keep the parts in arrival order.
            stamp = 1_700_000_000 + i
            os.utime(dst, (stamp, stamp))


def _run_in_two_parts(spark, scratch, odd_dir, topic, run):
    schema = spark.read.parquet(f"{odd_dir}/{topic}.parquet").schema
    parts = _split(f"{odd_dir}/{topic}.parquet", f"{scratch}/parts", 4)
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(parts, inbox, 2)
    run(read_log_stream(spark, inbox, schema, max_files_per_trigger=1), out, ckpt)
    _stage(parts, inbox, 4)  # the job stopped; more input arrives; it resumes from its checkpoint
    run(read_log_stream(spark, inbox, schema, max_files_per_trigger=1), out, ckpt)
    return out


def test_balance_stream_restart_and_replay(spark, scratch, odd_dir):
    out = _run_in_two_parts(spark, scratch, odd_dir, "fund_transfers", jobs.run_balance_stream)
    expected = rows(balances.account_balance(spark, odd_dir))
    assert_same(rows(jobs.balance_table(spark, out)), expected)
    assert read_changelog(spark, f"{out}/balance_changes").select("batch_id").distinct().count() == 4
    # Replaying a committed micro-batch changes nothing.
    sink = ChangelogSink(f"{out}/balance_changes")
    sink(spark.createDataFrame([("acct-0", 1, 1, "1970-01-01T00:00:00Z")], "key string, count long, balance long, time string"), 0)
    assert_same(rows(jobs.balance_table(spark, out)), expected)


def test_preference_stream_over_batches(spark, scratch, odd_dir):
    out = _run_in_two_parts(spark, scratch, odd_dir, "color_votes", jobs.run_preference_stream)
    assert_same(rows(jobs.preference_table(spark, out)), rows(preferences.color_preference_count(spark, odd_dir)))


def test_hopping_stream_grace_over_batches(spark, scratch, odd_dir):
    out = _run_in_two_parts(spark, scratch, odd_dir, "file_events", jobs.run_hopping_stream)
    assert_same(rows(jobs.hopping_table(spark, out)), rows(files.file_hopping_retained(spark, odd_dir)))


def test_join_stream_over_batches(spark, scratch, odd_dir):
    c_schema = spark.read.parquet(f"{odd_dir}/cust_log.parquet").schema
    o_schema = spark.read.parquet(f"{odd_dir}/order_log.parquet").schema
    cp = _split(f"{odd_dir}/cust_log.parquet", f"{scratch}/cparts", 3)
    op = _split(f"{odd_dir}/order_log.parquet", f"{scratch}/oparts", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    for upto in (1, 3):
        _stage(cp, f"{scratch}/cin", upto)
        _stage(op, f"{scratch}/oin", upto)
        jobs.run_join_stream(read_log_stream(spark, f"{scratch}/cin", c_schema, max_files_per_trigger=1),
                             read_log_stream(spark, f"{scratch}/oin", o_schema, max_files_per_trigger=1), out, ckpt)
    assert_same(rows(jobs.join_table(spark, out)), rows(customers.customer_quantity(spark, odd_dir)))


def test_late_copies_count_once_and_state_grows_by_ranges(spark, scratch):
    """A copy that arrives many micro-batches later is recognised; state has a row per range of offsets."""
    os.makedirs(f"{scratch}/in")
    batches = [range(0, 400), range(400, 800), range(800, 1200), [3, 3, 700, 1200]]
    for i, offsets in enumerate(batches):
        values = ['{"name": "a", "amount": 1, "time": "2026-03-01T00:00:00Z"}'] * len(offsets)
        log(spark, values, keys=["a"] * len(offsets), offsets=list(offsets)).coalesce(1).write.parquet(f"{scratch}/parts/{i}")
        part = next(p for p in os.listdir(f"{scratch}/parts/{i}") if p.endswith(".parquet"))
        os.rename(f"{scratch}/parts/{i}/{part}", f"{scratch}/in/{i}.parquet")
        os.utime(f"{scratch}/in/{i}.parquet", (1_700_000_000 + i,) * 2)
    stream = read_log_stream(spark, f"{scratch}/in", ENVELOPE, max_files_per_trigger=1)
    jobs.run_balance_stream(stream, f"{scratch}/out", f"{scratch}/ckpt")
    assert [r["count"] for r in jobs.balance_table(spark, f"{scratch}/out").collect()] == [1201]
    state = spark.read.format("statestore").option("operatorId", 1).load(f"{scratch}/ckpt/balances")
    bitmaps = state if "partition" in state.select("key.*").columns else \
        spark.read.format("statestore").option("operatorId", 0).load(f"{scratch}/ckpt/balances")
    assert bitmaps.count() == 1


def test_customer_merge_stream_over_batches(spark, scratch, odd_dir):
    def run(stream, out, ckpt):
        jobs.run_customer_merge_stream(stream, f"{out}/customers", ckpt)

    out = _run_in_two_parts(spark, scratch, odd_dir, "cust_log", run)
    assert_same(rows(jobs.customer_merge_table(spark, f"{out}/customers")),
                rows(customers.latest_customer(spark, odd_dir)))


def test_balance_trigger_updates_one_row_per_changed_account(spark, scratch, odd_dir):
    out = _run_in_two_parts(spark, scratch, odd_dir, "fund_transfers", jobs.run_balance_stream)
    updates = jobs.balance_trigger_updates(spark, out)
    assert updates.groupBy("batch_id", "key").count().filter("count > 1").count() == 0
    schema = spark.read.parquet(f"{odd_dir}/fund_transfers.parquet").schema
    for i, part in enumerate(sorted(os.listdir(f"{scratch}/parts"))):
        batch = spark.read.schema(schema).parquet(f"{scratch}/parts/{part}")
        changed = {r["key"] for r in balances.accepted_transfers(batch).select("key").distinct().collect()}
        got = {r["key"] for r in updates.filter(updates.batch_id == i).select("key").collect()}
        # A batch whose records are all copies of earlier ones changes no balance.
        assert got <= changed
        assert got == changed - _keys_only_copied(spark, scratch, schema, i)
    last = jobs.balance_table(spark, out)
    assert_same(rows(last), rows(balances.account_balance(spark, odd_dir)))


def _keys_only_copied(spark, scratch, schema, i):
    """Keys whose accepted records in part i all appeared in earlier parts."""
    parts = sorted(os.listdir(f"{scratch}/parts"))
    here = balances.accepted_transfers(spark.read.schema(schema).parquet(f"{scratch}/parts/{parts[i]}"))
    if i == 0:
        return set()
    before = balances.accepted_transfers(
        spark.read.schema(schema).parquet(*[f"{scratch}/parts/{p}" for p in parts[:i]]))
    new = here.join(before.select("partition", "offset"), ["partition", "offset"], "left_anti")
    return {r["key"] for r in here.select("key").distinct().collect()} - {r["key"] for r in new.select("key").distinct().collect()}


def test_tumbling_stream_with_retention(spark, scratch, odd_dir):
    def run(stream, out, ckpt):
        jobs.run_tumbling_stream(stream, out, ckpt, retention_ms=files.RETENTION_MS)

    out = _run_in_two_parts(spark, scratch, odd_dir, "file_events", run)
    full = _run_in_two_parts(spark, f"{scratch}/full", odd_dir, "file_events", jobs.run_tumbling_stream)
    everything = jobs.tumbling_table(spark, full)
    latest = files.user_events(files.parse_file_events(files.read_file_events(spark, odd_dir))) \
        .agg({"event_ms": "max"}).first()[0]
    kept = everything.filter(everything.ws > latest - files.RETENTION_MS)
    assert_same(rows(jobs.tumbling_table(spark, out, files.RETENTION_MS)), rows(kept))


def test_join_log_is_the_same_for_every_split(spark, scratch, odd_dir):
    """Both logs arrive together in merge order, cut by broker time."""
    sides = {t: spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("cust_log", "order_log")}
    times = sorted(r["timestamp"] for df in sides.values() for r in df.select("timestamp").collect())
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    bounds = [times[0], times[len(times) // 3], times[len(times) // 2], times[-1] + dt.timedelta(seconds=1)]
    for lo, hi in zip(bounds, bounds[1:]):
        for topic, df in sides.items():
            df.where((df.timestamp >= lo) & (df.timestamp < hi)).write.mode("append").parquet(f"{scratch}/{topic}")
        jobs.run_join_stream(*[read_log_stream(spark, f"{scratch}/{t}", df.schema) for t, df in sides.items()], out, ckpt)
    assert_same(rows(jobs.join_changes_log(spark, out)), rows(customers.customer_quantity_changes(spark, odd_dir)))
    assert_same(rows(jobs.join_table(spark, out)), rows(customers.customer_quantity(spark, odd_dir)))


def test_compacted_changelog_reads_the_same_table(spark, scratch, odd_dir):
    from tributary.streaming.io import compact_changelog

    schema = spark.read.parquet(f"{odd_dir}/fund_transfers.parquet").schema
    parts = _split(f"{odd_dir}/fund_transfers.parquet", f"{scratch}/parts", 4)
    inbox, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    _stage(parts, inbox, 2)
    jobs.run_balance_stream(read_log_stream(spark, inbox, schema, max_files_per_trigger=1), out, ckpt)
    assert compact_changelog(spark, f"{out}/balance_changes", ["key"]) == 1
    _stage(parts, inbox, 4)
    jobs.run_balance_stream(read_log_stream(spark, inbox, schema, max_files_per_trigger=1), out, ckpt)
    expected = rows(balances.account_balance(spark, odd_dir))
    assert_same(rows(jobs.balance_table(spark, out)), expected)
    assert compact_changelog(spark, f"{out}/balance_changes", ["key"]) == 3
    assert_same(rows(jobs.balance_table(spark, out)), expected)


def test_folded_log_keeps_few_batches_and_its_readers(spark, scratch):
    """A log of 20 batches in two runs, folded every 3; each batch updates one shared key and adds one."""
    path = f"{scratch}/log"

    def counts(batch_id):
        return spark.createDataFrame([("all", batch_id), (f"k{batch_id}", batch_id)], "key string, n long")

    def stored():
        return {kind: glob.glob(f"{path}/{kind}=*") for kind in ("batch_id", "_commits/batch_id", "_snapshots/rows/upto", "_snapshots/done/upto")}

    for run in (range(10), range(10, 20)):
        sink = ChangelogSink(path, keys=["key"], folded_after=3)
        earlier = {name for names in stored().values() for name in names}
        for batch_id in run:
            if batch_id % 10 == 7:
                reader = latest_per_key(read_changelog(spark, path), ["key"])  # planned here, read two batches later
            sink(counts(batch_id), batch_id)
            sink(counts(batch_id).selectExpr("key", "-1L AS n"), batch_id)  # a replay changes nothing
            new = {kind: set(names) - earlier for kind, names in stored().items()}
            assert len(new["batch_id"]) <= 6 and len(new["_commits/batch_id"]) <= 6
            assert len(new["_snapshots/rows/upto"]) <= 2 and len(new["_snapshots/done/upto"]) <= 2
            if batch_id % 10 == 9:
                assert dict(reader.collect()) == {"all": batch_id - 3} | {f"k{b}": b for b in range(batch_id - 2)}
        assert earlier <= {name for names in stored().values() for name in names}  # another run's files stay
        assert dict(latest_per_key(read_changelog(spark, path), ["key"]).collect()) == {"all": batch_id} | {f"k{b}": b for b in range(batch_id + 1)}
