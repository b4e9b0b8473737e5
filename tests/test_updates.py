"""Jobs that bring something served up to date, and label suggestions, against brute force."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.quotes import single_object
from quarry.operators.fuzzy import closest_texts
from quarry.plans import fetches, recommend, subscriptions, tax, tracks
from quarry.sources.fetch import FETCH_SCHEMA
from quarry.sources.sinks import committed_versions, publish, read_current
from quarry.streaming.batches import BatchLog
from quarry.streaming.jobs import recommend_request_stream
from quarry.streaming.scheduled import scheduled_refresh


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("reach", [0, 1, 3])
def test_closest_texts_match_brute_force(spark, reach):
    rng = random.Random(reach)
    texts = sorted({"".join(rng.choices("abé", k=rng.randint(0, 11))) for _ in range(160)})
    known, asked = texts[::2], [*texts[1::2], *texts[:20:2]]
    got = closest_texts(
        spark.createDataFrame([(t,) for t in [*asked, None]], "key string"),
        spark.createDataFrame([(t, t.upper()) for t in [*known]] + [(None, "x")], "key string, label string"),
        "key", "label", reach,
    ).collect()
    want = {}
    for a in asked:
        n, label = min((edits(a, k), k.upper()) for k in known)
        if n <= reach:
            want[a] = (label, n)
    assert {r.key: (r.label, r.edits) for r in got} == want


def test_label_suggestions_match_brute_force(spark, sf_dir):
    got = recommend.seed_label_suggestions(spark, sf_dir)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    rows = {r.artists_song: r for r in got.collect()}
    labels = {r.artists_song for r in tracks.valid_tracks(spark, sf_dir).select("artists_song").distinct().collect()}
    asked = {}
    for r in recommend.requests(spark, sf_dir).collect():
        if r.artists_song is not None and r.artists_song not in labels:
            asked[r.artists_song] = asked.get(r.artists_song, 0) + 1
    assert {k: r.requests for k, r in rows.items()} == asked
    by_key = {}
    for label in labels:
        key = label.strip(" ").lower()
        by_key[key] = min(label, by_key.get(key, label), key=str.encode)
    for label, r in rows.items():
        key = label.strip(" ").lower()
        if key in by_key:
            assert (r.suggestion, r.edits) == (by_key[key], 0)
        elif r.suggestion is not None:
            assert r.edits == edits(key, r.suggestion.strip(" ").lower()) <= 3
    far = [k.strip(" ").lower() for k, r in rows.items() if r.suggestion is None][:5]
    for key in far:
        assert all(edits(key, k) > 3 for k in by_key if abs(len(k) - len(key)) <= 3)


SUBSCRIPTION = "id long, plan string, fee decimal(10,2), active boolean"


def test_copy_takes_over_only_what_changed(spark, tmp_path):
    old = [(1, "a", None, True), (2, "", None, None), (3, "c", None, True), (None, "n", None, True)]
    new = [(1, "a ", None, None), (2, None, None, None), (4, "d", None, True), (None, "n", None, True)]
    dest = str(tmp_path / "copy")
    publish(spark.createDataFrame(old, SUBSCRIPTION), dest)
    source = spark.createDataFrame(new, SUBSCRIPTION)
    got = {r.id: (r.change, r.changed_columns) for r in subscriptions.incremental_copy(source, dest, "id").collect()}
    assert got == {
        1: ("changed", ["plan", "active"]), 2: ("changed", ["plan"]), 3: ("removed", None), 4: ("added", None),
    }
    copy = read_current(spark, dest)
    assert copy.columns == source.columns and sorted(map(str, copy.collect())) == sorted(map(str, source.collect()))
    versions = committed_versions(spark, dest)
    assert subscriptions.incremental_copy(source, dest, "id").count() == 0
    assert committed_versions(spark, dest) == versions


def test_failed_copy_keeps_the_previous_one(spark, tmp_path):
    dest = str(tmp_path / "copy")
    publish(spark.createDataFrame([(1, "a", None, True)], SUBSCRIPTION), dest)
    broken = spark.createDataFrame([(2, "b", None, True)], SUBSCRIPTION).withColumn(
        "plan", F.raise_error(F.lit("source lost")).cast("string")
    )
    with pytest.raises(Exception, match="source lost"):
        subscriptions.incremental_copy(broken, dest, "id")
    assert [r.id for r in read_current(spark, dest).collect()] == [1]


def payments(spark, rows):
    """Made-up payments ``(client, type, day of payment, row_seq, cents, landing time)``."""
    return spark.createDataFrame(
        [(c, t, "F", dt.date.fromisoformat(d), s, a, dt.datetime.fromisoformat(l)) for c, t, d, s, a, l in rows],
        "client_id long, tax_type string, status string, payment_date date, row_seq long, amount_cents long, "
        "landed_at timestamp_ntz",
    )


def test_scheduled_runs_read_each_month_once(spark, tmp_path):
    source, root = str(tmp_path / "landing"), str(tmp_path / "state")
    payments(spark, [
        (1, "VAT", "2023-01-05", 5, 100, "2023-01-06"), (1, "vat", "2023-01-05", 3, 70, "2023-02-06"),
        (None, None, "2023-02-01", 6, None, "2023-02-07"), (2, "VAT", "2022-12-31", 1, 9, "2023-02-07"),
        (1, "VAT", "2023-01-05", 5, 100, "2023-04-01"), (3, "VAT", "2021-01-05", 8, 1, "2021-01-06"),
    ]).coalesce(1).write.parquet(f"{source}/tax_payments-1.parquet")
    first = sorted(tuple(r)[1:] for r in scheduled_refresh(spark, source, root).collect())
    assert first == sorted([(1, 0, 0, 0, None), (1, 1, 0, 1, 100), (3, 1, 1, 2, 70), (1, 0, 0, 2, 70)])
    again = sorted(tuple(r)[1:] for r in scheduled_refresh(spark, source, root).collect())
    assert again == first
    payments(spark, [(4, "VAT", "2023-03-01", 9, 5, "2023-05-01")]).write.parquet(f"{source}/tax_payments-2.parquet")
    later = {str(r.run_month): tuple(r)[1:] for r in scheduled_refresh(spark, source, root).collect()}
    assert len(later) == 5 and later["2023-05-01"] == (1, 1, 0, 3, 75)


def test_schedule_goes_on_after_a_stop_and_ends_at_the_report(spark, sf_dir, tmp_path, monkeypatch):
    root, report = str(tmp_path / "state"), tax.report_from_kept
    calls = []

    def stop_at_third(kept):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return report(kept)

    monkeypatch.setattr(tax, "report_from_kept", stop_at_third)
    with pytest.raises(RuntimeError, match="stopped"):
        scheduled_refresh(spark, sf_dir, root)
    monkeypatch.undo()
    log = {r.run_month: r for r in scheduled_refresh(spark, sf_dir, root).collect()}
    landed = tax.payments(spark, sf_dir)
    assert sum(r.rows_read for r in log.values()) == landed.count()
    for month in [sorted(log)[len(log) * 3 // 4], max(log)]:
        end = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        kept = tax.keep_first_payments(landed.where(
            (F.col("landed_at") < F.lit(end)) & F.col("payment_date").between(tax.PERIOD_START, tax.PERIOD_END)
        )).agg(F.count("*"), F.sum("amount_cents")).first()
        assert (log[month].payments, log[month].total_cents) == tuple(kept)


def test_new_tracks_join_the_index_without_a_refit(spark, sf_dir):
    first = {r.id: r for r in tracks.index_new_tracks(spark, sf_dir).collect()}
    again = {r.id: r for r in tracks.index_new_tracks(spark, sf_dir).collect()}
    valid = tracks.valid_tracks(spark, sf_dir)
    assert first == again and set(first) == {r.id for r in valid.where("year >= 2024").select("id").collect()}
    build = tracks.served_build(spark, f"{tracks.index_root(spark, sf_dir)}/before-2024")
    served = tracks.indexed_tracks(spark, build)
    assert served.count() == served.select("id").distinct().count() == valid.count()
    centres = tracks.load_centres(spark, f"{build}/centres").centres
    for r in list(first.values())[:50]:
        far = [sum((a - b) ** 2 for a, b in zip(r.scores, c)) ** 0.5 for c in centres]
        assert far[r.cluster] == pytest.approx(min(far), abs=1e-9) and r.dist == pytest.approx(min(far), abs=1e-9)


def answer(url, timeout, headers):
    """Made-up service: every third track times out, the others have a name."""
    key = url.rsplit("/", 1)[1]
    if sum(key.encode()) % 3 == 0:
        raise TimeoutError("no answer")
    return '{"name": "%s", "album": {"images": []}}' % key


def test_a_stopped_backfill_goes_on_where_it_ended(spark, sf_dir, tmp_path, monkeypatch):
    root, write, calls = str(tmp_path / "backfill"), BatchLog.write, []

    def stop_at_second(self, df, batch_id, partition_by=None):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return write(self, df, batch_id, partition_by)

    settings = {"root": root, "keys_per_batch": 80, "transport": answer}
    monkeypatch.setattr(BatchLog, "write", stop_at_second)
    with pytest.raises(RuntimeError, match="stopped"):
        fetches.backfill_track_metadata(spark, sf_dir, **settings)
    monkeypatch.undo()
    got = {r.id: r for r in fetches.backfill_track_metadata(spark, sf_dir, **settings).collect()}
    usable = {r.id for r in recommend.track_metadata(spark, sf_dir).where("status = 'ok'").collect()}
    wanted = {r.id for r in tracks.catalogue(spark, sf_dir).select("id").distinct().collect()} - usable
    assert set(got) == wanted
    for key, r in got.items():
        lost = sum(key.encode()) % 3 == 0
        assert (r.status, r.name, r.image_count) == (("fetch_error", None, 0) if lost else ("ok", key, 0))
    landed = BatchLog(spark, f"{root}/answers").read_all(spark.createDataFrame([], FETCH_SCHEMA).schema)
    assert landed.where("body is not null").groupBy("key").count().where("count > 1").isEmpty()


def test_similar_artists_match_brute_force(spark, sf_dir):
    scored, _ = tracks.saved_model_scores(spark, sf_dir)
    members = {}
    for r in scored.collect():
        members.setdefault(r.artists_song.split(" - ")[0], []).append(r.scores)
    names = sorted(members, key=str.encode)
    places = np.array([np.mean(members[n], axis=0) for n in names])
    got = {}
    for r in recommend.similar_artists(spark, sf_dir).collect():
        got.setdefault(r.artist, {})[r.rank] = (r.similar_artist, r.dist)
    assert set(got) == set(names)
    for i, name in enumerate(names):
        far = np.linalg.norm(places - places[i], axis=1)
        far[i] = np.inf
        assert sorted(got[name]) == list(range(1, min(10, len(names) - 1) + 1)) and name not in {a for a, _ in got[name].values()}
        assert np.allclose([got[name][k][1] for k in sorted(got[name])], np.sort(far)[:10], atol=1e-9)


@pytest.mark.parametrize("end, whole", [("", True), (" \n", True), ("]", False), ("] x", False), (",{}", False), (" {}", False)])
def test_only_whole_objects_decode(spark, end, whole):
    row = spark.createDataFrame([('{"a": "1"}' + end,)], "body string")
    assert (row.select(single_object(F.col("body"), "a: string")["a"]).first()[0] == "1") is whole


def test_exported_line_breaks_stay_in_their_row(spark, tmp_path):
    rows = [(1, "a\nb", None, True), (2, 'say "x"\r\n', None, True), (3, "plain", None, None)]
    spark.createDataFrame(rows, SUBSCRIPTION).write.parquet(f"{tmp_path}/subscriptions.parquet")
    lines = [r.line for r in subscriptions.subscriptions_csv_export(spark, str(tmp_path)).collect()]
    assert lines[0] == "id,plan,fee,active" and len(lines) == 4 and '1,"a\nb",\\N,true' in lines


def test_request_stream_keeps_its_first_index(spark, tmp_path):
    def index(shift):
        rows = [(f"t{i}", f"song {i}", 0, [float(i * shift)] * 6) for i in range(4)]
        return spark.createDataFrame(rows, "id string, artists_song string, cluster int, scores array<double>")

    def land(number):
        spark.createDataFrame(
            [(number, "song 1", dt.datetime(2024, 1, number))], "request_id long, artists_song string, requested_at timestamp"
        ).write.parquet(f"{tmp_path}/in/seed_requests-{number}.parquet")

    land(1)
    recommend_request_stream(spark, f"{tmp_path}/in", index(1), f"{tmp_path}/state").collect()
    land(2)
    got = recommend_request_stream(spark, f"{tmp_path}/in", index(5), f"{tmp_path}/state").collect()
    answers = [sorted((r.rank, r.id, r.dist) for r in got if r.request_id == n) for n in (1, 2)]
    assert answers[0] == answers[1] and len(answers[0]) == 4
