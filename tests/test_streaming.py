"""The account totals are right after every batch and after restarts. All sessions are made up for the test."""

import datetime as dt
import json
import random

from reelmetrics.streaming import jobs


def test_totals_are_right_after_every_batch_and_restart(spark, tmp_path):
    r = random.Random(1)
    schema = "session_id string, user_id long, watch_date timestamp_ntz, watch_duration_minutes double"
    session = lambda i: (f"s{i}", r.choice([1, 1, 2, 3, None]), r.choice([None, dt.datetime(2025, 1, 1 + i % 28)]), r.choice([None, 10.0, i / 4]))
    landing, gold, arrived = tmp_path / "landing", str(tmp_path / "gold"), []
    for batch in range(4):
        new = [session(batch * 10 + i) for i in range(10)]
        new += r.sample(arrived + new, 5)
        arrived += new
        spark.createDataFrame(new, schema).coalesce(1).write.parquet(f"{landing}/{batch}")
        # Each call is a restart from the checkpoint.
        jobs.upsert_user_totals(jobs.landing_stream(spark, f"{landing}/*", spark.createDataFrame([], schema).schema), gold, str(tmp_path / "checkpoint"))
        want = {}
        for _, user, date, minutes in set(arrived):
            if user is not None:
                n, total, last = want.get(user, (0, 0.0, None))
                want[user] = (n + 1, total + (minutes or 0.0), max(filter(None, (last, date)), default=None))
        assert {x.user_id: (x.total_watches, x.total_duration, x.last_watch) for x in jobs.read_user_totals(spark, gold).collect()} == want
    # A batch that is repeated starts from the version before it.
    assert len(jobs.complete_versions(spark, gold)) >= 2


def test_session_ids_are_kept_on_disk(spark, tmp_path):
    rows = spark.createDataFrame([("s1", 1, None, 5.0)], "session_id string, user_id long, watch_date timestamp_ntz, watch_duration_minutes double")
    rows.write.parquet(str(tmp_path / "landing"))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    jobs.upsert_user_totals(jobs.landing_stream(spark, str(tmp_path / "landing"), rows.schema), str(tmp_path / "gold"), str(tmp_path / "checkpoint"))
    used = json.loads((tmp_path / "checkpoint" / "offsets" / "0").read_text().splitlines()[1])["conf"]
    assert used[setting].endswith(".RocksDBStateStoreProvider")
    assert spark.conf.get(setting) == before
