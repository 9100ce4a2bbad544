"""Charts of many run dates, and their correction after late plays."""

from __future__ import annotations

import datetime as dt
import random

from conftest import assert_same_rows, rows_of

from tunetrail.functions import epoch_of
from tunetrail.operators.charts import period_charts, ranked_chart
from tunetrail.operators.periods import PERIOD_DAYS
from tunetrail.plans.restated import RESTATE_CHARTS_SQL, restate_charts
from tunetrail.sources import read_listens, read_table, run_dir


def test_charts_of_all_run_dates_equal_each_date_run_alone(spark):
    """Made-up plays of few tracks, with nulls; only the top three places are charted."""
    rng = random.Random(5)
    start = epoch_of("2026-01-01")
    plays = [("u", rng.choice(["a", "A", "b", None]), rng.choice(["x", "y", None]), start + int(rng.random() ** 2 * 50 * 86400)) for _ in range(400)]
    listens = spark.createDataFrame([*plays, ("u", "a", "x", None), ("u", "a", "x", -1)], "username string, artist string, title string, start_song long").cache()
    first, last = dt.date(2026, 1, 3), dt.date(2026, 2, 12)
    got = rows_of(period_charts(listens, first, last, 3))
    for as_of in (first, dt.date(2026, 1, 20), last):
        for period in PERIOD_DAYS:
            want = {(as_of, period, r["rank"], r.artist, r.title, r["count"]) for r in ranked_chart(listens, period, as_of, 3).collect()}
            assert want == {r for r in got if r[:2] == (as_of, period)}
    assert {r[0] for r in got} == {first + dt.timedelta(days=n) for n in range(41)}
    assert period_charts(listens.limit(0), first, last).isEmpty()


def test_only_charts_that_late_plays_change_are_published_again(spark, sf01, duck):
    root = run_dir(spark, "restated-test")
    assert_same_rows(restate_charts(spark, sf01, out=root), duck, RESTATE_CHARTS_SQL)
    log = read_listens(spark, f"{root}/listens").count()
    assert log > read_table(spark, sf01, "listens").count()
    assert restate_charts(spark, sf01, out=root).isEmpty()
    assert read_listens(spark, f"{root}/listens").count() == log
