"""The fact table of ad impressions: late, early and repeated deliveries."""

import datetime as dt

from quarry.plans.ad_facts import fact_tables, load_ad_facts, waiting_clicks


def at(day, hour, minute=0, second=0):
    return dt.datetime(2026, 1, day, hour, minute, second, tzinfo=dt.timezone.utc)


def made_up_tables(spark, folder):
    impressions = [
        (1, at(1, 10), 7, "a", at(1, 10)),
        (1, at(1, 10), 7, "a", at(2, 9)),  # delivered again
        (2, at(1, 23, 59, 30), 7, None, at(1, 23, 59, 40)),
        (3, at(2, 5), 8, "b", at(3, 1)),  # comes a day after its click
        (4, at(2, 6), 8, "b", at(2, 6)),
    ]
    clicks = [
        (1, at(1, 10, 0, 30), at(1, 10, 1)),
        (1, at(1, 10, 1), at(3, 2)),  # two days late, exactly a minute after
        (1, at(1, 10, 1), at(3, 2)),
        (1, at(1, 10, 1, 1), at(1, 10, 2)),  # too late to count
        (2, at(2, 0, 0, 10), at(2, 0, 1)),  # past midnight
        (3, at(2, 5, 0, 5), at(2, 5, 1)),
        (9, at(2, 7), at(2, 7)),  # never shown
        (4, at(2, 5, 59, 59), at(2, 6)),  # before it was shown
    ]
    spark.createDataFrame(impressions, "ad_id long, impression_time timestamp, campaign_id long, publisher string, arrived_at timestamp").write.parquet(f"{folder}/ad_impressions.parquet")
    spark.createDataFrame(clicks, "ad_id long, click_time timestamp, arrived_at timestamp").write.parquet(f"{folder}/ad_clicks.parquet")


def rows(df):
    return sorted((r.ad_id, r.impression_day.day, r.clicks, r.first_click_time) for r in df.collect())


def test_deliveries_mend_earlier_days(spark, scratch):
    made_up_tables(spark, scratch)
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    utc = lambda t: t.replace(tzinfo=None)
    out = f"{scratch}/out"
    first = load_ad_facts(spark, scratch, out, days=days[:1])
    assert rows(first) == [(1, 1, 1, utc(at(1, 10, 0, 30))), (2, 1, 0, None)]
    load_ad_facts(spark, scratch, out, days=days[1:2])
    facts, clicks = fact_tables(spark, out)
    assert sorted(r.ad_id for r in waiting_clicks(facts, clicks).collect()) == [3, 9]
    untouched = facts.parts[days[0]]
    last = load_ad_facts(spark, scratch, out, "made_up_facts", days[2:])
    want = [(1, 1, 2, utc(at(1, 10, 0, 30))), (2, 1, 1, utc(at(2, 0, 0, 10))), (3, 2, 1, utc(at(2, 5, 0, 5))), (4, 2, 0, None)]
    assert rows(last) == want
    assert spark.table("made_up_facts").count() == 4
    assert fact_tables(spark, out)[0].parts[days[0]] != untouched
    # loading days again, in any order, changes nothing
    assert rows(load_ad_facts(spark, scratch, out, days=[days[1], days[0]])) == want
    assert rows(load_ad_facts(spark, scratch, f"{scratch}/whole")) == want
    spark.sql("DROP VIEW made_up_facts")
