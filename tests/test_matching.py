"""Losses matched with found items against a plain search; all events are made up."""

import datetime as dt
import random
from collections import Counter

from quaystar.plans.matching import match_losses

START = dt.datetime(2020, 1, 1)
LOSS = "date_and_time timestamp, station_id string, property_type string, property_nature string"


def answered(losses, items, hours=720):
    """Each loss with its item, found by looking at all open losses for each item in turn."""
    once = {}
    for time, *key, back in items:
        if time is not None and key[0] != "NOT_A_STATION":
            once.setdefault((time, *key), []).append(back)
    open_losses, result = [row for row in losses if row[0] is not None and row[1] != "NOT_A_STATION"], []
    for (time, *key), backs in sorted(once.items(), key=lambda item: item[0]):
        near = [row for row in open_losses if list(row[1:]) == key and abs(row[0] - time) <= dt.timedelta(hours=hours)]
        if near:
            best = min(near, key=lambda row: (abs(row[0] - time), row[0]))
            open_losses.remove(best)
            back = min((b for b in backs if b is not None), default=None)
            result.append((*best, time, back and max(back, time)))
    rest = Counter(losses) - Counter(row[:4] for row in result)
    return Counter(result) + Counter({(*row, None, None): n for row, n in rest.items()})


def test_matches_equal_a_plain_search(spark):
    draw = random.Random(11)
    kinds = [("A", "Sacs", "Sac"), ("A", "Sacs", "Valise"), ("B", "Sacs", "Sac"), ("NOT_A_STATION", "Sacs", "Sac")]

    def time(span):
        return None if draw.random() < 0.03 else START + dt.timedelta(hours=draw.randrange(span))

    losses, items = [], []
    for span in (300, 6000, 60_000):  # crowded, loose, and with gaps longer than the range
        losses += [(time(span), *draw.choice(kinds)) for _ in range(250)]
        items += [(time(span), *draw.choice(kinds), time(span)) for _ in range(250)]
    hour = dt.timedelta(hours=1)
    edge = ("C", "Sacs", "Sac")
    losses += [(START, *edge), (START + 2 * hour, *edge), (START + 2 * hour, *edge), (START + 5000 * hour, *edge)]
    items += [(START + hour, *edge, None), (START + 722 * hour, *edge, None), (START + 723 * hour, *edge, None), (START + 4280 * hour, *edge, START)]
    found = match_losses(spark.createDataFrame(losses, LOSS), spark.createDataFrame(items, f"{LOSS}, recovery_date timestamp"))
    assert Counter(map(tuple, found.collect())) == answered(losses, items)


def test_no_reports(spark):
    none = spark.createDataFrame([], f"{LOSS}, recovery_date timestamp")
    assert match_losses(none, none).collect() == []
    one = spark.createDataFrame([(START, "A", "Sacs", "Sac")], LOSS)
    assert [tuple(r) for r in match_losses(one, none).collect()] == [(START, "A", "Sacs", "Sac", None, None)]
