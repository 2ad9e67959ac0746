"""One-to-one matching of two kinds of events in time order.

Answers are taken in order of time; each goes to the nearest ask of the same key that has no
answer yet and lies within a time range, on a tie to the earlier one. That is sequential
within a key, so Spark sorts each key's events into one stream and the matcher keeps only
the events that can still meet: its memory depends on a key's events per time range, not on
all events of a key. Keys are split where nothing happened for longer than the range, since
no match can reach over such a gap; a busy key then spreads over many tasks.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

SECOND = 1_000_000
DAY = 24 * 3600 * SECOND


class _Stream:
    """Matches the events of one key and stretch of time, given in order of time.

    Results are (time of the ask, how many equal asks, time of the answer, its detail).
    """

    def __init__(self, within: int):
        self.within = within
        self.times: list[int] = []  # asks without an answer, ascending
        self.counts: dict[int, int] = {}
        self.answers: deque[tuple[int, int | None]] = deque()

    def _answer_first(self) -> list[tuple]:
        """Give the oldest waiting answer to its nearest ask."""
        time, detail = self.answers.popleft()
        done = self._closed(time)
        after = bisect_left(self.times, time)
        near = [t for t in self.times[max(0, after - 1) : after + 1] if abs(t - time) <= self.within]
        if near:
            chosen = min(near, key=lambda t: (abs(t - time), t))
            done.append((chosen, 1, time, detail))
            self.counts[chosen] -= 1
            if not self.counts[chosen]:
                del self.counts[chosen], self.times[bisect_left(self.times, chosen)]
        return done

    def _closed(self, time: int) -> list[tuple]:
        """Asks too old for any answer from ``time`` on."""
        end = bisect_left(self.times, time - self.within)
        done = [(t, self.counts.pop(t), None, None) for t in self.times[:end]]
        del self.times[:end]
        return done

    def add(self, time: int, asks: int, detail: int | None) -> list[tuple]:
        """Take ``asks`` equal asks, or with 0 an answer; return what is settled by now."""
        done = []
        while self.answers and self.answers[0][0] + self.within < time:
            done += self._answer_first()
        if not self.answers:
            done += self._closed(time)
        if asks:
            self.times.append(time)
            self.counts[time] = self.counts.get(time, 0) + asks
        else:
            self.answers.append((time, detail))
        return done

    def end(self) -> list[tuple]:
        done = []
        while self.answers:
            done += self._answer_first()
        return done + [(t, self.counts[t], None, None) for t in self.times]


def _stretches(events: DataFrame, keys: Sequence[str], within: int) -> DataFrame:
    """``events`` with ``stretch``, a number that grows where a key has no event for longer than ``within``.

    Gaps are looked for among the distinct days of each key, which are few however many events it has.
    """
    day = F.floor(F.col("time") / F.lit(DAY)).alias("day")
    days = events.select(*keys, day).distinct()
    by_day = Window.partitionBy(*keys).orderBy("day")
    gap = F.col("day") - F.lag("day").over(by_day) > F.lit(-(-within // DAY))
    numbered = days.withColumn("gap", F.coalesce(gap.cast("int"), F.lit(0)))
    numbered = numbered.select(*keys, "day", F.sum("gap").over(by_day).alias("stretch"))
    return events.withColumn("day", day).join(numbered, [*keys, "day"]).drop("day")


def match_in_time(asks: DataFrame, answers: DataFrame, keys: Sequence[str], within_hours: int) -> DataFrame:
    """Every ask with the answer it got: ``keys``, ``time``, ``answer_time`` and ``answer_detail``, NULL if none.

    ``asks`` has ``keys`` and ``time``, ``answers`` also ``detail``; times and details are microseconds. Rows
    of ``asks`` are kept as often as they occur, equal ones being interchangeable; equal answers are
    separate answers. Rows with a NULL key or time must be left out.
    """
    within = within_hours * 3600 * SECOND
    counted = asks.groupBy(*keys, "time").agg(F.count(F.lit(1)).cast("int").alias("asks"))
    events = counted.withColumn("detail", F.lit(None).cast("long")).unionByName(answers.select(*keys, "time", F.lit(0).alias("asks"), "detail"))
    key_fields = [asks.schema[k] for k in keys]
    numbers = [StructField("time", LongType()), StructField("asks", IntegerType()), StructField("answer_time", LongType()), StructField("answer_detail", LongType())]
    schema = StructType([*key_fields, *numbers])
    made_as = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, stream = None, _Stream(within)
        for batch in batches:
            done = []
            for *key, time, asked, detail in zip(*(column.to_pylist() for column in batch.columns)):
                if key != now:
                    done += [(*now, *row) for row in stream.end()] if now else []
                    now, stream = key, _Stream(within)
                done += [(*key, *row) for row in stream.add(time, asked, detail)]
            yield _batch(done)
        if now:
            yield _batch([(*now, *row) for row in stream.end()])

    def _batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*((*row[: len(keys)], *row[len(keys) + 1 :]) for row in rows)) if rows else [[]] * len(made_as)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, made_as)], schema=made_as)

    together = [*keys, "stretch"]
    ordered = _stretches(events, keys, within).repartition(*together).sortWithinPartitions(*together, "time", F.desc("asks"))
    matched = ordered.select(*together, "time", "asks", "detail").mapInArrow(run, schema)
    return matched.withColumn("copy", F.explode(F.sequence(F.lit(1), "asks"))).drop("copy", "asks")
