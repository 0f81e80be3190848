"""The time parser against a plain-Python reading of ISO-8601, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore.functions import times

_ISO = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?")


def python_parse(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = _ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s),
                           int((frac or ".0")[1:].ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        base -= sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base


def _two(lo: int, hi: int):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


date_times = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
    st.integers(1900, 2100).map(str), _two(0, 13), _two(0, 32), st.sampled_from(["T", " "]),
    _two(0, 24), _two(0, 59), _two(0, 59),
    st.one_of(st.just(""), st.integers(1, 6).flatmap(lambda n: st.text("0123456789", min_size=n, max_size=n)
                                                     .map(lambda t: "." + t))),
    st.one_of(st.just(""), st.just("Z"), st.builds(lambda sg, hh, mm: f"{sg}{hh}:{mm}", st.sampled_from("+-"),
                                                    _two(0, 12), st.sampled_from(["00", "30", "45"]))))
junk = st.one_of(st.none(), st.sampled_from(["", "0", "1700000000", "unknown", "2024-01-01", "2024-01-01T10:00",
                                             "2024-01-01T10:00:00+0200", " 2024-01-01T10:00:00Z"]),
                 st.text(max_size=25))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(date_times, junk), min_size=1, max_size=60))
def test_parse_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts string")
    got = [r[0] for r in df.select(times.parse_utc_instant("ts")).collect()]
    assert got == [python_parse(v) for v in values]


def test_local_fields_and_offline_seconds(spark):
    df = spark.createDataFrame([("2024-01-31T17:30:00Z", 1706722200), ("2016-03-12T19:45:00Z", 0),
                                (None, 253402300799), ("2024-06-01T00:00:00Z", -86400),
                                ("2024-06-01T00:00:00Z", 9223372036854775807)], "ts string, off long")
    utc = times.parse_utc_instant("ts")
    local = times.shift_hours(utc)
    rows = df.select(times.clock_hm(local), times.clock_h(local), times.month_label(utc),
                     times.epoch_seconds_to_local("off")).collect()
    assert [tuple(r) for r in rows] == [
        ("00:30", "00", "2024-01", dt.datetime(2024, 2, 1, 0, 30)),
        ("02:45", "02", "2016-03", dt.datetime(1970, 1, 1, 7, 0)),
        (None, None, None, None),
        ("07:00", "07", "2024-06", dt.datetime(1969, 12, 31, 7, 0)),
        ("07:00", "07", "2024-06", None),
    ]


def test_period_index_labels_round_trip(spark):
    df = spark.range(1).select(F.lit("2024-02-29 23:59:59").cast("timestamp_ntz").alias("t"))
    r = df.select(times.month_index_label(times.month_index("t")), times.day_index_label(times.day_index("t"))).first()
    assert tuple(r) == ("2024-02", "2024-02-29")


def test_epoch_seconds_of_zone_less_timestamps(spark):
    values = ["1970-01-01 00:00:00", "2016-03-13 02:30:00.9", "1969-12-31 23:59:59", "2024-02-29 12:00:00"]
    df = spark.createDataFrame([(v,) for v in values], "s string").select(F.col("s").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(times.epoch_seconds("t")).collect()]
    want = [int((dt.datetime.fromisoformat(v) - dt.datetime(1970, 1, 1)).total_seconds() // 1) for v in values]
    assert got == want
