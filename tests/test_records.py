"""Tests for the result topic's JSON records. The malformed payloads are synthetic."""

import json

from lanewatch.jobs import runs
from lanewatch.operators import results
from lanewatch.sources.commits import read_published
from tests.support import timestamp_at, write_data_dir, feed, to_sorted_rows

EVENT_TIME_JSON = '"eventTime":"2024-01-01T00:00:00Z"'


def test_encode_decode_round_trip_preserves_rows(spark):
    schema = (
        "seq bigint, window_start timestamp, window_end timestamp, attacker_key string, "
        "world_x float, damage_total double, event_time timestamp"
    )
    df = spark.createDataFrame(
        [
            (
                2**63 - 1,
                timestamp_at(0),
                timestamp_at(300),
                'é😀"\\\n\x00',
                0.1,
                1 / 3,
                timestamp_at(1.001),
            ),
            (
                -1,
                timestamp_at(0),
                timestamp_at(300),
                "",
                3.4e38,
                float("inf"),
                timestamp_at(0.000001),
            ),
            (0, None, None, None, None, None, None),
        ],
        schema,
    )
    assert to_sorted_rows(results.decode(results.encode(df), schema)) == to_sorted_rows(
        df
    )


def test_encode_uses_camel_case_and_omits_nulls(spark):
    df = spark.sql(
        """SELECT timestamp_seconds(0) AS window_start, timestamp_seconds(60) AS window_end,
                  'K' AS attacker_key, 2 AS team_number, double(NULL) AS damage_total"""
    )
    assert json.loads(results.encode(df).first().payload) == {
        "window": {
            "start": "1970-01-01T00:00:00.000Z",
            "end": "1970-01-01T00:01:00.000Z",
        },
        "attackerName": "K",
        "teamNumber": 2,
    }


def test_latency_requires_single_json_object_with_valid_event_time(spark, tmp_path):
    expected_latencies = {
        f" {{{EVENT_TIME_JSON}}}\n": 1000,
        f'{{"level":[1,{{"a":1,"a":2}}],{EVENT_TIME_JSON}}}': 1000,
        f'{{"eventTime":"soon",{EVENT_TIME_JSON}}}': 1000,
        f'{{{EVENT_TIME_JSON},"eventTime":null}}': None,
        '{"event\\u0054ime":"2024-01-01T00:00:00Z"}': 1000,
        '{"eventTime":"2024-01-01T01:00:00.0019999999999+01:00"}': 999,
        '{"eventTime":"2024-01-01T00:00:03Z"}': -2000,
        '{"eventTime":"2023-02-29T00:00:00Z"}': None,
        '{"eventTime":"2024-01-01T24:00:00Z"}': None,
        '{"eventTime":"2024-01-01T00:00:00"}': None,
        '{"eventTime":"2024-01-01 00:00:00Z"}': None,
        '{"EventTime":"2024-01-01T00:00:00Z"}': None,
        '{"eventTime":1704067200}': None,
        f'{{"trace":{{{EVENT_TIME_JSON}}}}}': None,
        f"{{{EVENT_TIME_JSON}": None,
        f"{{{EVENT_TIME_JSON},}}": None,
        f"{{{EVENT_TIME_JSON}}} x": None,
        f"{{{EVENT_TIME_JSON}}}]": None,
        f"{{{EVENT_TIME_JSON}}},{{{EVENT_TIME_JSON}}}": None,
        f"[{{{EVENT_TIME_JSON}}}]": None,
        f'{{{EVENT_TIME_JSON},"level":NaN}}': None,
        f"{{{EVENT_TIME_JSON},'level':1}}": None,
        "null": None,
        "": None,
        None: None,
    }
    data_dir = write_data_dir(
        tmp_path, output_feed=feed([(1, payload) for payload in expected_latencies])
    )
    actual = to_sorted_rows(runs.record_latency(spark, data_dir), "seq", "latency_ms")
    assert (
        dict(zip(expected_latencies, (latency for _, latency in actual)))
        == expected_latencies
    )


def test_decode_enforces_json_types(spark, tmp_path):
    payloads = [
        '{"game":"+07","name":5,"attacker":"a","attackerName":"b","level":1,"xp":"2"}',
        '{"game":7.0,"name":"","health":true,"worldX":-1.5e2,"worldY":{"x":1}}',
        '{"game":9223372036854775808,"level":1,"level":3,"xp":1,"xp":null}',
        '{"game":-9223372036854775808,"name":{"a":1,"a":2},"totalLevel":123456789012345678901}',
        "not json",
    ]
    data_dir = write_data_dir(
        tmp_path / "data", output_feed=feed([(0, payload) for payload in payloads])
    )
    quarantine_path = str(tmp_path / "quarantine")
    decoded_df = runs.result_records_decode(spark, data_dir, quarantine=quarantine_path)
    assert to_sorted_rows(decoded_df.drop("event_time")) == [
        (1, "level", 1, 7, "a"),
        (2, "worldX", -150, None, ""),
        (3, "level", 3, None, None),
        (4, "totalLevel", 123456789012345678901.0, -(2**63), None),
    ]
    assert to_sorted_rows(read_published(spark, quarantine_path), "payload") == [
        ("not json",)
    ]
