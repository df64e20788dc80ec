"""Streamed hourly counts: late lines, copies, restarts and repeated batches."""

import json
import os

from plinth.streaming.hourly import LINES, count_arrived, hourly_changes, read_hourly_counts

HOUR = 1_772_323_200 // 3600 * 3600


def write_log(src, name, lines):
    """One made-up log file; each line is (app, device, st, type)."""
    folder = src / "year=2026" / "month=03" / "day=01" / f"hour={name}"
    os.makedirs(folder)
    with open(folder / "log.json", "w") as out:
        for app, device, st, kind in lines:
            out.write(json.dumps({"crystal_id": app, "device_id": device, "st": st, "time": 5, "type": kind}) + "\n")


def counts(spark, dst):
    return {((int(r.hour.timestamp()) - HOUR) // 3600, r.crystal_id, r.type): r.events
            for r in read_hourly_counts(spark, dst).collect()}


def test_copies_move_to_their_first_hour_across_restarts(spark, tmp_path):
    src, dst, state = tmp_path / "src", str(tmp_path / "out"), str(tmp_path / "state")
    write_log(src, "01", [("a", "x", HOUR + 3700, "open"), ("a", "x", HOUR + 3700, "open"), ("a", "y", HOUR + 3601, "open"),
                          (None, "z", HOUR, "open"), ("a", "z", None, "open")])
    count_arrived(spark, str(src), dst, state)
    assert counts(spark, dst) == {(1, "a", "open"): 2}

    # A copy received earlier moves its event; one received later changes nothing.
    write_log(src, "02", [("a", "x", HOUR + 10, "open"), ("a", "y", HOUR + 7300, "open"), ("b", "x", HOUR + 7200, "ad")])
    count_arrived(spark, str(src), dst, state)
    expected = {(0, "a", "open"): 1, (1, "a", "open"): 1, (2, "b", "ad"): 1}
    assert counts(spark, dst) == expected

    count_arrived(spark, str(src), dst, state)
    assert counts(spark, dst) == expected


def test_repeated_batch_counts_once(spark, tmp_path):
    dst = str(tmp_path / "out")
    for attempt in (1, 2):
        (spark.createDataFrame([(HOUR // 3600, "a", "open", 3, 0, attempt)],
                               "hour long, crystal_id string, type string, change long, batch long, attempt long")
         .write.mode("append").partitionBy("batch", "attempt").parquet(dst))
    assert counts(spark, dst) == {(0, "a", "open"): 3}


def test_changes_of_a_batch_need_no_python_per_event(spark):
    # Made-up lines: device x moves back an hour, y is only repeated, z is new and from before 1970.
    lines = spark.createDataFrame(
        [("a", "x", 5, "open", 1, 7200, 0, 1), ("a", "x", 5, "open", 1, 3600, 1, 2), ("a", "x", 5, "open", 1, 9000, 1, 2),
         ("a", "y", 5, "open", 1, 7200, 0, 1), ("a", "y", 5, "open", 1, 7300, 1, 2), ("a", "z", 5, "open", 1, -1, 1, 2)], LINES)
    changes = hourly_changes(lines, 1)
    assert {(r.hour, r.change) for r in changes.collect()} == {(1, 1), (2, -1), (-1, 1)}
    assert "Python" not in changes._jdf.queryExecution().executedPlan().toString()
