"""Placement request counts against a plain Python model on generated payloads."""

import json
import random

from pyspark.sql import functions as F

from plinth.plans.adreport import explode_requests


def _value(rnd, depth=0):
    kind = rnd.choice(["list", "list", "int", "neg", "dec", "exp", "str", "arrstr", "null", "obj", "bool"])
    if kind == "list":
        return [rnd.choice(["a", 1, None, {"k": 1}, [1, 2]]) for _ in range(rnd.randint(0, 5))]
    if kind == "int":
        return rnd.randint(0, 50)
    if kind == "neg":
        return -rnd.randint(1, 5)
    if kind == "dec":
        return float(rnd.randint(0, 5))           # written as 2.0
    if kind == "exp":
        return "EXP"                              # replaced by 1e2 in the text below
    if kind == "str":
        return "text"
    if kind == "arrstr":
        return "[1,2]"
    if kind == "null":
        return None
    if kind == "bool":
        return rnd.choice([True, False])
    return {"inner": [1, 2, 3]} if depth == 0 else {}


def _payload(rnd):
    r = rnd.random()
    if r < 0.05:
        return '{"A":{"1":["x"]'                  # cut off
    if r < 0.08:
        return '{"A": 5, "B": {"1": ["x"]}}'      # a placement that is not an object
    if r < 0.10:
        return "[1, 2]"
    names = rnd.sample(["BANNER", "banner", "Splash", "FEED", "lock screen"], rnd.randint(0, 4))
    obj = {n: {str(s): _value(rnd) for s in rnd.sample(range(1, 10), rnd.randint(0, 4))} for n in names}
    return json.dumps(obj).replace('"EXP"', "1e2")


def _model(text, numeric):
    try:
        obj = json.loads(text)
    except ValueError:
        return {}
    if not isinstance(obj, dict) or not all(isinstance(v, dict) for v in obj.values()):
        return {}
    out = {}
    for placement, slots in obj.items():
        n = 0
        for v in slots.values():
            if isinstance(v, list):
                n += len(v)
            elif numeric and isinstance(v, int) and not isinstance(v, bool):
                n += v
        out[placement] = n
    return out


def test_generated_payloads(spark):
    rnd = random.Random(2027)
    texts = [_payload(rnd) for _ in range(600)] + [None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "crystal_id long, requests string") \
        .withColumn("country_geo_id", F.lit(0))
    for numeric in (False, True):
        got = {}
        for r in explode_requests(df, numeric).collect():
            got.setdefault(r["crystal_id"], {})[r["placement"]] = r["request_count"]
        want = {i: _model(t, numeric) for i, t in enumerate(texts) if t is not None}
        want = {i: m for i, m in want.items() if m}
        assert got == want


def test_payloads_that_are_not_strict_json_objects_of_objects(spark):
    bad = ['{"a":null}', '{"a":{"1":[1]}} tail', "{'a':{'1':[1]}}", '{"a":{"1":NaN}}', '{"a":{},"a":{"1":[1]}}', '{"a":{"1":[1]},"b":null}', "", None,
           # text behind the payload that completes a list, an object or both around it
           '{"a":{"1":[1]}},{}]', '{"a":{"1":[1]}}]', '{"a":{"1":[1]}}}', '{"a":{"1":[1]}},{}', '{"a":{"1":[1]}},"b":{}', '{"a":{"1":[1]}}]}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate([*bad, '{"a":{"1":[1,2],"2":null}}'])], "crystal_id int, requests string") \
        .withColumn("country_geo_id", F.lit(0))
    assert [tuple(r) for r in explode_requests(df).select("crystal_id", "placement", "request_count").collect()] == [(len(bad), "a", 2)]
