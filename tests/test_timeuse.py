"""Time-use survey: header-built schema, column classes, summaries."""

import os

import pytest

from plinth.plans.timeuse import (balanced_sum, classify_columns, mean_primary_needs_by_age,
                                  time_use_grouped, time_use_grouped_sql, time_use_rounded,
                                  time_use_summary)
from plinth.sources.csv import read_survey_csv

# Made-up respondents in the survey export shape.
SURVEY_CSV = """id,telfs,tesex,teage,t010101,t180101,t050101,t180501,t120101,t180201
a,1,1,22,480,30,420,30,90,30
b,3,2,56,600,0,0,0,240,0
c,5,2,40,500,0,0,0,100,0
"""


@pytest.fixture
def survey(spark, tmp_dir):
    path = os.path.join(tmp_dir, "survey.csv")
    with open(path, "w") as f:
        f.write(SURVEY_CSV)
    return read_survey_csv(spark, path)


def test_schema_from_header(survey):
    assert survey.dtypes[0] == ("id", "string")
    assert all(t == "double" for _, t in survey.dtypes[1:])


def test_classes_by_substring_first_wins():
    cols = ["id", "t010101", "t180101", "t050101", "t180501", "t120101", "t180201", "t1801x", "t99"]
    c = classify_columns(cols)
    assert c["primaryNeeds"] == ["t010101", "t180101", "t1801x"]
    assert c["work"] == ["t050101", "t180501"]
    assert c["other"] == ["t120101", "t180201"]


def test_summary_rows(survey):
    rows = sorted(tuple(r) for r in time_use_summary(survey).collect())
    assert rows == [("not working", "female", "elder", 10.0, 0.0, 4.0),
                    ("working", "male", "young", 8.5, 7.5, 2.0)]


def test_grouped_forms_agree(survey):
    s = time_use_summary(survey)
    g = [tuple(r) for r in time_use_grouped(s).collect()]
    q = [tuple(r) for r in time_use_grouped_sql(s).collect()]
    r = [tuple(r) for r in time_use_rounded(s).collect()]
    assert [x[:3] for x in g] == [("not working", "female", "elder"), ("working", "male", "young")]
    assert q == g and r[1] == ("working", "male", "young", 9.0, 8.0, 2.0)
    ages = {row["age"]: row["primaryNeeds"] for row in mean_primary_needs_by_age(s).collect()}
    assert ages == {"elder": 10.0, "young": 8.5}


def test_balanced_sum_of_many_columns(spark):
    from pyspark.sql import functions as F
    df = spark.range(1).select(*[F.lit(i).alias(f"c{i}") for i in range(300)])
    total = df.select(balanced_sum([F.col(f"c{i}") for i in range(300)]).alias("t")).first()["t"]
    assert total == sum(range(300))


def test_scaled_copy_keeps_means(spark, survey, tmp_dir):
    from plinth.sources.csv import write_scaled_copy
    path = os.path.join(tmp_dir, "scaled")
    write_scaled_copy(survey, path, copies=11)
    big = read_survey_csv(spark, path)
    assert big.count() == 11 * survey.count()
    a = [tuple(r) for r in time_use_grouped(time_use_summary(survey)).collect()]
    b = [tuple(r) for r in time_use_grouped(time_use_summary(big)).collect()]
    assert [x[:3] for x in a] == [x[:3] for x in b]
    assert all(abs(u - v) < 1e-9 for x, y in zip(a, b) for u, v in zip(x[3:], y[3:]))


def test_labels_and_group_totals_as_columns(spark):
    from pyspark.sql import functions as F
    from plinth.plans.timeuse import column_group_totals, label_demographics, typed_survey
    # Made-up respondents: a null age, a null minute cell and an id that looks numeric.
    df = spark.createDataFrame([("7", 1.0, 2.0, None, 30.0, None), ("8", 4.0, 1.0, 60.0, None, 120.0)],
                               "id string, telfs double, tesex double, teage double, t010101 double, t050101 double")
    typed = typed_survey(df)
    assert typed.dtypes[0] == ("id", "string")
    labels = label_demographics()
    hours = column_group_totals(typed, {"needs": ["t010101"], "work": ["t050101"], "none": []})
    rows = typed.select(*[labels[k].alias(k) for k in ("working", "sex", "age")],
                        *[hours[k].alias(k) for k in ("needs", "work", "none")]).collect()
    assert [tuple(r) for r in rows] == [("working", "female", "elder", 0.5, 0.0, 0.0),
                                        ("not working", "male", "elder", 0.0, 2.0, 0.0)]


def test_cluster_settings_scale_with_cores():
    from plinth.session import cluster_settings
    conf = cluster_settings(4000)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert int(conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"]) == 16000
