"""Source readers on exports with bad cells."""

import os

from plinth.sources.csv import read_postings_csv, read_survey_csv


def test_survey_bad_cell_is_null(spark, tmp_dir):
    path = os.path.join(tmp_dir, "s.csv")
    # Made-up export: one cell is not a number.
    with open(path, "w") as f:
        f.write("id,telfs,t010101\nr1,1,n/a\nr2,2,30\n")
    rows = {r["id"]: (r["telfs"], r["t010101"]) for r in read_survey_csv(spark, path).collect()}
    assert rows == {"r1": (1.0, None), "r2": (2.0, 30.0)}


def test_postings_short_and_quoted_lines(spark, tmp_dir):
    path = os.path.join(tmp_dir, "p.csv")
    # Made-up export lines: a tag with a comma in quotes, a line without its last field.
    with open(path, "w") as f:
        f.write('1,10,,,3,"C#, maybe"\n2,11,,10,4\n')
    rows = sorted(tuple(r) for r in read_postings_csv(spark, path).collect())
    assert rows == [(1, 10, None, None, 3, "C#, maybe"), (2, 11, None, 10, 4, None)]


def test_survey_files_with_other_column_order_fail(spark, tmp_dir):
    import os
    import pytest
    from plinth.sources.csv import read_survey_csv
    for name, lines in (("a", "id,x,y\nr1,1,2\n"), ("b", "id,y,x\nr2,2,1\n")):
        with open(os.path.join(tmp_dir, f"{name}.csv"), "w") as f:
            f.write(lines)
    assert read_survey_csv(spark, os.path.join(tmp_dir, "a.csv")).collect() == [("r1", 1.0, 2.0)]
    with pytest.raises(Exception, match="(?i)header"):
        read_survey_csv(spark, tmp_dir).collect()
