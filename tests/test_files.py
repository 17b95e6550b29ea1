import os

import pytest
from pyspark.sql import functions as F
from revlens.sources import files, tables


def _same_rows(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_json_lines_round_trip(spark, sf_odd, scratch_dir):
    reviews = tables.reviews(spark, sf_odd)
    out = os.path.join(scratch_dir, "reviews_json")
    # microsecond timestamps: the JSON writer's default format stops at milliseconds
    reviews.repartition(3).write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    back = files.read_json_lines(spark, out, tables.REVIEWS_SCHEMA)
    _same_rows(reviews, back)


def test_json_lines_ignores_unknown_keys_and_fails_on_bad_lines(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good")
    os.makedirs(good)
    with open(os.path.join(good, "part-0.json"), "w") as fh:
        fh.write('{"review_id": "r1", "stars": 4.5, "extra": [1, 2]}\n')
        fh.write('{"review_id": "r2"}\n')
    schema = "review_id string, stars double"
    from pyspark.sql import types as T

    parsed = T._parse_datatype_string(schema)
    rows = sorted(files.read_json_lines(spark, good, parsed).collect())
    assert [tuple(r) for r in rows] == [("r1", 4.5), ("r2", None)]

    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.json"), "w") as fh:
        fh.write('{"review_id": "r1", "stars": 4.5}\n')
        fh.write("{not json\n")  # deliberately malformed for the test
    with pytest.raises(Exception):
        files.read_json_lines(spark, bad, parsed).collect()
    lenient = files.read_json_lines(spark, bad, parsed, mode="PERMISSIVE")
    assert lenient.count() == 2


def test_csv_drops_every_repeated_header(spark, sf_odd, scratch_dir):
    requests = tables.rating_requests(spark, sf_odd).where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
    )
    out = os.path.join(scratch_dir, "requests_csv")
    # each of the three part files starts with its own header line
    requests.repartition(3).write.option("header", True).csv(out)
    back = files.read_csv(spark, out, tables.RATING_REQUESTS_SCHEMA)
    _same_rows(requests, back)


def test_csv_empty_fields_are_null_and_header_names_can_differ(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pairs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("user_id, business_id, stars\nu1,b1,4.0\nu2,,3.5\nuser_id, business_id, stars\nu3,b3,\n")
    from pyspark.sql import types as T

    schema = T._parse_datatype_string("user_id string, business_id string, stars double")
    rows = files.read_csv(
        spark, folder, schema, header=["user_id", " business_id", " stars"]
    ).collect()
    assert sorted(tuple(r) for r in rows) == [("u1", "b1", 4.0), ("u2", None, 3.5), ("u3", "b3", None)]


def test_rating_export_keeps_ids_as_written(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ids")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:  # ids made up for the test
        fh.write('user_id,business_id,stars\n 007 ,"a,""b""",4.0\nuser_id,business_id,stars\n"",B\\,3.5\n,x,1\n')
    rows = files.read_ratings_csv(spark, folder).collect()
    assert sorted(tuple(r) for r in rows) == [("", "B\\", 3.5), ("", "x", 1.0), (" 007 ", 'a,"b"', 4.0)]
