"""Sources and small helpers: exact round trips through CSV and JSON lines, projections."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans.context import store_for
from marquee.sources import tables
from tests.frames import rows, spark_rows


def _same(a, b):
    assert rows(spark_rows(a), a.columns) == rows(spark_rows(b), a.columns)


def test_csv_round_trip_keeps_types_and_quotes(spark, root):
    movies = tables.read_table(spark, root, "movies")
    folder = tempfile.mkdtemp(prefix="csv-")
    (movies.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(folder + "/movies"))
    back = tables.read_csv_table(spark, folder + "/movies", "movies")
    assert back.schema == tables.MOVIES
    _same(movies, back)


def test_unreadable_csv_rows_are_reported(spark, tmp_path):
    # Made-up export; the second row has a damaged rating.
    (tmp_path / "ratings.csv").write_text("user_id,movie_id,rating,rated_at,seq\n"
                                          "1,2,4.5,2020-01-01T00:00:00Z,1\n1,3,good,2020-01-01T00:00:00Z,2\n")
    path = str(tmp_path / "ratings.csv")
    found = tables.read_csv_table(spark, path, "ratings", bad_rows="raw").collect()
    assert [(r.movie_id, r.rating, r.raw) for r in found] == [
        (2, 4.5, None), (3, None, "1,3,good,2020-01-01T00:00:00Z,2")]
    with pytest.raises(Exception, match="MALFORMED"):
        tables.read_csv_table(spark, path, "ratings").collect()


def test_json_lines_round_trip(spark, root):
    comments = tables.read_table(spark, root, "comments")
    folder = tempfile.mkdtemp(prefix="json-")
    comments.write.json(folder + "/comments")
    back = tables.read_format(spark, "json", folder + "/comments", tables.COMMENTS)
    _same(comments, back)


def test_project_columns_unifies_spellings(spark):
    exported = spark.createDataFrame([("x1", "7", 4.5)], "_id string, movieID string, rating double")
    out = tables.project_columns(exported, {"movie_id": ("movieID", "bigint"), "rating": "rating"})
    assert out.columns == ["movie_id", "rating"]
    assert out.first() == (7, 4.5)


def test_export_is_joined_and_bad_lines_are_kept(spark, tmp_path):
    # Made up, with damaged lines.
    (tmp_path / "ratings.csv").write_text("userId,movieId,rating,timestamp\n1,7,4.5,1582977600\n1,7,4.5,1582977600\n"
                                          "2,8,,0\nx,7,3.0,5\n3,9,2.0\n")
    titles = [' a, "b" \\', "two\nlines\r\n", ""]
    quoted = [t.replace('"', '""') for t in titles]
    (tmp_path / "movies.csv").write_bytes(("movieId,title,genres\n" + "".join(
        f'{7 + k},"{t}","é|Drama"\n' for k, t in enumerate(quoted)) + 'nine,"x","y"\n').encode())
    got = jobs.load_csv_export(spark, str(tmp_path), f"{tmp_path}/ratings.csv", f"{tmp_path}/movies.csv")
    noon, start = dt.datetime(2020, 2, 29, 12), dt.datetime(1970, 1, 1)
    utc = got.withColumn("rated_at", F.date_format("rated_at", "yyyy-MM-dd HH:mm:ss"))
    assert sorted(map(tuple, utc.collect())) == [(1, 7, 4.5, str(noon), titles[0], "é|Drama")] * 2 + [
        (2, 8, None, str(start), titles[1], "é|Drama")]
    bad = store_for(spark, str(tmp_path)).read("export_quarantine").collect()
    assert sorted((r.export, r.line.strip()) for r in bad) == [
        ("movies", 'nine,"x","y"'), ("ratings", "3,9,2.0"), ("ratings", "x,7,3.0,5")]


def test_document_dump_round_trip(spark, root, tmp_path):
    comments = tables.read_table(spark, root, "comments").repartition(5)
    fields = tables.COMMENT_FIELDS
    comments.select(*[F.col(column).alias(name) for column, (name, _) in fields.items()]).write.json(str(tmp_path / "dump"))
    back = jobs.load_comment_documents(spark, root, str(tmp_path / "dump"))
    _same(comments, back)
    assert tables.read_documents(spark, str(tmp_path / "dump"), fields).rdd.getNumPartitions() > 1


def test_documents_keep_every_letter(spark, tmp_path):
    # Made-up comments with everything that could be read as something else.
    bodies = ["", " a ", "007", "2020-01-01T00:00:00Z", 'q"\\q\\n', "l\nl\r\nl\u2028l\x85", "\x01\x7f\t", "é漢😀", "null", "{}", None]
    rows = spark.createDataFrame([((1 << 62) + k, body) for k, body in enumerate(bodies)], "_id long, comment string")
    rows.write.json(str(tmp_path / "dump"))
    (tmp_path / "dump" / "more.json").write_text('{"_id": 5, "comment": 7.5, "other": [1]}\n{"_id": "x"}\n{broken\n')
    fields = {"comment_id": ("_id", "bigint"), "body": ("comment", "string")}
    found = tables.read_documents(spark, str(tmp_path / "dump"), fields, bad_rows="line").collect()
    good = {r.comment_id: r.body for r in found if r.line is None}
    assert good == {(1 << 62) + k: body for k, body in enumerate(bodies)} | {5: "7.5"}
    assert sorted(r.line for r in found if r.line is not None) == ['{"_id": "x"}', "{broken"]
