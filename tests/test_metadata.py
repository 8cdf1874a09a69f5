"""Metadata ingest on made-up documents: dirty JSON, latest readable fetch, image addresses."""

from __future__ import annotations

import datetime as dt
import json

from marquee.sources import metadata


def _doc(movie_id, title, backdrops, status="success", escaped=False, runtime=90):
    movie = {"movieId": movie_id, "tmdbMovieId": 500 + movie_id, "title": title,
             "runtime": runtime, "releaseDate": "2001-02-03", "releaseYear": "2001",
             "genres": ["Drama"], "backdropPaths": backdrops}
    body = {"status": status, "data": {"movieDetails": {"movieId": movie_id, "movie": movie}}}
    return json.dumps(body, ensure_ascii=escaped)


def test_ingest_keeps_latest_readable_fetch(spark):
    t = dt.datetime(2020, 1, 1)
    # Made-up fetched documents, some deliberately broken for the test.
    rows = [
        (1, t, _doc(1, "Café", ["/a.jpg", "/b.jpg"], escaped=True)),
        (1, t + dt.timedelta(days=1), _doc(1, "Café", ["/c.jpg"])),
        (2, t, _doc(2, "Old", ["/x.jpg"])),
        (2, t + dt.timedelta(days=2), '{"status":"success","data":{"movieDe'),
        (3, t, json.dumps({"status": "error", "data": None})),
        (4, t, _doc(4, "Bare", [])),
        (5, t, _doc(5, "Odd", None, runtime="long")),
    ]
    docs = spark.createDataFrame(rows, "movie_id long, fetched_at timestamp, doc string")
    got = {r.movie_id: r for r in metadata.ingest_metadata(docs).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    assert got[1].fetched_at == t + dt.timedelta(days=1) and got[1].title == "Café"
    assert got[1].release_date == dt.date(2001, 2, 3) and got[1].release_year == 2001
    assert got[2].title == "Old"
    assert got[3].status == "error" and got[3].title is None
    assert got[5].runtime is None and got[5].title == "Odd"
    assert metadata.unreadable(docs).count() == 1
    urls = {r.movie_id: r.poster_url for r in
            metadata.poster_urls(metadata.ingest_metadata(docs)).collect()}
    assert urls == {1: metadata.IMAGE_PREFIX + "/c.jpg", 2: metadata.IMAGE_PREFIX + "/x.jpg",
                    3: None, 4: None, 5: None}


def test_escaped_and_plain_unicode_read_the_same(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [(1, t, _doc(1, "Ünïcødé 東京", ["/p.jpg"], escaped=True)),
            (2, t, _doc(2, "Ünïcødé 東京", ["/p.jpg"], escaped=False))]
    docs = spark.createDataFrame(rows, "movie_id long, fetched_at timestamp, doc string")
    titles = {r.movie_id: r.title for r in metadata.ingest_metadata(docs).collect()}
    assert titles[1] == titles[2] == "Ünïcødé 東京"


def test_only_valid_json_counts(spark):
    t = dt.datetime(2020, 1, 1)
    good = _doc(1, "Good", ["/a.jpg"])
    # Made up: text behind a document, and a field named twice.
    texts = [good + " x", good + "}", good + ',{"a": 1}', good + '] [{}', good + ', "b": 1', "", good.replace('"title"', '"title": "Old", "title"'), good + "\n "]
    docs = spark.createDataFrame([(k, t, text) for k, text in enumerate(texts)], "movie_id long, fetched_at timestamp, doc string")
    assert {r.movie_id: r.title for r in metadata.ingest_metadata(docs).collect()} == {6: "Good", 7: "Good"}
    assert {r.movie_id for r in metadata.unreadable(docs).collect()} == set(range(6))


def test_lists_with_other_values_are_null(spark):
    t = dt.datetime(2020, 1, 1)
    lists = [["/a.jpg", None], [7], ["/a.jpg", 7], [{"p": 1}], "/a.jpg", [], [True], None]
    docs = spark.createDataFrame([(k, t, _doc(k, "T", paths)) for k, paths in enumerate(lists)], "movie_id long, fetched_at timestamp, doc string")
    found = metadata.ingest_metadata(docs)
    assert {r.movie_id: r.backdrop_paths for r in found.collect()} == dict.fromkeys(range(8)) | {0: ["/a.jpg", None], 5: []}
    assert [r.movie_id for r in metadata.poster_urls(found).where("poster_url IS NOT NULL").collect()] == [0]
