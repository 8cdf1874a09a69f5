"""Jobs over the raw tables of the site.

Every function here takes ``(spark, root)``, where ``root`` is the folder that
holds the raw Parquet tables, and returns a lazy DataFrame. Jobs that own a
stored table (rankings, statistics, the typed catalogue, clean ratings)
publish it as a new version first and return what readers of that table now
see. Parameters keep the defaults of the site; pass others by calling the
operators directly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import activity as act
from marquee.functions import decimal_id, parse_posted, round_half_up
from marquee.operators import als
from marquee.operators import catalogue as cat
from marquee.operators import content as con
from marquee.operators import factors as fac
from marquee.operators import topk
from marquee.operators import genre as gen
from marquee.operators import ratings as rat
from marquee.operators import rankings as rk
from marquee.operators import pattern_search
from marquee.operators import sequential
from marquee.operators import similar
from marquee.plans.context import Job
from marquee.session import materialize
from marquee.streaming import streams
from marquee.sources import metadata as meta
from marquee.sources.tables import (COMMENT_FIELDS, MOVIES_EXPORT, RATINGS_EXPORT, RAW_TABLES, read_csv, read_documents,
                                    read_table)

# ---------------------------------------------------------------- ratings


def load_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Validate the rating log; publish clean rows and the quarantine, return the clean rows."""
    job = Job(spark, root)
    checked = rat.split_ratings(job.t.ratings, job.t.users, job.t.movies)
    path = job.store.publish(checked, "rating_intake")
    intake = job.spark.read.parquet(path)
    job.store.publish(intake.filter(F.col("reason").isNotNull()).select(
        "seq", "user_id", "movie_id", "rating", "rated_at", "reason"), "ratings_quarantine")
    clean = intake.filter(F.col("reason").isNull()).select(*rat.RATING_COLUMNS)
    return job.store.publish_and_read(clean, "ratings_clean")


def quarantine_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the rating log that fail validation, with the first reason."""
    job = Job(spark, root)
    return rat.quarantine_ratings(job.t.ratings, job.t.users, job.t.movies)


def upsert_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole log, as one change batch, into the stored current ratings."""
    job = Job(spark, root)
    empty = job.spark.createDataFrame([], job.t.ratings.schema)
    stored = job.store.read_or("ratings_current", empty)
    merged = rat.merge_ratings(stored, job.t.ratings)
    return job.store.publish_and_read(merged, "ratings_current")


def seen_items(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return rat.seen_items(job.t.users, job.t.ratings)


def rated_count(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return rat.rated_count(job.t.users, job.t.ratings)


# ---------------------------------------------------------------- statistics and rankings


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return rk.item_popularity(job.t.ratings)


def item_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie count and mean of current ratings, stored for cards and rankings."""
    job = Job(spark, root)
    return job.store.publish_and_read(rk.item_stats_from_current(job.current()), "item_stats")


def min_support(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return rk.min_support(rk.item_stats_from_current(job.current()))


def most_rated(spark: SparkSession, root: str) -> DataFrame:
    """The trending list, published whole."""
    job = Job(spark, root)
    return job.store.publish_and_read(rk.most_rated(rk.item_stats_from_current(job.current())), "most_rated")


def top_rated(spark: SparkSession, root: str) -> DataFrame:
    """The top-rated list, published whole."""
    job = Job(spark, root)
    return job.store.publish_and_read(rk.top_rated(rk.item_stats_from_current(job.current())), "top_rated")


def genre_item_stats(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return rk.genre_item_stats(job.t.movies, rk.item_stats_from_current(job.current()))


def genre_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Best 50 supported movies per vocabulary genre, published whole."""
    job = Job(spark, root)
    leaders = rk.genre_leaders(job.t.movies, rk.item_stats_from_current(job.current()))
    return job.store.publish_and_read(leaders, "genre_leaders")


def publish_rankings(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the three rankings from one statistics pass and return them stacked."""
    job = Job(spark, root)
    stats_path = job.store.publish(rk.item_stats_from_current(job.current()), "item_stats")
    stats = job.spark.read.parquet(stats_path)
    most = job.store.publish_and_read(rk.most_rated(stats), "most_rated")
    top = job.store.publish_and_read(rk.top_rated(stats), "top_rated")
    genre = job.store.publish_and_read(rk.genre_leaders(job.t.movies, stats), "genre_leaders")
    return rk.stack_rankings(most, top, genre)


def _published(job: Job, name: str, build) -> DataFrame:
    """The newest published version of a ranking, publishing one first if there is none."""
    if job.store.latest(name) is None:
        job.store.publish(build(), name)
    return job.store.read(name)


def recommend_top_rated(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    pool = rk.top_rated(rk.item_stats_from_current(job.current()))
    return rk.recommend_from_list(job.t.users, pool)


def recommend_trending(spark: SparkSession, root: str) -> DataFrame:
    """Ten random movies of the published most-rated list for every user."""
    job = Job(spark, root)
    pool = _published(job, "most_rated", lambda: rk.most_rated(rk.item_stats_from_current(job.current())))
    return rk.recommend_from_list(job.t.users, pool)


def sample_fraction(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    pool = rk.most_rated(rk.item_stats_from_current(job.current()))
    return rk.sample_fraction(job.t.users, pool)


# ---------------------------------------------------------------- catalogue


def drop_unlabelled(spark: SparkSession, root: str) -> DataFrame:
    return cat.drop_unlabelled(Job(spark, root).t.movies)


def explode_genres(spark: SparkSession, root: str) -> DataFrame:
    return cat.explode_genres(Job(spark, root).t.movies)


def filter_genres(spark: SparkSession, root: str) -> DataFrame:
    return cat.filter_genres(cat.explode_genres(Job(spark, root).t.movies))


def clean_catalogue(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalogue, published as a table."""
    job = Job(spark, root)
    return job.store.publish_and_read(cat.clean_catalogue(job.t.movies), "catalogue")


def lookup_titles(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return cat.lookup_titles(job.t.ratings, job.t.movies)


def expand_id_lists(spark: SparkSession, root: str) -> DataFrame:
    return cat.expand_id_lists(Job(spark, root).t.api_calls)


def item_cards(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return cat.item_cards(cat.expand_id_lists(job.t.api_calls), job.t.movies,
                          rk.item_stats_from_current(job.current()))


def search_titles(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return cat.search_titles(job.t.api_calls, job.t.movies)


def search_titles_by_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Title searches with the term as a regular expression; those with an invalid one are listed in a table."""
    job = Job(spark, root)
    searches = materialize(pattern_search.read_patterns(job.t.api_calls))
    job.store.publish(searches.where("fixed IS NULL").select("call_id", "pattern"), "invalid_searches")
    return pattern_search.search_by_pattern(searches, job.t.movies)


def sample_exact(spark: SparkSession, root: str) -> DataFrame:
    """Ten random movies of every genre of the catalogue, for browsing beyond the rankings."""
    return rk.sample_exact(cat.explode_genres(Job(spark, root).t.movies))


# ---------------------------------------------------------------- metadata


def ingest_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Typed metadata from the latest readable fetch; unreadable documents go to quarantine."""
    job = Job(spark, root)
    job.store.publish(meta.unreadable(job.t.movie_docs), "movie_docs_quarantine")
    return job.store.publish_and_read(meta.ingest_metadata(job.t.movie_docs), "movie_metadata")


def _posters(job: Job) -> DataFrame:
    return meta.poster_urls(meta.ingest_metadata(job.t.movie_docs))


def poster_urls(spark: SparkSession, root: str) -> DataFrame:
    return _posters(Job(spark, root))


def metadata_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Work list of the metadata fetcher: movies that have no image address yet, and why."""
    job = Job(spark, root)
    return meta.metadata_to_fetch(job.t.movies, job.t.movie_docs)


def load_csv_export(spark: SparkSession, root: str, ratings_path: str, movies_path: str) -> DataFrame:
    """Rating log and catalogue from their CSV export, joined; unreadable lines go to a quarantine table.

    ``root`` names the site's tables, beside whose stored results the quarantine lies.
    """
    job = Job(spark, root)
    files = {"ratings": (ratings_path, RATINGS_EXPORT), "movies": (movies_path, MOVIES_EXPORT)}
    rows = {name: materialize(read_csv(job.spark, path, schema, bad_rows="line"))
            for name, (path, schema) in files.items()}
    bad = [df.where("line IS NOT NULL").select(F.lit(name).alias("export"), "line") for name, df in rows.items()]
    job.store.publish(bad[0].unionByName(bad[1]), "export_quarantine")
    ratings, movies = (df.where("line IS NULL").drop("line") for df in rows.values())
    return (ratings.join(movies.dropDuplicates(["movieId"]), "movieId", "left")
            .select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating",
                    F.timestamp_seconds("timestamp").alias("rated_at"), "title", "genres"))


def load_comment_documents(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Comments from a dump of their collection; lines that are no such document go to a quarantine table.

    ``root`` names the site's tables, beside whose stored results the quarantine lies.
    """
    job = Job(spark, root)
    rows = materialize(read_documents(job.spark, path, COMMENT_FIELDS, bad_rows="line"))
    job.store.publish(rows.where("line IS NOT NULL").select("line"), "comment_documents_quarantine")
    return rows.where("line IS NULL").drop("line")


# ---------------------------------------------------------------- activity


def lookup_users(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.lookup_users(job.t.api_calls, job.t.users)


def user_lookup_by_name(spark: SparkSession, root: str, users: DataFrame | None = None) -> DataFrame:
    """Accounts behind the name typed at each sign-in.

    Pass ``all_users(spark, root)`` to find accounts that ``register_users`` has added as well.
    """
    job = Job(spark, root)
    return act.lookup_user_names(read_table(job.spark, root, "sign_ins").select("sign_in_id", "username"),
                                 job.t.users if users is None else users)


def user_ratings(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.user_ratings(job.t.api_calls, job.t.ratings)


def rated_count_calls(spark: SparkSession, root: str) -> DataFrame:
    """Answer every logged rated-count request with the user's number of rated movies."""
    job = Job(spark, root)
    return act.rated_count_calls(job.t.api_calls, rat.rated_count(job.t.users, job.t.ratings))


def user_comments(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.user_comments(job.t.api_calls, job.t.comments)


def item_comments(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.item_comments(job.t.api_calls, job.t.comments, job.t.users)


def rating_timeline(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.rating_timeline(job.t.users, job.t.ratings, job.t.movies)


def page_results(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.page_results(job.t.users, job.t.ratings, job.t.movies)


def comment_counts(spark: SparkSession, root: str) -> DataFrame:
    """Comments and commenters of every movie, for its card."""
    job = Job(spark, root)
    return act.comment_counts(job.t.movies, job.t.comments)


def movie_pages(spark: SparkSession, root: str) -> DataFrame:
    """The page of every catalogue movie, ready to serve, published whole."""
    job = Job(spark, root)
    pages = act.movie_pages(job.t.movies, rk.item_stats_from_current(job.current()), _posters(job), job.t.comments, job.t.users)
    return job.store.publish_and_read(pages, "movie_pages")


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many users come back in the months after their first rating, tag, comment or request."""
    job = Job(spark, root)
    logs = [(job.t.ratings, F.col("rated_at")), (job.t.tags, F.col("tagged_at")), (job.t.comments, parse_posted("posted")),
            (job.t.api_calls, F.col("called_at"))]
    return act.user_retention(reduce(DataFrame.unionByName, [log.select("user_id", at.alias("at")) for log, at in logs]))


def normalise_times(spark: SparkSession, root: str) -> DataFrame:
    return act.normalise_times(Job(spark, root).t.comments)


def comment_activity(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.comment_activity(job.t.users, job.t.comments, job.t.movies, _posters(job))


def site_totals(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.site_totals(job.t.users, job.t.movies, job.t.ratings, job.t.tags)


def column_counts(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return act.column_counts({name: getattr(job.t, name) for name in RAW_TABLES})


def register_users(spark: SparkSession, root: str) -> DataFrame:
    """Process the logged sign-ups. One write appends their decisions and with them the new accounts.

    Each decision is kept by call. A rerun returns the earlier ones and decides only calls that
    are new since, so nobody is rejected because of their own sign-up. ``all_users`` reads the
    accounts of the site's table together with those added here.
    """
    job = Job(spark, root)
    calls = job.t.api_calls
    undecided = act.register_users(calls.limit(0), job.t.users)
    earlier = job.store.read_all("registrations", undecided)
    new = calls.join(earlier.select("call_id"), "call_id", "left_anti")
    if new.filter(F.col("route") == "register").isEmpty():
        return earlier
    job.store.append(act.register_users(new, all_users(spark, root)), "registrations")
    return job.store.read_all("registrations", undecided)


def all_users(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of the site's table and those that ``register_users`` has added."""
    job = Job(spark, root)
    decided = job.store.read_all("registrations", act.register_users(job.t.api_calls.limit(0), job.t.users))
    return job.t.users.select("user_id", "username").unionByName(decided.where("accepted").select("user_id", "username"))


def append_comments(spark: SparkSession, root: str) -> DataFrame:
    """Store incoming comments with a timestamp (the run time when unreadable)."""
    job = Job(spark, root)
    incoming = act.append_comments(job.t.comments, F.current_timestamp())
    stored = job.store.read_all("comments_log", incoming.limit(0))
    fresh = incoming.join(stored.select("comment_id"), "comment_id", "left_anti")
    job.store.append(fresh, "comments_log")
    return job.store.read_all("comments_log", incoming.limit(0))


def append_tags(spark: SparkSession, root: str) -> DataFrame:
    """Record normalised tags once per (user, movie, tag); only new triples are appended."""
    job = Job(spark, root)
    triples = act.normalised_tags(job.t.tags)
    stored = job.store.read_all("tags_log", triples.limit(0))
    job.store.append(act.new_tags(job.t.tags, stored), "tags_log")
    return triples


# ---------------------------------------------------------------- genres


def history_genres(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return gen.history_genres(job.current(), cat.explode_genres(job.t.movies))


def genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return gen.genre_affinity(job.t.users, job.current(),
                              cat.explode_genres(job.t.movies))


def favourite_genre(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return gen.favourite_genre(gen.genre_affinity(
        job.t.users, job.current(), cat.explode_genres(job.t.movies)))


def _genre_picks(job: Job, current: DataFrame, stats: DataFrame, users: DataFrame | None = None) -> DataFrame:
    favourites = gen.favourite_genre(
        gen.genre_affinity(job.t.users if users is None else users, current, cat.exact_genres(job.t.movies)))
    return gen.recommend_by_genre(favourites, rk.genre_leaders(job.t.movies, stats))


def recommend_by_genre(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    current = job.current(reused=True)
    return _genre_picks(job, current, rk.item_stats_from_current(current))


# ---------------------------------------------------------------- collaborative filtering


def _stored_vectors(job: Job, rank: int = 5) -> DataFrame:
    return fac.assemble_factors(fac.unify_ids(job.t.user_factors, job.t.movie_factors), rank)


def _all_ids(job: Job, current: DataFrame) -> DataFrame:
    """Users of the users table and of current ratings; movies likewise."""
    return (fac.side_ids(fac.USER, (job.t.users, "user_id"), (current, "user_id"))
            .unionByName(fac.side_ids(fac.MOVIE, (job.t.movies, "movie_id"),
                                      (current, "movie_id"))))


def _rated_ids(current: DataFrame) -> DataFrame:
    return (fac.side_ids(fac.USER, (current, "user_id"))
            .unionByName(fac.side_ids(fac.MOVIE, (current, "movie_id"))))


def unify_ids(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return fac.unify_ids(job.t.user_factors, job.t.movie_factors)


def assemble_factors(spark: SparkSession, root: str) -> DataFrame:
    return _stored_vectors(Job(spark, root))


def init_factors(spark: SparkSession, root: str) -> DataFrame:
    """Cold-start cells; stored as a new factor snapshot beside the untouched complete cells."""
    job = Job(spark, root)
    stored = _stored_vectors(job)
    cold = fac.init_factors(_all_ids(job, job.current(reused=True)), stored)
    cold = job.store.publish_and_read(cold, "factor_init")
    job.store.publish(fac.cells_of(stored).unionByName(cold), "factors")
    return cold


def predict_ratings(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    current = job.current(reused=True)
    vectors = materialize(fac.starting_vectors(_rated_ids(current), _stored_vectors(job)))
    return fac.predict_ratings(current, vectors)


def factor_fit_error(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    current = job.current(reused=True)
    vectors = materialize(fac.starting_vectors(_rated_ids(current), _stored_vectors(job)))
    return fac.fit_error(fac.predict_ratings(current, vectors))


def gradient_step(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    current = job.current(reused=True)
    vectors = materialize(fac.starting_vectors(_rated_ids(current), _stored_vectors(job)))
    return fac.gradient_step(current, vectors, lr=0.5)


def upsert_factors(spark: SparkSession, root: str) -> DataFrame:
    """Stored complete cells, plus cold-start cells, with one learning step replaced in."""
    job = Job(spark, root)
    return job.store.read("factors", _new_factor_snapshot(job))


def _new_factor_snapshot(job: Job, stored: DataFrame | None = None) -> str:
    """Write cold-start cells, then the stored cells with one learning step applied; return
    the version of the new factor snapshot (earlier snapshots stay readable)."""
    stored = materialize(_stored_vectors(job)) if stored is None else stored
    current = job.current(reused=True)
    cold = materialize(fac.cold_vectors(_all_ids(job, current), stored))
    job.store.publish(fac.cells_of(cold), "factor_init")
    vectors = stored.unionByName(cold)
    step = job.store.publish_and_read(fac.gradient_step(current, vectors, lr=0.5), "factor_step")
    job.store.publish(fac.replace_cells(fac.cells_of(vectors), step), "factors")
    return job.store.latest("factors")


def train_factors(spark: SparkSession, root: str, epochs: int = 10, lr: float = 0.01,
                  rank: int = 5) -> DataFrame:
    """Repeat the learning step; each finished epoch is stored.

    A stopped run is resumed after its last epoch, on the ratings that it began with. Once
    it has finished, the next call starts afresh from the ratings of the day.
    """
    job = Job(spark, root)
    ratings = f"training_ratings_lr{lr:g}_rank{rank}_epochs{epochs}"
    started, done = job.store.latest(ratings), []
    if started:
        done = job.store.versions(f"{ratings}_{started}")
    if not started or f"epoch-{epochs:04d}" in done:
        job.store.publish(job.current(reused=True), ratings)
        started, done = job.store.latest(ratings), []
    current, run = job.store.read(ratings, started), f"{ratings}_{started}"
    finished = [int(v.split("-")[1]) for v in done]
    if finished:
        last = max(finished)
        vectors = fac.assemble_factors(job.store.read(run, f"epoch-{last:04d}"), rank)
    else:
        last = 0
        vectors = fac.starting_vectors(_rated_ids(current), _stored_vectors(job, rank), rank)
    for epoch in range(last + 1, epochs + 1):
        cells = fac.gradient_step(current, vectors, lr=lr, rank=rank)
        cells = job.store.publish_and_read(cells, run, f"epoch-{epoch:04d}")
        vectors = fac.assemble_factors(cells, rank)
    final = job.store.read(run, f"epoch-{epochs:04d}")
    return job.store.publish_and_read(final, "factors_trained")


def train_factors_in_order(spark: SparkSession, root: str, epochs: int = 10, lr: float = 0.01, rank: int = 5) -> DataFrame:
    """Train the factors rating by rating, each change at once, and store them as a new snapshot."""
    job = Job(spark, root)
    current = job.current(reused=True)
    start = fac.starting_vectors(_rated_ids(current), _stored_vectors(job, rank), rank)
    trained = sequential.train_in_order(current, start, epochs, lr)
    return job.store.publish_and_read(fac.cells_of(trained), "factors_in_order")


def fit_factors_als(spark: SparkSession, root: str) -> DataFrame:
    """Rank-5 ALS factors of all current ratings, stored as a factor-cell snapshot."""
    job = Job(spark, root)
    vectors = als.fit_factors_als(job.current())
    cells = job.store.publish_and_read(fac.cells_of(vectors), "factors_als")
    return fac.assemble_factors(cells)


def tune_factors(spark: SparkSession, root: str, regs: tuple[float, ...] = (0.1, 0.2, 0.4)) -> DataFrame:
    """Compare penalties on held-out ratings, then refit on all ratings and store those factors."""
    job = Job(spark, root)
    current = job.current(reused=True)
    compared = als.compare_penalties(current, regs)
    if not current.isEmpty():
        best = compared.where("chosen").first().reg
        job.store.publish(fac.cells_of(als.fit_factors_als(current, reg=best, sweeps=0)), "factors_als")
    return compared


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """For every movie the ten that the same users judge most alike."""
    return similar.similar_movies(Job(spark, root).current())


def _factor_picks(job: Job, k: int = 10, stored: DataFrame | None = None,
                  users: DataFrame | None = None) -> DataFrame:
    stored = _stored_vectors(job) if stored is None else stored
    ids = (fac.side_ids(fac.USER, (job.t.users if users is None else users, "user_id"))
           .unionByName(fac.side_ids(fac.MOVIE, (job.t.movies, "movie_id"))))
    vectors = job.store.publish_and_read(fac.starting_vectors(ids, stored), "factor_start")
    queries = vectors.filter(F.col("side") == fac.USER).select(
        F.col("id").alias("query_id"), "vector")
    items = vectors.filter(F.col("side") == fac.MOVIE).select(
        F.col("id").alias("item_id"), "vector")
    return topk.top_k(queries, items, k, "dot", stored_inputs=True).select(
        F.col("query_id").alias("user_id"), "rank", F.col("item_id").alias("movie_id"),
        F.col("score").alias("prediction"))


def recommend_by_factors(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k catalogue movies per user by clamped prediction; then store one learning step."""
    job = Job(spark, root)
    stored = materialize(_stored_vectors(job))
    picks = job.store.publish_and_read(_factor_picks(job, k, stored), "recommend_by_factors")
    _new_factor_snapshot(job, stored)
    return picks


# ---------------------------------------------------------------- tag embeddings


def _model_vectors(job: Job) -> DataFrame:
    """Per-movie vectors of the saved model, read through its row map."""
    return con.movie_vectors(con.load_item_vectors(job.t.tag_vectors, job.t.vector_rows))


def _profiles(job: Job, current: DataFrame, vectors: DataFrame) -> DataFrame:
    return con.user_profiles(current, vectors, con.vector_length(vectors))


def load_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return con.load_item_vectors(job.t.tag_vectors, job.t.vector_rows)


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return _profiles(job, job.current(), _model_vectors(job))


def cosine_neighbours(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    vectors = _model_vectors(job)
    return con.cosine_neighbours(_profiles(job, job.current(), vectors),
                                 vectors)


def approx_neighbours(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    vectors = _model_vectors(job)
    return con.approx_neighbours(_profiles(job, job.current(), vectors),
                                 vectors)


def exclude_seen(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return con.exclude_seen(job.t.tags, job.current())


def _tag_picks(job: Job, current: DataFrame) -> DataFrame:
    vectors = _model_vectors(job)
    return con.recommend_by_tag(_profiles(job, current, vectors), vectors, current)


def recommend_by_tag(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    return _tag_picks(job, job.current())


def recommendation_reasons(spark: SparkSession, root: str) -> DataFrame:
    """'Because you rated ...': the rated movie that is most like each recommended one."""
    job = Job(spark, root)
    current = job.current(reused=True)
    return con.recommendation_reasons(materialize(_tag_picks(job, current)), current, _model_vectors(job), job.t.movies)


def suggest_genres(spark: SparkSession, root: str) -> DataFrame:
    """A genre for movies that have none, from the tag vectors of labelled movies."""
    job = Job(spark, root)
    return con.suggest_genres(job.t.movies, cat.explode_genres(job.t.movies), _model_vectors(job))


def tag_documents(spark: SparkSession, root: str) -> DataFrame:
    return con.tag_documents(Job(spark, root).t.tags)


def _trained_model(job: Job, dim: int = 32, seed: int = 0) -> DataFrame:
    """Learn movie vectors from tags and save them as a vector table with its row map."""
    vectors = con.train_item_vectors(con.tag_counts(job.t.tags), dim, seed)
    vectors = job.store.publish_and_read(vectors, "tag_model_vectors")
    rows = dense_rows(vectors)
    job.store.publish(rows.select("row_index", "movie_id"), "tag_model_rows")
    job.store.publish(rows.select("row_index", "vector"), "tag_model")
    return vectors


def dense_rows(vectors: DataFrame) -> DataFrame:
    """Number the movies of a vector table 0, 1, ... by id: the model's row map."""
    return als.dense_index(vectors, "movie_id", "row_index").join(vectors, "movie_id")


def train_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    return _trained_model(Job(spark, root))


def recommend_by_trained_tags(spark: SparkSession, root: str) -> DataFrame:
    job = Job(spark, root)
    vectors = _trained_model(job)
    current = job.current(reused=True)
    return con.recommend_by_tag(_profiles(job, current, vectors), vectors, current)


# ---------------------------------------------------------------- front page


def _all_picks(job: Job, callers: DataFrame | None = None) -> DataFrame:
    """The five lists of every user, or of ``callers`` (user_id) only."""
    current = job.store.publish_and_read(job.current(), "ratings_current_view")
    stats = job.store.publish_and_read(rk.item_stats_from_current(current), "item_stats")
    users = job.t.users
    if callers is not None:
        users, current = callers, current.join(callers, "user_id", "left_semi")
    parts = [
        ("top", rk.recommend_from_list(users, rk.top_rated(stats))),
        ("trend", rk.recommend_from_list(users, rk.most_rated(stats))),
        ("genre", _genre_picks(job, current, stats, users)),
        ("tag", _tag_picks(job, current)),
        ("cf", _factor_picks(job, users=users)),
    ]
    out = None
    for source, df in parts:
        part = df.select("user_id", F.lit(source).alias("source"), "rank", "movie_id")
        out = part if out is None else out.unionByName(part)
    return out


def recommend_all(spark: SparkSession, root: str) -> DataFrame:
    """All five recommendation lists of every user in one table, labelled by source."""
    job = Job(spark, root)
    return job.store.publish_and_read(_all_picks(job), "front_page")


ROUTE_SOURCES = {"recbytop": "top", "recbytrend": "trend", "recbygenre": "genre",
                 "recbytag": "tag", "recbycf": "cf"}


def evaluate_recommenders(spark: SparkSession, root: str) -> DataFrame:
    """How often each list holds a user's newest rated movie when the log lacks that rating."""
    job = Job(spark, root)
    newest = F.max_by("movie_id", F.struct("rated_at", "seq")).alias("held_out")
    tests = materialize(job.current().join(job.t.users.select("user_id"), "user_id", "left_semi")
                        .groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), newest).where("n >= 2").drop("n"))
    log = job.t.ratings.join(tests.withColumnRenamed("held_out", "movie_id"), ["user_id", "movie_id"], "left_anti")
    picks = _all_picks(job.trial(log), tests.select("user_id")).join(tests, "user_id")
    found = (picks.groupBy("source", "user_id").agg(F.max(F.col("movie_id") == F.col("held_out")).alias("hit"))
             .groupBy("source").agg(F.count(F.lit(1)).alias("n_lists"), F.count_if("hit").alias("n_hits")))
    sources = job.spark.createDataFrame([(s,) for s in ROUTE_SOURCES.values()], "source string")
    return (sources.crossJoin(F.broadcast(tests.agg(F.count(F.lit(1)).alias("n_users")))).join(found, "source", "left")
            .na.fill(0, ["n_lists", "n_hits"])
            .select("source", "n_users", "n_lists", "n_hits", F.try_divide("n_hits", "n_users").alias("hit_rate")))


def answer_recommendation_calls(spark: SparkSession, root: str) -> DataFrame:
    """Each logged recommendation call answered with its route's list for the caller."""
    job = Job(spark, root)
    route = F.col("route")
    source = None
    for name, label in ROUTE_SOURCES.items():
        source = (F.when(route == name, label) if source is None
                  else source.when(route == name, label))
    calls = (job.t.api_calls.filter(route.isin(list(ROUTE_SOURCES)))
             .select("call_id", source.alias("source"),
                     decimal_id("arg").alias("user_id"))
             .filter(F.col("user_id").isNotNull())
             .join(job.t.users.select("user_id"), "user_id", "left_semi"))
    picks = _all_picks(job, materialize(calls.select("user_id").distinct()))
    return (calls.join(picks, ["user_id", "source"], "inner")
            .select("call_id", "user_id", "rank", "movie_id"))


def recommendation_cards(spark: SparkSession, root: str) -> DataFrame:
    """Display cards for every recommended movie: title, mean to 2 decimals, image address."""
    job = Job(spark, root)
    picks = job.store.publish_and_read(_all_picks(job), "front_page")
    stats = rk.item_stats_from_current(job.current())
    return (picks
            .join(job.t.movies.select("movie_id", "title"), "movie_id", "left")
            .join(stats.select("movie_id", "avg_rating"), "movie_id", "left")
            .join(_posters(job), "movie_id", "left")
            .select("user_id", "source", "rank", "movie_id", "title",
                    round_half_up("avg_rating").alias("avg_rating"), "poster_url"))


# ---------------------------------------------------------------- streams


def stream_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Keep current ratings and per-movie statistics fresh from the rating log as a stream."""
    job = Job(spark, root)
    streams.keep_ratings_current(streams.read_log(job.spark, root, "ratings"), job.store,
                                 job.store.root + "/_streams/ratings")
    return streams.kept_ratings(job.store).read()


def genre_leader_refresh_after_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep the published genre rankings fresh from the rating log as a stream."""
    job = Job(spark, root)
    streams.keep_genre_leaders(streams.read_log(job.spark, root, "ratings"), job.t.movies, job.store,
                               job.store.root + "/_streams/genre_leaders")
    return job.store.read_or(streams.LEADERS, rk.genre_leaders(job.t.movies, streams.kept_stats(job.store).limit(0)))


def stream_tags(spark: SparkSession, root: str) -> DataFrame:
    """Record tags once per (user, movie, normalised tag) from the tag table as a stream."""
    job = Job(spark, root)
    streams.keep_tags(streams.read_log(job.spark, root, "tags"), job.store,
                      job.store.root + "/_streams/tags")
    return streams.kept_tags(job.store).read()


def stream_comments(spark: SparkSession, root: str) -> DataFrame:
    """Append comments with author names from the comment table as a stream."""
    job = Job(spark, root)
    target = job.store.root + "/stream_comments"
    streams.append_comments_with_names(streams.read_log(job.spark, root, "comments"), job.t.users,
                                       target, job.store.root + "/_streams/comments")
    return job.spark.read.parquet(target)


def stream_factors(spark: SparkSession, root: str) -> DataFrame:
    """Learn the collaborative factors online from the rating log read as a stream."""
    job = Job(spark, root)
    start = fac.cells_of(_stored_vectors(job))
    streams.keep_factors_learning(streams.read_log(job.spark, root, "ratings"), start,
                                  job.store, job.store.root + "/_streams/factors")
    return streams.kept_factors(job.store).read().drop("version")
