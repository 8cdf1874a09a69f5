"""User-facing lookups and feeds, answered for a whole request log at once.

The site answered one request at a time; here each logged request is a row,
and a lookup becomes a join between the request log and the table it reads.
Request tables are small next to the tables they probe, so Spark broadcasts
them when their measured size allows; otherwise adaptive execution splits the
partitions of a hot key (a heavy user, the most commented movie).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions import decimal_id, normalise_tag, parse_posted, round_half_up
from marquee.operators.positions import number_all, number_within
from marquee.operators.ratings import current_ratings, valid_ratings


def requests(calls: DataFrame, route: str, name: str = "key") -> DataFrame:
    """Calls of one route with their argument read as an id (null when malformed)."""
    return calls.filter(F.col("route") == route).select(
        "call_id", decimal_id("arg").alias(name))


def lookup_users(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Every user-name lookup with the name found for the id, or a miss."""
    lookups = requests(calls, "getusername", "user_id")
    names = users.select("user_id", "username", F.lit(True).alias("_found"))
    return (lookups.join(names, "user_id", "left")
            .select("call_id", "user_id", "username",
                    F.coalesce("_found", F.lit(False)).alias("found")))


def user_ratings(calls: DataFrame, ratings: DataFrame) -> DataFrame:
    """All current ratings of the user of each ratings request."""
    asked = requests(calls, "getratings", "user_id").filter(F.col("user_id").isNotNull())
    return (asked.join(current_ratings(ratings), "user_id", "inner")
            .select("call_id", "user_id", "movie_id", "rating", "rated_at"))


def lookup_user_names(names: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve requested names (column ``username``, exact text) to accounts.

    Adds ``user_ids``, all accounts with exactly that name in ascending order, ``found`` and
    ``shared`` (more than one account). A null name has no accounts.
    """
    accounts = (users.filter(F.col("username").isNotNull()).groupBy("username")
                .agg(F.sort_array(F.collect_list("user_id")).alias("user_ids")))
    ids = F.coalesce("user_ids", F.array().cast("array<bigint>"))
    return (names.join(accounts, "username", "left")
            .select(*names.columns, ids.alias("user_ids"), (F.size(ids) > 0).alias("found"),
                    (F.size(ids) > 1).alias("shared")))


def rated_count_calls(calls: DataFrame, counts: DataFrame) -> DataFrame:
    """Every rated-count request with the number of movies the user rated (0 when none).

    ``counts`` is the per-user result of ``rated_count``; a malformed argument
    gives a null user and count, an unknown user a count of 0.
    """
    asked = requests(calls, "givescoresnumber", "user_id")
    return (asked.join(counts, "user_id", "left")
            .select("call_id", "user_id",
                    F.when(F.col("user_id").isNotNull(), F.coalesce("n_rated", F.lit(0)))
                    .cast("bigint").alias("n_rated")))


def user_comments(calls: DataFrame, comments: DataFrame) -> DataFrame:
    """All comments written by the user of each comment-list request."""
    asked = requests(calls, "getcomments", "user_id").filter(F.col("user_id").isNotNull())
    return (asked.join(comments, "user_id", "inner")
            .select("call_id", "comment_id", "movie_id", "body", "posted"))


def item_comments(calls: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """All comments on the movie of each movie-comments request, with author names."""
    asked = requests(calls, "getmvcomments", "movie_id").filter(F.col("movie_id").isNotNull())
    return (asked.join(comments, "movie_id", "inner")
            .join(users.select("user_id", "username"), "user_id", "left")
            .select("call_id", "comment_id", "user_id", "username", "body", "posted"))


def comment_counts(movies: DataFrame, comments: DataFrame) -> DataFrame:
    """Number of comments and of distinct commenters of every catalogue movie."""
    counts = comments.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_comments"),
                                              F.count_distinct("user_id").alias("n_commenters"))
    return (movies.select("movie_id").distinct().join(counts, "movie_id", "left")
            .na.fill(0, ["n_comments", "n_commenters"]))


def rating_timeline(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                    first: int | None = None) -> DataFrame:
    """Each user's current ratings with titles, numbered newest first; the ``first`` ones if given."""
    current = current_ratings(ratings).join(users.select("user_id"), "user_id", "left_semi")
    numbered = number_within(
        current, "user_id",
        [F.col("rated_at").desc(), F.col("seq").desc()],
        bucket=F.date_trunc("day", "rated_at"),
        bucket_order=F.col("_bucket").desc(), first=first)
    return (numbered.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("user_id", "position", "movie_id", "title", "rating", "rated_at"))


def page_results(users: DataFrame, ratings: DataFrame, movies: DataFrame,
                 page: int = 1, size: int = 10) -> DataFrame:
    """The ``page``-th page of ``size`` rows of every user's timeline."""
    timeline = rating_timeline(users, ratings, movies, first=page * size)
    return timeline.filter(F.col("position") > (page - 1) * size)


def normalise_times(comments: DataFrame) -> DataFrame:
    """Each comment's time text read as a UTC timestamp, with its display text."""
    at = parse_posted("posted")
    return comments.select("comment_id", at.alias("posted_at")).withColumn(
        "posted_text", F.date_format("posted_at", "yyyy-MM-dd HH:mm:ss"))


def comment_activity(users: DataFrame, comments: DataFrame, movies: DataFrame,
                     posters: DataFrame) -> DataFrame:
    """Each user's comments, newest first, with movie title and image address."""
    own = (comments.join(users.select("user_id"), "user_id", "left_semi")
           .withColumn("commented_at", parse_posted("posted")))
    numbered = number_within(
        own, "user_id",
        [F.col("commented_at").desc_nulls_last(), F.col("comment_id").desc()],
        # Comments without a readable time stand in order of their id, so ranges of ids split them.
        bucket=F.struct(F.date_trunc("day", "commented_at"),
                        F.when(F.col("commented_at").isNull(), F.floor(F.col("comment_id") / 10_000))),
        bucket_order=F.col("_bucket").desc())
    return (numbered
            .join(movies.select("movie_id", "title"), "movie_id", "left")
            .join(posters.select("movie_id", "poster_url"), "movie_id", "left")
            .select("user_id", "position", "comment_id", "movie_id", "title", "poster_url",
                    "body", "commented_at"))


def append_comments(comments: DataFrame, now) -> DataFrame:
    """Incoming comments with a proper timestamp: the parsed time, else ``now``."""
    return comments.select("comment_id", "user_id", "movie_id", "body",
                           F.coalesce(parse_posted("posted"), now).alias("commented_at"))


def normalised_tags(tags: DataFrame) -> DataFrame:
    """Tags in normal form with blanks skipped, one row per triple, earliest time kept."""
    return (tags.select("user_id", "movie_id", normalise_tag("tag").alias("tag"), "tagged_at")
            .filter(F.col("tag") != "")
            .groupBy("user_id", "movie_id", "tag")
            .agg(F.min("tagged_at").alias("tagged_at")))


def new_tags(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Normalised incoming triples that the stored tag table does not hold yet."""
    return normalised_tags(incoming).join(
        stored.select("user_id", "movie_id", "tag"), ["user_id", "movie_id", "tag"], "left_anti")


def register_users(calls: DataFrame, users: DataFrame) -> DataFrame:
    """Sign-up requests in (called_at, call_id) order: reject taken, empty or repeated names.

    Accepted names get the largest stored id plus their place among accepted
    requests. The places come from a range-partitioned numbering, so a large
    batch is not sorted in one task.
    """
    asked = calls.filter(F.col("route") == "register").select(
        "call_id", "called_at", F.col("arg").alias("username"))
    first = (asked.filter(F.col("username").isNotNull() & (F.col("username") != ""))
             .groupBy("username").agg(F.min(F.struct("called_at", "call_id")).alias("_first"))
             .select(F.col("_first.call_id").alias("call_id"), F.lit(True).alias("_first")))
    taken = users.select("username").distinct().withColumn("_taken", F.lit(True))
    marked = (asked.join(first, "call_id", "left").join(taken, "username", "left")
              .withColumn("accepted", F.col("_first").isNotNull() & F.col("_taken").isNull()))
    numbered = number_all(marked.filter("accepted"), ["called_at", "call_id"])
    top = users.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("_max"))
    ids = numbered.crossJoin(F.broadcast(top)).select(
        "call_id", (F.col("_max") + F.col("position")).alias("user_id"))
    return (marked.join(ids, "call_id", "left")
            .select("call_id", "username", "accepted", "user_id"))


def site_totals(users: DataFrame, movies: DataFrame, ratings: DataFrame,
                tags: DataFrame) -> DataFrame:
    """Headline counts: users, movies, rated (user, movie) pairs and distinct tags."""
    def one(metric: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(metric).alias("metric"), "value")

    return (one("users", users.select("user_id").distinct())
            .unionByName(one("movies", movies.select("movie_id").distinct()))
            .unionByName(one("ratings", valid_ratings(ratings).select("user_id", "movie_id")
                             .distinct()))
            .unionByName(one("tags", normalised_tags(tags))))


def column_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and non-null count of every column of every table (one scan per table)."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_n"),
                        *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(df.columns)])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("n"))
                          for i, c in enumerate(df.columns)])
        parts.append(counts.select(
            F.lit(name).alias("table_name"), F.col("_n").alias("n_rows"),
            F.explode(pairs).alias("_p")).select(
            "table_name", F.col("_p.column_name").alias("column_name"), "n_rows",
            F.col("_p.n").alias("n_non_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def movie_pages(movies: DataFrame, stats: DataFrame, posters: DataFrame, comments: DataFrame, users: DataFrame) -> DataFrame:
    """The page of every catalogue movie: title, mean rating, image address and its comments with their authors.

    A page holds all comments of its movie, by id, and is thus as long as they are.
    """
    named = comments.join(users.select("user_id", "username"), "user_id", "left")
    listed = named.groupBy("movie_id").agg(F.sort_array(F.collect_list(F.struct("comment_id", "username", "body", "posted"))).alias("comments"))
    none = F.array().cast(listed.schema["comments"].dataType)
    return (movies.select("movie_id", "title")
            .join(stats.select("movie_id", round_half_up("avg_rating").alias("avg_rating")), "movie_id", "left")
            .join(posters, "movie_id", "left").join(listed, "movie_id", "left")
            .select("movie_id", "title", "avg_rating", "poster_url", F.coalesce("comments", none).alias("comments")))


def user_retention(activity: DataFrame) -> DataFrame:
    """Per month of first activity, how many of its users are active in each later month.

    ``activity`` has user_id and the UTC time ``at`` of anything a user did. A user's months, which
    the calendar bounds, are gathered before the shuffle, so busy users cost no more than others.
    """
    month = lambda at: F.trunc(at, "month")
    users = (activity.where("user_id IS NOT NULL AND at IS NOT NULL").groupBy("user_id").agg(F.collect_set(month("at")).alias("months")))
    active = users.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    number = lambda day: F.year(day) * 12 + F.month(day)
    counts = (active.groupBy("cohort_month", (number("month") - number("cohort_month")).alias("months_later"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # Everyone of a cohort is active in its first month.
    sizes = counts.where("months_later = 0").select("cohort_month", F.col("n_active").alias("n_users"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_later", "n_users", "n_active",
                                                     (F.col("n_active") / F.col("n_users")).alias("retention"))
