"""Reference SQL for the jobs, written for DuckDB over the raw tables as views.

Each constant states, as plain SQL, what the job of the same name returns;
the tests run both and compare. They are independent formulations (windows
where the jobs use aggregates, scans where they use indexes), so a shared
misreading is less likely.
"""

# Current ratings: valid rows, the greatest (rated_at, seq) per (user, movie).
CURRENT = """
cur AS (
  SELECT user_id, movie_id, rating, rated_at, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                                 ORDER BY rated_at DESC, seq DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5)
  WHERE rn = 1)"""

STATS = CURRENT + """,
stats AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
          FROM cur GROUP BY movie_id)"""

VOCABULARY = """
vocab(position, genre) AS (VALUES (1, 'Action'), (2, 'Adventure'), (3, 'Animation'),
  (4, 'Children''s'), (5, 'Comedy'), (6, 'Crime'), (7, 'Documentary'), (8, 'Drama'),
  (9, 'Fantasy'), (10, 'Film-Noir'), (11, 'Horror'), (12, 'Musical'), (13, 'Mystery'),
  (14, 'Romance'), (15, 'Sci-Fi'), (16, 'Thriller'), (17, 'War'), (18, 'Western'))"""

# Pieces of the genre text, exactly as written, one per (movie, genre).
EXACT_GENRES = """
exact_genres AS (
  SELECT DISTINCT movie_id, title, unnest(string_split(genres, '|')) AS genre
  FROM movies WHERE genres <> '(no genres listed)')"""

# Pieces of the genre text of labelled movies, stripped, blanks dropped.
EXPLODED = """
labelled AS (
  SELECT * FROM movies
  WHERE trim(genres) <> '' AND trim(genres) <> '(no genres listed)'),
exploded AS (
  SELECT DISTINCT movie_id, title, genre FROM (
    SELECT movie_id, title, trim(unnest(string_split(genres, '|'))) AS genre FROM labelled)
  WHERE genre <> '')"""

# Keyed uniform: first 8 hex digits of md5('seed:a:b') over 2^32.
def _u(expr: str) -> str:
    return f"(('0x' || substr(md5({expr}), 1, 8))::BIGINT / 4294967296.0)"


ITEM_POPULARITY_SQL = "WITH" + CURRENT + """
SELECT movie_id, count(*) AS n_ratings FROM cur GROUP BY movie_id"""

ITEM_STATS_SQL = "WITH" + STATS + """
SELECT movie_id, n_ratings, avg_rating FROM stats"""

MIN_SUPPORT_SQL = "WITH" + STATS + """
SELECT movie_id, n_ratings, avg_rating FROM stats WHERE n_ratings >= 200"""

MOST_RATED_SQL = "WITH" + STATS + """
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings
FROM stats QUALIFY rank <= 250"""

TOP_RATED_SQL = "WITH" + STATS + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS INTEGER) AS rank,
       movie_id, n_ratings, avg_rating
FROM stats WHERE n_ratings >= 200 QUALIFY rank <= 250"""

GENRE_LEADERS_SQL = "WITH" + STATS + "," + VOCABULARY + "," + EXACT_GENRES + """
SELECT genre, rank, movie_id, title, n_ratings, avg_rating FROM (
  SELECT g.genre, g.movie_id, g.title, s.n_ratings, s.avg_rating,
         CAST(row_number() OVER (PARTITION BY g.genre
                                 ORDER BY s.avg_rating DESC, g.movie_id) AS INTEGER) AS rank
  FROM exact_genres g JOIN stats s USING (movie_id)
  WHERE s.n_ratings >= 200 AND g.genre IN (SELECT genre FROM vocab))
WHERE rank <= 50"""

GENRE_ITEM_STATS_SQL = "WITH" + STATS + "," + EXPLODED + """
SELECT e.movie_id, e.title, e.genre, s.n_ratings, s.avg_rating
FROM exploded e JOIN stats s USING (movie_id)"""

PUBLISH_RANKINGS_SQL = "WITH" + STATS + "," + VOCABULARY + "," + EXACT_GENRES + """,
most AS (SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank, *
         FROM stats QUALIFY rank <= 250),
top AS (SELECT row_number() OVER (ORDER BY avg_rating DESC, movie_id) AS rank, *
        FROM stats WHERE n_ratings >= 200 QUALIFY rank <= 250),
lead AS (SELECT * FROM (
  SELECT g.genre, s.*, row_number() OVER (PARTITION BY g.genre
                                          ORDER BY s.avg_rating DESC, g.movie_id) AS rank
  FROM exact_genres g JOIN stats s USING (movie_id)
  WHERE s.n_ratings >= 200 AND g.genre IN (SELECT genre FROM vocab)) WHERE rank <= 50)
SELECT 'most_rated' AS list, CAST(NULL AS VARCHAR) AS genre, CAST(rank AS INTEGER) AS rank,
       movie_id, n_ratings, CAST(NULL AS DOUBLE) AS avg_rating FROM most
UNION ALL
SELECT 'top_rated', NULL, CAST(rank AS INTEGER), movie_id, n_ratings, avg_rating FROM top
UNION ALL
SELECT 'genre', genre, CAST(rank AS INTEGER), movie_id, n_ratings, avg_rating FROM lead"""

RECOMMEND_TOP_RATED_SQL = "WITH" + STATS + """,
pool AS (SELECT movie_id FROM stats WHERE n_ratings >= 200
         ORDER BY avg_rating DESC, movie_id LIMIT 250),
drawn AS (SELECT u.user_id, p.movie_id, """ + _u("'0:' || u.user_id || ':' || p.movie_id") + """ AS u
          FROM (SELECT DISTINCT user_id FROM users) u CROSS JOIN pool p)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY u, movie_id) AS rank FROM drawn)
WHERE rank <= 10"""

RECOMMEND_TRENDING_SQL = "WITH" + STATS + """,
pool AS (SELECT movie_id FROM stats ORDER BY n_ratings DESC, movie_id LIMIT 250),
drawn AS (SELECT u.user_id, p.movie_id, """ + _u("'0:' || u.user_id || ':' || p.movie_id") + """ AS u
          FROM (SELECT DISTINCT user_id FROM users) u CROSS JOIN pool p)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY u, movie_id) AS rank FROM drawn)
WHERE rank <= 10"""

SAMPLE_FRACTION_SQL = "WITH" + STATS + """,
pool AS (SELECT row_number() OVER (ORDER BY n_ratings DESC, movie_id) AS rank, movie_id
         FROM stats QUALIFY rank <= 250),
kept AS (SELECT u.user_id, p.rank, p.movie_id
         FROM (SELECT DISTINCT user_id FROM users) u CROSS JOIN pool p
         WHERE """ + _u("'0:' || u.user_id || ':' || p.movie_id") + """ < 11.0 / 250)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS k FROM kept)
WHERE k <= 10"""

LOAD_RATINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings)
SELECT user_id, movie_id, rating, rated_at, seq FROM d
WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
  AND user_id IN (SELECT user_id FROM users) AND movie_id IN (SELECT movie_id FROM movies)"""

QUARANTINE_RATINGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM ratings),
r AS (SELECT seq, user_id, movie_id, rating, rated_at,
  CASE WHEN rating IS NULL THEN 'null_rating'
       WHEN NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)) THEN 'bad_rating'
       WHEN user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_user'
       WHEN movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS reason
  FROM d)
SELECT * FROM r WHERE reason IS NOT NULL"""

UPSERT_RATINGS_SQL = "WITH" + CURRENT + """
SELECT user_id, movie_id, rating, rated_at, seq FROM cur"""

SEEN_ITEMS_SQL = """
WITH ev AS (
  SELECT user_id, movie_id, rated_at, seq,
         row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at, seq) AS rn
  FROM ratings WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5),
lists AS (SELECT user_id, list(movie_id ORDER BY rated_at, seq) AS movie_ids
          FROM ev WHERE rn = 1 GROUP BY user_id)
SELECT u.user_id, coalesce(l.movie_ids, CAST([] AS BIGINT[])) AS movie_ids
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN lists l USING (user_id)"""

RATED_COUNT_SQL = """
WITH c AS (SELECT user_id, count(DISTINCT movie_id) AS n FROM ratings
           WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5 GROUP BY user_id)
SELECT u.user_id, coalesce(c.n, 0) AS n_rated
FROM (SELECT DISTINCT user_id FROM users) u LEFT JOIN c USING (user_id)"""

DROP_UNLABELLED_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE trim(genres) <> '' AND trim(genres) <> '(no genres listed)'"""

EXPLODE_GENRES_SQL = "WITH" + EXPLODED + """
SELECT movie_id, title, genre FROM exploded"""

FILTER_GENRES_SQL = "WITH" + EXPLODED + "," + VOCABULARY + """
SELECT movie_id, title, genre FROM exploded WHERE genre IN (SELECT genre FROM vocab)"""

CLEAN_CATALOGUE_SQL = """
WITH t AS (
  SELECT movie_id, trim(title) AS title, genres,
         list_filter(list_transform(string_split(genres, '|'), lambda x: trim(x)),
                     lambda x: x <> '') AS pieces
  FROM movies)
SELECT movie_id,
  CASE WHEN regexp_matches(title, '^(.*) \\((\\d{4})\\)$')
       THEN regexp_extract(title, '^(.*) \\((\\d{4})\\)$', 1) ELSE title END AS title,
  CASE WHEN regexp_matches(title, '^(.*) \\((\\d{4})\\)$')
       THEN CAST(regexp_extract(title, '^(.*) \\((\\d{4})\\)$', 2) AS INTEGER) END AS release_year,
  CASE WHEN trim(genres) IN ('', '(no genres listed)') THEN CAST([] AS VARCHAR[])
       ELSE list_filter(pieces, lambda x, i: list_position(pieces, x) = i) END AS genres
FROM t"""

LOOKUP_TITLES_SQL = """
SELECT r.movie_id, m.title, m.movie_id IS NOT NULL AS found
FROM (SELECT DISTINCT movie_id FROM ratings) r LEFT JOIN movies m USING (movie_id)"""

EXPAND_ID_LISTS_SQL = """
WITH req AS (SELECT call_id, string_split(arg, ',') AS parts FROM api_calls
             WHERE route = 'getmovieinfor' AND arg IS NOT NULL),
p AS (SELECT call_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position,
             unnest(parts) AS raw FROM req)
SELECT call_id, position, trim(raw) AS piece,
       CASE WHEN regexp_matches(trim(raw), '^[0-9]+$') THEN TRY_CAST(trim(raw) AS BIGINT) END
         AS movie_id
FROM p"""

ITEM_CARDS_SQL = "WITH" + STATS + """,
req AS (SELECT call_id, string_split(arg, ',') AS parts FROM api_calls
        WHERE route = 'getmovieinfor' AND arg IS NOT NULL),
p AS (SELECT call_id, CAST(generate_subscripts(parts, 1) AS INTEGER) AS position,
             unnest(parts) AS raw FROM req),
ids AS (SELECT call_id, position,
          CASE WHEN regexp_matches(trim(raw), '^[0-9]+$') THEN TRY_CAST(trim(raw) AS BIGINT) END
            AS movie_id FROM p)
SELECT i.call_id, i.position, i.movie_id, m.title, m.genres,
       floor(s.avg_rating * 100 + 0.5) / 100 AS avg_rating
FROM ids i LEFT JOIN movies m USING (movie_id) LEFT JOIN stats s USING (movie_id)
WHERE i.movie_id IS NOT NULL"""

SEARCH_TITLES_SQL = """
WITH s AS (SELECT call_id, lower(arg) AS term FROM api_calls
           WHERE route = 'searchmovie' AND arg IS NOT NULL)
SELECT call_id, CAST(rank AS INTEGER) AS rank, movie_id, title FROM (
  SELECT s.call_id, m.movie_id, m.title,
         row_number() OVER (PARTITION BY s.call_id ORDER BY m.movie_id) AS rank
  FROM s JOIN movies m ON contains(lower(m.title), s.term))
WHERE rank <= 10"""


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _id(expr: str) -> str:
    s = _strip(expr)
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def _posted(expr: str) -> str:
    s = _strip(expr)
    layout = "'(\\d{4}-\\d{2}-\\d{2})[ T](\\d{2}:\\d{2}:\\d{2})Z?'"
    return f"""(CASE
  WHEN regexp_full_match({s}, '[0-9]{{10}}') THEN CAST(to_timestamp(CAST({s} AS BIGINT)) AS TIMESTAMP)
  WHEN regexp_full_match({s}, '[0-9]{{13}}') THEN CAST(epoch_ms(CAST({s} AS BIGINT)) AS TIMESTAMP)
  WHEN regexp_full_match({s}, {layout})
    THEN try_strptime(regexp_extract({s}, {layout}, 1) || ' ' || regexp_extract({s}, {layout}, 2),
                      '%Y-%m-%d %H:%M:%S') END)"""


def _tag(expr: str) -> str:
    return f"lower(regexp_replace({_strip(expr)}, '\\s+', ' ', 'g'))"


# Image address of the latest readable fetch of each movie.
POSTERS = """
docs AS (
  SELECT movie_id, fetched_at, doc FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC) AS rn
    FROM movie_docs WHERE json_valid(doc)) WHERE rn = 1),
posters AS (
  SELECT movie_id,
    CASE WHEN json_extract_string(doc, '$.status') = 'success'
          AND json_extract_string(doc, '$.data.movieDetails.movie.backdropPaths[0]') IS NOT NULL
         THEN 'https://image.tmdb.org/t/p/original'
              || json_extract_string(doc, '$.data.movieDetails.movie.backdropPaths[0]') END
      AS poster_url
  FROM docs)"""

LOOKUP_USERS_SQL = f"""
WITH l AS (SELECT call_id, {_id('arg')} AS user_id FROM api_calls WHERE route = 'getusername')
SELECT l.call_id, l.user_id, u.username, u.user_id IS NOT NULL AS found
FROM l LEFT JOIN users u USING (user_id)"""

USER_LOOKUP_BY_NAME_SQL = """
SELECT s.sign_in_id, s.username, coalesce(list(u.user_id ORDER BY u.user_id) FILTER (u.user_id IS NOT NULL), []) AS user_ids,
       count(u.user_id) > 0 AS found, count(u.user_id) > 1 AS shared
FROM sign_ins s LEFT JOIN users u ON s.username = u.username
GROUP BY s.sign_in_id, s.username"""

USER_RATINGS_SQL = "WITH" + CURRENT + f""",
q AS (SELECT call_id, {_id('arg')} AS user_id FROM api_calls WHERE route = 'getratings')
SELECT q.call_id, q.user_id, c.movie_id, c.rating, c.rated_at
FROM q JOIN cur c USING (user_id)"""

USER_COMMENTS_SQL = f"""
WITH q AS (SELECT call_id, {_id('arg')} AS user_id FROM api_calls WHERE route = 'getcomments')
SELECT q.call_id, c.comment_id, c.movie_id, c.body, c.posted
FROM q JOIN comments c USING (user_id)"""

ITEM_COMMENTS_SQL = f"""
WITH q AS (SELECT call_id, {_id('arg')} AS movie_id FROM api_calls WHERE route = 'getmvcomments')
SELECT q.call_id, c.comment_id, c.user_id, u.username, c.body, c.posted
FROM q JOIN comments c USING (movie_id) LEFT JOIN users u ON u.user_id = c.user_id"""

RATING_TIMELINE_SQL = "WITH" + CURRENT + """
SELECT c.user_id,
       CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY c.rated_at DESC, c.seq DESC)
            AS INTEGER) AS position,
       c.movie_id, m.title, c.rating, c.rated_at
FROM cur c LEFT JOIN movies m USING (movie_id)
WHERE c.user_id IN (SELECT user_id FROM users)"""

PAGE_RESULTS_SQL = "SELECT * FROM (" + RATING_TIMELINE_SQL + ") WHERE position BETWEEN 1 AND 10"

NORMALISE_TIMES_SQL = f"""
WITH t AS (SELECT comment_id, {_posted('posted')} AS posted_at FROM comments)
SELECT comment_id, posted_at, strftime(posted_at, '%Y-%m-%d %H:%M:%S') AS posted_text FROM t"""

COMMENT_ACTIVITY_SQL = "WITH" + POSTERS + f""",
c AS (SELECT *, {_posted('posted')} AS commented_at FROM comments
      WHERE user_id IN (SELECT user_id FROM users))
SELECT c.user_id,
       CAST(row_number() OVER (PARTITION BY c.user_id
                               ORDER BY c.commented_at DESC NULLS LAST, c.comment_id DESC)
            AS INTEGER) AS position,
       c.comment_id, c.movie_id, m.title, p.poster_url, c.body, c.commented_at
FROM c LEFT JOIN movies m USING (movie_id) LEFT JOIN posters p ON p.movie_id = c.movie_id"""

POSTER_URLS_SQL = "WITH" + POSTERS + """
SELECT movie_id, poster_url FROM posters"""

APPEND_TAGS_SQL = f"""
SELECT user_id, movie_id, tag, min(tagged_at) AS tagged_at FROM (
  SELECT user_id, movie_id, {_tag('tag')} AS tag, tagged_at FROM tags)
WHERE tag <> '' GROUP BY user_id, movie_id, tag"""

SITE_TOTALS_SQL = f"""
SELECT 'users' AS metric, count(DISTINCT user_id) AS value FROM users
UNION ALL SELECT 'movies', count(DISTINCT movie_id) FROM movies
UNION ALL SELECT 'ratings', count(*) FROM (
  SELECT DISTINCT user_id, movie_id FROM ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5)
UNION ALL SELECT 'tags', count(*) FROM (
  SELECT DISTINCT user_id, movie_id, {_tag('tag')} AS t FROM tags) WHERE t <> ''"""

REGISTER_USERS_SQL = """
WITH r AS (SELECT call_id, called_at, arg AS username FROM api_calls WHERE route = 'register'),
firsts AS (SELECT call_id, row_number() OVER (PARTITION BY username
                                              ORDER BY called_at, call_id) AS k
           FROM r WHERE username IS NOT NULL AND username <> ''),
marked AS (
  SELECT r.*, (f.k = 1 AND r.username NOT IN (SELECT username FROM users)) AS ok
  FROM r LEFT JOIN firsts f USING (call_id)),
acc AS (SELECT call_id, row_number() OVER (ORDER BY called_at, call_id) AS pos
        FROM marked WHERE ok)
SELECT m.call_id, m.username, coalesce(m.ok, false) AS accepted,
       CASE WHEN m.ok THEN (SELECT coalesce(max(user_id), 0) FROM users) + a.pos END AS user_id
FROM marked m LEFT JOIN acc a USING (call_id)"""


def _counts(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, "
             f"count({c}) AS n_non_null FROM {table}" for c in columns]
    return "\nUNION ALL ".join(parts)


COLUMN_COUNTS_SQL = "\nUNION ALL ".join([
    _counts("movies", ["movie_id", "title", "genres"]),
    _counts("ratings", ["user_id", "movie_id", "rating", "rated_at", "seq"]),
    _counts("users", ["user_id", "username"]),
    _counts("comments", ["comment_id", "user_id", "movie_id", "body", "posted"]),
    _counts("tags", ["user_id", "movie_id", "tag", "tagged_at"]),
    _counts("movie_docs", ["movie_id", "fetched_at", "doc"]),
    _counts("user_factors", ["uid", "dim", "num"]),
    _counts("movie_factors", ["iid", "dim", "num"]),
    _counts("tag_vectors", ["row_index", "vector"]),
    _counts("vector_rows", ["row_index", "movie_id"]),
    _counts("api_calls", ["call_id", "called_at", "route", "user_id", "arg"]),
])

HISTORY_GENRES_SQL = "WITH" + CURRENT + "," + EXPLODED + """
SELECT c.user_id, c.movie_id, e.genre, c.rating FROM cur c JOIN exploded e USING (movie_id)"""

GENRE_AFFINITY_SQL = "WITH" + CURRENT + "," + EXPLODED + "," + VOCABULARY + """,
sums AS (SELECT c.user_id, e.genre, sum(c.rating) AS s
         FROM cur c JOIN exploded e USING (movie_id) GROUP BY 1, 2)
SELECT u.user_id, v.genre, CAST(v.position AS INTEGER) AS position,
       CAST(coalesce(s.s, 0) AS DOUBLE) AS score
FROM (SELECT DISTINCT user_id FROM users) u CROSS JOIN vocab v
LEFT JOIN sums s ON s.user_id = u.user_id AND s.genre = v.genre"""

FAVOURITE_GENRE_SQL = """
SELECT user_id, genre, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, position) AS k
  FROM (""" + GENRE_AFFINITY_SQL + """))
WHERE k = 1"""

RECOMMEND_BY_GENRE_SQL = "WITH" + STATS + "," + VOCABULARY + "," + EXACT_GENRES + """,
sums AS (SELECT c.user_id, g.genre, sum(c.rating) AS s
         FROM cur c JOIN exact_genres g USING (movie_id) GROUP BY 1, 2),
aff AS (SELECT u.user_id, v.genre, v.position, coalesce(s.s, 0) AS score
        FROM (SELECT DISTINCT user_id FROM users) u CROSS JOIN vocab v
        LEFT JOIN sums s ON s.user_id = u.user_id AND s.genre = v.genre),
fav AS (SELECT user_id, genre FROM (
          SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, position) AS k
          FROM aff) WHERE k = 1),
lead AS (SELECT * FROM (
  SELECT g.genre, g.movie_id, row_number() OVER (PARTITION BY g.genre
                                                 ORDER BY s.avg_rating DESC, g.movie_id) AS rank
  FROM exact_genres g JOIN stats s USING (movie_id)
  WHERE s.n_ratings >= 200 AND g.genre IN (SELECT genre FROM vocab)) WHERE rank <= 50),
drawn AS (SELECT f.user_id, f.genre, l.movie_id,
                 """ + _u("'0:' || f.user_id || ':' || l.movie_id") + """ AS u
          FROM fav f JOIN lead l USING (genre))
SELECT user_id, genre, CAST(rank AS INTEGER) AS rank, movie_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY u, movie_id) AS rank FROM drawn)
WHERE rank <= 10"""

RANK = 5


def _dot(a: str, b: str) -> str:
    return " + ".join(f"{a}[{i}] * {b}[{i}]" for i in range(1, RANK + 1))


def _clamp(x: str) -> str:
    return f"least(5.0, greatest(0.5, {x}))"


# Stored cells in one layout, complete vectors, and cold-start cells.
FACTORS = f"""
unified AS (
  SELECT DISTINCT 'user' AS side, {_id('uid')} AS id, dim, num AS value FROM user_factors
  WHERE {_id('uid')} IS NOT NULL
  UNION SELECT DISTINCT 'movie', iid, dim, num FROM movie_factors),
per_dim AS (SELECT side, id, dim, min(value) AS lo, max(value) AS hi FROM unified
            WHERE dim BETWEEN 1 AND {RANK} GROUP BY side, id, dim),
complete AS (SELECT side, id, list(lo ORDER BY dim) AS vector FROM per_dim
             GROUP BY side, id HAVING count(*) = {RANK} AND bool_and(lo = hi))"""


def _cold(ids_cte: str) -> str:
    return f"""
cold AS (
  SELECT i.side, i.id, CAST(d.dim AS INTEGER) AS dim,
         {_u("'0:' || i.side || ':' || i.id || ':' || d.dim")} AS value
  FROM (SELECT DISTINCT side, id FROM {ids_cte}) i
  CROSS JOIN (SELECT unnest(range(1, {RANK + 1})) AS dim) d
  WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.side = i.side AND c.id = i.id)),
cold_vec AS (SELECT side, id, list(value ORDER BY dim) AS vector FROM cold GROUP BY side, id),
vec AS (SELECT * FROM complete UNION ALL SELECT * FROM cold_vec)"""


ALL_IDS = """
all_ids AS (
  SELECT 'user' AS side, user_id AS id FROM users UNION SELECT 'user', user_id FROM cur
  UNION SELECT 'movie', movie_id FROM movies UNION SELECT 'movie', movie_id FROM cur)"""

RATED_IDS = """
rated_ids AS (SELECT 'user' AS side, user_id AS id FROM cur
              UNION SELECT 'movie', movie_id FROM cur)"""

UNIFY_IDS_SQL = "WITH" + FACTORS + """
SELECT side, id, dim, value FROM unified"""

ASSEMBLE_FACTORS_SQL = "WITH" + FACTORS + """
SELECT side, id, vector FROM complete"""

INIT_FACTORS_SQL = "WITH" + CURRENT + "," + FACTORS + "," + ALL_IDS + "," + _cold("all_ids") + """
SELECT side, id, dim, value FROM cold"""

PREDICTIONS = CURRENT + "," + FACTORS + "," + RATED_IDS + "," + _cold("rated_ids") + f""",
pred AS (
  SELECT c.user_id, c.movie_id, c.rating, c.rated_at, p.vector AS p, q.vector AS q,
         {_clamp(_dot('p.vector', 'q.vector'))} AS prediction
  FROM cur c JOIN vec p ON p.side = 'user' AND p.id = c.user_id
             JOIN vec q ON q.side = 'movie' AND q.id = c.movie_id)"""

PREDICT_RATINGS_SQL = "WITH" + PREDICTIONS + """
SELECT user_id, movie_id, rating, prediction FROM pred"""

FACTOR_FIT_ERROR_SQL = "WITH" + PREDICTIONS + """
SELECT count(*) AS n, sqrt(avg((rating - prediction) ^ 2)) AS rmse FROM pred"""


def _step(lr: float) -> str:
    runs = ", ".join(
        f"sum((rating - prediction) * q[{d}]) OVER w AS g{d}" for d in range(1, RANK + 1))
    users = "\n  UNION ALL ".join(
        f"SELECT 'user' AS side, user_id AS id, {d} AS dim, "
        f"any_value(p[{d}]) + {lr} * sum((rating - prediction) * q[{d}]) AS value "
        f"FROM pred GROUP BY user_id" for d in range(1, RANK + 1))
    movies = "\n  UNION ALL ".join(
        f"SELECT 'movie', movie_id, {d}, "
        f"any_value(q[{d}]) + avg({lr} * (rating - prediction) * (p[{d}] + {lr} * g{d})) "
        f"FROM run GROUP BY movie_id" for d in range(1, RANK + 1))
    return f""",
run AS (SELECT *, {runs} FROM pred
        WINDOW w AS (PARTITION BY user_id ORDER BY rated_at, movie_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
step AS (
  {users}
  UNION ALL {movies})"""


GRADIENT_STEP_SQL = "WITH" + PREDICTIONS + _step(0.5) + """
SELECT side, id, CAST(dim AS INTEGER) AS dim, value FROM step"""

UPSERT_FACTORS_SQL = "WITH" + CURRENT + "," + FACTORS + "," + ALL_IDS + "," + _cold("all_ids") + f""",
pred AS (
  SELECT c.user_id, c.movie_id, c.rating, c.rated_at, p.vector AS p, q.vector AS q,
         {_clamp(_dot('p.vector', 'q.vector'))} AS prediction
  FROM cur c JOIN vec p ON p.side = 'user' AND p.id = c.user_id
             JOIN vec q ON q.side = 'movie' AND q.id = c.movie_id)""" + _step(0.5) + """,
base AS (SELECT side, id, CAST(generate_subscripts(vector, 1) AS INTEGER) AS dim,
                unnest(vector) AS value FROM vec)
SELECT side, id, dim, value FROM base b
WHERE NOT EXISTS (SELECT 1 FROM step s WHERE s.side = b.side AND s.id = b.id AND s.dim = b.dim)
UNION ALL SELECT side, id, CAST(dim AS INTEGER), value FROM step"""

RECOMMEND_BY_FACTORS_SQL = "WITH" + CURRENT + "," + FACTORS + """,
ids AS (SELECT 'user' AS side, user_id AS id FROM users
        UNION SELECT 'movie', movie_id FROM movies),""" + _cold("ids")[1:] + f""",
scored AS (
  SELECT p.id AS user_id, q.id AS movie_id, {_clamp(_dot('p.vector', 'q.vector'))} AS prediction
  FROM vec p JOIN vec q ON p.side = 'user' AND q.side = 'movie'
  WHERE p.id IN (SELECT user_id FROM users) AND q.id IN (SELECT movie_id FROM movies))
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
                               ORDER BY prediction DESC, movie_id) AS rank
  FROM scored) WHERE rank <= 10"""

ITEM_VECTORS = """
loaded AS (SELECT v.row_index, r.movie_id, CAST(v.vector AS DOUBLE[]) AS vector
           FROM tag_vectors v JOIN vector_rows r USING (row_index)),
mvec AS (SELECT movie_id, arg_min(vector, row_index) AS vector FROM loaded GROUP BY movie_id),
cand AS (SELECT * FROM mvec WHERE list_max(list_transform(vector, lambda x: abs(x))) > 0)"""

PROFILES = CURRENT + "," + ITEM_VECTORS + """,
cells AS (SELECT c.user_id, c.movie_id, generate_subscripts(m.vector, 1) AS i,
                 unnest(m.vector) AS x
          FROM cur c JOIN mvec m USING (movie_id)),
means AS (SELECT user_id, i, avg(x) AS x FROM cells GROUP BY user_id, i),
profiles AS (
  SELECT p.user_id, p.vector, n.n_vectors FROM
    (SELECT user_id, list(x ORDER BY i) AS vector FROM means GROUP BY user_id) p
    JOIN (SELECT user_id, count(*) AS n_vectors FROM cur JOIN mvec USING (movie_id)
          GROUP BY user_id) n USING (user_id)),
near AS (
  SELECT * FROM (
    SELECT p.user_id, c.movie_id, list_cosine_similarity(p.vector, c.vector) AS score,
           row_number() OVER (PARTITION BY p.user_id
             ORDER BY round(list_cosine_similarity(p.vector, c.vector), 9) DESC, c.movie_id)
             AS rank
    FROM profiles p CROSS JOIN cand c
    WHERE list_max(list_transform(p.vector, lambda x: abs(x))) > 0)
  WHERE rank <= 30)"""

LOAD_ITEM_VECTORS_SQL = "WITH" + ITEM_VECTORS + """
SELECT row_index, movie_id, vector FROM loaded"""

USER_PROFILES_SQL = "WITH" + PROFILES + """
SELECT user_id, vector, n_vectors FROM profiles"""

COSINE_NEIGHBOURS_SQL = "WITH" + PROFILES + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM near"""

RECOMMEND_BY_TAG_SQL = "WITH" + PROFILES + """,
unseen AS (SELECT * FROM near n
           WHERE NOT EXISTS (SELECT 1 FROM cur c
                             WHERE c.user_id = n.user_id AND c.movie_id = n.movie_id))
SELECT user_id, CAST(k AS INTEGER) AS rank, movie_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS k FROM unseen)
WHERE k <= 10"""

EXCLUDE_SEEN_SQL = "WITH" + CURRENT + f"""
SELECT DISTINCT t.user_id, t.movie_id FROM tags t
WHERE {_strip('t.tag')} <> ''
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.user_id = t.user_id AND c.movie_id = t.movie_id)"""

TAG_DOCUMENTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM tags),
n AS (SELECT movie_id, {_tag('tag')} AS token FROM d)
SELECT movie_id, list(token ORDER BY token) AS tokens,
       CAST(count(*) AS INTEGER) AS n_tokens
FROM n WHERE token <> '' GROUP BY movie_id"""

RECOMMEND_ALL_SQL = "\nUNION ALL\n".join(
    f"SELECT user_id, '{source}' AS source, rank, movie_id FROM ({query})"
    for source, query in [("top", RECOMMEND_TOP_RATED_SQL), ("trend", RECOMMEND_TRENDING_SQL),
                          ("genre", RECOMMEND_BY_GENRE_SQL), ("tag", RECOMMEND_BY_TAG_SQL),
                          ("cf", RECOMMEND_BY_FACTORS_SQL)])

ANSWER_RECOMMENDATION_CALLS_SQL = f"""
WITH calls AS (
  SELECT call_id, {_id('arg')} AS user_id,
         CASE route WHEN 'recbytop' THEN 'top' WHEN 'recbytrend' THEN 'trend'
                    WHEN 'recbygenre' THEN 'genre' WHEN 'recbytag' THEN 'tag'
                    WHEN 'recbycf' THEN 'cf' END AS source
  FROM api_calls WHERE route IN ('recbytop', 'recbytrend', 'recbygenre', 'recbytag', 'recbycf')),
picks AS ({RECOMMEND_ALL_SQL})
SELECT c.call_id, c.user_id, p.rank, p.movie_id
FROM calls c JOIN picks p ON p.user_id = c.user_id AND p.source = c.source
WHERE c.user_id IN (SELECT user_id FROM users)"""

RECOMMENDATION_CARDS_SQL = "WITH" + STATS + "," + POSTERS + f""",
picks AS ({RECOMMEND_ALL_SQL})
SELECT p.user_id, p.source, p.rank, p.movie_id, m.title,
       floor(s.avg_rating * 100 + 0.5) / 100 AS avg_rating, o.poster_url
FROM picks p LEFT JOIN movies m ON m.movie_id = p.movie_id
LEFT JOIN stats s ON s.movie_id = p.movie_id
LEFT JOIN posters o ON o.movie_id = p.movie_id"""

STREAM_RATINGS_SQL = UPSERT_RATINGS_SQL

STREAM_TAGS_SQL = APPEND_TAGS_SQL

STREAM_COMMENTS_SQL = """
SELECT c.comment_id, c.user_id, c.movie_id, c.body, c.posted, u.username
FROM comments c LEFT JOIN users u USING (user_id)"""

RATED_COUNT_CALLS_SQL = f"""
WITH q AS (SELECT call_id, {_id('arg')} AS user_id FROM api_calls WHERE route = 'givescoresnumber'),
c AS (SELECT user_id, count(DISTINCT movie_id) AS n FROM ratings
      WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5 GROUP BY user_id)
SELECT q.call_id, q.user_id,
       CASE WHEN q.user_id IS NOT NULL THEN coalesce(c.n, 0) END AS n_rated
FROM q LEFT JOIN c USING (user_id)"""

COMMENT_COUNTS_SQL = """
SELECT m.movie_id, count(c.comment_id) AS n_comments, count(DISTINCT c.user_id) AS n_commenters
FROM (SELECT DISTINCT movie_id FROM movies) m LEFT JOIN comments c USING (movie_id) GROUP BY m.movie_id"""

METADATA_TO_FETCH_SQL = "WITH" + POSTERS + """
SELECT m.movie_id, f.last_fetched_at,
       CASE WHEN f.movie_id IS NULL THEN 'never_fetched'
            WHEN d.movie_id IS NULL THEN 'unreadable'
            WHEN coalesce(json_extract_string(d.doc, '$.status'), '') <> 'success' THEN 'failed'
            ELSE 'no_image' END AS reason
FROM movies m
LEFT JOIN (SELECT movie_id, max(fetched_at) AS last_fetched_at FROM movie_docs GROUP BY movie_id) f USING (movie_id)
LEFT JOIN docs d USING (movie_id) LEFT JOIN posters p USING (movie_id)
WHERE p.poster_url IS NULL"""

SIMILAR_MOVIES_SQL = "WITH" + CURRENT + """,
dev AS (SELECT user_id, movie_id, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM cur),
norms AS (SELECT movie_id, sqrt(sum(d * d)) AS norm FROM dev GROUP BY movie_id),
pairs AS (SELECT a.movie_id, b.movie_id AS similar_id, sum(a.d * b.d) AS product, count(*) AS n_common
          FROM dev a JOIN dev b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
          GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 5),
scored AS (SELECT p.movie_id, p.similar_id, p.product / (x.norm * y.norm) AS score, p.n_common
           FROM pairs p JOIN norms x ON x.movie_id = p.movie_id JOIN norms y ON y.movie_id = p.similar_id
           WHERE x.norm > 1e-6 AND y.norm > 1e-6)
SELECT movie_id, similar_id, score, n_common,
       CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(score, 9) DESC, similar_id) AS INTEGER) AS rank
FROM scored WHERE round(score, 9) > 0 QUALIFY rank <= 10"""

GENRE_LEADER_REFRESH_SQL = GENRE_LEADERS_SQL

# The inner "ratings" is the log without the held-out ratings; the lists read that one.
EVALUATE_RECOMMENDERS_SQL = f"""
WITH tests AS MATERIALIZED (
  WITH {CURRENT}
  SELECT user_id, arg_max(movie_id, (rated_at, seq)) AS held_out FROM cur
  WHERE user_id IN (SELECT user_id FROM users) GROUP BY user_id HAVING count(*) >= 2),
ratings AS MATERIALIZED (
  SELECT r.* FROM main.ratings r
  WHERE NOT EXISTS (SELECT 1 FROM tests t WHERE t.user_id = r.user_id AND t.held_out = r.movie_id)),
picks AS ({RECOMMEND_ALL_SQL}),
lists AS (SELECT p.source, p.user_id, bool_or(p.movie_id = t.held_out) AS hit
          FROM picks p JOIN tests t USING (user_id) GROUP BY p.source, p.user_id),
sources(source) AS (VALUES ('top'), ('trend'), ('genre'), ('tag'), ('cf'))
SELECT s.source, n.n_users, count(l.user_id) AS n_lists, count(l.user_id) FILTER (l.hit) AS n_hits,
       count(l.user_id) FILTER (l.hit) / nullif(n.n_users, 0) AS hit_rate
FROM sources s CROSS JOIN (SELECT count(*) AS n_users FROM tests) n LEFT JOIN lists l USING (source)
GROUP BY s.source, n.n_users"""

SEARCH_TITLES_BY_PATTERN_SQL = """
SELECT call_id, CAST(rank AS INTEGER) AS rank, movie_id, title FROM (
  SELECT c.call_id, m.movie_id, m.title, row_number() OVER (PARTITION BY c.call_id ORDER BY m.movie_id) AS rank
  FROM api_calls c JOIN movies m ON coalesce(try(regexp_matches(m.title, c.arg, 'i')), false)
  WHERE c.route = 'searchmovie')
WHERE rank <= 10"""

SAMPLE_EXACT_SQL = "WITH" + EXPLODED + f"""
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY {_u("'0:' || genre || ':' || movie_id")}, movie_id) AS rank
  FROM exploded)
WHERE rank <= 10"""

MOVIE_PAGES_SQL = "WITH" + STATS + "," + POSTERS + """,
listed AS (SELECT c.movie_id, list({'comment_id': c.comment_id, 'username': u.username, 'body': c.body, 'posted': c.posted}
                                   ORDER BY c.comment_id) AS comments
           FROM comments c LEFT JOIN users u USING (user_id) GROUP BY c.movie_id)
SELECT m.movie_id, m.title, floor(s.avg_rating * 100 + 0.5) / 100 AS avg_rating, p.poster_url, coalesce(l.comments, []) AS comments
FROM movies m LEFT JOIN stats s ON s.movie_id = m.movie_id LEFT JOIN posters p ON p.movie_id = m.movie_id
LEFT JOIN listed l ON l.movie_id = m.movie_id"""

USER_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', seen) AS DATE) AS month FROM (
    SELECT user_id, rated_at AS seen FROM ratings UNION ALL SELECT user_id, tagged_at FROM tags
    UNION ALL SELECT user_id, called_at FROM api_calls UNION ALL SELECT user_id, {_posted('posted')} FROM comments)
  WHERE user_id IS NOT NULL AND seen IS NOT NULL),
cohorts AS (SELECT user_id, min(month) AS cohort_month FROM active GROUP BY user_id),
sizes AS (SELECT cohort_month, count(*) AS n_users FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, n_users, count(*) AS n_active,
       count(*) / n_users AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, n_users"""

RECOMMENDATION_REASONS_SQL = "WITH" + PROFILES + f""",
picks AS ({RECOMMEND_BY_TAG_SQL}),
pairs AS (
  SELECT p.user_id, p.rank, p.movie_id, c.movie_id AS because_id, c.rating AS because_rating,
         list_cosine_similarity(a.vector, b.vector) AS similarity
  FROM picks p JOIN cur c ON c.user_id = p.user_id JOIN cand a ON a.movie_id = p.movie_id JOIN cand b ON b.movie_id = c.movie_id),
likest AS (SELECT *, max(similarity) OVER (PARTITION BY user_id, rank) AS highest FROM pairs)
SELECT n.user_id, n.rank, n.movie_id, because_id, m.title AS because_title, because_rating, similarity
FROM (SELECT *, row_number() OVER (PARTITION BY user_id, rank ORDER BY because_id) AS nth FROM likest WHERE similarity >= highest - 1e-9) n
LEFT JOIN movies m ON m.movie_id = because_id
WHERE nth = 1"""
