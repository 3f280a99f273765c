"""Recommendation jobs over a folder of raw tables, using the stand-in model as a known model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingforge.operators import model as mdl
from ratingforge.operators import recommend as rec
from ratingforge.operators import warehouse as wh
from ratingforge.plans.modelsql import scored_pairs, stand_in_ctes
from ratingforge.plans.sql import (CATALOGUE_AS_WRITTEN_CTE, CATALOGUE_CTE, VALID_CTE,
                                   VALIDATED_CTE, with_ctes)
from ratingforge.plans.training import stand_in
from ratingforge.sources.tables import RawTables
from ratingforge.streaming.events import decode_rating_events, split_valid, validate_rating_events

# Image host prefix that poster paths are appended to.
POSTER_PREFIX = "https://image.tmdb.org/t/p/w500"


def _model_ctes() -> str:
    return with_ctes(CATALOGUE_CTE, VALID_CTE) + stand_in_ctes("valid")


def _ranked_sql(pairs_cte: str, n: int, cols: str = "user_id, pos, movie_id, predicted_rating") -> str:
    return f""",
{pairs_cte},
sc AS ({scored_pairs('pairs')}),
rk AS (SELECT user_id, movie_id, round(score, 2) AS predicted_rating,
              CAST(row_number() OVER (PARTITION BY user_id
                                      ORDER BY round(score, 2) DESC, movie_id) AS INTEGER) AS pos
       FROM sc)
SELECT {cols} FROM rk WHERE pos <= {n}"""


def top_n_recommendations(spark: SparkSession, folder: str, n: int = 10,
                          candidate_limit: int = 500) -> DataFrame:
    """Top-N of every known user among the first 500 catalogue movies the model knows."""
    t = RawTables(spark, folder)
    model, _ = stand_in(spark, folder)
    cands = rec.known_items(model, wh.catalogue_ids(t.movies_raw).orderBy("movie_id")
                            .limit(candidate_limit))
    return rec.top_n(model, model.users.select("user_id"), cands, n)


TOP_N_RECOMMENDATIONS_SQL = _model_ctes() + _ranked_sql(
    """cands AS (SELECT movie_id FROM (SELECT DISTINCT movie_id FROM movies_raw
                               ORDER BY movie_id LIMIT 500)
          WHERE movie_id IN (SELECT movie_id FROM valid)),
pairs AS (SELECT u.user_id, c.movie_id FROM (SELECT DISTINCT user_id FROM valid) u, cands c)""", 10)


def batch_recommendations(spark: SparkSession, folder: str, n: int = 10, genre: str = "Comedy",
                          candidate_limit: int = 500) -> DataFrame:
    """Recommendations with title and genres for the users of the tags file, within a genre."""
    t = RawTables(spark, folder)
    model, _ = stand_in(spark, folder)
    return rec.recommend(model, t.tags_raw.select("user_id"), wh.catalogue(t.movies_raw), n,
                         genre, candidate_limit)


BATCH_RECOMMENDATIONS_SQL = _model_ctes() + _ranked_sql(
    """cands AS (SELECT movie_id FROM (SELECT movie_id FROM cat
                               WHERE contains(lower(genres), 'comedy')
                               ORDER BY movie_id LIMIT 500)
          WHERE movie_id IN (SELECT movie_id FROM valid)),
pairs AS (SELECT u.user_id, c.movie_id
          FROM (SELECT DISTINCT user_id FROM tags_raw
                WHERE user_id IN (SELECT user_id FROM valid)) u, cands c)""", 10).replace(
    "SELECT user_id, pos, movie_id, predicted_rating FROM rk WHERE pos <= 10",
    "SELECT rk.user_id, pos, rk.movie_id, c.title, c.genres, predicted_rating,\n"
    "       CAST(count(*) OVER (PARTITION BY rk.user_id) AS INTEGER) AS n_recommendations\n"
    "FROM rk JOIN cat c USING (movie_id) WHERE pos <= 10")


def recommend_unseen(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Whole-catalogue top-N for every known user, leaving out movies the user rated."""
    t = RawTables(spark, folder)
    valid = wh.valid_ratings(t.ratings_raw, t.movies_raw)
    model = mdl.stand_in_model(valid)
    cands = rec.known_items(model, wh.catalogue_ids(t.movies_raw))
    rated = valid.groupBy("user_id").agg(F.collect_list("movie_id").alias("rated"))
    return rec.top_n(model, rated, cands, n, exclude_col="rated")


RECOMMEND_UNSEEN_SQL = _model_ctes() + _ranked_sql(
    """cands AS (SELECT DISTINCT movie_id FROM movies_raw
          WHERE movie_id IN (SELECT movie_id FROM valid)),
pairs AS (SELECT u.user_id, c.movie_id FROM (SELECT DISTINCT user_id FROM valid) u, cands c
          WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.user_id = u.user_id
                            AND v.movie_id = c.movie_id))""", 10)


def accepted_events(spark: SparkSession, folder: str) -> DataFrame:
    """Rating messages that decode and pass validation."""
    t = RawTables(spark, folder)
    accepted, _ = split_valid(validate_rating_events(decode_rating_events(t.rating_events)))
    return accepted


def top_n_with_fallback(spark: SparkSession, folder: str, n: int = 10,
                        pattern: str = "Comedy") -> DataFrame:
    """Top-N for the users of accepted events, newcomers included, over the catalogue
    movies whose genres match a case-sensitive pattern; unknown sides score bias-only."""
    t = RawTables(spark, folder)
    model, _ = stand_in(spark, folder)
    cat = wh.catalogue(t.movies_raw, fill_genres=False)
    cands = cat.where(F.coalesce(F.col("genres").rlike(pattern), F.lit(False))).select("movie_id")
    users = accepted_events(spark, folder).select("user_id").distinct()
    return rec.top_n(model, users, cands, n)


def predict_with_title(spark: SparkSession, folder: str) -> DataFrame:
    """Served predictions with the catalogue title for the pairs of accepted events."""
    t = RawTables(spark, folder)
    model, _ = stand_in(spark, folder)
    pairs = accepted_events(spark, folder).select("user_id", "movie_id").distinct()
    pred = mdl.predict_ratings(model, pairs)
    return pred.join(wh.catalogue(t.movies_raw).select("movie_id", "title"), "movie_id", "left") \
        .select("user_id", "movie_id", "title", "predicted_rating")


def proxy_user(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in user per preference profile, chosen by its first genre."""
    t = RawTables(spark, folder)
    return rec.proxy_user(t.profiles, t.genre_proxy)


PROXY_USER_SQL = """
SELECT p.profile_id, coalesce(g.user_id, (SELECT user_id FROM genre_proxy WHERE genre = 'Drama'))
       AS proxy_user_id
FROM profiles p LEFT JOIN genre_proxy g ON g.genre = p.genres[1]"""


def multi_genre_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Per profile: 15 recommendations for each of its first three genres, merged."""
    t = RawTables(spark, folder)
    model, _ = stand_in(spark, folder)
    return rec.multi_genre_candidates(model, t.profiles, t.genre_proxy, wh.catalogue(t.movies_raw))


def filter_era(spark: SparkSession, folder: str) -> DataFrame:
    """Era flags of every catalogue title."""
    return rec.era_flags(wh.catalogue(RawTables(spark, folder).movies_raw))


FILTER_ERA_SQL = with_ctes(CATALOGUE_CTE) + f"""
SELECT movie_id, regexp_matches(title, '{rec.era_pattern("classic")}') AS classic,
       regexp_matches(title, '{rec.era_pattern("nineties")}') AS nineties,
       regexp_matches(title, '{rec.era_pattern("recent")}') AS recent
FROM cat"""


def mood_rerank(spark: SparkSession, folder: str) -> DataFrame:
    """Profile candidates reordered by the mood boost."""
    t = RawTables(spark, folder)
    cands = multi_genre_candidates(spark, folder)
    return rec.mood_rerank(cands, t.profiles).select(
        "profile_id", "pos", "movie_id", "predicted_rating", "sort_key")


def profile_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve cold-start recommendations per preference profile."""
    t = RawTables(spark, folder)
    model, _ = stand_in(spark, folder)
    return rec.recommend_for_profiles(model, t.profiles, t.genre_proxy, wh.catalogue(t.movies_raw))


def enrich_movies(spark: SparkSession, folder: str, poster_prefix: str = POSTER_PREFIX) -> DataFrame:
    """External metadata and a poster link for every catalogue movie."""
    t = RawTables(spark, folder)
    return rec.enrich_movies(wh.catalogue(t.movies_raw), t.links_raw, t.movie_metadata,
                             poster_prefix)


TOP_N_WITH_FALLBACK_SQL = with_ctes(CATALOGUE_AS_WRITTEN_CTE, VALID_CTE, VALIDATED_CTE) \
    + stand_in_ctes("valid") + _ranked_sql(
        """cands AS (SELECT movie_id FROM cat_raw WHERE regexp_matches(genres, 'Comedy')),
pairs AS (SELECT u.user_id, c.movie_id FROM (SELECT DISTINCT user_id FROM accepted) u, cands c)""", 10)

PREDICT_WITH_TITLE_SQL = with_ctes(CATALOGUE_CTE, VALID_CTE, VALIDATED_CTE) \
    + stand_in_ctes("valid") + f""",
pairs AS (SELECT DISTINCT user_id, movie_id FROM accepted)
SELECT s.user_id, s.movie_id, c.title,
       CASE WHEN user_known AND item_known THEN round(score, 2) ELSE 3.0 END AS predicted_rating
FROM ({scored_pairs('pairs')}) s LEFT JOIN cat c ON c.movie_id = s.movie_id"""

# Per-profile candidate lists: 15 per (proxy user, genre) among the genre's 500 smallest
# catalogue ids the model knows, merged in genre order, first occurrence kept, rated removed.
_PROFILE_CTES = with_ctes(CATALOGUE_CTE, VALID_CTE) + stand_in_ctes("valid") + """,
proxies AS (""" + PROXY_USER_SQL + """),
chosen AS (SELECT profile_id,
                  CASE WHEN len(genres) > 0 THEN genres[1:3] ELSE ['Drama'] END AS gs
           FROM profiles),
wanted AS (SELECT c.profile_id, u.gpos, u.genre, p.proxy_user_id AS user_id
           FROM (SELECT profile_id, unnest(gs) AS genre, generate_subscripts(gs, 1) AS gpos
                 FROM chosen) u
           JOIN chosen c USING (profile_id) JOIN proxies p USING (profile_id)),
gpairs AS (SELECT DISTINCT user_id, genre FROM wanted
           WHERE user_id IN (SELECT user_id FROM valid)),
gcands AS (SELECT genre, movie_id FROM (
             SELECT g.genre, c.movie_id,
                    row_number() OVER (PARTITION BY g.genre ORDER BY c.movie_id) AS rn
             FROM (SELECT DISTINCT genre FROM gpairs) g
             JOIN cat c ON contains(lower(c.genres), lower(g.genre)))
           WHERE rn <= 500 AND movie_id IN (SELECT movie_id FROM valid)),
pairs AS (SELECT p.user_id, p.genre, c.movie_id FROM gpairs p JOIN gcands c USING (genre)),
sc AS (""" + scored_pairs("pairs") + """),
lists AS (SELECT * FROM (
            SELECT user_id, genre, movie_id, round(score, 2) AS predicted_rating,
                   row_number() OVER (PARTITION BY user_id, genre
                                      ORDER BY round(score, 2) DESC, movie_id) AS pos
            FROM sc) WHERE pos <= 15),
merged AS (SELECT * FROM (
             SELECT w.profile_id, l.movie_id, l.predicted_rating, w.gpos, l.pos,
                    row_number() OVER (PARTITION BY w.profile_id, l.movie_id
                                       ORDER BY w.gpos, l.pos) AS k
             FROM wanted w JOIN lists l USING (user_id, genre)) WHERE k = 1),
rated AS (SELECT profile_id, unnest(rated).movie_id AS movie_id FROM profiles),
mgc AS (SELECT m.profile_id,
               CAST(row_number() OVER (PARTITION BY m.profile_id ORDER BY m.gpos, m.pos) AS INTEGER)
                 AS seq,
               m.movie_id, c.title, c.genres, m.predicted_rating
        FROM merged m JOIN cat c USING (movie_id)
        WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.profile_id = m.profile_id
                          AND r.movie_id = m.movie_id)),
boosted AS (
  SELECT g.*, p.mood, p.era,
         g.predicted_rating + CASE
           WHEN p.mood = 'fun' AND (contains(g.genres, 'Comedy') OR contains(g.genres, 'Animation'))
             THEN 0.3
           WHEN p.mood = 'intense' AND (contains(g.genres, 'Thriller') OR contains(g.genres, 'Action'))
             THEN 0.3
           WHEN p.mood = 'touching' AND (contains(g.genres, 'Drama') OR contains(g.genres, 'Romance'))
             THEN 0.3
           WHEN p.mood = 'scary' AND (contains(g.genres, 'Horror') OR contains(g.genres, 'Mystery'))
             THEN 0.3
           ELSE 0.0 END AS sort_key
  FROM mgc g JOIN profiles p USING (profile_id))"""

MULTI_GENRE_CANDIDATES_SQL = _PROFILE_CTES + """
SELECT profile_id, seq, movie_id, title, genres, predicted_rating FROM mgc"""

MOOD_RERANK_SQL = _PROFILE_CTES + """
SELECT profile_id,
       CAST(row_number() OVER (PARTITION BY profile_id ORDER BY sort_key DESC, seq) AS INTEGER) AS pos,
       movie_id, predicted_rating, sort_key
FROM boosted"""

PROFILE_RECOMMENDATIONS_SQL = _PROFILE_CTES + f""",
kept AS (SELECT b.* FROM boosted b JOIN profiles p USING (profile_id)
         WHERE (len(p.genres) > 0 OR len(p.rated) > 0)
           AND CASE b.era
                 WHEN 'classic' THEN regexp_matches(b.title, '{rec.era_pattern("classic")}')
                 WHEN 'nineties' THEN regexp_matches(b.title, '{rec.era_pattern("nineties")}')
                 WHEN 'recent' THEN regexp_matches(b.title, '{rec.era_pattern("recent")}')
                 ELSE true END)
SELECT * FROM (
  SELECT profile_id,
         CAST(row_number() OVER (PARTITION BY profile_id ORDER BY sort_key DESC, seq) AS INTEGER)
           AS pos,
         movie_id, title, genres, predicted_rating
  FROM kept) WHERE pos <= 12"""

ENRICH_MOVIES_SQL = with_ctes(CATALOGUE_CTE) + f""",
m AS (SELECT movie_id,
             CASE WHEN contains(title, '(')
                  THEN regexp_replace(regexp_extract(title, '(?s)^(.*)\\(', 1), '^\\s+|\\s+$', '', 'g')
                  ELSE title END AS ct,
             nullif(regexp_extract(title, '\\(([0-9]{{4}})\\)', 1), '') AS yr
      FROM cat),
det AS (SELECT * FROM (
          SELECT m.movie_id, md.tmdb_id, md.overview, md.vote_average, md.release_date,
                 row_number() OVER (PARTITION BY m.movie_id ORDER BY md.tmdb_id) AS rn
          FROM m JOIN movie_metadata md ON md.title = m.ct
          WHERE m.yr IS NULL OR starts_with(md.release_date, m.yr)) WHERE rn = 1),
by_imdb AS (SELECT * FROM (
              SELECT imdb_id, poster_path, row_number() OVER (PARTITION BY imdb_id ORDER BY tmdb_id) AS rn
              FROM movie_metadata WHERE imdb_id IS NOT NULL) WHERE rn = 1),
poster AS (SELECT l.movie_id, l.imdb_id, coalesce(t.poster_path, i.poster_path) AS path
           FROM links_raw l
           LEFT JOIN movie_metadata t ON t.tmdb_id = l.tmdb_id
           LEFT JOIN by_imdb i ON i.imdb_id = 'tt' || l.imdb_id)
SELECT c.movie_id, d.tmdb_id, p.imdb_id,
       CASE WHEN p.path IS NOT NULL THEN '{POSTER_PREFIX}' || p.path END AS poster_url,
       d.overview, d.vote_average, d.release_date
FROM cat c LEFT JOIN det d USING (movie_id) LEFT JOIN poster p USING (movie_id)"""
