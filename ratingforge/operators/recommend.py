"""Top-N recommendation for whole tables of users and preference profiles.

Scoring every user against every candidate is the core cost. Candidates are
bounded (a limit, a genre list, or the catalogue), so their factors are
broadcast as a matrix after a size check, and each task scores a block of
users with NumPy. Candidates that cannot reach a user's best n are not scored
for that user. A task emits, per user, only what can be in the top n after
rounding to 2 decimals, and Spark does the exact rounding and final per-user
ranking. No user-by-movie pair table is ever materialised.

The arithmetic repeats the Column expression of ``model.score_pairs``
operation by operation, so both paths give the same doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratingforge.functions.columns import SCALE_MAX, SCALE_MIN, clean_title, release_year
from ratingforge.operators.common import broadcast_if_small
from ratingforge.operators.model import FactorModel

# Candidates x (rank + 2) doubles allowed in one broadcast; beyond it the
# candidates are scored in several broadcast blocks.
MAX_BROADCAST_CELLS = 20_000_000
# Score cells computed at once inside a task (bounds task memory).
CELLS_PER_CHUNK = 2_000_000
# Users that are scored together.
USERS_PER_CHUNK = 2_000
# Any raw score that can round (half-up, 2 dp) to at least the n-th best.
ROUNDING_MARGIN = 0.0101
# Bound on distinct genres of preference forms (a form offers a fixed list).
MAX_GENRES = 10_000

_CANDIDATE_OUT = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("group", T.StringType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _candidate_arrays(model: FactorModel, candidates: DataFrame, group_col: str | None):
    """Collect (group -> sorted movie ids, biases, factor matrix) after a size check.

    Returns None when the candidates exceed ``MAX_BROADCAST_CELLS``.
    """
    import numpy as np

    items = model.items.select("movie_id", F.col("bias").alias("_bi"), F.col("factors").alias("_q"))
    group = (F.col(group_col) if group_col else F.lit("")).alias("_g")
    cand = candidates.select("movie_id", group).distinct().join(items, "movie_id", "left")
    if cand.count() * (model.rank + 2) > MAX_BROADCAST_CELLS:
        return None
    pdf = cand.toPandas()
    out = {}
    for key, part in pdf.groupby("_g", sort=False):
        part = part.sort_values("movie_id")
        q = np.zeros((len(part), model.rank), dtype=np.float64)
        for j, f in enumerate(part["_q"]):
            if f is not None and len(f):
                q[j, :] = f
        out[key] = (part["movie_id"].to_numpy(dtype=np.int64),
                    part["_bi"].fillna(0.0).to_numpy(dtype=np.float64), q)
    return out


def _first_after_rounding(users, ids, scores, n: int):
    """Marks what can be among the first ``n`` of its user by score to 2 decimals and then id.

    A score next to the border between two decimals counts as either of them.
    """
    import numpy as np

    least, most = (np.floor(scores * 100 + 0.5 + off) for off in (-1e-6, 1e-6))
    order = np.lexsort((ids, -least, users))
    first = np.searchsorted(users[order], users)
    last = np.minimum(first + n - 1, len(users) - 1)
    nth = order[last]
    fewer = users[nth] != users
    return fewer | (most > least[nth]) | (most == least[nth]) & (ids <= ids[nth])


class _ByReach:
    """Columns in the order of the most that they can add to a score, for factors up to a given length.

    The lengths are rounded up to few values, and the order for each is kept: sorting all
    columns would take longer than scoring the few that a block of users needs.
    """

    def __init__(self, bias, q):
        import numpy as np

        self.bias, self.lengths, self.orders = bias, np.sqrt((q * q).sum(1)), {}

    def order(self, p):
        """(columns, falling negative reach, place of each column) that hold for all rows of ``p``."""
        import numpy as np

        longest = np.sqrt((p * p).sum(1).max())
        step = int(np.ceil(np.log2(longest) * 4)) if longest > 0 else None
        if step not in self.orders:
            reach = self.bias + (0.0 if step is None else 2.0 ** (step / 4)) * self.lengths + 1e-9
            columns = np.argsort(-reach, kind="stable")
            place = np.empty(len(columns), np.int64)
            place[columns] = np.arange(len(columns))
            self.orders[step] = columns, -reach[columns], place
        return self.orders[step]


def _reachable(base, p, bias, q, n: int, own_row, own_column, by_reach: _ByReach | None = None):
    """(rows, columns) of all scores within ``ROUNDING_MARGIN`` of the n-th best of their row.

    The score of row and column is base + bias + p . q, clipped to the scale, and those of
    ``own_row`` and ``own_column`` are left out. Columns come in the order of the most that they
    can add for any row, and a row is done when no later one can reach its n best. Rows with n
    scores at the top of the scale need of these only the first n: if very many columns can
    reach the top, they go through the columns from the first one on instead.
    """
    import numpy as np

    total = len(bias)
    ordered, falling, place = (by_reach or _ByReach(bias, q)).order(p)
    best, by_id, found = np.full((len(base), n), -np.inf), np.zeros(len(base), bool), []

    def scores(rows, columns, own_place, at):
        s = np.clip((base[rows, None] + bias[columns]) + p[rows] @ q[columns].T, SCALE_MIN, SCALE_MAX)
        index = np.full(len(base), -1)
        index[rows] = np.arange(len(rows))
        own = (own_place >= at) & (own_place < at + len(columns)) & (index[own_row] >= 0)
        s[index[own_row[own]], own_place[own] - at] = -np.inf
        return s

    rows, at = np.arange(len(base)), 0
    while len(rows) and at < total:
        columns = ordered[at:at + max(1, CELLS_PER_CHUNK // len(rows))]
        s = scores(rows, columns, place[own_column], at)
        better = np.flatnonzero((s > best[rows].min(axis=1)[:, None]).any(axis=1))
        merged = np.concatenate([best[rows[better]], s[better]], axis=1)
        best[rows[better]] = np.partition(merged, -n, axis=1)[:, -n:]
        nth = best[rows].min(axis=1)
        row, column = np.nonzero((s >= (nth - ROUNDING_MARGIN)[:, None]) & (s > -np.inf))
        found.append((rows[row], columns[column], s[row, column]))
        at += len(columns)
        if at < total:
            reaching = np.searchsorted(falling, base[rows] - SCALE_MAX + ROUNDING_MARGIN, side="right").astype(float)
            by_id[rows] = (nth == SCALE_MAX) & (reaching > at) & (reaching ** 2 > 10.0 * n * total)
            open_ = np.clip(base[rows] - falling[at], SCALE_MIN, SCALE_MAX) >= nth - ROUNDING_MARGIN
            rows = rows[open_ & ~by_id[rows]]
    row, column, score = map(np.concatenate, zip(*found))
    kept = (score >= best[row].min(axis=1) - ROUNDING_MARGIN) & ~by_id[row]
    found = [(row[kept], column[kept])]

    rows, at, tops = np.flatnonzero(by_id), 0, np.zeros(len(base), np.int64)
    while len(rows) and at < total:
        columns = np.arange(at, min(total, at + max(1, CELLS_PER_CHUNK // len(rows))))
        s = scores(rows, columns, own_column, at)
        before = tops[rows, None] + np.cumsum(s == SCALE_MAX, axis=1)
        row, column = np.nonzero((s >= SCALE_MAX - ROUNDING_MARGIN) & (before - (s == SCALE_MAX) < n))
        found.append((rows[row], columns[column]))
        tops[rows] = before[:, -1]
        rows, at = rows[before[:, -1] < n], at + len(columns)
    return tuple(map(np.concatenate, zip(*found)))


def _kernel(mu: float, rank: int, n: int, bc):
    import numpy as np
    import pandas as pd

    def run(batches):
        orders = {}
        for pdf in batches:
            for key, part in pdf.groupby("group", sort=False):
                if key not in bc.value or not len(bc.value[key][0]):
                    continue
                ids, bi, q = bc.value[key]
                by_reach = orders[key] = orders.get(key) or _ByReach(bi, q)
                for start in range(0, len(part), USERS_PER_CHUNK):
                    blk = part.iloc[start:start + USERS_PER_CHUNK]
                    base = mu + blk["bias"].fillna(0.0).to_numpy(dtype=np.float64)
                    p = np.zeros((len(blk), rank), dtype=np.float64)
                    for r, f in enumerate(blk["factors"]):
                        if f is not None and len(f):
                            p[r, :] = f
                    own_row = own = np.empty(0, np.int64)
                    if "exclude" in blk:
                        lists = [np.empty(0, np.int64) if ex is None else np.asarray(ex, dtype=np.int64) for ex in blk["exclude"]]
                        own_row, own = np.repeat(np.arange(len(blk)), [len(ex) for ex in lists]), np.concatenate(lists)
                    at = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
                    listed = ids[at] == own
                    rows, cols = _reachable(base, p, bi, q, n, own_row[listed], at[listed], by_reach)
                    # The few left are summed in the order of ``dot``, as rounding depends on it.
                    d = p[rows, 0] * q[cols, 0] if rank else 0.0
                    for k in range(1, rank):
                        d += p[rows, k] * q[cols, k]
                    exact = np.clip(base[rows] + bi[cols] + d, SCALE_MIN, SCALE_MAX)
                    first = _first_after_rounding(rows, ids[cols], exact, n)
                    yield pd.DataFrame({"user_id": blk["user_id"].to_numpy(dtype=np.int64)[rows[first]], "group": key,
                                        "movie_id": ids[cols[first]], "score": exact[first]})
    return run


def _shortlist(model: FactorModel, users: DataFrame, candidates: DataFrame, n: int,
               group_col: str | None, exclude_col: str | None, depth: int = 0) -> DataFrame:
    """(user_id, group, movie_id, score) rows holding every user's possible top n."""
    spark = users.sparkSession
    sets = _candidate_arrays(model, candidates, group_col)
    if sets is None:
        # Too many candidates for one broadcast: score them in hash blocks (salted by
        # depth, so an oversized block splits differently) and merge the shortlists.
        n_cells = candidates.count() * (model.rank + 2)
        n_blocks = -(-n_cells // MAX_BROADCAST_CELLS)
        salt = F.lit(f"candidate-block-{depth}")
        blocks = [_shortlist(model, users,
                             candidates.where(F.pmod(F.xxhash64(salt, "movie_id"),
                                                     F.lit(n_blocks)) == b),
                             n, group_col, exclude_col, depth + 1)
                  for b in range(n_blocks)]
        out = blocks[0]
        for block in blocks[1:]:
            out = out.unionByName(block)
        return out
    u = model.users.select("user_id", "bias", "factors")
    cols = [F.col("user_id"), (F.col(group_col) if group_col else F.lit("")).alias("group")]
    if exclude_col:
        cols.append(F.col(exclude_col).alias("exclude"))
    rows = users.select(*cols).join(u, "user_id", "left")
    # Scoring cost grows with users x candidates, not with the bytes of the user
    # rows, so the rows are spread over every core explicitly (a fixed-count
    # repartition is not coalesced by adaptive execution). By user_id alone they are
    # dealt already after the join, and Spark would leave the repartition out.
    # A few parts per core, as each one has to sort the candidates.
    n_parts = 4 * spark.sparkContext.defaultParallelism
    rows = rows.repartition(n_parts, F.xxhash64("user_id"))
    bc = spark.sparkContext.broadcast(sets)
    return rows.mapInPandas(_kernel(model.mu, model.rank, n, bc), _CANDIDATE_OUT)


def rank_shortlist(shortlist: DataFrame, n: int, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Per key, order by the score rounded half-up to 2 dp (descending), then movie_id;
    keep the first n with pos 1..n. Planned as a group limit."""
    w = Window.partitionBy(*keys).orderBy(F.col("predicted_rating").desc(), F.col("movie_id"))
    return (shortlist.withColumn("predicted_rating", F.round("score", 2))
            .withColumn("pos", F.row_number().over(w))
            .where(F.col("pos") <= n))


def top_n(model: FactorModel, users: DataFrame, candidates: DataFrame, n: int = 10,
          exclude_col: str | None = None) -> DataFrame:
    """Top ``n`` candidates per user by rounded score, ties by movie_id.

    ``users`` holds user_id (and, with ``exclude_col``, an array of movie ids to
    leave out for that user). Unknown users and candidates score with zero terms;
    callers filter them as their rules require.
    Columns: user_id, pos, movie_id, predicted_rating.
    """
    short = _shortlist(model, users, candidates, n, None, exclude_col)
    return rank_shortlist(short, n).select("user_id", "pos", "movie_id", "predicted_rating")


def top_n_by_group(model: FactorModel, users: DataFrame, candidates: DataFrame, n: int,
                   group_col: str, exclude_col: str | None = None) -> DataFrame:
    """Top ``n`` per (user, group) where each group has its own candidate list.

    ``users`` and ``candidates`` both carry ``group_col``; ``exclude_col`` as for ``top_n``.
    """
    short = _shortlist(model, users, candidates, n, group_col, exclude_col)
    return rank_shortlist(short, n, ("user_id", "group")) \
        .select("user_id", F.col("group").alias(group_col), "pos", "movie_id", "predicted_rating")


def known_users(model: FactorModel, users: DataFrame) -> DataFrame:
    return users.join(model.users.select("user_id"), "user_id", "left_semi")


def known_items(model: FactorModel, items: DataFrame) -> DataFrame:
    return items.join(model.items.select("movie_id"), "movie_id", "left_semi")


def genre_candidates(cat: DataFrame, genre: str | None, limit: int | None = 500) -> DataFrame:
    """Catalogue movies whose genres contain ``genre`` ignoring case (all when None),
    the ``limit`` smallest movie ids (all when None)."""
    hits = cat if not genre else cat.where(F.lower("genres").contains(genre.lower()))
    hits = hits.select("movie_id")
    return hits.orderBy("movie_id").limit(limit) if limit is not None else hits


def recommend(model: FactorModel, users: DataFrame, cat: DataFrame, n: int = 10,
              genre: str | None = None, candidate_limit: int | None = 500,
              exclude_rated: DataFrame | None = None) -> DataFrame:
    """Recommendations with title and genres for a table of users.

    Candidates are the ``candidate_limit`` smallest catalogue ids (within
    ``genre`` when given) that the model knows; unknown users get no rows.
    ``exclude_rated`` (user_id, movie_id) removes movies a user already rated.
    Adds n_recommendations, the number of rows of the user.
    """
    if not 1 <= n <= 100:
        raise ValueError("n must be within 1..100")
    cands = known_items(model, genre_candidates(cat, genre, candidate_limit))
    people = known_users(model, users.select("user_id").distinct())
    exclude_col = None
    if exclude_rated is not None:
        rated = exclude_rated.groupBy("user_id").agg(F.collect_list("movie_id").alias("_rated"))
        people = people.join(rated, "user_id", "left")
        exclude_col = "_rated"
    recs = top_n(model, people, cands, n, exclude_col)
    w = Window.partitionBy("user_id")
    return (recs.join(cat.select("movie_id", "title", "genres"), "movie_id")
            .withColumn("n_recommendations", F.count(F.lit(1)).over(w).cast("int"))
            .select("user_id", "pos", "movie_id", "title", "genres", "predicted_rating",
                    "n_recommendations"))


def proxy_user(profiles: DataFrame, genre_proxy: DataFrame, default_genre: str = "Drama") -> DataFrame:
    """Stand-in user per profile from its first chosen genre (exact match), else the
    default genre's user. The genre table is a small fixed lookup, broadcast."""
    default = genre_proxy.where(F.col("genre") == default_genre).select("user_id").first()
    default_user = default[0] if default else None
    lookup = broadcast_if_small(genre_proxy.select(F.col("genre").alias("_g"),
                                                   F.col("user_id").alias("_proxy")), MAX_GENRES)
    first = profiles.select("profile_id", F.get(F.col("genres"), 0).alias("_g"))
    return first.join(lookup, "_g", "left").select(
        "profile_id", F.coalesce("_proxy", F.lit(default_user)).cast("bigint").alias("proxy_user_id"))


def multi_genre_candidates(model: FactorModel, profiles: DataFrame, genre_proxy: DataFrame,
                           cat: DataFrame, per_genre: int = 15, max_genres: int = 3,
                           candidate_limit: int = 500, default_genre: str = "Drama") -> DataFrame:
    """Per profile: the top ``per_genre`` of its proxy user for each of its first
    ``max_genres`` genres (default genre when none), concatenated in genre order,
    first occurrences kept, the profile's rated movies removed; seq 1.. in that order.

    Each distinct (proxy user, genre) list is computed once and shared by every
    profile that needs it; a genre's candidates are at most ``candidate_limit``.
    """
    proxies = proxy_user(profiles, genre_proxy, default_genre)
    chosen = profiles.select(
        "profile_id",
        F.when(F.size("genres") > 0, F.slice("genres", 1, max_genres))
        .otherwise(F.array(F.lit(default_genre))).alias("_gs"))
    wanted = (chosen.select("profile_id", F.posexplode("_gs").alias("gpos", "genre"))
              .join(proxies, "profile_id")
              .withColumnRenamed("proxy_user_id", "user_id"))
    pairs = wanted.select("user_id", "genre").distinct()
    pairs = known_users(model, pairs)
    genres = pairs.select("genre").distinct()
    # Candidates per genre: the smallest catalogue ids whose genres contain it. The
    # substring test compares distinct form genres with distinct genre strings only.
    gw = Window.partitionBy("genre").orderBy("movie_id")
    strings = cat.select("genres").distinct()
    matches = genres.join(strings, F.lower(strings["genres"]).contains(F.lower(genres["genre"])))
    cands = (matches.join(cat.select("movie_id", "genres"), "genres")
             .select("genre", "movie_id")
             .withColumn("_r", F.row_number().over(gw)).where(F.col("_r") <= candidate_limit)
             .drop("_r"))
    cands = known_items(model, cands)
    lists = top_n_by_group(model, pairs, cands, per_genre, "genre")
    merged = wanted.join(lists, ["user_id", "genre"]) \
        .groupBy("profile_id", "movie_id") \
        .agg(F.min(F.struct("gpos", "pos", "predicted_rating")).alias("first"))
    rated = profiles.select("profile_id", F.explode("rated").alias("r")) \
        .select("profile_id", F.col("r.movie_id").alias("movie_id"))
    kept = merged.join(rated, ["profile_id", "movie_id"], "left_anti")
    w = Window.partitionBy("profile_id").orderBy(F.col("first.gpos"), F.col("first.pos"))
    return (kept.withColumn("seq", F.row_number().over(w))
            .join(cat.select("movie_id", "title", "genres"), "movie_id")
            .select("profile_id", "seq", "movie_id", "title", "genres",
                    F.col("first.predicted_rating").alias("predicted_rating")))


# Title substrings of each era: any year from the first to the last, inclusive.
ERA_YEARS = {"classic": (1900, 1989), "nineties": (1990, 2000), "recent": (2010, 2029)}


def era_pattern(era: str) -> str:
    first, last = ERA_YEARS[era]
    return "|".join(str(y) for y in range(first, last + 1))


def era_flags(cat: DataFrame, by_release_year: bool = False) -> DataFrame:
    """Per movie, whether its title contains any year string of each era (plain substring).

    ``by_release_year`` tests the year in brackets instead, so that a number which is
    part of the name does not count; a title without one is in no era.
    """
    if by_release_year:
        year = release_year("title")
        return cat.select("movie_id", *[F.coalesce(year.between(*years), F.lit(False)).alias(e)
                                        for e, years in ERA_YEARS.items()])
    return cat.select("movie_id", *[F.col("title").rlike(era_pattern(e)).alias(e)
                                    for e in ERA_YEARS])


# Genres that a mood favours, as case-sensitive substrings of the genres text.
MOOD_GENRES = {
    "fun": ("Comedy", "Animation"),
    "intense": ("Thriller", "Action"),
    "touching": ("Drama", "Romance"),
    "scary": ("Horror", "Mystery"),
}
MOOD_BOOST = 0.3


def mood_boost(genres: Column, mood: Column) -> Column:
    """0.3 when the genres text contains a genre of the mood, else 0."""
    hit = F.lit(False)
    for name, gs in MOOD_GENRES.items():
        matches = reduce_or([genres.contains(g) for g in gs])
        hit = hit | (mood == F.lit(name)) & F.coalesce(matches, F.lit(False))
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(MOOD_BOOST)).otherwise(F.lit(0.0))


def reduce_or(cols: list[Column]) -> Column:
    out = cols[0]
    for c in cols[1:]:
        out = out | c
    return out


def mood_rerank(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Order each profile's candidates by predicted_rating plus the mood boost
    (descending), ties by seq; predicted_rating itself is unchanged."""
    j = candidates.join(profiles.select("profile_id", "mood"), "profile_id")
    j = j.withColumn("sort_key", F.col("predicted_rating") + mood_boost(F.col("genres"), F.col("mood")))
    w = Window.partitionBy("profile_id").orderBy(F.col("sort_key").desc(), F.col("seq"))
    return j.withColumn("pos", F.row_number().over(w))


def recommend_for_profiles(model: FactorModel, profiles: DataFrame, genre_proxy: DataFrame,
                           cat: DataFrame, n: int = 12, by_release_year: bool = False) -> DataFrame:
    """Cold-start recommendations: proxy user, per-genre candidates, era filter (see
    ``era_flags``), mood boost, first ``n``. Profiles with neither a genre nor a rated movie get nothing."""
    active = profiles.where((F.size("genres") > 0) | (F.size("rated") > 0))
    cands = multi_genre_candidates(model, active, genre_proxy, cat)
    flags = era_flags(cat, by_release_year)
    with_era = cands.join(flags, "movie_id").join(active.select("profile_id", "era"), "profile_id")
    keep = F.lit(True)
    for e in ERA_YEARS:
        keep = F.when(F.col("era") == e, F.col(e)).otherwise(keep)
    kept = with_era.where(keep).select(*cands.columns)
    ranked = mood_rerank(kept, active).where(F.col("pos") <= n)
    return ranked.select("profile_id", "pos", "movie_id", "title", "genres", "predicted_rating")


def enrich_movies(cat: DataFrame, links: DataFrame, metadata: DataFrame,
                  poster_prefix: str) -> DataFrame:
    """External details and a poster link for every catalogue movie.

    Details come from the metadata row whose title equals the clean title and
    whose release date starts with the title's year (when it has one), the
    smallest tmdb_id winning. The poster is looked up by the movie's tmdb_id,
    then by its IMDb id. All matches are equi-joins on the supplied table.
    """
    movies = cat.select("movie_id", clean_title("title").alias("_ct"),
                        release_year("title").alias("_yr"))
    md = metadata.select(F.col("tmdb_id").alias("_tmdb"), F.col("title").alias("_ct"),
                         "overview", "vote_average", "release_date")
    det = movies.join(md, "_ct").where(
        F.col("_yr").isNull() | F.col("release_date").startswith(F.col("_yr").cast("string")))
    det = det.groupBy("movie_id").agg(F.min(F.struct("_tmdb", "overview", "vote_average",
                                                     "release_date")).alias("d"))
    lk = links.select("movie_id", F.col("tmdb_id").alias("_ltmdb"), F.col("imdb_id"))
    by_tmdb = metadata.select(F.col("tmdb_id").alias("_ltmdb"), F.col("poster_path").alias("_p1"))
    by_imdb = metadata.where(F.col("imdb_id").isNotNull()) \
        .groupBy("imdb_id").agg(F.min(F.struct("tmdb_id", "poster_path")).alias("_s")) \
        .select(F.col("imdb_id").alias("_tt"), F.col("_s.poster_path").alias("_p2"))
    posters = (lk.join(by_tmdb, "_ltmdb", "left")
               .withColumn("_tt", F.concat(F.lit("tt"), F.col("imdb_id")))
               .join(by_imdb, "_tt", "left")
               .select("movie_id", "imdb_id", F.coalesce("_p1", "_p2").alias("_path")))
    return (cat.select("movie_id").join(det, "movie_id", "left").join(posters, "movie_id", "left")
            .select("movie_id", F.col("d._tmdb").alias("tmdb_id"), "imdb_id",
                    F.when(F.col("_path").isNotNull(), F.concat(F.lit(poster_prefix), F.col("_path")))
                    .alias("poster_url"),
                    F.col("d.overview").alias("overview"),
                    F.col("d.vote_average").alias("vote_average"),
                    F.col("d.release_date").alias("release_date")))
