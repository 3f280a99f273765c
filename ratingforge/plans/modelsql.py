"""Reference SQL builders for the rating model, for DuckDB.

The stand-in model: mu = mean of T; b_i = sum(r - mu) / (n_i + 10);
b_u = sum(r - mu - b_i) / (n_u + 15); p_u[k] = ((user_id + k) mod 5 - 2) / 10 and
q_i[k] = ((movie_id * 3 + k) mod 5 - 2) / 10 for k < 8.
"""

from ratingforge.plans.sql import CLEAN_CTE

# Hold-out bucket of a pair: h = ((user_id * 1000003 + movie_id) mod 2147483647) * 48271
# mod 2147483647; bucket = (h * h + 42) mod 2147483647; test rows have bucket mod 5 = 0.
BUCKET_SQL = ("((((user_id * CAST(1000003 AS BIGINT) + movie_id) % 2147483647) * 48271 % 2147483647)"
              " * (((user_id * CAST(1000003 AS BIGINT) + movie_id) % 2147483647) * 48271 % 2147483647)"
              " + 42) % 2147483647")

RANK = 8


def stand_in_ctes(train: str) -> str:
    """CTEs mu, bi, bu of the stand-in model fitted on the relation ``train``."""
    return f""",
mu AS (SELECT avg(rating) AS mu FROM {train}),
bi AS (SELECT movie_id, sum(rating - mu) / (count(*) + 10) AS bi
       FROM {train}, mu GROUP BY movie_id, mu),
bu AS (SELECT t.user_id, sum(t.rating - mu - bi.bi) / (count(*) + 15) AS bu
       FROM {train} t JOIN bi USING (movie_id), mu GROUP BY t.user_id, mu)"""


def dot_sql(u: str = "p.user_id", m: str = "p.movie_id") -> str:
    terms = [f"((({u} + {k}) % 5 - 2) / 10.0) * ((({m} * 3 + {k}) % 5 - 2) / 10.0)"
             for k in range(RANK)]
    out = terms[0]
    for t in terms[1:]:
        out = f"({out} + {t})"
    return out


def score_sql(u: str = "p.user_id", m: str = "p.movie_id") -> str:
    """Clipped estimate; needs bu and bi left-joined and mu in scope."""
    raw = (f"((mu + coalesce(bu.bu, 0.0)) + coalesce(bi.bi, 0.0)) + "
           f"CASE WHEN bu.bu IS NOT NULL AND bi.bi IS NOT NULL THEN {dot_sql(u, m)} ELSE 0.0 END")
    return f"least(greatest({raw}, 0.5), 5.0)"


def scored_pairs(pairs: str) -> str:
    """SELECT over ``pairs`` p with score, user_known, item_known."""
    return f"""SELECT p.*, {score_sql()} AS score, bu.bu IS NOT NULL AS user_known,
       bi.bi IS NOT NULL AS item_known
FROM {pairs} p CROSS JOIN mu LEFT JOIN bu ON bu.user_id = p.user_id
LEFT JOIN bi ON bi.movie_id = p.movie_id"""


def k_core_sql(source: str, min_user: int, min_item: int, max_iter: int) -> str:
    """CTEs c0..c{max_iter} of the pruning passes and ``kc_meta`` (passes, converged)."""
    parts = [f"c0 AS (SELECT user_id, movie_id, rating FROM {source})"]
    for k in range(1, max_iter + 1):
        parts.append(
            f"u{k} AS (SELECT * FROM c{k-1} WHERE user_id IN (SELECT user_id FROM c{k-1} "
            f"GROUP BY user_id HAVING count(*) >= {min_user}))")
        parts.append(
            f"c{k} AS (SELECT * FROM u{k} WHERE movie_id IN (SELECT movie_id FROM u{k} "
            f"GROUP BY movie_id HAVING count(*) >= {min_item}))")
    counts = " UNION ALL ".join(f"SELECT {k} AS k, (SELECT count(*) FROM c{k}) AS n"
                                for k in range(0, max_iter + 1))
    parts.append(f"kc_counts AS ({counts})")
    parts.append(f"""kc_meta AS (
  SELECT coalesce(min(b.k), {max_iter}) AS passes, min(b.k) IS NOT NULL AS converged
  FROM kc_counts a JOIN kc_counts b ON b.k = a.k + 1 WHERE a.n = b.n)""")
    return ",\n".join(parts)


def clean_then(extra: str) -> str:
    return "WITH " + CLEAN_CTE + ",\n" + extra
