"""Reference SQL shared by several queries, written for DuckDB over the raw tables.

Each query module states what its result must be as one SQL text built from
these common table expressions; the tests run it next to the Spark job.
"""

# Catalogue: the first line of each movie_id; null genres read '(no genres listed)'.
CATALOGUE_CTE = """
cat AS (
  SELECT movie_id, line_no, title, coalesce(genres, '(no genres listed)') AS genres
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS rn
        FROM movies_raw)
  WHERE rn = 1
)"""

# Catalogue with genres exactly as written.
CATALOGUE_AS_WRITTEN_CTE = """
cat_raw AS (
  SELECT movie_id, line_no, title, genres
  FROM (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no) AS rn
        FROM movies_raw)
  WHERE rn = 1
)"""

# Cleaned ratings: present ids and rating, not NaN, on the scale, last per pair.
CLEAN_CTE = """
clean AS (
  SELECT user_id, movie_id, rating, ts
  FROM (SELECT user_id, movie_id, rating, ts,
               row_number() OVER (PARTITION BY user_id, movie_id
                                  ORDER BY ts DESC, rating DESC) AS rn
        FROM ratings_raw
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
          AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0)
  WHERE rn = 1
)"""

# Valid ratings: cleaned ratings of catalogue movies.
VALID_CTE = CLEAN_CTE + """,
valid AS (
  SELECT * FROM clean WHERE movie_id IN (SELECT movie_id FROM movies_raw)
)"""

# Warehouse rating date: 1970-01-01 plus ts div 86400 days, truncating toward zero.
RATING_DATE_SQL = "(DATE '1970-01-01' + CAST(trunc(ts / 86400.0) AS INTEGER))"


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)

# Decoded rating messages: one row per (partition, offset); a field of the wrong JSON
# type reads as null; parsed is false unless the payload is a JSON object.
DECODED_CTE = """
msgs AS (SELECT DISTINCT * FROM rating_events),
dec0 AS (
  SELECT kafka_partition, kafka_offset, received_at, payload,
         coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) END = 'OBJECT', false)
           AS parsed
  FROM msgs),
decoded AS (
  SELECT kafka_partition, kafka_offset, received_at, parsed,
         CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.user_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(payload, '$.user_id') AS BIGINT) END END AS user_id,
         CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.movie_id') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(payload, '$.movie_id') AS BIGINT) END END AS movie_id,
         CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.rating')
                                         IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(payload, '$.rating') AS DOUBLE) END END AS rating,
         CASE WHEN parsed THEN CASE WHEN json_type(payload, '$.timestamp') = 'VARCHAR'
              THEN TRY_CAST(json_extract_string(payload, '$.timestamp') AS TIMESTAMP) END END
           AS event_time
  FROM dec0)"""

# Validated messages: the first failing rule, or null when accepted.
VALIDATED_CTE = DECODED_CTE + """,
validated AS (
  SELECT *, CASE WHEN NOT parsed THEN 'unparsable'
                 WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL THEN 'missing_field'
                 WHEN user_id <= 0 THEN 'bad_user'
                 WHEN movie_id <= 0 THEN 'bad_movie'
                 WHEN isnan(rating) OR rating < 0.5 OR rating > 5.0 THEN 'bad_rating' END AS reason
  FROM decoded),
accepted AS (SELECT * FROM validated WHERE reason IS NULL)"""
