"""Column expressions shared by the jobs."""

from ratingforge.functions.columns import (
    clean_title, epoch_day_floor, genre_list, is_valid_rating, pair_bucket, rating_date,
    release_year, seeded_hash, short_text, stars, year_month,
)
