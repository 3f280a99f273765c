"""ratingforge: a movie-rating warehouse and recommender built on Spark DataFrames.

Modules:
    sources     readers and writers (raw files, Parquet exports, CSV chunks, JDBC, model store)
    functions   Column expressions shared by every job (titles, genres, dates, hashing)
    operators   DataFrame -> DataFrame building blocks (warehouse, catalogue, profiling,
                preparation, model, recommendation)
    streaming   decoding, validation and ingestion of the new-ratings topic
    plans       whole jobs that read a folder of input tables and return a result
"""

__version__ = "0.1.0"
