"""Clustering films into commercial segments."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.figures import reported_or_null
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue

SEGMENTS = 8

_MAX_ITERATIONS = 50
# Iteration stops once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02


def film_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster films into eight segments by k-means on budget, revenue, vote count and rating.

    The first three features are log-transformed, and all four are standardised.
    """
    log_features = [
        F.log(reported_or_null(name)).alias(name)
        for name in ("budget", "revenue", "vote_count")
    ]
    films = views.read_films(Catalogue(spark, folder))
    features = films.select(
        "movie_id", *log_features, reported_or_null("vote_average")
    ).dropna()
    feature_cols = features.columns[1:]
    n_films, *stats = features.agg(
        F.count("*"),
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in feature_cols],
    ).first()
    if not n_films:
        return features.select("movie_id", F.lit(0).alias("segment"))

    scaled = [
        (F.col(name) - mean) / (stddev or 1.0)
        for name, (mean, stddev) in zip(feature_cols, stats)
    ]
    vectors = features.select(
        "movie_id", array_to_vector(F.array(*scaled)).alias("features")
    )
    k_means = KMeans(
        k=SEGMENTS,
        predictionCol="segment",
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
        seed=1,
    )
    return k_means.fit(vectors).transform(vectors).select("movie_id", "segment")
