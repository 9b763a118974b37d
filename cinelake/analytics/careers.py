"""Career reports for cast and crew. People are keyed by ID because names are not unique."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions.figures import decade, is_reported, reported_or_null
from cinelake.operators.sequences import add_sequence_columns
from cinelake.operators.skew import salted_lookup_join
from cinelake.schema import CAST, CREW
from cinelake.sources import views
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.scratch import materialize


def top_movie_per_actor(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Return each actor's highest-grossing film, including ties, optionally filtered by `name`."""
    catalogue = Catalogue(spark, folder)
    cast = views.Credits(catalogue, CAST, name=name)
    films_with_revenue = views.read_films(catalogue).filter(is_reported("revenue"))
    roles = cast.with_films(films_with_revenue.select("movie_id", "title", "revenue"))
    actor_stats = roles.groupBy("person_id").agg(
        F.max("revenue").alias("revenue"), F.count("*").alias("n_films")
    )
    stats_with_names = actor_stats.join(
        views.names(catalogue.table(CAST), "person_id"), "person_id"
    )
    return roles.join(stats_with_names, ["person_id", "revenue"]).select(
        "person_id", "name", "movie_id", "title", "revenue", "n_films"
    )


def crew_career(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """List each crew member's films and roles in release order, optionally filtered by `name`."""
    catalogue = Catalogue(spark, folder)
    crew = views.Credits(catalogue, CREW, name=name)
    roles = F.collect_set(F.struct("department", "job")).alias("roles")
    films = views.read_films(catalogue).select("movie_id", "title", "release_date")
    order = [F.asc_nulls_last("release_date"), "movie_id"]
    careers = add_sequence_columns(
        crew.with_films(films, roles, how="left"), crew.by_person, order
    )
    return crew.by_person.join(careers, views.names(crew.rows, "person_id")).select(
        "person_id",
        "name",
        F.col("position").cast("int").alias("film_no"),
        "movie_id",
        "title",
        "release_date",
        F.inline("roles"),
    )


def person_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise all credits per person: film counts, main job, date range, longest gap, revenue."""
    catalogue = Catalogue(spark, folder)
    credits = views.Credits(catalogue, CAST, CREW)
    is_cast = F.bool_or(F.col("table_name") == CAST.name).alias("acted")
    is_crew = F.bool_or(F.col("table_name") == CREW.name).alias("crewed")
    films = views.read_films(catalogue).select(
        "movie_id", "release_date", reported_or_null("revenue")
    )

    # One row per person and date caps each window partition at the number of distinct dates.
    person_window = Window.partitionBy("person_id").orderBy("release_date")
    previous_date = F.lag("release_date").over(person_window)
    same_day_gap = F.when(F.col("release_date").isNotNull() & (F.col("films") > 1), 0)
    daily_stats = (
        credits.with_films(films, is_cast, is_crew, how="left")
        .groupBy("person_id", "release_date")
        .agg(
            F.count("*").alias("films"),
            F.count_if("acted").alias("acted"),
            F.count_if("crewed").alias("crewed"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn(
            "gap", F.coalesce(F.datediff("release_date", previous_date), same_day_gap)
        )
    )
    career_stats = daily_stats.groupBy("person_id").agg(
        F.sum("films").alias("n_films"),
        F.sum("acted").alias("n_acted"),
        F.sum("crewed").alias("n_crewed"),
        F.min("release_date").alias("first_release"),
        F.max("release_date").alias("last_release"),
        F.max("gap").alias("longest_gap_days"),
        F.sum("revenue").alias("total_revenue"),
    )
    return (
        career_stats.join(views.names(credits.rows, "person_id"), "person_id")
        .join(_get_primary_jobs(credits.rows), "person_id", "left")
        .selectExpr(
            "person_id",
            "name",
            "n_films",
            "n_acted",
            "n_crewed",
            "n_acted + n_crewed - n_films AS n_both",
            "main_job",
            "first_release",
            "last_release",
            "longest_gap_days",
            "total_revenue",
        )
    )


def cast_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the cast's prior box-office performance for each film with a release date.

    An actor's `record` is the mean reported revenue of their earlier films. Films released on the
    same day or later are excluded to avoid target leakage when predicting the film's revenue.
    """
    catalogue = Catalogue(spark, folder)
    cast = views.Credits(catalogue, CAST)
    films = views.read_dated_films(catalogue).select(
        "movie_id", "release_date", reported_or_null("revenue")
    )
    roles = materialize(cast.with_films(films))

    # One row per person and date caps each window partition at the number of distinct dates.
    person_window = Window.partitionBy("person_id").orderBy("release_date")
    prior_rows = person_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_mean = F.try_divide(
        F.sum("total").over(prior_rows), F.sum("reported").over(prior_rows)
    )
    actor_history = (
        roles.groupBy("person_id", "release_date")
        .agg(F.sum("revenue").alias("total"), F.count("revenue").alias("reported"))
        .withColumns(
            {"record": prior_mean, "is_debut": F.row_number().over(person_window) == 1}
        )
    )
    return (
        salted_lookup_join(roles, actor_history, "person_id", "release_date")
        .groupBy("movie_id", "release_date")
        .agg(
            F.count("*").alias("n_actors"),
            F.count_if("is_debut").alias("n_debuts"),
            F.avg("record").alias("mean_record"),
            F.max("record").alias("best_record"),
        )
    )


def crew_job_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate crew job transitions between consecutive films, including unchanged jobs."""
    catalogue = Catalogue(spark, folder)
    crew = views.Credits(catalogue, CREW)
    person_film_jobs = (
        crew.film_wise.filter("job IS NOT NULL")
        .groupBy("person_id", "movie_id")
        .agg(F.collect_set("job").alias("jobs"))
    )
    release_dates = views.read_dated_films(catalogue).select("movie_id", "release_date")
    careers = add_sequence_columns(
        crew.by_film.join(person_film_jobs, release_dates),
        crew.by_person,
        order=["release_date", "movie_id"],
        carry=["release_date", "jobs"],
    )
    transitions = (
        careers.withColumn("from_job", F.explode("previous.jobs"))
        .withColumn("to_job", F.explode("jobs"))
        .groupBy("from_job", "to_job")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("person_id").alias("n_people"),
            F.avg(F.datediff("release_date", "previous.release_date")).alias(
                "mean_gap_days"
            ),
        )
    )
    share = F.col("n_moves") / F.sum("n_moves").over(Window.partitionBy("from_job"))
    return transitions.select(
        "from_job",
        "to_job",
        "n_moves",
        "n_people",
        share.alias("share"),
        "mean_gap_days",
    )


def crew_gender_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the recorded gender distribution per crew department and decade.

    Each person is counted once per film and department. Their gender is treated as unknown unless
    exactly one distinct valid code (1 or 2) is recorded.
    """
    catalogue = Catalogue(spark, folder)
    crew = views.Credits(catalogue, CREW)
    known_gender = F.when(F.col("gender").isin(1, 2), F.col("gender"))
    crew_genders = crew.film_wise.groupBy("movie_id", "person_id", "department").agg(
        F.when(F.min(known_gender) == F.max(known_gender), F.min(known_gender)).alias(
            "code"
        )
    )
    gender_code = F.col("code")
    return (
        crew.by_film.join(
            crew_genders, views.read_dated_films(catalogue).select("movie_id", decade())
        )
        .groupBy("decade", "department")
        .agg(
            F.count_if(gender_code == 1).alias("n_code_1"),
            F.count_if(gender_code == 2).alias("n_code_2"),
            F.count_if(gender_code.isNull()).alias("n_unknown"),
            F.try_divide(F.count_if(gender_code == 1), F.count(gender_code)).alias(
                "share_code_1"
            ),
        )
    )


def _get_primary_jobs(credits: DataFrame) -> DataFrame:
    """Return the job each person held on the most films, breaking ties alphabetically."""
    return (
        credits.filter("job IS NOT NULL")
        .groupBy("person_id", "job")
        .agg(F.count_distinct("movie_id").alias("films"))
        .groupBy("person_id")
        .agg(F.min(F.struct(-F.col("films"), "job"))["job"].alias("main_job"))
    )
