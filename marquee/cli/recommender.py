"""CLI commands for training on ratings and for writing and reading the recommendation store."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from marquee.analytics import audiences
from marquee.analytics.dashboard import camel_cased
from marquee.cli.options import (
    INPUT_HELP,
    AddCommand,
    output_result,
    run_stream,
    add_output_options,
    add_stream_options,
)
from marquee.jobs import recommend
from marquee.jobs.reports import AudienceTable
from marquee.models.evaluation import TuningStore, grid_search, split_by_time
from marquee.models.factors import RECOMMENDATIONS_PER_USER, ModelStore, ALSSettings
from marquee.models.training import train
from marquee.sinks.reco_store import RecoStore
from marquee.sources.csv_files import RATINGS, stream_lines, with_records
from marquee.sources.inputs import read_movies, read_movies_if_possible, read_ratings
from marquee.sources.tables import read_parquet, stream_parquet
from marquee.streaming.ratings import ModelRefreshJob, RatingAveragesJob
from marquee.streaming.serving import RecoServingJob


def add_commands(add_command: AddCommand) -> None:
    """Register this module's subcommands and their arguments."""
    parser = _add_movies_option(
        _add_training_options(add_command("recommend", _run_recommend))
    )
    parser.add_argument("store")
    parser.add_argument(
        "--model",
        help="score with the model that 'train' saved here instead of training",
    )
    parser.add_argument(
        "--top", type=int, default=RECOMMENDATIONS_PER_USER, help="movies per user"
    )
    parser.add_argument(
        "--users",
        type=int,
        help="as a trial, serve only this many first users instead of all",
    )
    parser.add_argument(
        "--unseen",
        action="store_true",
        help="leave out the movies that a user has rated",
    )

    parser = _add_training_options(add_command("train", _run_train))
    parser.add_argument("model")

    parser = add_command("tune", _run_tune)
    parser.add_argument("results")
    parser.add_argument(
        "--ratings", default=recommend.DEFAULT_RATINGS_PATH, help=INPUT_HELP
    )
    parser.add_argument(
        "--hold-out-from", type=int, required=True, metavar="EPOCH_SECOND"
    )

    parser = _add_movies_option(
        add_stream_options(add_command("refresh-model", _run_refresh_model))
    )
    parser.add_argument("--history", help="the ratings from before the stream")

    _add_movies_option(add_command("refresh-titles", _run_refresh_titles)).add_argument(
        "store"
    )

    add_command("prune", _run_prune).add_argument("store")

    parser = add_output_options(add_command("lookup", _run_lookup))
    parser.add_argument("store")
    parser.add_argument("user_id")

    parser = add_stream_options(add_command("serve", _run_serve))
    parser.add_argument("--store", required=True)
    parser.add_argument(
        "--clicks",
        required=True,
        help="Parquet clicks, for users who have nothing stored",
    )

    add_output_options(
        add_stream_options(add_command("rating-averages", _run_rating_averages))
    )

    parser = _add_movies_option(
        add_output_options(add_command("audiences", _run_audiences))
    )
    parser.add_argument("table", help="the stored monthly summaries")
    parser.add_argument(
        "--ratings", help="first replace the summaries of the months in these ratings"
    )
    parser.add_argument("--months", nargs="+", metavar="YYYY-MM", help="by default all")


def _add_movies_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--movies", default=recommend.DEFAULT_MOVIES_PATH, help=INPUT_HELP
    )
    return parser


def _add_training_options(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--ratings", default=recommend.DEFAULT_RATINGS_PATH, help=INPUT_HELP
    )
    parser.add_argument("--tuning", help="use the settings that 'tune' saved here")
    parser.add_argument(
        "--implicit",
        action="store_true",
        help="learn which movies users rate, whatever the stars",
    )
    return parser


def _run_recommend(spark: SparkSession, options: Namespace) -> None:
    """Train on all ratings or load a saved model, then upsert recommendations with titles into the store."""
    reco_kwargs = {"user_count": options.users, "k": options.top}
    if options.model:
        model = ModelStore(spark, options.model).load()
        movies_df = read_movies_if_possible(spark, options.movies)
        seen_df = read_ratings(spark, options.ratings) if options.unseen else None
        recommend.publish(
            RecoStore(spark, options.store),
            model,
            movies_df,
            seen=seen_df,
            **reco_kwargs,
        )
    else:
        paths = (options.store, options.ratings, options.movies)
        settings = _resolve_settings(spark, options)
        recommend.recommend(
            spark, *paths, unseen_only=options.unseen, settings=settings, **reco_kwargs
        )


def _run_train(spark: SparkSession, options: Namespace) -> None:
    """Train a model and save it."""
    ModelStore(spark, options.model).save(
        train(read_ratings(spark, options.ratings), _resolve_settings(spark, options))
    )


def _run_tune(spark: SparkSession, options: Namespace) -> None:
    """Grid-search rank and regularisation by RMSE on a time-based holdout, and save the results."""
    tuning_store = TuningStore(spark, options.results)
    tuning_store.save(
        grid_search(
            split_by_time(read_ratings(spark, options.ratings), options.hold_out_from)
        )
    )
    tuning_store.table.read().orderBy("test_rmse").show()


def _run_refresh_model(spark: SparkSession, options: Namespace) -> None:
    """Retrain as rating CSV files arrive, and publish a model only if its validation error improves."""
    history_df = read_ratings(spark, options.history) if options.history else None
    job = ModelRefreshJob(
        spark,
        options.folder,
        read_movies_if_possible(spark, options.movies),
        history_df,
    )
    run_stream(
        job.reading(lambda lines_df: with_records(lines_df, RATINGS)),
        stream_lines(spark, options.input),
        options,
    )


def _run_refresh_titles(spark: SparkSession, options: Namespace) -> None:
    """Update the titles in the recommendation store from the catalogue."""
    recommend.refresh_titles(
        RecoStore(spark, options.store), read_movies(spark, options.movies)
    )


def _run_prune(spark: SparkSession, options: Namespace) -> None:
    """Prune recommendations superseded by a newer run for the same user."""
    print(f"{RecoStore(spark, options.store).prune()} recommendations remain")


def _run_lookup(spark: SparkSession, options: Namespace) -> None:
    """Show one user's stored recommendations."""
    output_result(
        camel_cased(
            RecoStore(spark, options.store).lookup(options.user_id).orderBy("row_key")
        ),
        options,
    )


def _run_serve(spark: SparkSession, options: Namespace) -> None:
    """Serve a Parquet request stream from the store, falling back to the previous hour's most-clicked movies."""
    recos_df = RecoStore(spark, options.store).read()
    clicks_df = read_parquet(spark, options.clicks, "click_stream")
    job = RecoServingJob(spark, options.folder, recos_df, clicks_df)
    run_stream(job, stream_parquet(spark, options.input, "reco_requests"), options)


def _run_rating_averages(spark: SparkSession, options: Namespace) -> None:
    """Maintain mean ratings per movie from a Parquet rating stream and output them when the job terminates."""
    job = RatingAveragesJob(spark, options.folder)
    run_stream(job, stream_parquet(spark, options.input, "ratings"), options)
    output_result(job.result(), options)


def _run_audiences(spark: SparkSession, options: Namespace) -> None:
    """Estimate each category's distinct raters over any set of months, from stored summaries."""
    table = AudienceTable(spark, options.table)
    if options.ratings:
        table.summarise(
            read_ratings(spark, options.ratings), read_movies(spark, options.movies)
        )
    output_result(
        audiences.estimate_combined_audiences(
            table.read(), " ".join(options.months or ["all"]), options.months
        ),
        options,
    )


def _resolve_settings(spark: SparkSession, options: Namespace) -> ALSSettings:
    base_settings = ALSSettings(implicit=options.implicit)
    return (
        TuningStore(spark, options.tuning).best_settings(base_settings)
        if options.tuning
        else base_settings
    )
