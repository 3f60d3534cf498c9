"""Prepare and split ratings, train recommenders, and evaluate and serve them, on Spark."""

from __future__ import annotations

import argparse
import importlib
import logging
import tomllib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tastegrid.models.factors import FactorModel
from tastegrid.models.registry import RECOMMENDERS, TRAINERS
from tastegrid.operators.outside_lists import OutsideLists
from tastegrid.plans.end_to_end import run_metrics_pipeline
from tastegrid.plans.evaluate import BASELINES, HOLDOUTS, evaluate, find_metadata_path
from tastegrid.plans.inspect import inspect
from tastegrid.plans.merge_feed import merge_feed
from tastegrid.plans.prepare import extend_user_keys, prepare, prepare_items, quarantine
from tastegrid.plans.publish import publish
from tastegrid.plans.report import report
from tastegrid.plans.select import select_hybrid
from tastegrid.plans.split import read_split, refresh_split, split_dataset
from tastegrid.plans.train import refresh_model, train_model
from tastegrid.plans.tune import tune_factors
from tastegrid.session import build_session
from tastegrid.settings import Settings, load_settings, apply_overrides, require
from tastegrid.sources.csv import read_csv
from tastegrid.sources.tables import (
    RATING_EVENTS_SCHEMA,
    SCHEMAS,
    TableFolder,
    read_ratings,
    read_table,
)
from tastegrid.streaming.activity import DailyTopItems, EligibleUsers
from tastegrid.streaming.cleaning import CleanRatingsJob, read_landing_folder
from tastegrid.streaming.job import FeedJob, read_feed
from tastegrid.streaming.monitoring import ListHits, ModelError
from tastegrid.streaming.ratings import ItemScores, LatestRatings
from tastegrid.streaming.recommendations import FreshRecommendations

_MAX_DISPLAY_ROWS = 50
_FEED_JOBS = (
    "latest-ratings",
    "item-scores",
    "daily-top",
    "eligible-users",
    "model-error",
    "list-hits",
    "fresh-lists",
)


class Commands:
    """One method per command, whose parameters are its arguments. A table that one returns is printed."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark, self.settings = spark, settings

    def _events(self, path: str) -> DataFrame:
        return read_table(self.spark, path, RATING_EVENTS_SCHEMA)

    def _export(self, path: str) -> DataFrame:
        return read_csv(
            self.spark,
            path,
            self.settings.prepare.delimiter,
            self.settings.prepare.multiline,
        )

    def prepare(
        self, ratings_csv: str, out_dir: str, items: str | None, mapping: str | None
    ) -> None:
        """Turn raw CSV exports into clean tables with dense user ids."""
        prepare(self.spark, ratings_csv, out_dir, items, self.settings.prepare, mapping)

    def prepare_items(self, items_csv: str, out_dir: str) -> None:
        """Clean the catalogue export alone."""
        prepare_items(self.spark, items_csv, out_dir, self.settings.prepare)

    def quarantine(self, ratings_csv: str, out_dir: str) -> None:
        """Write the rows that prepare drops, with their reasons."""
        quarantine(self._export(ratings_csv), out_dir, self.settings.prepare)

    def extend_ids(self, ratings_csv: str, mapping_dir: str) -> DataFrame:
        """Give ids to an export's new users without changing the stored ones."""
        return (
            extend_user_keys(
                self._export(ratings_csv), mapping_dir, self.settings.prepare
            )
            .groupBy("is_new")
            .count()
        )

    def inspect(self, ratings: str) -> DataFrame:
        """Count the positive ratings, their users and items, and the active users."""
        return inspect(self.spark, ratings, self.settings)

    def split(self, ratings: str, out_dir: str) -> None:
        """Write and audit train, validation and test tables."""
        split_dataset(self.spark, ratings, out_dir, self.settings.split)

    def evaluate(
        self,
        split_dir: str,
        model: list[str],
        split: list[str],
        metadata: str | None,
        load: str | None,
        save: str | None,
    ) -> DataFrame:
        """Score models by Recall@k and NDCG@k."""
        evaluation = evaluate(
            self.spark, split_dir, model, split, self.settings, metadata, load, save
        )
        for name in sorted(set(model) & set(TRAINERS)):
            report(f"users known to {name}", evaluation.overlap(name))
        return evaluation.summary().orderBy("model", "split")

    def run(
        self,
        ratings_csv: str,
        work_dir: str,
        model: list[str],
        items: str | None,
        metadata: str | None,
    ) -> DataFrame:
        """Prepare, split and evaluate in a row, reusing the stages that have finished."""
        scores = run_metrics_pipeline(
            self.spark, ratings_csv, work_dir, self.settings, model, items, metadata
        )
        return scores.orderBy("model", "split")

    def train(self, ratings: str, model_dir: str, trainer: str) -> None:
        """Train and save a factor model, resuming a stopped run."""
        train_model(
            read_ratings(self.spark, ratings), model_dir, trainer, self.settings
        )

    def tune(self, split_dir: str, model_dir: str) -> DataFrame:
        """Search the factor model's settings on the validation split and save the winner."""
        split = read_split(self.spark, split_dir)
        settings = self.settings
        return tune_factors(
            split.train, split.val, settings.k, model_dir, settings.search, settings.mf
        )

    def select_hybrid(
        self, split_dir: str, model_dir: str, metadata: str | None
    ) -> DataFrame:
        """Choose the hybrid's factor model and weight on the validation split, and save that factor model."""
        metadata = metadata or find_metadata_path(self.spark, split_dir)
        require(
            metadata is not None, "the hybrid needs title metadata; pass --metadata"
        )
        titles = read_table(self.spark, metadata, SCHEMAS["title_metadata"])
        component, _, evaluation = select_hybrid(
            read_split(self.spark, split_dir), titles, self.settings
        )
        evaluation.models[component].save(model_dir, getattr(self.settings, component))
        return evaluation.summary().orderBy("model", "split")

    def refresh_model(self, ratings: str, model_dir: str) -> DataFrame:
        """Update a saved factor model on newer ratings, as its next version."""
        model = FactorModel.load(self.spark, model_dir)
        return refresh_model(
            model, read_ratings(self.spark, ratings), model_dir, self.settings.als
        )

    def publish(self, model_dir: str, prepared_dir: str, out_dir: str) -> None:
        """Write titled recommendations for every user of the prepared ratings."""
        model = FactorModel.load(self.spark, model_dir)
        prepared = TableFolder(self.spark, prepared_dir)
        publish(
            model,
            prepared.read("ratings"),
            prepared.read("items"),
            out_dir,
            self.settings.k,
        )

    def merge_feed(self, feed: str, table_dir: str, initial: str | None) -> None:
        """Merge a feed of new, changed and withdrawn ratings into a stored table."""
        merge_feed(
            self._events(feed),
            table_dir,
            read_ratings(self.spark, initial) if initial else None,
        )

    def refresh_split(self, ratings: str, feed: str, split_dir: str) -> DataFrame:
        """Bring a written split up to date after a feed."""
        changes = refresh_split(
            read_ratings(self.spark, ratings),
            self._events(feed),
            split_dir,
            self.settings.split,
        )
        return changes.groupBy("split", "change").count()

    def stream_clean(
        self, landing_dir: str, job_dir: str, header: list[str], interval: str | None
    ) -> None:
        """Clean raw rating files as they land."""
        raw = read_landing_folder(
            self.spark, landing_dir, header, self.settings.prepare.delimiter
        )
        CleanRatingsJob(self.spark, job_dir, self.settings.prepare).start(
            raw, interval
        ).awaitTermination()

    def stream(
        self,
        feed: str,
        job_dir: str,
        job: str,
        source: str | None,
        interval: str | None,
    ) -> DataFrame:
        """Keep a table current from the ratings feed."""
        feed_job = self._feed_job(job, job_dir, source)
        feed_job.start(read_feed(self.spark, feed), interval).awaitTermination()
        return feed_job.read()

    def _feed_job(self, name: str, folder: str, source: str | None) -> FeedJob:
        spark, settings = self.spark, self.settings
        match name, source:
            case "latest-ratings", _:
                return LatestRatings(spark, folder)
            case "item-scores", _:
                return ItemScores(spark, folder, settings.prior_weight)
            case "daily-top", _:
                return DailyTopItems(spark, folder, settings.k)
            case "eligible-users", _:
                return EligibleUsers(spark, folder, settings.split)
            case "model-error", str():
                return ModelError(spark, folder, FactorModel.load(spark, source))
            case "fresh-lists", str():
                return FreshRecommendations(
                    spark, folder, FactorModel.load(spark, source), settings.k
                )
            case "list-hits", str():
                return ListHits(
                    spark,
                    folder,
                    OutsideLists(read_table(spark, source, SCHEMAS["rec_lists"])),
                    settings,
                )
        raise ValueError(f"the job {name} needs --source")

    def query(self, name: str, data_dir: str, out: str | None) -> DataFrame:
        """Run a function of tastegrid.queries, such as profiling.user_activity, on a folder of standard tables."""
        module, _, function = f"tastegrid.queries.{name}".rpartition(".")
        query = getattr(importlib.import_module(module), function, None)
        require(callable(query), f"unknown query {name!r}")
        result = query(self.spark, data_dir)
        return TableFolder(self.spark, out).write(function, result) if out else result


def _assignment(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    shared = argparse.ArgumentParser(add_help=False)
    shared.add_argument("--config", help="TOML file of settings")
    assignment = {
        "action": "append",
        "default": [],
        "type": _assignment,
        "metavar": "KEY=VALUE",
    }
    shared.add_argument("--set", **assignment, help="a setting, such as mf.epochs=20")
    shared.add_argument("--master", help="Spark master, when not run by spark-submit")
    shared.add_argument("--conf", **assignment, help="a Spark setting")
    parser = argparse.ArgumentParser(prog="tastegrid", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable, *positionals: str, **options: dict) -> None:
        name = method.__name__.replace("_", "-")
        about = method.__doc__
        arguments = commands.add_parser(
            name, help=about, description=about, parents=[shared]
        )
        arguments.set_defaults(method=method)
        for positional in positionals:
            arguments.add_argument(positional)
        for option, details in options.items():
            arguments.add_argument(f"--{option}", **details)

    models = {
        "nargs": "+",
        "choices": list(RECOMMENDERS),
        "metavar": "NAME",
        "help": "any of %(choices)s",
    }
    items = {"help": "CSV export of the catalogue"}
    metadata = {
        "help": "Parquet table of title metadata, instead of the one that prepare wrote"
    }
    interval = {"help": "keep running, with a batch this often, such as '1 minute'"}
    mapping = {
        "help": "folder of a lasting user mapping, so that ids stay the same from export to export"
    }
    command(Commands.prepare, "ratings_csv", "out_dir", items=items, mapping=mapping)
    command(Commands.prepare_items, "items_csv", "out_dir")
    command(Commands.quarantine, "ratings_csv", "out_dir")
    command(Commands.extend_ids, "ratings_csv", "mapping_dir")
    command(Commands.inspect, "ratings")
    command(Commands.split, "ratings", "out_dir")
    command(
        Commands.evaluate,
        "split_dir",
        model=models | {"required": True},
        split={"nargs": "+", "choices": HOLDOUTS, "default": ["test"]},
        metadata=metadata,
        load={"help": "folder of a saved factor model, used instead of training one"},
        save={"help": "folder to save the factor model in"},
    )
    baselines = models | {"default": BASELINES}
    command(
        Commands.run,
        "ratings_csv",
        "work_dir",
        model=baselines,
        items=items,
        metadata=metadata,
    )
    command(
        Commands.train,
        "ratings",
        "model_dir",
        trainer={"choices": TRAINERS, "default": "mf"},
    )
    command(Commands.tune, "split_dir", "model_dir")
    command(Commands.select_hybrid, "split_dir", "model_dir", metadata=metadata)
    command(Commands.refresh_model, "ratings", "model_dir")
    command(Commands.publish, "model_dir", "prepared_dir", "out_dir")
    command(
        Commands.merge_feed,
        "feed",
        "table_dir",
        initial={"help": "the ratings that the first merge starts from"},
    )
    command(Commands.refresh_split, "ratings", "feed", "split_dir")
    header = {
        "nargs": "+",
        "required": True,
        "metavar": "COLUMN",
        "help": "all columns of the files, in order",
    }
    command(
        Commands.stream_clean,
        "landing_dir",
        "job_dir",
        header=header,
        interval=interval,
    )
    command(
        Commands.stream,
        "feed",
        "job_dir",
        job={"choices": _FEED_JOBS, "required": True},
        source={
            "help": "the saved model for model-error and fresh-lists, or the lists for list-hits"
        },
        interval=interval,
    )
    command(
        Commands.query,
        "name",
        "data_dir",
        out={"help": "folder to write the whole result to"},
    )
    return parser


def _settings(config: str | None, assignments: Sequence[tuple[str, str]]) -> Settings:
    """The file's settings with each KEY=VALUE applied. A value that isn't valid TOML is taken as text."""
    settings = load_settings(config) if config else Settings()
    for key, value in assignments:
        try:
            values = tomllib.loads(f"{key}={value}")
        except tomllib.TOMLDecodeError:
            values = tomllib.loads(f"{key}='''{value}'''")
        settings = apply_overrides(settings, values)
    return settings


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    try:
        settings = _settings(arguments.pop("config"), arguments.pop("set"))
        commands = Commands(
            build_session(arguments.pop("master"), dict(arguments.pop("conf"))),
            settings,
        )
        result = arguments.pop("method")(commands, **arguments)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(2, f"tastegrid: {error}\n")
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
