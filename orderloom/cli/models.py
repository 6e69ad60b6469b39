"""Subcommands for training and applying the late-delivery model."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from orderloom.cli.options import (
    ITEMS,
    MODEL,
    OUTPUT,
    SHOW_ROWS,
    CommandGroup,
    path_option,
    option,
    print_json,
    show,
)
from orderloom.models.forest import STANDARD_FOREST, ForestSettings
from orderloom.models.inputs import AFTER_DELIVERY, INPUT_SETS
from orderloom.plans import training
from orderloom.sources.items import read_open_items, read_training_items
from orderloom.sources.json_lines import read_json_lines

commands = CommandGroup()

_OPEN_ITEMS = path_option("--input", "Parquet table of open items")


@commands.add(
    "train",
    *ITEMS,
    OUTPUT,
    option(
        "--inputs",
        "what the model may see",
        choices=INPUT_SETS,
        default=AFTER_DELIVERY.name,
    ),
    option(
        "--trees", "trees in the forest", type=int, default=STANDARD_FOREST.tree_count
    ),
    option(
        "--depth",
        "greatest depth of a tree",
        type=int,
        default=STANDARD_FOREST.max_depth,
    ),
)
def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the late-delivery classifier and save it with holdout metrics and predictions."""
    metrics_path = f"{args.output}/metrics"
    training.run_training(
        spark,
        args.input,
        metrics_folder=metrics_path,
        prediction_folder=f"{args.output}/predictions",
        model_folder=f"{args.output}/model",
        inputs=INPUT_SETS[args.inputs],
        settings=ForestSettings(args.trees, args.depth),
        unmarked=args.unmarked,
    )
    print_json(read_json_lines(spark, metrics_path, training.METRICS).first().asDict())


@commands.add("tune", *ITEMS, MODEL)
def _tune(spark: SparkSession, args: Namespace) -> None:
    """Cross-validate the pre-shipment forest's tree count and depth, and save the best model."""
    items = read_training_items(spark, args.input, unmarked=args.unmarked)
    training.run_tuning(items, args.model).show(truncate=False)


@commands.add("score", _OPEN_ITEMS, MODEL, OUTPUT, SHOW_ROWS)
def _score(spark: SparkSession, args: Namespace) -> None:
    """Write late-delivery risk scores for unshipped items using a saved pre-shipment model."""
    scores = training.run_scoring(
        read_open_items(spark, args.input), args.model, args.output
    )
    show(scores.groupBy("is_scored", "has_unseen_value", "prediction").count(), args)


@commands.add("explain", _OPEN_ITEMS, MODEL, OUTPUT, SHOW_ROWS)
def _explain(spark: SparkSession, args: Namespace) -> None:
    """Write the features that most increase each unshipped item's late-delivery risk."""
    explanations = training.run_explaining(
        read_open_items(spark, args.input), args.model, args.output
    )
    show(
        explanations.filter("place = 1")
        .groupBy("input_name")
        .count()
        .orderBy("input_name"),
        args,
    )
