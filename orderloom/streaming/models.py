"""Streaming model scoring and retraining."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.models.evaluation import rate_scores, score_counts
from orderloom.models.forest import STANDARD_FOREST, ForestSettings, LateRiskModel
from orderloom.models.inputs import PRE_SHIPMENT, select_training_examples, with_split
from orderloom.operators.features import with_partial_features
from orderloom.operators.summaries import Count, OrZero, Sum, AggregationSpec
from orderloom.plans.training import SCORES
from orderloom.runtime import versions
from orderloom.runtime.scaling import run_concurrently
from orderloom.runtime.workspace import checkpoint_to_parquet, create_small_df
from orderloom.sources.batches import read_batches
from orderloom.streaming import sinks

EXPECTED_LATE = AggregationSpec(
    keys=["order_day", "shipping_mode"],
    figures={
        "items": Count(),
        "scored_items": Sum("scored"),
        "flagged_items": OrZero(Sum("prediction")),
        "expected_late": OrZero(Sum("late_probability", "double")),
    },
)

_CHALLENGER_RESULT_SCHEMA = (
    "batch_id bigint, train_items bigint, test_items bigint, "
    "champion_auc double, challenger_auc double, is_promoted boolean"
)


def start_scoring(
    open_items: DataFrame, model: LateRiskModel, output: str, every: str | None = None
) -> StreamingQuery:
    """Append item scores to ``<output>/predictions`` and publish expected late-item counts."""

    def write_predictions(batch_df: DataFrame, batch_id: int) -> None:
        written_df = sinks.append(batch_df, f"{output}/predictions", batch_id)
        partial_aggs = EXPECTED_LATE.tally(
            written_df.withColumn("scored", F.col("is_scored").cast("int"))
        )
        sinks.merge_and_publish(EXPECTED_LATE, partial_aggs, output, batch_id)

    scored_df = model.score(with_partial_features(open_items)).select(
        *SCORES, F.to_date("order_date").alias("order_day"), "shipping_mode"
    )
    return sinks.start(scored_df, output, write_predictions, every=every)


def start_retraining(
    items: DataFrame,
    output: str,
    every: str | None = None,
    *,
    settings: ForestSettings = STANDARD_FOREST,
) -> StreamingQuery:
    """Maintain the best pre-shipment model in ``<output>/model`` and publish each evaluation.

    Labelled items accumulate in ``<output>/examples``. After each batch that adds examples, a
    challenger is trained on the full training split. It replaces the serving model (the champion)
    only if it has a higher ROC AUC on the same test set. The split is determined by item ID, so
    test items never leak into any model's training data.
    """
    spark = items.sparkSession

    def retrain(batch_df: DataFrame, batch_id: int) -> None:
        if sinks.is_published(spark, output, batch_id):
            return
        new_examples = sinks.append(batch_df, f"{output}/examples", batch_id)
        report = sinks.report_table(spark, output)
        history_df = (
            report.read()
            if report.exists()
            else create_small_df(spark, [], _CHALLENGER_RESULT_SCHEMA)
        )

        # Recover the result from model metadata if the job stopped between promotion and publishing.
        result = versions.latest(spark, f"{output}/model").note.get("contest")
        if not result or result[0] != batch_id:
            result = (
                None
                if new_examples.isEmpty()
                else _run_champion_challenger(spark, output, batch_id, settings)
            )
        result_df = create_small_df(
            spark, [result] if result else [], _CHALLENGER_RESULT_SCHEMA
        )
        sinks.publish(history_df.union(result_df), output, batch_id)

    labelled_df = with_split(
        select_training_examples(with_partial_features(items), PRE_SHIPMENT)
    )
    return sinks.start(labelled_df, output, retrain, every=every)


def _run_champion_challenger(
    spark: SparkSession, output: str, batch_id: int, settings: ForestSettings
) -> list | None:
    """Train a challenger and promote it if it has a higher ROC AUC or there is no champion.

    Return the evaluation result, or None if the training split is empty.
    """
    model_path = f"{output}/model"
    examples_df = read_batches(spark, f"{output}/examples")
    split_counts = examples_df.agg(F.count_if(~F.col("is_test")), F.count_if("is_test"))
    train_count, test_count = split_counts.first()
    if not train_count:
        return None

    test_df = examples_df.filter("is_test")
    champion_version = versions.latest(spark, model_path).number

    def train_challenger() -> LateRiskModel:
        model = LateRiskModel.fit(
            examples_df.filter("NOT is_test"), PRE_SHIPMENT, settings
        )
        return model.prepared_for(spark, test_count)

    def score_champion() -> DataFrame:
        champion = LateRiskModel.load(spark, model_path)
        scored_df = champion.prepared_for(spark, test_count).score(test_df)
        return checkpoint_to_parquet(
            score_counts(scored_df, F.lit("champion").alias("side"))
        )

    # Score the champion concurrently to use the cores left idle at the end of each tree level.
    challenger, *champion_counts = run_concurrently(
        spark,
        [train_challenger, score_champion] if champion_version else [train_challenger],
    )
    challenger_counts = score_counts(
        challenger.score(test_df), F.lit("challenger").alias("side")
    )
    combined_counts = reduce(DataFrame.union, champion_counts, challenger_counts)
    auc_by_model = dict(
        rate_scores(combined_counts, ["side"])
        .select("side", "area_under_roc")
        .collect()
    )

    champion_auc = auc_by_model.get("champion")
    challenger_auc = auc_by_model.get("challenger")
    should_promote = not champion_version or (
        challenger_auc is not None and challenger_auc > champion_auc
    )
    result = [
        batch_id,
        train_count,
        test_count,
        champion_auc,
        challenger_auc,
        should_promote,
    ]
    if should_promote:
        challenger.save(spark, model_path, contest=result)
    return result
