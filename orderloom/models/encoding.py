"""Encode model inputs as feature vectors.

Numeric inputs come first, followed by a one-hot block for each categorical input. Each block has
one slot per known value, ordered by descending frequency and then by code point, plus an extra
slot for unseen values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.conditions import any_of
from orderloom.models.inputs import AFTER_DELIVERY, CATEGORICAL_INPUTS, InputSet
from orderloom.runtime.scaling import broadcast_if_small
from orderloom.runtime.workspace import checkpoint_to_parquet


class Encoder:
    """Fitted pipeline stages that encode the model's inputs as a ``features`` vector column."""

    def __init__(self, stages: Sequence) -> None:
        self.stages = list(stages)
        _, _, one_hot, assembler = self.stages
        categorical = tuple(
            name.removesuffix("_slot") for name in one_hot.getInputCols()
        )
        self.block_sizes = dict(zip(categorical, one_hot.categorySizes, strict=True))
        numeric = tuple(assembler.getInputCols()[: -len(categorical)])
        self.inputs = InputSet("fitted", numeric, categorical)

    @classmethod
    def fit(cls, df: DataFrame, inputs: InputSet, spare_slots: bool = True) -> Encoder:
        """Fit the vocabulary on ``df``. Without ``spare_slots``, unseen values encode as zeros."""
        key_cols, index_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in inputs.categorical]
            for suffix in ("key", "slot", "block")
        )
        # Prefix the values because Spark uses them as attribute names and rejects empty names.
        key_exprs = ", ".join(
            f"concat('=', {name}) AS {name}_key" for name in inputs.categorical
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {key_exprs} FROM __THIS__"),
            StringIndexer(
                inputCols=key_cols, outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=not spare_slots
            ),
            VectorAssembler(
                inputCols=[*inputs.numeric, *one_hot_cols],
                outputCol="features",
                handleInvalid="keep",
            ),
        ]
        return cls(Pipeline(stages=stages).fit(df).stages)

    def transform(self, df: DataFrame) -> DataFrame:
        return PipelineModel(self.stages).transform(df)

    def slot_inputs(self) -> list[str]:
        """Return the input name for each slot of the feature vector."""
        one_hot_names = (
            name for name, size in self.block_sizes.items() for _ in range(size)
        )
        return [*self.inputs.numeric, *one_hot_names]

    def has_unseen_value(self) -> Column:
        """Check whether a transformed row has a non-null, out-of-vocabulary categorical value."""
        return any_of(
            F.isnotnull(name) & (F.col(f"{name}_slot") == size - 1)
            for name, size in self.block_sizes.items()
        )


def unpivot_inputs(
    df: DataFrame, input_cols: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    """Unpivot the input columns into ``input_name`` and ``input_value`` rows."""
    return df.unpivot(
        list(passthrough_cols), list(input_cols), "input_name", "input_value"
    )


def vocabulary(
    df: DataFrame, input_cols: Sequence[str] = CATEGORICAL_INPUTS
) -> DataFrame:
    """Return each input's values with their count (``items``) and one-hot ``value_index``."""
    frequency_window = Window.partitionBy("input_name").orderBy(
        F.desc("items"), "input_value"
    )
    return (
        unpivot_inputs(df, input_cols)
        .groupBy("input_name", "input_value")
        .agg(F.count("*").alias("items"))
        .withColumn("value_index", F.row_number().over(frequency_window) - 1)
    )


def one_hot_listing(
    df: DataFrame, vocab_df: DataFrame, input_cols: Sequence[str] = CATEGORICAL_INPUTS
) -> DataFrame:
    """Return the one-hot vector size and active index per item and input, using ``vocab_df``."""
    indexes = checkpoint_to_parquet(
        vocab_df.select("input_name", "input_value", "value_index")
    )
    # Safe to broadcast: one row per input, regardless of vocabulary size.
    vocab_sizes = F.broadcast(indexes.groupBy("input_name").count())
    unseen_index = F.coalesce("count", F.lit(0)).cast("int")
    return (
        unpivot_inputs(df, input_cols, "order_item_id")
        .join(broadcast_if_small(indexes), ["input_name", "input_value"], "left")
        .join(vocab_sizes, "input_name", "left")
        .select(
            "order_item_id",
            "input_name",
            F.coalesce("value_index", unseen_index).alias("hot_index"),
            (unseen_index + 1).alias("vector_size"),
            F.isnull("value_index").alias("is_unseen"),
        )
    )


def vector_listing(df: DataFrame, inputs: InputSet = AFTER_DELIVERY) -> DataFrame:
    """Encode ``df`` like an ``Encoder`` fitted on it, as arrays of nonzero indexes and values.

    The vocabulary stays in a DataFrame, so there is no limit on its size.
    """
    vocab_df = checkpoint_to_parquet(vocabulary(df, inputs.categorical))
    vocab_sizes = dict(vocab_df.groupBy("input_name").count().collect())
    vocab_df = broadcast_if_small(vocab_df)

    size = len(inputs.numeric)
    indexes = [
        F.when(F.col(name) != 0, i).otherwise(-1)
        for i, name in enumerate(inputs.numeric)
    ]
    for name in inputs.categorical:
        lookup_df = vocab_df.filter(F.col("input_name") == name).select(
            "input_value", "value_index"
        )
        df = df.join(lookup_df.toDF(name, f"{name}_index"), name)
        indexes.append(size + F.col(f"{name}_index"))
        size += vocab_sizes.get(name, 0) + 1

    values = [*inputs.numeric, *[F.lit(1.0)] * len(inputs.categorical)]
    return df.select(
        "order_item_id",
        F.lit(size).alias("vector_size"),
        F.array_remove(F.array(*indexes), -1).alias("slot_indexes"),
        F.array_remove(F.array(*values), 0.0).alias("slot_values"),
    )
