"""Compute features from a stream of JSON lines written by the previous stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators import handoff
from orderloom.operators.features import with_features
from orderloom.runtime.scaling import cached
from orderloom.streaming import sinks


def start_features(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append items from ``*.json`` files, with their features, to ``<output>/features``.

    ``line_id`` is passed through if present. Malformed lines (neither blank nor a single complete
    JSON object) are written to ``<output>/broken_lines``.
    """
    passthrough_columns = ["line_id"] if "line_id" in lines.columns else []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            features_df = with_features(
                handoff.clean_items(batch_df, *passthrough_columns)
            )
            sinks.append(features_df, f"{output}/features", batch_id)
            malformed_df = batch_df.filter("line_kind = 'broken'").drop(
                "item", "line_kind"
            )
            sinks.append(malformed_df, f"{output}/broken_lines", batch_id)

    parsed_df = handoff.parse(lines.filter(handoff.is_input()))
    return sinks.start(parsed_df, output, process_batch, every=every)
