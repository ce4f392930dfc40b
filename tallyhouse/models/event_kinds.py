"""Predict an event's kind from its payload keys when its type is missing or unrecognised."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    isnull,
    lit,
    substring,
)

from tallyhouse.functions.vocabulary import KINDS, matching_kinds
from tallyhouse.models.training import apply_model, fit_and_save
from tallyhouse.operators.normalize import with_payload_keys
from tallyhouse.scratch import materialize
from tallyhouse.sinks.tables import overwrite_table, write_report

# Event IDs are hashes, so the last digit gives an unbiased, deterministic 3/16 holdout for measuring accuracy.
HELD_OUT_DIGITS = ("0", "1", "2")


def recover_kinds(events: DataFrame, folder: str) -> DataFrame:
    """Write and return the predicted kind of each unlabelled or held-out event.

    A naive Bayes model is trained on the other events that match exactly one kind. Its holdout accuracy is reported.
    """
    payloads = materialize(
        with_payload_keys(events)
        .withColumn("kinds", matching_kinds(*KINDS))
        .filter("size(kinds) <= 1")
        .select(
            "event_id",
            get("kinds", 0).alias("actual_kind"),
            col("keys").alias("tokens"),
        ),
        "payload-keys",
    )
    needs_prediction = isnull("actual_kind") | substring("event_id", -1, 1).isin(
        *HELD_OUT_DIGITS
    )
    predictions = _fit_and_predict(
        payloads.filter(~needs_prediction),
        payloads.filter(needs_prediction),
        f"{folder}/model",
    )
    output_df = overwrite_table(
        predictions.select("event_id", "actual_kind", "predicted_kind", "confidence"),
        f"{folder}/event_kinds",
    )
    is_correct = col("actual_kind") == col("predicted_kind")
    accuracy = output_df.agg(
        count("actual_kind").alias("held_out"),
        avg(is_correct.cast("int")).alias("accuracy"),
    )
    write_report(accuracy, folder, "event_kinds")
    return output_df


def _fit_and_predict(
    train_df: DataFrame, inference_df: DataFrame, model_path: str
) -> DataFrame:
    """Add ``predicted_kind`` and ``confidence``. Training uses one weighted example per kind and key set."""
    key_set_counts = materialize(
        train_df.groupBy("actual_kind", "tokens").count(), "layouts"
    )
    kinds = lit(
        sorted(
            kind
            for (kind,) in key_set_counts.select("actual_kind").distinct().collect()
        )
        or list(KINDS)
    )
    labelled = key_set_counts.withColumn(
        "label", array_position(kinds, col("actual_kind")) - 1
    )
    model = fit_and_save(
        NaiveBayes(weightCol="count", smoothing=0.01), labelled, model_path
    )
    if model is None:
        return inference_df.withColumns(
            {"predicted_kind": lit(KINDS[0]), "confidence": lit(1 / len(KINDS))}
        )
    return (
        apply_model(model, inference_df)
        .withColumn("predicted_kind", get(kinds, col("prediction").cast("int")))
        .withColumn("confidence", array_max(vector_to_array("probability")))
    )
