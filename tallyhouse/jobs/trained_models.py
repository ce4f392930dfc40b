"""Registry of models stored in the warehouse, each in a directory with its predictions and evaluation report.

A model is named after its predictions table. Retraining overwrites the model, predictions and report.
"""

from tallyhouse.models import (
    delivery_time,
    event_kinds,
    recommendations,
    refund_risk,
    segments,
)

# Trainer arguments: the raw events, then the cutoff or exchange rates where required, then the model directory.
TRAINERS_WITH_CUTOFF = {
    "refund_risk": refund_risk.score_orders,
    "delivery_hours": delivery_time.predict_orders,
    "recommendations": recommendations.recommend,
}
TRAINERS_WITH_RATES = {"customer_segments": segments.segment_customers}
EVENT_ONLY_TRAINERS = {"event_kinds": event_kinds.recover_kinds}
TRAINERS = TRAINERS_WITH_CUTOFF | TRAINERS_WITH_RATES | EVENT_ONLY_TRAINERS


def model_folder(warehouse: str, name: str) -> str:
    """Return the warehouse directory of the model ``name``."""
    return f"{warehouse}/models/{name}"


def prediction_paths(warehouse: str) -> dict[str, str]:
    """Map each model name to the path of its predictions table, which exists only after training."""
    return {name: f"{model_folder(warehouse, name)}/{name}" for name in TRAINERS}
