"""Modelling tables: the purchase and card training sets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PURCHASE_NUMERIC = ["purchase_value", "age", "time_since_signup_hours", "hour_of_day"]
PURCHASE_CATEGORICAL = ["day_of_week", "country", "source", "browser", "sex"]
CARD_FEATURES = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount"]


def purchase_training_set(enriched: DataFrame, label_col: str = "class", keep: list[str] = ()) -> DataFrame:
    """Id, the four numeric and five categorical features and the label; rows complete in these only.

    Columns in ``keep`` are added and may be null.
    """
    cols = ["purchase_id", *PURCHASE_NUMERIC, *PURCHASE_CATEGORICAL, label_col]
    return enriched.select(*cols, *keep).dropna(subset=[*PURCHASE_NUMERIC, *PURCHASE_CATEGORICAL, label_col])


def card_training_set(cards: DataFrame, features: list[str] = CARD_FEATURES, label_col: str = "Class",
                      id_col: str = "card_tx_id") -> DataFrame:
    """Rows complete in every column (no null, no NaN), features as one array."""
    cols = [id_col, *features, label_col]
    complete = reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() & (~F.isnan(c) if c in features else F.lit(True)) for c in cols],
    )
    return cards.filter(complete).select(
        id_col, F.col(label_col).cast("int").alias(label_col), F.array(*[F.col(c) for c in features]).alias("features")
    )
