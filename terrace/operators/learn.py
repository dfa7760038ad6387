"""Visa-purpose prediction with Spark ML (trees trained on the executors)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("gender", "arrival_mode", "airline", "residency_country", "port_code")
NUMERIC = ("age_in_years", "stay_days", "admitted_days", "admitted_missing")
# Columns with so many values at most are split by the rank of the value, the most frequent first.
FEW_VALUES = 16


def visa_features(silver_arrivals: DataFrame) -> DataFrame:
    """Traveller and trip attributes used to predict the visa purpose.

    Stay length and the length of the admission (admitted-until minus
    arrival) carry most of the signal; the visa class and the purpose itself
    are never used.
    """
    return silver_arrivals.select(
        "cicid",
        "visa_purpose",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("age_in_years"), F.lit(-1)).cast("double").alias("age_in_years"),
        F.coalesce(F.datediff("departure_date", "arrival_date"), F.lit(-9999)).cast("double").alias("stay_days"),
        F.coalesce(F.datediff("admitted_until", "arrival_date"), F.lit(-9999)).cast("double").alias("admitted_days"),
        F.col("admitted_until").isNull().cast("double").alias("admitted_missing"),
    )


def train_and_predict(
    train: DataFrame,
    holdout: DataFrame,
    label: str = "visa_purpose",
    categorical: Sequence[str] = CATEGORICAL,
    numeric: Sequence[str] = NUMERIC,
    trees: int = 40,
    depth: int = 8,
    seed: int = 7,
) -> DataFrame:
    """Fit a random forest on ``train`` and return ``(cicid, predicted)`` for ``holdout``."""
    places = [f"{c}__idx" for c in categorical]
    # One indexer for all columns counts their values in one pass.
    indexed = StringIndexer(inputCols=list(categorical), outputCols=places, handleInvalid="keep").fit(train)
    target = StringIndexer(inputCol=label, outputCol="__label")
    # A tree needs a bin for every value of a feature, the one for unknown values included.
    sizes = [len(values) + 1 for values in indexed.labelsArray]
    bins = max([32, *sizes])
    # Of a column with few values, every row would be counted for every way to cut these into two sets.  Their
    # places are split as numbers instead, which counts a row once.
    ranked = [place for place, size in zip(places, sizes) if size <= FEW_VALUES]
    as_numbers = SQLTransformer(statement=f"SELECT *{''.join(f', `{p}` + 0 AS `{p}_rank`' for p in ranked)} FROM __THIS__")
    inputs = [f"{place}_rank" if place in ranked else place for place in places]
    assembler = VectorAssembler(inputCols=[*inputs, *numeric], outputCol="__features")
    forest = RandomForestClassifier(
        labelCol="__label",
        featuresCol="__features",
        numTrees=trees,
        maxDepth=depth,
        maxBins=bins,
        seed=seed,
    )
    model = Pipeline(stages=[indexed, target, as_numbers, assembler, forest]).fit(train)
    labels = model.stages[1].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = back.transform(model.transform(holdout))
    return scored.select("cicid", "predicted")
