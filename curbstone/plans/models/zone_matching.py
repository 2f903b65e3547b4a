"""Fuzzy matching of locations to golden zones using only zone name and borough."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone import runtime
from curbstone.functions.text import blank_if_null
from curbstone.operators.linkage import (
    SIMILARITY_COLUMNS,
    generate_candidate_pairs,
    normalize_words,
)
from curbstone.operators.lookup import Lookup
from curbstone.sources.run_store import RunStore

# Candidates scoring below this threshold are not worth a data steward's review.
MIN_SCORE = 0.02

# Locations (left) and golden zones (right) are compared on distinct (name, borough) values.
_LOCATION_COLUMNS = ["left", "borough"]
_GOLDEN_COLUMNS = ["right", "golden_borough"]
_FEATURES = (*SIMILARITY_COLUMNS, "same_borough")


def propose_matches(
    zones: DataFrame, crosswalk: DataFrame, golden: DataFrame, store: RunStore
) -> DataFrame:
    """Return the best golden zone and its score for each (``location_id``, ``zone``, ``borough``).

    A logistic regression trained on the active mappings weights the similarity features.
    The model is saved in `store`.
    """
    locations = Lookup.computed(
        zones.select("location_id", normalize_words("zone").alias("left"), "borough")
    )
    golden_records = Lookup.computed(
        golden.where("current_flag")
        .dropna(subset=["golden_zone_id", "canonical_zone_name"])
        .select(
            "golden_zone_id",
            normalize_words("canonical_zone_name"),
            blank_if_null("borough"),
        )
        .toDF("golden_zone_id", *_GOLDEN_COLUMNS)
        .distinct()
    )
    candidates = runtime.checkpoint(
        _build_candidate_pairs(locations.rows, golden_records.rows)
    )
    mapped = locations.join_to(crosswalk.where("active_flag"), ["location_id"], "inner")
    positive_pairs = golden_records.join_to(mapped, ["golden_zone_id"], "inner").select(
        *_LOCATION_COLUMNS, *_GOLDEN_COLUMNS
    )
    with store.run("train") as run:
        model = run.save_model(
            _train(candidates, runtime.checkpoint(positive_pairs.distinct()))
        )

    # Round the score so that floating-point noise in the weights does not change the selected
    # match between runs.
    score = F.round(vector_to_array(F.col("probability"))[1], 6)
    best_matches = (
        model.transform(_with_feature_vector(candidates))
        .withColumn("score", score)
        .groupBy(*_LOCATION_COLUMNS)
        .agg(F.min(F.struct(-F.col("score"), "golden_zone_id", "score")).alias("best"))
        .where(F.col("best.score") >= MIN_SCORE)
    )
    proposals = Lookup.computed(best_matches).join_to(locations.rows, _LOCATION_COLUMNS)
    return proposals.select("location_id", "best.golden_zone_id", "best.score")


def _build_candidate_pairs(
    locations: DataFrame, golden_records: DataFrame
) -> DataFrame:
    """Build the candidate pairs to score, with their features and a golden zone ID."""
    golden = golden_records.groupBy(*_GOLDEN_COLUMNS).agg(
        F.min("golden_zone_id").alias("golden_zone_id")
    )
    return (
        generate_candidate_pairs(
            locations.select("left"), golden_records.select("right")
        )
        .join(locations.select(*_LOCATION_COLUMNS).distinct(), "left")
        .join(golden, "right")
        .withColumn(
            "same_borough", (F.col("borough") == F.col("golden_borough")).cast("double")
        )
    )


def _train(candidates: DataFrame, positive_pairs: DataFrame) -> LogisticRegressionModel:
    """Train on mapped locations, using their other candidates as negative examples."""
    labelled = (
        candidates.join(
            positive_pairs.select(*_LOCATION_COLUMNS).distinct(),
            _LOCATION_COLUMNS,
            "left_semi",
        )
        .join(
            positive_pairs.withColumn("label", F.lit(1.0)),
            [*_LOCATION_COLUMNS, *_GOLDEN_COLUMNS],
            "left",
        )
        .select(*_FEATURES, F.coalesce("label", F.lit(0.0)).alias("label"))
    )
    # Add two synthetic examples as a prior: an all-zeros negative and an all-ones positive. This
    # keeps the model usable when the mappings yield no examples, or only one class.
    prior = candidates.sparkSession.range(0, 2, numPartitions=1).select(
        *(F.col("id").cast("double").alias(name) for name in labelled.columns)
    )
    examples = _with_feature_vector(runtime.checkpoint(labelled.union(prior)))
    return LogisticRegression(regParam=1e-3, tol=1e-4).fit(examples)


def _with_feature_vector(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("features", array_to_vector(F.array(*_FEATURES)))
