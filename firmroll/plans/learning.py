"""Jobs that train on labeled data from before a cut-off and predict on the remaining rows.

Later labels form a holdout set. Its evaluation metrics are published with the predictions, so
that consumers can judge how reliable they are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmroll.operators import learning, resolution
from firmroll.operators.directory import with_match_keys, with_dimension_name
from firmroll.plans.inputs import read_companies_for_matching
from firmroll.runtime import materialize
from firmroll.sources.store import Store, open_tables

log = logging.getLogger(__name__)

CUT_OFF = datetime(2025, 7, 1, tzinfo=UTC)


def learn_duplicate_matcher(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Train on labeled pairs queued before the cut-off, then score later or unlabeled pairs."""
    tables = open_tables(spark, folder)
    pairs_df = materialize(
        learning.pair_features(tables["pair_reviews"], tables["companies"])
    )
    is_train = _decided_before(cut_off)
    scored_df = learning.score_pairs(
        pairs_df.filter(is_train), pairs_df.filter(~is_train)
    ).select(
        "review_id", "left_id", "right_id", "score", "predicted_same", "same_company"
    )
    store = Store.at(spark, output, "matcher")
    return _publish_predictions(
        store, "pair_scores", scored_df, learning.pair_quality
    ).drop("same_company")


def resolve_entities(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Assign each company an entity id, using a matcher trained on reviews before the cut-off."""
    tables = open_tables(spark, folder)
    companies_df = materialize(
        with_match_keys(read_companies_for_matching(tables), tables["cities"])
    )
    reviews_df = tables["pair_reviews"]
    is_train = _decided_before(cut_off)

    def evaluate(entities_df: DataFrame) -> DataFrame:
        labels_df = entities_df.select("id", "entity_id")
        holdout_df = resolution.join_pair_labels(
            reviews_df.filter(~is_train), labels_df
        )
        return learning.pair_quality(
            holdout_df.withColumn("predicted_same", F.expr("left = right"))
        )

    entities_df = resolution.resolve_entities(companies_df, reviews_df.filter(is_train))
    return _publish_predictions(
        Store.at(spark, output, "entities"), "entities", entities_df, evaluate
    )


def predict_categories(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cut_off: datetime = CUT_OFF,
) -> DataFrame:
    """Predict a category for uncategorized companies and those added since the cut-off."""
    tables = open_tables(spark, folder)
    companies_df = with_dimension_name(
        tables["companies"], tables["categories"], "category"
    )
    is_train = (F.col("created_at") < F.lit(cut_off)) & F.col("category").isNotNull()
    inference_df = companies_df.filter(~is_train).selectExpr(
        "id", "category AS known_category", "name"
    )
    predictions_df = learning.predict_categories(
        companies_df.filter(is_train), inference_df
    ).drop("name")
    store = Store.at(spark, output, "categories")
    return _publish_predictions(
        store, "predicted_categories", predictions_df, learning.category_quality
    )


def _decided_before(cut_off: datetime) -> Column:
    return (F.col("queued_at") < F.lit(cut_off)) & F.col("same_company").isNotNull()


def _publish_predictions(
    store: Store,
    table_name: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    txn = store.begin()
    metrics_df = txn.replace(
        f"{table_name}_quality", evaluate(txn.replace(table_name, predictions_df))
    )
    log.info("%s on the answers held back: %s", table_name, metrics_df.first().asDict())
    return txn.commit()[table_name]
