"""Models are accurate on holdout data and invariant to irrelevant input changes."""

import pyarrow.parquet as pq
import pytest

from firmroll.plans.learning import (
    CUT_OFF,
    learn_duplicate_matcher,
    predict_categories,
    resolve_entities,
)
from firmroll.plans.profiling import score_suspicious_records
from firmroll.sources.store import open_tables
from tests.helpers import (
    assert_same_rows,
    company,
    feed,
    record,
    sample_folder,
    write_tables,
)


def sample(table_name):
    return pq.read_table(f"{sample_folder('sf0.01')}/{table_name}.parquet").to_pylist()


def test_matcher_is_accurate_and_ignores_pair_order_row_order_and_holdout_labels(
    spark, tmp_path
):
    scores = learn_duplicate_matcher(
        spark, sample_folder("sf0.01"), str(tmp_path / "out")
    ).collect()
    labels = {
        review["review_id"]: review["same_company"] for review in sample("pair_reviews")
    }
    outcomes = [(row.predicted_same, labels[row.review_id]) for row in scores]
    tp = outcomes.count((True, True))
    errors = outcomes.count((True, False)) + outcomes.count((False, True))
    f1 = 2 * tp / (2 * tp + errors)
    assert f1 >= 0.9
    assert open_tables(spark, tmp_path / "out")[
        "pair_scores_quality"
    ].first().f1 == pytest.approx(f1)

    swapped = [
        {**review, "left_id": review["right_id"], "right_id": review["left_id"]}
        | ({"same_company": True} if review["queued_at"] >= CUT_OFF else {})
        for review in reversed(sample("pair_reviews"))
    ]
    altered_dir = write_tables(
        tmp_path / "in", companies=sample("companies"), pair_reviews=swapped
    )
    rescored = dict(
        learn_duplicate_matcher(spark, altered_dir)
        .select("review_id", "score")
        .collect()
    )
    assert rescored == {row.review_id: row.score for row in scores}


def test_entity_resolution_matches_holdout_labels_without_leakage(spark, tmp_path):
    entities = resolve_entities(
        spark, sample_folder("sf0.01"), str(tmp_path / "out")
    ).collect()
    entity_ids = {row.id: row.entity_id for row in entities}
    reviews = sample("pair_reviews")
    outcomes = [
        (
            entity_ids[review["left_id"]] == entity_ids[review["right_id"]],
            review["same_company"],
        )
        for review in reviews
        if review["queued_at"] >= CUT_OFF
        and {review["left_id"], review["right_id"]} < {*entity_ids}
    ]
    tp = outcomes.count((True, True))
    f1 = (
        2
        * tp
        / (2 * tp + outcomes.count((True, False)) + outcomes.count((False, True)))
    )
    metrics = open_tables(spark, tmp_path / "out")["entities_quality"].first()
    assert f1 >= 0.85 and metrics.f1 == pytest.approx(f1)

    training_reviews = [review for review in reviews if review["queued_at"] < CUT_OFF]
    tables = {"companies": sample("companies")[::-1], "cities": sample("cities")}
    altered_dir = write_tables(tmp_path / "in", pair_reviews=training_reviews, **tables)
    assert_same_rows(resolve_entities(spark, altered_dir), entities)


def test_category_predictions_are_accurate_and_ignore_case_and_holdout_labels(
    spark, tmp_path
):
    predicted = predict_categories(
        spark, sample_folder("sf0.01"), str(tmp_path / "out")
    ).collect()
    correct = [
        row.predicted_category == row.known_category
        for row in predicted
        if row.known_category
    ]
    metrics = open_tables(spark, tmp_path / "out")[
        "predicted_categories_quality"
    ].first()
    assert (
        metrics.accuracy == pytest.approx(sum(correct) / len(correct))
        and metrics.accuracy >= 0.45
    )

    uppercased = [
        {**row, "name": row["name"].upper()}
        | ({"category_id": 1} if row["created_at"] >= CUT_OFF else {})
        for row in reversed(sample("companies"))
    ]
    altered_dir = write_tables(
        tmp_path / "in", companies=uppercased, categories=sample("categories")
    )
    actual = predict_categories(spark, altered_dir).drop("known_category")
    assert_same_rows(
        actual, [(row.id, row.predicted_category, row.confidence) for row in predicted]
    )


def test_injected_anomalies_rank_above_normal_records_with_reasons(spark, tmp_path):
    def make_record(number, **overrides):
        defaults = {
            "address": f"ул. Лесная, д. {number}",
            "rating": "4.0",
            "reviews_count": "12",
        }
        return record(number, **{**defaults, **overrides})

    # Synthetic anomalies, keyed by the reason codes they should trigger.
    anomalies = {
        "STAND_IN_ID": make_record(0),
        "FILLER_NAME": make_record(2001, name="ООО «Тест»"),
        "COPY_OF_PUBLISHED ID_OUT_OF_RANGE": make_record(
            9000000001, name="Фирма 1", address="д. 1"
        ),
        "PATTERN_PHONE": make_record(2002, phone="+7 (000) 000-00-00"),
        "RATED_WITHOUT_REVIEWS": make_record(2003, reviews_count="0"),
        "IMPLAUSIBLE_REVIEWS": make_record(2004, reviews_count="2147483647"),
    }
    folder = write_tables(
        tmp_path,
        companies=[
            company(n, address=f"д. {n}", rating=f"{3 + n % 2}.5") for n in range(1, 60)
        ],
        export_rows=feed([*map(make_record, range(1000, 1030)), *anomalies.values()])
        + feed(
            [
                make_record(n, rating="5", site="https://x.example")
                for n in range(3000, 3030)
            ],
            "b.csv",
        ),
    )
    ranked = sorted(score_suspicious_records(spark, folder).collect())
    reasons = {row.id: " ".join(row.reasons) for row in ranked}
    assert [reasons[anomaly["id"]] for anomaly in anomalies.values()] == list(anomalies)
    assert reasons["c_003000"] == "INFLATED_FILE CROWDED_SITE"
    assert [(row.id, row.score) for row in ranked[-30:]] == [
        (f"c_00{n}", 0) for n in range(1000, 1030)
    ]
