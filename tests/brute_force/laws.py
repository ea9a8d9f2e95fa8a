"""Invariant checks for jobs whose results are approximate or only partly specified.

Each check takes the job's output rows as tuples and the input ``Dataset``.
"""

from collections import Counter
from datetime import UTC, datetime

from tests.brute_force import jobs
from tests.brute_force import records as r
from tests.brute_force.jobs import group_by, pick

CUT_OFF = datetime(2025, 7, 1, tzinfo=UTC)


def approx_distinct_counts(rows, data):
    periods = {
        **group_by(data.cleaned, lambda row: f"{row['received_at']:%F}"),
        "all": data.cleaned,
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (p, len(group)) for p, group in periods.items()
    )
    for period, _, *estimates in rows:
        keys = [
            (x["id"], x["key"], r.digits(x["phone"]), r.site_key(x["site"]))
            for x in periods[period]
        ]
        for column, estimate in enumerate(estimates):
            exact = len({key[column] for key in keys} - {None})
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def approx_review_quantiles(rows, data):
    with_city = [company for company in data.view if company["city"] is not None]
    groups = group_by(with_city, lambda company: pick(company, "source", "city"))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(g)) for key, g in groups.items()
    )
    for source, city, n, *estimates in rows:
        counts = sorted(company["reviews_count"] for company in groups[source, city])
        assert estimates == sorted(estimates)
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            allowed = [
                v
                for rank, v in enumerate(counts, 1)
                if abs(rank - q * n) <= 0.005 * n + 1
            ]
            assert estimate in allowed


def frequent_contacts(rows, data):
    exact = Counter(contact for row in data.cleaned for contact in r.contacts(row))
    totals = Counter(kind for kind, _ in exact.elements())
    reported = {(kind, contact): estimate for kind, contact, estimate in rows}
    assert len(reported) == len(rows) and set(reported) <= set(exact)
    for key, count in exact.items():
        error_bound = totals[key[0]] / 1000
        if key in reported:
            assert count >= error_bound and abs(reported[key] - count) <= error_bound
        else:
            assert count < 2 * error_bound


def extend_dimensions(rows, data):
    for field, table in (("city", "cities"), ("category", "categories")):
        existing_ids = {row["name"]: row["id"] for row in data[table]}
        counts = Counter(
            row[field] for row in r.accepted(data.screened) if row[field] is not None
        )
        dim_rows = [row[1:] for row in rows if row[0] == field]
        assert sorted(name for name, *_ in dim_rows) == sorted({*existing_ids, *counts})
        assert len({dim_id for _, dim_id, *_ in dim_rows}) == len(dim_rows)
        for name, dim_id, is_new, record_count in dim_rows:
            assert (dim_id, is_new, record_count) == (
                existing_ids.get(name, dim_id),
                name not in existing_ids,
                counts[name],
            )


def learn_duplicate_matcher(rows, data):
    expected = [
        pick(review, "review_id", "left_id", "right_id")
        for review in data["pair_reviews"]
        if review["left_id"] in data.by_id and review["right_id"] in data.by_id
        if review["queued_at"] >= CUT_OFF or review["same_company"] is None
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5) for *_, score, is_match in rows
    )


def predict_categories(rows, data):
    train_labels = {
        c["id"]: c["category"]
        for c in data.view
        if c["category"] and c["created_at"] < CUT_OFF
    }
    expected = [
        pick(company, "id", "category")
        for company in data.view
        if company["id"] not in train_labels
    ]
    assert sorted(row[:2] for row in rows) == sorted(expected)
    categories = set(train_labels.values())
    for *_, category, confidence in rows:
        if train_labels:
            assert category in categories and 0 <= confidence <= 1
        else:
            assert category is None and confidence is None


def score_suspicious_records(rows, data):
    assert sorted(row[1:4] for row in rows) == sorted(
        (*r.position(x), x["id"]) for x in data.valid
    )
    ranked = sorted(rows, key=lambda row: (-row[5], row[1:3]))
    assert [row[0] for row in ranked] == list(range(1, len(rows) + 1))
    assert all(
        0 <= score < 1 and bool(score) == bool(reasons) for *_, score, reasons in rows
    )


def explain_rejections(rows, data):
    assert sorted(row[:-1] for row in rows) == sorted(jobs.explain_rejections(data))
    assert all(reason and (value or "") in reason for *_, value, _, _, reason in rows)
    assert all(
        len({row[4] for row in group}) == 1 for group in group_by(rows, -1).values()
    )


def resolve_entities(rows, data):
    assert sorted(row[0] for row in rows) == sorted(data.by_id)
    for entity_id, members in group_by(rows, 1).items():
        assert entity_id == min(members)[0] and {row[2] for row in members} == {
            len(members)
        }
    for key, group in group_by(
        rows, lambda row: r.entity_key(data.by_id[row[0]])
    ).items():
        assert key is None or len({row[1] for row in group}) == 1
