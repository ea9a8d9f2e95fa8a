"""Version history needs one shuffle; splitting hot IDs into slices gives the same result."""

import re

from firmroll.operators.history import versions
from firmroll.plans.inputs import company_view, valid_feed
from firmroll.settings import HOT_KEY_ROWS
from firmroll.sources.store import open_tables
from tests.helpers import assert_same_rows, at, company, feed, record, write_tables


def test_versions_use_single_shuffle_without_hot_keys(
    spark, configure, capsys, tmp_path
):
    updates = [
        (1, "А", 1),
        (1, "Б", 2),
        (1, "А", 2),
        (1, "Б", 3),
        (1, "А", 4),
        (2, "В", 5),
    ]
    rows = feed(
        record(number, name=name, exported_at=at(hour))
        for number, name, hour in updates
    )
    published = [company(1, updated_at=at(1)), company(2, name="Г", updated_at=None)]
    tables = open_tables(
        spark, write_tables(tmp_path, export_rows=rows, companies=published)
    )
    expected = [
        ("c_000001", 1, "А", at(1), at(3)),
        ("c_000001", 2, "Б", at(3), at(4)),
        ("c_000001", 3, "А", at(4), None),
        ("c_000002", 1, "Г", None, at(5)),
        ("c_000002", 2, "В", at(5), None),
    ]
    for hot_key_threshold in (3, 100):
        configure({HOT_KEY_ROWS: hot_key_threshold})
        actual = versions(valid_feed(tables), company_view(tables))
        assert_same_rows(
            actual.select("id", "version", "name", "valid_from", "valid_to"), expected
        )
    actual.explain()
    assert re.findall("Exchange|Join", capsys.readouterr().out) == ["Exchange"]
