"""SQL views over the directory tables, for ad hoc queries."""

from __future__ import annotations

from firmroll.operators import directory
from firmroll.plans.inputs import company_view
from firmroll.sources.tables import Tables


def create_views(tables: Tables) -> None:
    """Register a snapshot's tables as temporary views of the same name, plus ``companies_full``.

    ``companies`` also exposes the derived columns ``phone_norm``, ``site_key`` and ``dedup_key``.
    """
    views = {name: tables[name] for name in tables.files if tables.exists(name)}
    if {"companies", "cities", "categories"} <= views.keys():
        views["companies"] = directory.with_match_keys(
            views["companies"], views["cities"]
        )
        views["companies_full"] = company_view(tables)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
