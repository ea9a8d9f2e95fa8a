"""Parquet tables as lists of dicts, and an in-memory company directory for simulating loads."""

from collections import Counter
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force import records as r


class Dataset:
    """Lazily loaded tables from a folder, with cached intermediate results shared across jobs."""

    def __init__(self, folder):
        self.table = cache(
            lambda name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        )

    def __getitem__(self, name):
        return self.table(name)

    @cached_property
    def aliases(self):
        return {row["alias_key"]: row["city_name"] for row in self["city_aliases"]}

    @cached_property
    def view(self):
        cities = {row["id"]: row["name"] for row in self["cities"]}
        categories = {row["id"]: row["name"] for row in self["categories"]}
        return [
            {
                **row,
                "city": cities.get(row["city_id"]),
                "category": categories.get(row["category_id"]),
            }
            for row in self["companies"]
        ]

    @cached_property
    def by_id(self):
        return {company["id"]: company for company in self.view}

    @cached_property
    def cleaned(self):
        return self.clean(self["export_rows"])

    @cached_property
    def valid(self):
        return [row for row in self.cleaned if not row["errors"]]

    @cached_property
    def screened(self):
        return r.screen_records(self.cleaned, self.view)

    @cached_property
    def items(self):
        return [item for file in self["page_files"] for item in r.page_items(file)]

    @cached_property
    def screened_items(self):
        return r.screen_items(self.clean(self.items))

    @cached_property
    def csv_records(self):
        return [record for file in self["csv_files"] for record in r.csv_records(file)]

    def clean(self, rows):
        return [r.clean(row, self.aliases) for row in rows]


class Directory:
    """In-memory state: companies by id, dimension names, per-file reject/fix counts and run log."""

    def __init__(self, data, empty=False):
        def get_rows(name):
            return [] if empty else data[name]

        self.data = data
        self.companies = (
            {} if empty else {c["id"]: {**c, "change": "KEPT"} for c in data.view}
        )
        self.cities = [row["name"] for row in get_rows("cities")]
        self.categories = [row["name"] for row in get_rows("categories")]
        self.rejects = Counter(
            row["source_file"] for row in get_rows("staging_rejects")
        )
        self.fixes = Counter(row["source_file"] for row in get_rows("load_fixes"))
        self.runs = list(get_rows("load_runs"))

    def load_pages(self, files=None):
        files = [
            file
            for file in files or self.data["page_files"]
            if r.is_page(file["file_name"])
        ]
        items = self.data.clean(item for file in files for item in r.page_items(file))
        return self._store(
            "json_pages", (f["file_name"] for f in files), r.screen_items(items)
        )

    def load_csv(self):
        self.companies = {
            i: c for i, c in self.companies.items() if c["source"] != "review_csv"
        }
        screened_rows = r.screen_records(
            self.data.clean(self.data.csv_records), self.companies.values()
        )
        return self._store(
            "review_csv",
            (f["file_name"] for f in self.data["csv_files"]),
            screened_rows,
        )

    def sizes(self):
        return {
            "companies": len(self.companies),
            "cities": len(self.cities),
            "categories": len(self.categories),
            "staging_rejects": self.rejects.total(),
            "load_fixes": self.fixes.total(),
            "load_runs": len(self.runs),
        }

    def _store(self, source, file_names, screened_rows):
        for name in file_names:
            del self.rejects[name], self.fixes[name]
        change_counts = Counter()
        for row in screened_rows:
            if row["verdict"] != "ACCEPTED":
                self.rejects[row["source_file"]] += 1
                continue
            existing = self.companies.get(row["id"])
            change = "UPDATED" if existing else "INSERTED"
            original_source = existing["source"] if existing else source
            self.companies[row["id"]] = {
                **row,
                "source": original_source,
                "change": change,
            }
            change_counts[change] += 1
            self.fixes[row["source_file"]] += len(row["fixes"])
            self.cities += {row["city"]} - {None, *self.cities}
            self.categories += {row["category"]} - {None, *self.categories}
        rejected_count = len(screened_rows) - change_counts.total()
        self.runs.append(
            (
                source,
                len(screened_rows),
                change_counts["INSERTED"],
                change_counts["UPDATED"],
                rejected_count,
            )
        )
        return self
