"""Validate job results against reference SQL, brute-force implementations or invariants."""

import duckdb

from firmroll.plans import analytics, audit, export, listing, report
from firmroll.schemas import TABLES
from tests.brute_force import jobs, laws
from tests.brute_force.dataset import Dataset
from tests.helpers import assert_same_rows, to_comparable_rows

REFERENCE_QUERIES = {
    name.removesuffix("_SQL").lower(): statement
    for module in (analytics, audit, export, listing, report)
    for name, statement in vars(module).items()
    if name.endswith("_SQL") and not name.startswith("_")
}

# Maps each job that returns chunked lists to its unchunked equivalent.
CONTACT_PARTS = {
    "shared_site_parts": "shared_sites",
    "shared_phone_parts": "shared_phones",
}


def collect_ordered_parts(rows):
    """Yield each two-column key with the columns after ``part``, asserting parts run 1..n."""
    for key, parts in jobs.group_by(sorted(rows), lambda row: row[:2]).items():
        part_numbers, *columns = list(zip(*parts))[2:]
        assert part_numbers == tuple(range(1, len(parts) + 1))
        yield key, *columns


class Expectations:
    """Expected job results for the tables in one folder."""

    def __init__(self, folder):
        self.data = Dataset(folder)
        self.database = duckdb.connect()
        for table in TABLES:
            self.database.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def specified(self, job):
        return self.database.sql(REFERENCE_QUERIES[job]).fetchall()

    def check(self, job, result):
        if job == "publish_standard_analytics":
            counts = dict(to_comparable_rows(result))
            assert len(counts) == 8 and counts == {
                n: len(self.specified(n)) for n in counts
            }
        elif job in CONTACT_PARTS:
            parts = collect_ordered_parts(to_comparable_rows(result))
            merged = [
                (*key, ", ".join(ids), "; ".join(members))
                for key, ids, members in parts
            ]
            assert_same_rows(merged, self.specified(CONTACT_PARTS[job]))
        elif job == "fixed_id_parts":
            merged = [
                (*key, ", ".join(ids))
                for key, _, ids in collect_ordered_parts(to_comparable_rows(result))
            ]
            expected = self.specified("fixed_ids_by_code")
            assert_same_rows(
                merged, [(code, field, ids) for code, field, _, ids in expected if ids]
            )
        elif job in REFERENCE_QUERIES:
            assert_same_rows(result, self.specified(job))
        elif hasattr(laws, job):
            getattr(laws, job)(to_comparable_rows(result), self.data)
        else:
            assert_same_rows(result, getattr(jobs, job)(self.data))
