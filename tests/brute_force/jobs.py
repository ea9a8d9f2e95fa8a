"""Reference implementations of jobs with exact results.

Each job has one function that computes its expected rows from a ``Dataset``.
"""

import csv
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from statistics import mean, median

from tests.brute_force import records as r
from tests.brute_force.dataset import Directory
from tests.brute_force.records import FIELDS, VALUES, position


def pick(row, *columns):
    return tuple(row[column] for column in columns)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return dict(groups)


def round_half_up(value, decimals):
    return Decimal(int(Fraction(value) * 10**decimals + Fraction(1, 2))).scaleb(
        -decimals
    )


def percent(part, total):
    return round_half_up(Fraction(100 * part, total), 1) if total else None


def codes(row, *fields):
    return [code for field, code, *_ in row["fixes"] if field in fields]


def trigrams(text):
    return {text[start : start + 3] for start in range(len(text) - 2)}


def jaccard(a, b):
    return len(a & b) / len(a | b)


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, 1):
            costs.append(
                min(prev_costs[j] + 1, costs[-1] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def connected_components(rows, links):
    """Yield groups of rows transitively connected by shared keys from ``links(row)``."""
    by_link = group_by([(link, row) for row in rows for link in links(row)], 0)
    seen = set()
    for start in rows:
        group, stack = [], [start]
        while stack:
            row = stack.pop()
            if row["id"] not in seen:
                seen.add(row["id"])
                group.append(row)
                stack += [
                    other for link in links(row) for _, other in by_link.pop(link, [])
                ]
        if group:
            yield sorted(group, key=lambda member: member["id"])


def clean_company_records(data):
    return [(*position(row), *pick(row, *FIELDS, "fixes")) for row in data.cleaned]


def validate_records(data):
    return [
        (*position(row), row["errors"], next(iter(row["errors"]), None))
        for row in data.cleaned
    ]


def repair_mojibake(data):
    for row in data["export_rows"]:
        for field in set(FIELDS) - {"rating", "reviews_count"}:
            if row[field] and r.repaired(row[field]) != row[field]:
                yield *position(row), field, row[field], r.repaired(row[field])


def normalize_text(data):
    fields = ("id", "name", "category", "address")
    for row in data.cleaned:
        fix_counts = pick(
            Counter(codes(row, *fields)), "MOJIBAKE_FIXED", "WHITESPACE_TRIMMED"
        )
        yield *position(row), *pick(row, *fields), *fix_counts


def canonicalize_cities(data):
    return [
        (*position(row), row["city"], row["status"], codes(row, "city"))
        for row in data.cleaned
    ]


def parse_ratings(data):
    for row in data.cleaned:
        fix_code = next(iter(codes(row, "rating")), None)
        yield *position(row), row["rating"], fix_code, row["rating_error"]


def parse_review_counts(data):
    return [
        (*position(row), row["reviews_count"], row["count_error"])
        for row in data.cleaned
    ]


def clean_sites(data):
    for row in data.cleaned:
        site = row["site"]
        has_warning = row["refused_site"] is not None
        label = site and re.sub("^https?://", "", site)
        yield *position(row), site, r.site_key(site), label, has_warning, codes(
            row, "site"
        )


def check_phones(data):
    for row in data.cleaned:
        phone = row["phone"]
        yield *position(row), phone, r.digits(phone), r.phone_warning(phone), codes(
            row, "phone"
        )


def build_entity_keys(data):
    return [
        (*position(row), r.name_key(row["name"]), row["key"]) for row in data.cleaned
    ]


def read_json_pages(data):
    return [(*position(row), *pick(row, *FIELDS)) for row in data.items]


def read_csv_records(data):
    return [(*position(row), *pick(row, *FIELDS)) for row in data.csv_records]


def as_bigint(value):
    is_number = type(value) in (int, Decimal)
    return int(value) if is_number and -(2**63) <= int(value) < 2**63 else None


def count_page_items(data):
    for file in data["page_files"]:
        if r.is_page(file["file_name"]):
            page = r.parse_json_object(file["body"])
            declared = (
                as_bigint((page or {}).get(name))
                for name in ("page", "per_page", "total")
            )
            yield file["file_name"], page is not None, *declared, len(
                r.page_items(file)
            )


def reconcile_page_totals(data):
    files = sorted(data["page_files"], key=lambda file: file["file_name"])
    pages = [
        r.parse_json_object(file["body"])
        for file in files
        if r.is_page(file["file_name"])
    ]
    totals = [
        int(p["total"]) for p in pages if p and type(p.get("total")) in (int, Decimal)
    ]
    total_check = (
        (as_bigint(totals[0]), totals[0] == len(data.items)) if totals else (None, None)
    )
    yield len(pages), len(files) - len(pages), pages.count(None), len(
        data.items
    ), *total_check


def check_page_sequence(data):
    pages = [file for file in data["page_files"] if r.is_page(file["file_name"])]
    numbered = sorted(
        (int(f["file_name"][5:-5]), f["file_name"], f["body"]) for f in pages
    )
    too_large = [name for number, name, _ in numbered if number >= 2**63]
    yield from (("NUMBER_TOO_LARGE", None, None, name) for name in too_large)
    numbered, prev_number = [
        page for page in numbered if page[1] not in too_large
    ], None
    for number, name, body in numbered:
        if number > (prev_number or 0) + 1:
            yield "MISSING", (prev_number or 0) + 1, number - 1, None
        page = r.parse_json_object(body)
        metadata = {
            k: int(v) for k, v in (page or {}).items() if type(v) in (int, Decimal)
        }
        items = r.page_items({"file_name": name, "body": body})
        issues = {
            "REPEATED": number == prev_number,
            "UNREADABLE": page is None,
            "MISLABELLED": metadata.get("page", number) != number,
            "SHORT": len(items) < metadata.get("per_page", 0)
            and number < numbered[-1][0],
        }
        yield from ((issue, number, number, name) for issue in issues if issues[issue])
        prev_number = number


def describe_csv_formats(data):
    for file in data["csv_files"]:
        body = file["body"].removeprefix(chr(0xFEFF))
        lines = re.findall(".*\n|.+", body)
        reader = csv.reader(lines)
        records = [
            (cells, re.search("\r?\n", lines[reader.line_num - 1])) for cells in reader
        ]
        line_endings = {
            "CRLF" if eol[0] == "\r\n" else "LF" for _, eol in records if eol
        }
        header, *rows = [cells for cells, _ in records] or [[]]
        width_diffs = [len(cells) - max(len(header), 1) for cells in rows if cells]
        yield (
            *(file["file_name"], body != file["body"]),
            "MIXED" if len(line_endings) == 2 else next(iter(line_endings), None),
            *(
                len(rows),
                rows.count([]),
                sum(n < 0 for n in width_diffs),
                sum(n > 0 for n in width_diffs),
            ),
            sum("\n" in "".join(cells) for cells in rows),
        )


def check_csv_quotes(data):
    for file in data["csv_files"]:
        records = list(r.split_records_leniently(file["body"]))
        for row_no, record in enumerate(records, 1):
            _, well_formed, unclosed = r.scan_csv(record)
            shape = (
                record.count("\n") + 1,
                r.cell_count(record),
                r.cell_count(records[0]),
            )
            if unclosed or not well_formed:
                issue = "STRAY_QUOTE" if unclosed else "LOOSE_QUOTE"
                yield file["file_name"], row_no, issue, *shape
            elif shape[0] > 1 and shape[1] != shape[2]:
                yield file["file_name"], row_no, "RAGGED_SPAN", *shape


def audit_corrections(data):
    for fix in data["load_fixes"]:
        field = fix["field"]
        fix_details = pick(fix, "id", "external_id", "field", "fix_code")
        if fix["old_value"] is None or field not in set(FIELDS) - {"reviews_count"}:
            yield *fix_details, None, False, "UNCHECKABLE"
            continue
        row = r.clean({**dict.fromkeys(FIELDS), field: fix["old_value"]}, data.aliases)
        company = data.by_id.get(fix["external_id"])
        state = company and ("CURRENT" if company[field] == row[field] else "DIFFERENT")
        reproduced = (
            pick(fix, "field", "fix_code", "old_value", "new_value") in row["fixes"]
        )
        value = None if row[field] is None else str(row[field])
        yield *fix_details, value, reproduced, state or "NO_COMPANY"


def check_directory_integrity(data):
    def make_duplicate_check(table, column):
        counts = Counter(row[column] for row in data[table])
        return lambda row: counts[row[column]] > 1

    rules = {
        "companies": {
            "ID_FORMAT": lambda c: not r.VALID_ID_PATTERN.fullmatch(c["id"]),
            "ID_UNIQUE": make_duplicate_check("companies", "id"),
            "NAME_PRESENT": lambda c: not c["name"].strip(" "),
            "RATING_RANGE": lambda c: not 0 <= (c["rating"] or 0) <= 5,
            "REVIEWS_RANGE": lambda c: c["reviews_count"] < 0,
            "CITY_KNOWN": lambda c: c["city_id"] is not None and c["city"] is None,
            "CATEGORY_KNOWN": lambda c: c["category_id"] is not None
            and c["category"] is None,
            "AUDIT_ORDER": lambda c: c["updated_at"] < c["created_at"],
        },
        "load_runs": {
            "FINISHED": lambda x: not x["finished_at"]
            or x["finished_at"] < x["started_at"],
            "COUNTS_ADD_UP": lambda run: run["rows_read"]
            != sum(pick(run, "rows_inserted", "rows_updated", "rows_rejected")),
        },
    }
    for table in ("cities", "categories"):
        rules[table] = {
            "ID_UNIQUE": make_duplicate_check(table, "id"),
            "NAME_UNIQUE": make_duplicate_check(table, "name"),
        }
    for table, checks in rules.items():
        rows = data.view if table == "companies" else data[table]
        for rule, is_violation in checks.items():
            ids = [row["id"] for row in rows if is_violation(row)]
            yield table, rule, len(rows), len(ids), str(min(ids)) if ids else None


def check_csv_headers(data):
    for file in data["csv_files"]:
        header = next(iter(r.parse_csv_cells(file["body"])), [])
        missing = [field for field in FIELDS if field not in header]
        unexpected = [cell for cell in header if cell not in FIELDS]
        yield file["file_name"], header, header == list(FIELDS), missing, unexpected


def vanished_companies(data):
    source_ids = {r.normalized(item["id"]) for item in data.items}
    for company in data.view:
        if company["source"] == "json_pages" and company["id"] not in source_ids:
            yield pick(company, "id", "name", "source_file", "updated_at")


def _verdict_rows(screened):
    return [
        (*position(row), *pick(row, "id", "verdict", "twin_id")) for row in screened
    ]


def screen_page_items(data):
    return _verdict_rows(data.screened_items)


def screen_export_rows(data):
    return _verdict_rows(data.screened)


def correction_journal(data):
    for row in r.accepted(data.screened):
        yield from ((row["source_file"], row["id"], *fix) for fix in row["fixes"])


def contact_warnings(data):
    id_by_contact = {
        contact: i for i in sorted(data.by_id) for contact in r.contacts(data.by_id[i])
    }
    for row in data.screened:
        if row["verdict"] in ("ACCEPTED", "ALREADY_IN_DB", "DUPLICATE_COMPANY"):
            if row["refused_site"]:
                yield *position(row), "BAD_SITE", row["id"], row["refused_site"], None
            if r.phone_warning(row["phone"]):
                yield *position(row), "BAD_PHONE", row["id"], row["phone"], None
        for kind, value in r.contacts(row) if row["verdict"] == "ACCEPTED" else []:
            if (kind, value) in id_by_contact:
                code = f"SHARED_{kind.upper()}"
                yield *position(row), code, row["id"], value, id_by_contact[kind, value]
            id_by_contact[kind, value] = row["id"]


def export_scorecard(data):
    counts = Counter(
        (row["source_file"], "verdict", row["verdict"]) for row in data.screened
    )
    counts.update((fix[0], "fix", fix[3]) for fix in correction_journal(data))
    counts.update(
        (warning[0], "warning", warning[2]) for warning in contact_warnings(data)
    )
    totals = Counter(row["source_file"] for row in data.screened)
    for (file, _), keys in group_by(counts, lambda key: key[:2]).items():
        for rank, key in enumerate(
            sorted(keys, key=lambda key: (-counts[key], key)), 1
        ):
            yield *key, counts[key], totals[file], percent(
                counts[key], totals[file]
            ), rank


def replace_file_journals(data):
    before = Directory(data)
    after = Directory(data).load_pages()
    reloaded = {
        file["file_name"] for file in data["page_files"] if r.is_page(file["file_name"])
    }
    for journal, old, new in (
        ("staging_rejects", before.rejects, after.rejects),
        ("load_fixes", before.fixes, after.fixes),
    ):
        yield from (
            (journal, file, file in reloaded, old[file], new[file])
            for file in old + new
        )


def release_from_quarantine(data):
    rows = []
    for reject in data["staging_rejects"]:
        raw = r.item_fields(r.parse_json_object(reject["raw"]))
        cleaned = r.clean(raw, data.aliases)
        unshifted = "COLUMN_SHIFT" in cleaned["errors"] and cleaned["address"] is None
        if unshifted:
            raw = {
                **raw,
                "address": raw["city"],
                "city": raw["category"],
                "category": None,
            }
        rows.append({**raw, "reject_id": reject["id"], "unshifted": unshifted})
    screened = r.screen_records(
        data.clean(rows), data.view, lambda row: row["reject_id"]
    )
    return [
        pick(row, "reject_id", *FIELDS, "unshifted") for row in r.accepted(screened)
    ]


def _stored_company_rows(directory, *extra_columns):
    for c in directory.companies.values():
        keys = r.digits(c["phone"]), r.entity_key(c)
        yield *pick(c, *FIELDS), *keys, *pick(
            c, "source", "source_file", *extra_columns
        )


def load_json_pages(data):
    return _stored_company_rows(Directory(data).load_pages(), "change")


def load_daily_deliveries(data):
    pages = [file for file in data["page_files"] if r.is_page(file["file_name"])]
    directory = Directory(data)
    for day, files in sorted(
        group_by(pages, lambda file: file["fetched_at"].date()).items()
    ):
        before = dict(directory.companies)
        _, read, inserted, updated, rejected = directory.load_pages(files).runs[-1]
        after = directory.companies
        changed = sum(
            pick(old, *FIELDS) != pick(after[i], *FIELDS) for i, old in before.items()
        )
        yield day, len(files), read, inserted, updated, changed, rejected, len(after)


def fill_directory_gaps(data):
    by_key = {r.entity_key(c): c for c in sorted(data.view, key=lambda c: c["id"])}
    candidates = defaultdict(list)
    ids_by_contact = defaultdict(set)
    for row in sorted(data.valid, key=position):
        company = data.by_id.get(row["id"]) or (row["key"] and by_key.get(row["key"]))
        for field in ("category", "city", "address", "site", "phone"):
            if company and company[field] is None and row[field] is not None:
                candidates[company["id"], field].append(row)

    def get_contact_key(field, row):
        key = {"phone": r.digits, "site": r.site_key}.get(field, lambda _: None)(
            row[field]
        )
        return None if key is None else (field, key)

    existing = {(c["id"], field): [c] for c in data.view for field in ("phone", "site")}
    for (company_id, field), rows in [*existing.items(), *candidates.items()]:
        for key in filter(None, (get_contact_key(field, row) for row in rows)):
            ids_by_contact[key].add(company_id)
    for (company_id, field), rows in candidates.items():
        shared_with = ids_by_contact[get_contact_key(field, rows[0])] - {company_id}
        is_consistent = len({row[field] for row in rows}) == 1
        status = (
            "CONFLICT" if not is_consistent else "SHARED" if shared_with else "FILLED"
        )
        yield company_id, field, status, len(rows), rows[0][field], *position(rows[0])


def load_csv_export(data):
    return _stored_company_rows(Directory(data).load_csv(), "change")


def preview_csv_load(data):
    before, after = (
        {
            i: company
            for i, company in state.companies.items()
            if company["source"] == "review_csv"
        }
        for state in (Directory(data), Directory(data).load_csv())
    )
    for i, company in (before | after).items():
        if i in before and i in after:
            changed = [field for field in VALUES if before[i][field] != after[i][field]]
            yield i, company["name"], "CHANGED" if changed else "SAME", changed
        else:
            yield i, company["name"], "ADDED" if i in after else "REMOVED", []


def load_all_sources(data):
    return _stored_company_rows(Directory(data).load_pages().load_csv())


def rerun_all_loads(data):
    directory = Directory(data, empty=True)
    for run_no, load in enumerate([directory.load_pages, directory.load_csv] * 2, 1):
        sizes = pick(load().sizes(), "companies", "staging_rejects", "load_fixes")
        yield run_no, *directory.runs[-1], *sizes


def restart_stopped_load(data):
    stages = {
        "AFTER_STOP": Directory(data),
        "AFTER_RESTART": Directory(data).load_csv(),
    }
    return [
        (stage, *size)
        for stage, state in stages.items()
        for size in state.sizes().items()
    ]


def backfill_exports(data):
    state = {i: {**company, "change": "KEPT"} for i, company in data.by_id.items()}
    by_file_and_id = group_by(data.valid, lambda row: pick(row, "source_file", "id"))
    deduplicated = [min(rows, key=position) for rows in by_file_and_id.values()]
    for row in sorted(
        deduplicated, key=lambda row: pick(row, "received_at", "source_file")
    ):
        base_row = state.get(
            row["id"], {"source": "feed", "created_at": row["received_at"]}
        )
        change = "UPDATED" if row["id"] in data.by_id else "INSERTED"
        state[row["id"]] = {
            **base_row,
            **row,
            "updated_at": row["received_at"],
            "change": change,
        }
    audit_columns = ("source", "source_file", "created_at", "updated_at", "change")
    return [pick(company, *FIELDS, *audit_columns) for company in state.values()]


def dedup_by_id(data):
    for rows in group_by(data.valid, "id").values():
        first = min(rows, key=position)
        files = {row["source_file"] for row in rows}
        versions = {pick(row, *VALUES) for row in rows}
        yield *pick(first, *FIELDS), *position(first), len(rows), len(files), len(
            versions
        )


def dedup_by_entity(data):
    for key, group in group_by(data.view, r.entity_key).items():
        survivor, *duplicates = sorted(
            group, key=lambda company: pick(company, "created_at", "id")
        )
        for dup in duplicates if key else []:
            shared = dict(set(r.contacts(survivor)) & set(r.contacts(dup)))
            yield dup["id"], key, survivor["id"], len(
                group
            ), "phone" in shared, "site" in shared


def diff_against_directory(data):
    for row in data.valid:
        if stored := data.by_id.get(row["id"]):
            changed = [field for field in VALUES if row[field] != stored[field]]
            nulled = [field for field in changed if row[field] is None]
            yield *position(row), row["id"], changed, nulled, not changed


def export_overlap(data):
    keys = set(map(r.entity_key, data.view)) - {None}

    def classify_row(row):
        if row["errors"]:
            return "invalid"
        if stored := data.by_id.get(row["id"]):
            return (
                "unchanged"
                if pick(row, *VALUES) == pick(stored, *VALUES)
                else "changed"
            )
        return "renumbered" if row["key"] in keys else "unseen"

    for file, rows in group_by(data.cleaned, "source_file").items():
        n = Counter(map(classify_row, rows))
        overlap_pct = percent(n["unchanged"] + n["changed"], len(rows) - n["invalid"])
        counts = pick(n, "invalid", "unchanged", "changed", "renumbered", "unseen")
        yield file, len(rows), *counts, overlap_pct


def match_by_contacts(data):
    by_contact = group_by(
        [(contact, c["id"]) for c in data.view for contact in r.contacts(c)], 0
    )
    for row in data.valid:
        if row["id"] not in data.by_id:
            matches = {
                kind: by_contact.get((kind, value), [])
                for kind, value in r.contacts(row)
            }
            match_ids = {pairs[0][1] for pairs in matches.values() if len(pairs) == 1}
            fallback_status = "AMBIGUOUS" if any(matches.values()) else "NEW"
            status = {2: "CONFLICT", 1: "MATCHED"}.get(len(match_ids), fallback_status)
            counts = [len(matches.get(kind, [])) for kind in ("phone", "site")]
            yield *position(row), row["id"], *counts, status, (
                min(match_ids) if len(match_ids) == 1 else None
            )


def contact_clusters(data):
    for group in connected_components(data.view, r.contacts):
        yield from ((company["id"], group[0]["id"], len(group)) for company in group)


def golden_records(data):
    def get_match_keys(c):
        keys = [
            (r.entity_key(c),),
            (r.name_key(c["name"]), c["city"], r.digits(c["phone"])),
        ]
        return [key for key in keys if None not in key]

    for group in connected_components(data.view, get_match_keys):
        by_recency = sorted(
            group, key=lambda company: company["updated_at"], reverse=True
        )
        merged = {
            f: next((c[f] for c in by_recency if c[f] is not None), None)
            for f in VALUES
        }
        most_reviewed = max(by_recency, key=lambda company: company["reviews_count"])
        merged.update(
            rating=most_reviewed["rating"], reviews_count=most_reviewed["reviews_count"]
        )
        oldest = min(group, key=lambda company: company["created_at"])
        yield oldest["id"], *merged.values(), [company["id"] for company in group]


def resolve_duplicate_chains(data):
    duplicate_of = {}
    for row in sorted(data["staging_rejects"], key=lambda reject: reject["id"]):
        target = r.VALID_ID_PATTERN.search(row["reason"])
        if (
            row["reason_code"] == "DUPLICATE_COMPANY"
            and row["external_id"] is not None
            and target
        ):
            duplicate_of[row["external_id"]] = target[0]
    for start in duplicate_of:
        current, visited = start, set()
        while (
            current not in data.by_id
            and current not in visited
            and current in duplicate_of
        ):
            visited.add(current)
            current = duplicate_of[current]
        if current in visited:
            yield start, "CYCLE", None, None
        else:
            yield start, "PUBLISHED" if current in data.by_id else "GONE", current, len(
                visited
            )


def near_duplicate_companies(data):
    for city, companies in group_by(data.view, "city_id").items():
        texts = {
            c["id"]: (r.name_key(c["name"]), r.compact(c["address"])) for c in companies
        }
        trigrams_by_id = {
            i: trigrams("|".join(text)) for i, text in texts.items() if all(text)
        }
        for left, right in (
            combinations(sorted(trigrams_by_id), 2) if city is not None else []
        ):
            if (
                similarity := jaccard(trigrams_by_id[left], trigrams_by_id[right])
            ) >= 0.8:
                yield left, right, similarity


def similar_name_search(data):
    name_trigrams = [(trigrams(r.name_key(c["name"]) or ""), c) for c in data.view]
    for term in {r.name_key(request["q"]) or "" for request in data["search_requests"]}:
        if query_trigrams := trigrams(term):
            ranked = sorted(
                (-jaccard(query_trigrams, grams), -c["reviews_count"], c["id"])
                for grams, c in name_trigrams
                if not query_trigrams.isdisjoint(grams)
            )
            for rank, (neg_similarity, _, company_id) in enumerate(ranked[:10], 1):
                if -neg_similarity >= 0.5:
                    yield term, rank, company_id, -neg_similarity


def answer_search_requests(data):
    def parse_page_param(text, default, limit):
        text = str(default) if text is None else text.strip(r.SPACES)
        return (
            int(min(max(Decimal(text), 1), limit))
            if r.NUMBER_PATTERN.fullmatch(text)
            else 1
        )

    listing = sorted(data.view, key=lambda c: (-c["reviews_count"], c["name"], c["id"]))
    listing = [(company["name"].lower(), company) for company in listing]
    for request_id, (request, *_) in group_by(
        data["search_requests"], "request_id"
    ).items():
        query = (request["q"] or "").strip(r.SPACES).lower()
        filters = [field for field in ("city", "category") if request[field]]
        filter_values = pick(request, *filters)
        ids = [
            c["id"]
            for name, c in listing
            if query in name and pick(c, *filters) == filter_values
        ]
        size = parse_page_param(request["per_page"], 25, 100)
        pages = [ids[start : start + size] for start in range(0, len(ids), size)] or [
            []
        ]
        page = parse_page_param(request["page"], 1, len(pages))
        yield request_id, len(ids), page, size, len(pages), pages[page - 1]


def profile_export_fields(data):
    for field in FIELDS:
        values = Counter(row[field] for row in data["export_rows"])
        null_count = values.pop(None, 0)
        for rank, value in enumerate(
            sorted(values, key=lambda v: (-values[v], v))[:20], 1
        ):
            yield field, rank, value, values[value], null_count, len(values), max(
                map(len, values)
            )


def check_schema_constraints(data):
    id_counts = Counter(row["id"] for row in data["export_rows"])
    cities = {row["name"] for row in data["cities"]}
    categories = {row["name"] for row in data["categories"]}

    def is_invalid_number(text, pattern, max_value):
        return text and not (re.fullmatch(pattern, text) and Decimal(text) <= max_value)

    rules = {
        "ID_FORMAT": lambda row: not r.VALID_ID_PATTERN.fullmatch(row["id"] or ""),
        "ID_UNIQUE": lambda row: row["id"] and id_counts[row["id"]] > 1,
        "NAME_PRESENT": lambda row: not (row["name"] or "").strip(" "),
        "RATING_RANGE": lambda row: is_invalid_number(
            row["rating"], r"[0-9]+(\.[0-9]+)?", 5
        ),
        "REVIEWS_RANGE": lambda row: is_invalid_number(
            row["reviews_count"], "[0-9]+", 2**31 - 1
        ),
        "CITY_KNOWN": lambda row: row["city"] and row["city"] not in cities,
        "CATEGORY_KNOWN": lambda row: row["category"]
        and row["category"] not in categories,
    }
    for file, rows in group_by(data["export_rows"], "source_file").items():
        for rule, is_violation in rules.items():
            yield file, rule, len(rows), sum(bool(is_violation(row)) for row in rows)


def city_spelling_variants(data):
    for city, rows in group_by(data.cleaned, "city").items():
        spellings = Counter(row["raw"]["city"] for row in rows)
        for text, n in (
            spellings.items() if city is not None and len(spellings) > 1 else []
        ):
            yield city, text, n, len(spellings), percent(n, len(rows)), text == city


def suggest_city_aliases(data):
    keys = Counter(
        r.city_key(row["city"]) for row in data.cleaned if row["status"] == "UNKNOWN"
    )
    for key in filter(None, keys):
        candidates = [
            (edit_distance(key, a), a)
            for a in data.aliases
            if abs(len(a) - len(key)) <= 2
        ]
        distance, alias = min(candidates, default=(3, None))
        suggestion = (
            (alias, data.aliases[alias], distance)
            if distance <= 2
            else (None, None, None)
        )
        yield key, keys[key], *suggestion


def rating_drift(data):
    def ecdf(bound, ratings):
        return (
            sum(n for rating, n in ratings.items() if rating <= bound) / ratings.total()
        )

    baseline = Counter(c["rating"] for c in data.view if c["rating"] is not None)
    baseline_mean = baseline and float(mean(baseline.elements()))
    rated = [row for row in data.cleaned if row["rating"] is not None]
    for file, rows in group_by(rated, "source_file").items():
        observed = Counter(row["rating"] for row in rows)
        observed_mean = float(mean(observed.elements()))
        drift_metrics = (None, None)
        if baseline:
            cdf_diffs = (
                abs(ecdf(x, observed) - ecdf(x, baseline)) for x in observed + baseline
            )
            drift_metrics = observed_mean - baseline_mean, max(cdf_diffs)
        yield file, len(rows), observed_mean, *drift_metrics


def id_ranges(data):
    def parse_ids(ids):
        return {
            int(text[2:]) for text in ids if re.fullmatch("c_[0-9]{6,18}", text or "")
        }

    existing = parse_ids(data.by_id)
    incoming = parse_ids(row["id"] for row in data.cleaned)
    runs = []
    for number in sorted(existing | incoming):
        if not runs or runs[-1][-1] + 1 != number:
            runs.append([])
        runs[-1].append(number)
    for prev_run, run in zip([None, *runs], runs):
        gap = prev_run and run[0] - prev_run[-1] - 1
        yield run[0], run[-1], len(existing & set(run)), len(incoming & set(run)), gap


def stream_export_load(data):
    order_by = ("received_at", "source_file", "row_no")
    return _verdict_rows(
        r.screen_records(data.cleaned, data.view, lambda row: pick(row, *order_by))
    )


def stream_page_upserts(data):
    state = dict(data.by_id)
    for file in sorted(
        data["page_files"], key=lambda file: pick(file, "fetched_at", "file_name")
    ):
        for row in r.accepted(r.screen_items(data.clean(r.page_items(file)))):
            state[row["id"]] = {**state.get(row["id"], {"source": "json_pages"}), **row}
    return [
        pick(company, *FIELDS, "source", "source_file") for company in state.values()
    ]


def stream_hourly_quality(data):
    counts = defaultdict(lambda: [0, 0])
    for row in data.cleaned:
        event_time = row["exported_at"] or row["received_at"]
        hour = event_time.replace(minute=0, second=0, microsecond=0)
        is_late = row["received_at"] - event_time > timedelta(hours=24)
        counts[hour, next(iter(row["errors"]), "VALID")][is_late] += 1
    return [(*key, *pair) for key, pair in counts.items()]


def stream_shared_contact_alerts(data):
    ids_by_contact, alert_times = defaultdict(set), {}
    for row in data.view + sorted(data.valid, key=lambda record: record["received_at"]):
        for contact in r.contacts(row):
            ids_by_contact[contact].add(row["id"])
            if "received_at" in row and len(ids_by_contact[contact]) > 1:
                alert_times.setdefault(contact, row["received_at"])
    return [
        (*contact, len(ids_by_contact[contact]), ts)
        for contact, ts in alert_times.items()
    ]


def stream_city_ratings(data):
    def recency_key(row):
        return [row["exported_at"]] if row["exported_at"] else [], position(row)

    current = {
        **data.by_id,
        **{row["id"]: row for row in sorted(data.valid, key=recency_key)},
    }
    eligible = [
        c
        for c in current.values()
        if c["reviews_count"] >= 10 and c["rating"] is not None
    ]
    for city, rows in group_by(eligible, "city").items():
        if city is not None and len(rows) >= 3:
            ratings = [Fraction(row["rating"]) for row in rows]
            rating_stats = round_half_up(mean(ratings), 2), round_half_up(
                median(ratings), 2
            )
            yield city, len(rows), *rating_stats, sum(
                row["reviews_count"] for row in rows
            )


def golden_record_members(data):
    for golden_id, *_, member_ids in golden_records(data):
        yield from ((member, golden_id, len(member_ids)) for member in member_ids)


def store_match_keys(data):
    for c in data.view:
        yield c["id"], r.entity_key(c), r.digits(c["phone"]), r.site_key(c["site"]), c[
            "updated_at"
        ]


def classify_shared_contacts(data):
    contact_pairs = [
        (contact, company) for company in data.view for contact in r.contacts(company)
    ]
    for contact, pairs in group_by(contact_pairs, 0).items():
        group = [company for _, company in pairs]
        n_entities = len({r.entity_key(c) or (c["id"],) for c in group})
        n_names = len({r.name_key(c["name"]) or (c["id"],) for c in group})
        dim_counts = [
            len({c[field] for c in group} - {None}) for field in ("city", "category")
        ]
        verdict = (
            "SAME_COMPANY"
            if n_entities == 1
            else "BRANCHES" if n_names == 1 else "UNRELATED"
        )
        for c in group if len(group) > 1 else []:
            yield *contact, c["id"], c["name"], len(
                group
            ), n_entities, n_names, *dim_counts, verdict


def company_history(data):
    snapshots = {(c["id"], c["updated_at"]): c for c in data.view}
    for row in sorted(data.valid, key=position):
        snapshots[row["id"], row["exported_at"] or row["received_at"]] = row
    for company_id, snapshot_keys in group_by(sorted(snapshots), 0).items():
        runs = groupby(snapshot_keys, lambda key: pick(snapshots[key], *VALUES))
        version_starts = [next(run) for _, run in runs]
        for version, (start, end) in enumerate(
            pairwise([*version_starts, (None, None)]), 1
        ):
            yield company_id, version, *pick(
                snapshots[start], *VALUES, "source_file"
            ), start[1], end[1]


def apply_review_verdicts(data):
    verdicts = defaultdict(list)
    for review in data["pair_reviews"]:
        pair = frozenset(pick(review, "left_id", "right_id"))
        if len(pair & data.by_id.keys()) == 2:
            verdicts[review["same_company"]].append(pair)
    for group in connected_components(
        data.view, lambda c: [p for p in verdicts[True] if c["id"] in p]
    ):
        ids = {company["id"] for company in group}
        survivor_id = min(group, key=lambda company: company["created_at"])["id"]
        disputed = any(pair <= ids for pair in verdicts[False])
        for member in ids if len(ids) > 1 else []:
            status = (
                "DISPUTED"
                if disputed
                else "KEPT" if member == survivor_id else "RETIRED"
            )
            yield member, survivor_id, len(ids), status


def publish_change_feed(data):
    directory = Directory(data)
    fields = (*VALUES, "source")
    for name, load in (
        ("json_pages", directory.load_pages),
        ("review_csv", directory.load_csv),
    ):
        before = {
            key: pick(company, *fields) for key, company in directory.companies.items()
        }
        after = {
            key: pick(company, *fields) for key, company in load().companies.items()
        }
        for key in before | after:
            old, new = before.get(key), after.get(key)
            if not old or not new:
                yield name, key, "ADDED" if new else "REMOVED", [], *(new or old)
            elif old != new:
                yield name, key, "CHANGED", [
                    f for f, a, b in zip(fields, old, new) if a != b
                ], *new
            elif old[-1] == name == "review_csv":
                yield name, key, "RELOADED", [], *new


def explain_rejections(data):
    first_positions = {row["id"]: position(row) for row in reversed(data.screened)}
    accepted_positions = {row["id"]: position(row) for row in r.accepted(data.screened)}
    numeric_errors = {
        "BAD_RATING": ("rating", "rating"),
        "BAD_REVIEWS_COUNT": ("count", "reviews_count"),
    }
    field_by_code = dict.fromkeys(
        ["BAD_ID", "DUPLICATE_ID_IN_FILE", "ALREADY_IN_DB"], "id"
    )
    field_by_code.update(COLUMN_SHIFT="category", DUPLICATE_COMPANY="twin_id")
    for row in data.screened:
        code = cause = row["verdict"]
        value = row.get(field_by_code.get(code))
        if code in numeric_errors:
            prefix, field = numeric_errors[code]
            cause = row[f"{prefix}_error"]
            value = row["raw"][field].strip(r.SPACES)
        lookups = {
            "DUPLICATE_ID_IN_FILE": first_positions,
            "DUPLICATE_COMPANY": accepted_positions,
        }
        original_position = lookups.get(code, {}).get(value, (None, None))
        if code != "ACCEPTED":
            yield *position(row), row["id"], code, cause, value, *original_position
