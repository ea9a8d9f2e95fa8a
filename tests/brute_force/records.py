"""Row-by-row reference implementation of record parsing, cleaning and screening."""

import csv
import io
import json
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

FIELDS = (
    "id",
    "name",
    "category",
    "city",
    "address",
    "rating",
    "reviews_count",
    "site",
    "phone",
)
VALUES = FIELDS[1:]
SPACES = "".join(
    c
    for c in map(chr, range(0x3001))
    if c.isspace() and c not in "\x1c\x1d\x1e\x1f\x85"
)
SPACES += chr(0xFEFF)
NULL_PLACEHOLDERS = {
    "n/a",
    "na",
    "нет",
    "нет данных",
    "нет сайта",
    "none",
    "null",
    "undefined",
    "-",
    "—",
}
NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
VALID_ID_PATTERN = re.compile("c_[0-9]{6,}")


def russian_share(text):
    non_space_chars = [c for c in text if c not in SPACES]
    return Fraction(len(re.findall("[а-яА-ЯёЁ]", text)), len(non_space_chars) or 1)


def repaired(text):
    if not set(text) & set("РСВЂ‚ѓ„…†‡‰‹Ќўµ»є°"):
        return text
    try:
        parts = re.split(f"[\x98{chr(0xFFFD)}]", text)
        decoded = b"\x98".join(part.encode("cp1251") for part in parts).decode()
    except UnicodeError:
        return text
    return max(text, decoded, key=russian_share)


def collapsed(text):
    return " ".join(filter(None, re.split(f"[{SPACES}]", text)))


def normalized(text):
    return collapsed(repaired(text or "")) or None


def city_key(text):
    return re.sub("[-‑–— ]", "", text.lower().replace("ё", "е"))


def compact(text):
    return "".join(re.findall("[a-zа-я0-9]", (text or "").lower().replace("ё", "е")))


def name_key(name):
    legal_form_pattern = f"^[{SPACES}]*(ооо|оао|зао|пао|ао|ип|чп)[{SPACES}]"
    return compact(re.sub(legal_form_pattern, "", (name or "").lower())) or None


def entity_key(row):
    key = name_key(row["name"])
    return key and "|".join([key, compact(row["city"]), compact(row["address"])])


def digits(phone):
    return "".join(re.findall("[0-9]", phone or "")) or None


def site_key(site):
    return None if site is None else site.lower()


def contacts(row):
    contact_keys = [("phone", digits(row["phone"])), ("site", site_key(row["site"]))]
    return [contact for contact in contact_keys if contact[1] is not None]


def phone_warning(phone):
    if phone is not None and len(digits(phone) or "") != 11:
        return "WRONG_LENGTH"
    return "HAS_LETTERS" if re.search("[a-zA-Zа-яА-Я]", phone or "") else None


def parse_rating(text):
    if text is None:
        return None, None
    if not NUMBER_PATTERN.fullmatch(text):
        return None, "NOT_A_NUMBER"
    if not 0 <= Decimal(text) <= 5:
        return None, "OUT_OF_RANGE"
    return Decimal(text).quantize(Decimal("0.1"), ROUND_HALF_UP), None


def parse_count(cell):
    text = (cell or "").strip(SPACES) or "0"
    if not re.fullmatch("-?[0-9]+", text):
        return None, "NOT_AN_INTEGER"
    if not 0 <= int(text) < 2**31:
        return None, "NEGATIVE" if int(text) < 0 else "TOO_LARGE"
    return int(text), None


def is_address(text):
    text = text.lower()
    return text.startswith(("ул.", "пр.", "пер.")) or bool(
        re.search(r"(д\.|офис) ?[0-9]", text)
    )


def clean(raw, aliases):
    """Return the cleaned record with metadata such as its fixes, errors and entity key."""
    row = {**raw, "raw": raw, "fixes": [], "refused_site": None}

    def apply_fix(field, code, rule):
        if row[field] is not None and (new_value := rule(row[field])) != row[field]:
            row["fixes"].append((field, code, row[field], new_value))
            row[field] = new_value

    def nullify_placeholder(text):
        return None if text.lower() in NULL_PLACEHOLDERS else text

    def fix_url_scheme(text):
        return re.sub(
            "(?ai)^htp(s?)://", lambda match: f"http{match[1].lower()}://", text
        )

    def nullify_invalid_url(text):
        if re.match(r"(?ai)https?://[^ /]+\.[a-z]{2}", text):
            return text
        row["refused_site"] = text
        return None

    for field in (
        "id",
        "name",
        "city",
        "category",
        "address",
        "rating",
        "site",
        "phone",
    ):
        if field == "rating":
            row[field] = (row[field] or "").strip(SPACES) or None
        else:
            apply_fix(field, "MOJIBAKE_FIXED", repaired)
            apply_fix(field, "WHITESPACE_TRIMMED", collapsed)
            row[field] = row[field] or None
        if field in ("rating", "site", "phone"):
            apply_fix(field, "PLACEHOLDER_TO_NULL", nullify_placeholder)
        if field == "rating":
            apply_fix(
                field, "DECIMAL_COMMA_FIXED", lambda text: text.replace(",", ".", 1)
            )
        elif field == "site":
            apply_fix(field, "SITE_SCHEME_FIXED", fix_url_scheme)
            apply_fix(field, "PLACEHOLDER_TO_NULL", nullify_invalid_url)
        elif field == "city" and (row[field] is None or is_address(row[field])):
            row.update(status="ADDRESS" if row[field] else "MISSING", city=None)
        elif field == "city":
            row["status"] = "KNOWN" if city_key(row[field]) in aliases else "UNKNOWN"
            apply_fix(
                field,
                "CITY_CANONICALIZED",
                lambda text: aliases.get(city_key(text), text),
            )

    row["rating"], row["rating_error"] = parse_rating(row["rating"])
    row["reviews_count"], row["count_error"] = parse_count(row["reviews_count"])
    category_is_city = row["category"] and city_key(row["category"]) in aliases
    violations = {
        "EMPTY_ROW": not any((raw[field] or "").strip(SPACES) for field in FIELDS),
        "MISSING_ID": row["id"] is None,
        "BAD_ID": row["id"] and not VALID_ID_PATTERN.fullmatch(row["id"]),
        "MISSING_NAME": row["name"] is None,
        "COLUMN_SHIFT": category_is_city and row["city"] is None,
        "BAD_RATING": row["rating_error"],
        "BAD_REVIEWS_COUNT": row["count_error"],
    }
    row["errors"] = [code for code, is_violated in violations.items() if is_violated]
    row["key"] = entity_key(row)
    return row


def position(row):
    return row["source_file"], row["row_no"]


def screen_items(cleaned):
    """Screen cleaned page items for errors and duplicates, adding ``verdict`` and ``twin_id``."""
    seen_ids, id_by_key, screened = set(), {}, []
    for row in sorted(cleaned, key=position):
        errors = [
            code for code in row["errors"] if code not in ("EMPTY_ROW", "COLUMN_SHIFT")
        ]
        duplicate_of = None
        if errors:
            verdict = errors[0].replace("MISSING_ID", "BAD_ID")
        elif row["id"] in seen_ids:
            verdict = "DUPLICATE_ID_IN_SOURCE"
        else:
            seen_ids.add(row["id"])
            verdict, duplicate_of = _claim_entity(row, id_by_key)
        screened.append({**row, "verdict": verdict, "twin_id": duplicate_of})
    return screened


def screen_records(cleaned, existing, sort_key=position):
    """Screen cleaned export records for errors and duplicates, adding ``verdict`` and ``twin_id``.

    Duplicates are checked against both earlier records and the ``existing`` companies.
    """
    existing_ids = {company["id"] for company in existing}
    id_by_key = {
        entity_key(c): c["id"]
        for c in sorted(existing, key=lambda company: company["id"])
    }
    seen_ids, screened = set(), []
    for row in sorted(cleaned, key=sort_key):
        duplicate_of = None
        if row["id"] in seen_ids and VALID_ID_PATTERN.fullmatch(row["id"] or ""):
            verdict = "DUPLICATE_ID_IN_FILE"
        elif row["errors"]:
            verdict = row["errors"][0]
        elif row["id"] in existing_ids:
            verdict = "ALREADY_IN_DB"
        else:
            verdict, duplicate_of = _claim_entity(row, id_by_key)
        seen_ids.add(row["id"])
        screened.append({**row, "verdict": verdict, "twin_id": duplicate_of})
    return screened


def accepted(screened):
    return [row for row in screened if row["verdict"] == "ACCEPTED"]


def _claim_entity(row, id_by_key):
    survivor_id = (
        id_by_key.setdefault(row["key"], row["id"]) if row["key"] else row["id"]
    )
    return (
        ("ACCEPTED", None)
        if survivor_id == row["id"]
        else ("DUPLICATE_COMPANY", survivor_id)
    )


def is_page(name):
    return bool(re.fullmatch(r"page_[0-9]+\.json", name))


def parse_json_object(text):
    """Parse the entire text as a JSON object, returning None if it is not one."""
    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def item_fields(item):
    def as_text(value):
        if value is None or isinstance(value, str):
            return value
        if isinstance(value, Decimal):
            return (
                re.sub(r"(\.[0-9]*?)0*$", r"\1", f"{value:f}").rstrip(".")
                if value
                else "0"
            )
        return json.dumps(
            value, ensure_ascii=False, separators=(",", ":"), default=float
        )

    record = item if isinstance(item, dict) else {}
    return {field: as_text(record.get(field)) for field in FIELDS}


def page_items(file):
    items = (
        (parse_json_object(file["body"]) or {}).get("items")
        if is_page(file["file_name"])
        else None
    )
    return [
        {"source_file": file["file_name"], "row_no": row_no, **item_fields(item)}
        for row_no, item in enumerate(items if isinstance(items, list) else [], 1)
    ]


def parse_csv_cells(body):
    text = io.StringIO(body.removeprefix(chr(0xFEFF)), newline="")
    return [cells or [""] for cells in csv.reader(text)]


def csv_records(file):
    header, *rows = parse_csv_cells(file["body"]) or [[]]
    return [
        {
            "source_file": file["file_name"],
            "row_no": row_no,
            **{
                f: dict(zip(header, cells + [""] * len(header))).get(f) or None
                for f in FIELDS
            },
        }
        for row_no, cells in enumerate(rows, 2)
    ]


def scan_csv(text):
    """Split a CSV record into cells, preserving their quotes.

    Return the cells, whether all quotes are correctly placed, and whether a quote is left unclosed.
    """
    cells, well_formed, state = [""], True, "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
        elif character == ",":
            cells, state = [*cells, ""], "start"
            continue
        elif character == '"' and state != "plain":
            state = "quoted"
        else:
            well_formed = well_formed and state != "closed" and character != '"'
            state = "plain"
        cells[-1] += character
    return cells, well_formed, state == "quoted"


def cell_count(record):
    return len(re.findall(r'(?:"[^"]*")*+[^,]*,', record + ","))


def split_records_leniently(body, allow_ragged_spans=True):
    """Yield the raw text of each CSV record, tolerating malformed quoting."""
    text = body.removeprefix(chr(0xFEFF))
    lines = (text if text.endswith("\n") or not text else text + "\r\n").split("\n")[
        :-1
    ]
    start = 0
    while start < len(lines):
        record, ends = lines[start], range(start + 1, len(lines) + 1)
        for joined in ("\n".join(lines[start:end]) for end in ends):
            cells, well_formed, unclosed = scan_csv(joined.removesuffix("\r"))
            if not unclosed:
                quoted = all(
                    re.fullmatch('("[^"]*")+', cell) for cell in cells if "\n" in cell
                )
                if quoted and (
                    well_formed
                    and allow_ragged_spans
                    or len(cells) == cell_count(lines[0])
                ):
                    record = joined
                break
        yield record.removesuffix("\r")
        start += record.count("\n") + 1
