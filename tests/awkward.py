"""Edge-case rows for every table, covering inputs that are rare in real data.

All data here is synthetic, including the deliberately corrupted text.
"""

import json

import pyarrow.parquet as pq

from firmroll.schemas import TABLES
from tests.helpers import (
    at,
    company,
    feed,
    misread,
    page,
    record,
    sample_folder,
    write_tables,
)

NBSP = chr(0xA0)
BOM = chr(0xFEFF)
ZERO_WIDTH = chr(0x200B)
WIDE_SPACE = chr(0x3000)
HEADER = "id,name,category,city,address,rating,reviews_count,site,phone"
PHONE = "+7 (000) 111-22-33"

TEXTS = [
    None,
    "",
    " ",
    NBSP,
    f"{BOM}ООО{WIDE_SPACE}{NBSP}Ёлка\t",
    "  ООО   Ромашка  ",
    "a\r\nb",
    f"a{ZERO_WIDTH}b\x85",
    "N/A",
    "Ростов-на-Дону",
    "Её «Всё»",
    "В» 5°",
    "😀 Кафе 😀",
    "İstanbul ΟΔΟΣ",
    "ООО«Слитно»",
    "ООО",
    "ип ооо Дважды",
    "«»",
    "100% _a\\b",
    "слово " * 3000,
    misread("Москва"),
    misread("ООО «Игра» Рынок"),
    misread("ИП Иванов").replace(chr(0xFFFD), "\x98"),
    misread(misread("Москва")),
    misread("Москва") + " и чистый текст",
    misread("Москва")[:-1],
    misread("Москва") + "é",
    " " + misread("Тверь") + "?",
    misread("5° µ"),
    misread("Latin first, затем русский"),
    misread(NBSP),
    misread("😀 Ёж"),
]
RATINGS = (
    "0|5|4.5|4,5|4,5,1|,5|5.|.5|.|+4|-0|-0.0|-0.01|5.04|5.05|4.95|4.25|4.249|0.05|0.0499|04.5|45e-1"
    "|5E0|50e-1|1e1|0e99|1e-999999|1e999999|-1e-400|5.0000000000000000000000000000000000000000001"
    "|4.94999999999999999999999999999999999999999999|4.5d|0x1|Infinity|NaN|4 5|４|N/A|НЕТ ДАННЫХ"
    f"|нет  данных|—|-|| |{NBSP}4,0\n|4.5\n"
).split("|")
COUNTS = (
    "0|-0|007|-1|12.0|+5|1 200|１２|N/A|много|1e3|2147483647|2147483648|-|| "
    f"|{'0' * 40}12|{'9' * 40}|-{'9' * 40}|{BOM}7{NBSP}|7\n"
).split("|")
SITES = (
    "https://a.example|HTTPS://A.EXAMPLE|htp://b.example|HTPS://c.example/x y|htps://|https://"
    "|d.example|https://пример.рф|https://пример.example|http://e.x|http://a b.example|Нет сайта"
    "|null| https://f.example\n|https:///g.example|ftp://h.example"
).split("|")
PHONES = [
    PHONE,
    "8 (000) 111-22-33",
    "+7",
    "по запросу",
    "NA",
    f"{PHONE} доб",
    "ё70001112233",
    "７",
]
CITIES = (
    "Ёжиков|ежиков| ЕЖИ-КОВ |Ёжи‑ков|Ezhikov|Ежикав|Ижиковв|Ежк|ул. Мира, д. 1|УЛ. Мира|пр.Мира"
    "|Дом, д.5|Офис 7|офис №7|Новоград.|—|Неведомск|Неведомск |Уф|Яя"
).split("|") + [misread("Ёжиков")]


def _build_export_rows():
    field_values = [
        (field, text)
        for field in ("id", "name", "address", "category")
        for text in TEXTS
    ]
    for field, texts in (
        ("rating", RATINGS),
        ("reviews_count", COUNTS),
        ("site", SITES + TEXTS),
        ("phone", PHONES + TEXTS),
        ("city", CITIES + TEXTS),
        (
            "id",
            [
                "c_12345",
                "c_0000001",
                "C_700001",
                "с_700001",
                "c_700001\n",
                f"c_{'9' * 19}",
            ],
        ),
    ):
        field_values += [(field, text) for text in texts]
    field_cases = [
        record(710000 + n, **{field: text})
        for n, (field, text) in enumerate(field_values)
    ]

    duplicate_fields = {
        "name": "АО «Близнец»",
        "city": "Ёжиков",
        "address": "ул. Мира, д. 1",
    }
    history_fields = {"city": "Ёжиков", "rating": "4.0", "reviews_count": "10"}
    conflict_cases = [
        record(720001, rating="7"),
        record(720001),
        record(720002, name="Отвергнутая", rating="7"),
        record(720003, name="Отвергнутая"),
        record(720004, name="ООО «отвергнутая»"),
        record(720005, **duplicate_fields),
        record(700001, **duplicate_fields, site="junk", phone="+7"),
        record(700005),
        *(
            record(720010 + n, name="«»", phone=PHONE, site="HTTPS://ONE.example")
            for n in range(3)
        ),
        record(720020, phone="7 000 999 00 01", site="https://solo.example"),
        record(720021, category="Ёжиков", city="ул. Мира, д. 2"),
        record(720022, category="ёжиков"),
        record(720023, category="Новая рубрика", city="Новый город"),
        {},
        record(720030, **history_fields, exported_at=at(-24)),
        record(
            720030,
            **{**history_fields, "city": "Уфа"},
            exported_at=at(-30),
            received_at=at(700),
        ),
        record(720030, **history_fields, exported_at=at(676), received_at=at(700)),
        record(700002, **history_fields, received_at=at(700)),
        record(0, name="Тест"),
    ]
    return (
        feed(field_cases, "awkward.csv")
        + feed(conflict_cases, "Z.csv")
        + feed(conflict_cases[:4], "я😀.csv")
    )


def _companies():
    duplicate_fields = {
        "name": "АО Близнец",
        "city_id": 9001,
        "address": "УЛ. МИРА Д 1",
        "category_id": 9001,
    }
    near_duplicate_fields = {
        "city_id": 9001,
        "address": "пер. Длинный, д. 12, офис 345",
    }
    linked_companies = [
        company(
            700100 + n,
            phone=f"7000555{n // 2:04d}",
            site=f"http://{(n + 1) // 2}.example",
        )
        for n in range(40)
    ]
    return [
        company(
            700001,
            **duplicate_fields,
            rating="0.0",
            reviews_count=10,
            phone=PHONE,
            updated_at=at(-1),
        ),
        company(
            700002,
            **duplicate_fields,
            rating="4.4",
            reviews_count=2**31 - 1,
            site="https://one.example",
        ),
        company(
            1700003,
            **duplicate_fields,
            rating="4.5",
            reviews_count=2**31 - 1,
            site="https://ONE.example",
        ),
        company(
            700004,
            name="близнец",
            city_id=9001,
            phone="70001112233",
            created_at=at(-9999),
        ),
        company(
            700005,
            city_id=404404,
            category_id=404404,
            source="review_csv",
            rating="0.0",
        ),
        company(700006, name="«»", phone="нет", site="", source="Review_CSV"),
        company(700007, name="", phone="7 000 999 00 01 доб", site=""),
        company(
            700008,
            name=f" ООО{NBSP}100% _a\\b 😀",
            site="https://solo.example",
            phone="1",
        ),
        company(700009, name="ООО «Весёлый молочник»", **near_duplicate_fields),
        company(700010, name="Веселый молочникк", **near_duplicate_fields),
        company(700011, name="Я", city_id=9001, address="1"),
        company(700012, name="я", city_id=9001, address="№1"),
        {**company(700013), "id": "legacy-13"},
        *linked_companies,
    ]


def _build_page_files():
    def make_raw_page(name, body):
        return {"file_name": name, "fetched_at": at(0), "body": body}

    numbers_json = r"""{"total": 7.9, "items": [
        {"id": "c_730001", "name": 12.0, "rating": 45e-1, "phone": 7e10, "reviews_count": 1.20E2,
         "address": 1.5e-7},
        {"id": 730002, "name": "12.0", "rating": 4.50, "reviews_count": "12.0", "site": 100.0,
         "city": 1e21, "address": "1.0E3"},
        {"id": "c_730003", "name": "первое", "name": "\u0432торое\n", "rating": true}
    ]}"""
    exact_numbers_json = """{"items": [
        {"id": 12345678901234567891e0, "name": 1234567890123456789012345678901234567891,
         "city": 1e400, "address": -0.00120E+1, "rating": 0e9, "phone": -0.0, "site": -25E-3},
        "\\"", {"name": "a \\" : 1, \\\\", "city": ["b", 2]}
    ]}"""
    nested_record = record(
        730004, category=["a", {"b": 1}], address={"street": "Мира", "house": 1}
    )
    return [
        make_raw_page("page_0.json", '{"total": "9", "items": null}'),
        make_raw_page("page_00.json", numbers_json),
        page(
            "page_9001.json",
            [nested_record, None, 5, '{"id": "c_730005"}', [record(730006)], {}],
        ),
        page(
            "page_9002.json",
            [record(730010, rating=7), record(730010), record(730010)],
            hours=900,
        ),
        page(
            "page_90010.json",
            [record(730010, name="Раньше"), record(730011, name="раньше")],
        ),
        page(
            "page_9003.json",
            [record(730011), record(700005, category="Ёжиков"), record(700001)],
        ),
        make_raw_page("page_9004.json", ""),
        make_raw_page(
            "page_9005.json", '{"items": [{"id": "c_730020", "name": "x"}]} trailing'
        ),
        make_raw_page(
            "page_9006.json", '[{"items": [{"id": "c_730021", "name": "x"}]}]'
        ),
        make_raw_page("page_9007.json", '{"items": [{"id": "c_730022", "name": "x"}]'),
        make_raw_page(
            "page_9008.json", '{"items": [{"id": "c_730023", "name": "x"}]}}'
        ),
        make_raw_page("page_9009.json", "{'items': [{'id': 'c_730024', 'name': 'x'}]}"),
        make_raw_page("page_9010.json", '{"items": "[{}]"}'),
        make_raw_page("page_9011.json", "null"),
        make_raw_page("page_9012.json", " {} \n"),
        make_raw_page("page_9013.json", '{"total": NaN, "items": [{}]}'),
        make_raw_page(
            "page_9017.json", '{"items": [{"id": "c_730025", "name": "x"}]},"x":1'
        ),
        make_raw_page(
            "page_9018.json", '{"items": [{"id": "c_730026"}]},"complete":true} junk'
        ),
        make_raw_page("page_9019.json", '{"items": [{"id": "c_730027"}]},{}],"x":[1'),
        make_raw_page("page_9020.json", exact_numbers_json),
        make_raw_page("page_9021.json", '{"items": {"id": 1}, "page": 3}'),
        page(f"page_{'9' * 25}.json", [record(730033)]),
        page("page_9014.json\n", [record(730030)]),
        page("../page_9015.json", [record(730031)]),
        page("_page_9016.json", [record(730032)]),
    ]


CSV_BODIES = {
    "empty.csv": "",
    "mark only.csv": BOM,
    "header+only%20.csv": HEADER,
    "blank first line.csv": "\nid,name\nc_740000,Имя\n",
    "выгрузка.csv": (
        f'{BOM}{HEADER}\r\nc_740001,"ООО ""Кавычки"", и запятая",Кафе,ёжиков,"две\r\nстроки\n",4.5'
        f',3,,{PHONE}\r\n\r\n,,\r\n"","",""\r\nc_740002,Слэш\\,"""",,,"4,5",,,,лишняя\r\n'
        "c_700005,Снова здесь\r\nc_730010,Уже на страницах\r\n\r\n"
    ),
    "_reordered.csv": (
        'name,Site,"id",name\nПервое,x,c_740003,Второе\nКороткая,x,c_740004\n \nИ, ,c_740005,"\r"'
    ),
    ".stray:quote[1].CSV": 'id,name,city\nc_740006,Экран 15" и пр,Уфа\nc_740007,ООО "Б",Уфа',
}


def _build_staging_rejects():
    def make_reject(id_offset, raw, **overrides):
        text = raw if isinstance(raw, str) else json.dumps(raw)
        defaults = {
            "source_file": "empty.csv",
            "reason_code": "BAD_ID",
            "reason": "",
            "raw": text,
        }
        return {"id": 9000 + id_offset, "created_at": at(-1), **defaults, **overrides}

    def make_duplicate_reject(id_offset, source, target):
        reason = f"как c_12345, то есть c_{target}, а не c_700001"
        return make_reject(
            id_offset,
            {},
            reason_code="DUPLICATE_COMPANY",
            external_id=f"c_{source}",
            reason=reason,
        )

    shifted_fields = {"category": " ёжиков", "city": "ул. Мира, д. 9"}
    edges = [(750000 + n, 750001 + n) for n in range(20)] + [
        (750020, 700001),
        (700002, 750000),
    ]
    edges += [(750030, 750031), (750031, 750032), (750032, 750031), (750033, 750033)]
    edges += [(750040, 700001), (750040, 759999), (750041, 700002)]
    return [
        make_reject(1, record(760001, **shifted_fields), row_no=2),
        make_reject(2, record(760002, **shifted_fields, address="занято"), row_no=2),
        make_reject(
            3,
            record(760003, rating=4.0, reviews_count=12.0),
            source_file="page_9004.json",
        ),
        make_reject(4, record(760003)),
        make_reject(5, '{"id": "c_760005", "name": "Хвост"} и ещё'),
        make_reject(6, "[]", source_file="upper.CSV"),
        make_reject(7, ""),
        make_reject(8, '{"id": "c_760008", "name": "Хвост"},"x":1'),
        *(make_duplicate_reject(100 + i, *edge) for i, edge in enumerate(edges)),
    ]


def _build_load_fixes():
    defaults = {
        "source_file": "empty.csv",
        "field": "id",
        "fix_code": "ODD",
        "created_at": at(-1),
    }
    variants = [
        {},
        {"old_value": " ", "new_value": ""},
        {"field": "name", "external_id": "c_700001"},
        {"field": "name", "external_id": "c_700001"},
        {"field": "name", "external_id": "c_1700003"},
        {"source_file": "page_9004.json"},
    ]
    return [
        {"id": 9000 + i, **defaults, **overrides}
        for i, overrides in enumerate(variants)
    ]


def _build_search_requests():
    queries = f"%|_a\\|😀|b 😀|ВЕСЁЛЫЙ|веселый молочник|{NBSP}о ||близнец|нигде".split(
        "|"
    )
    pagination_values = (
        f"0|-3|2.9|1e1| 2 ||last|2,5|{'9' * 30}|1e999|Infinity|.9".split("|")
    )
    pagination_values += [
        "2.99999999999999999999",
        "+299999999999999999999e-20",
        "1e99999",
        "5e-99999",
    ]
    param_sets = [{"q": text} for text in queries]
    param_sets += [{"page": text, "per_page": "7"} for text in pagination_values]
    param_sets += [
        {"q": "о", "page": "2", "per_page": text} for text in pagination_values
    ]
    param_sets += [
        {"city": "Ёжиков"},
        {"city": "ёжиков"},
        {"city": " "},
        {"category": "Кафе «Ёж»"},
    ]
    param_sets += [
        {"q": "близ", "city": "Ёжиков", "category": "Кафе «Ёж»"},
        {"city": "", "category": ""},
    ]
    requests = [
        {"request_id": 9000 + n, "requested_at": at(0), **params}
        for n, params in enumerate(param_sets)
    ]
    return requests + requests[:3]


def write_sample_with_edge_cases(folder):
    """Write the smallest sample tables with all edge-case rows appended."""
    edge_cases = {
        "export_rows": _build_export_rows(),
        "companies": _companies(),
        "cities": [{"id": 9001, "name": "Ёжиков"}],
        "categories": [{"id": 9001, "name": "Кафе «Ёж»"}],
        "city_aliases": [
            {"alias_key": "ежиков", "city_name": "Ёжиков"},
            {"alias_key": "ezhikov", "city_name": "Ёжиков"},
            {"alias_key": "уфа", "city_name": "Уфа"},
            {"alias_key": "ю", "city_name": "Юг"},
        ],
        "page_files": _build_page_files(),
        "csv_files": [
            {"file_name": n, "received_at": at(0), "body": b}
            for n, b in CSV_BODIES.items()
        ],
        "staging_rejects": _build_staging_rejects(),
        "load_fixes": _build_load_fixes(),
        "search_requests": _build_search_requests(),
    }
    sample_dir = sample_folder("sf0.001")
    tables = {
        name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        + edge_cases.get(name, [])
        for name in TABLES
    }
    return write_tables(folder, **tables)


def generate_corrupt_pages():
    """Mutate a synthetic page by inserting, deleting, replacing or truncating at each position."""
    valid_json = '{"total": 2, "x": {"y": [1]}, "items": [{"id": "c_1", "rating": 4.5}, {"site": null}]}'
    return {
        valid_json[:pos] + inserted + valid_json[pos + delete_count :]
        for pos in range(len(valid_json) + 1)
        for delete_count in (0, 1, len(valid_json))
        for inserted in ("", *'{}[],:"0.-\\', "\n")
    }
