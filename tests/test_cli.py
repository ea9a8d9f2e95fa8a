"""End-to-end CLI tests, from loading deliveries to searching the store."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmroll.cli import main
from tests.helpers import arrow_table, feed, record, write_files


def test_load_query_and_stream_commands(spark, tmp_path, capsys):
    def run_cli(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    store = tmp_path / "store"
    items = [record(1, name="ООО «Сфера»", city="Moscow", category="Кафе", rating=4.5)]
    input_dir = write_files(
        tmp_path / "in", {"page_7.json": json.dumps({"total": 1, "items": items})}
    )
    write_files(
        input_dir,
        {"export.csv": "id,name,city\nc_000002,Сфера,мск\nc_000003,Атмосфера,питер\n"},
    )

    report = (
        run_cli("load-all", store, input_dir, f"{input_dir}/export.csv")
        .strip()
        .removeprefix("file:")
    )
    assert "DUPLICATE_COMPANY" in Path(report).read_text()

    response = json.loads(
        run_cli("search", store, "-q", "СФЕРА", "--city", "Санкт-Петербург")
    )
    assert (response["total"], response["items"][0]["id"]) == (1, "c_000003")

    assert (
        json.loads(run_cli("search", store, "--page", "2.5", "--per-page", "abc"))[
            "page"
        ]
        == 2
    )
    with pytest.raises(SystemExit, match="load refused"):
        run_cli("load-csv", store, write_files(tmp_path / "nothing", {}))

    assert "Кафе" in run_cli("run", "top_categories", store)
    query = "SELECT dedup_key FROM companies JOIN companies_full USING (id) WHERE city = 'Москва'"
    assert "сфера|москва|" in run_cli("sql", store, query)
    run_cli("run", "companies_full_view", store, "--save", tmp_path / "view")
    assert spark.read.parquet(str(tmp_path / "view")).count() == 2

    inbox = write_files(tmp_path / "inbox", {})
    pq.write_table(arrow_table("export_rows", feed([record(4)])), f"{inbox}/1.parquet")
    run_cli("stream", store, inbox, "hourly-quality")
    assert "hourly_quality" in run_cli("init", store)


def test_load_daily_rewrite_and_export_commands(spark, tmp_path, capsys):
    store = str(tmp_path / "store")
    write_files(
        tmp_path / "days/2026-02-03",
        {"page_1.json": json.dumps({"items": [record(1)]})},
    )
    main(["load-daily", store, str(tmp_path / "days")])
    assert "2026-02-03" in capsys.readouterr().out
    main(["rewrite", store, "companies"])
    main(["export", store])
    folders = [
        Path(line.removeprefix("file:"))
        for line in capsys.readouterr().out.splitlines()
    ]
    assert ["c_000001" in next(folder.iterdir()).read_text() for folder in folders] == [
        True,
        True,
    ]


def test_lists_jobs_and_rejects_unknown_job(capsys):
    main(["jobs"])
    assert "golden_records" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no job"):
        main(["run", "nothing", "nowhere"])
