"""End-to-end CLI tests, from CSV generation to reporting."""

import pytest

from milkrun.catalog import JOBS
from milkrun.cli import main
from milkrun.schemas import LOTS, get_columns
from milkrun.sources.extract import Extract
from milkrun.sources.loads import LoadStore
from milkrun.streaming import service
from tests.rows import parse_date, producer, collect_sorted_tuples, write_extract


def test_generate_check_refresh_and_report(spark, tmp_path, capsys):
    raw_dir, output_dir, report_dir = (
        str(tmp_path / name) for name in ("raw", "out", "report")
    )

    main(["generate", raw_dir])
    with pytest.raises(SystemExit, match="3 rules are broken"):
        main(["check", raw_dir, output_dir, "--as-of", "2025-04-01"])
    main(["refresh", raw_dir, output_dir, "--no-line-breaks"])
    main(["run", "quarantine_pickups", output_dir, report_dir, "--as-of", "2025-04-01"])

    assert spark.read.parquet(f"{output_dir}/silver_fact_coleta").count() == 498
    assert (
        spark.read.parquet(f"{output_dir}/exports/gold_kpi_logistica.parquet").count()
        == 15
    )
    assert spark.read.parquet(f"{report_dir}/result").count() == 2
    assert "unknown_producer" in capsys.readouterr().out


def test_generate_respects_first_day_option(spark, tmp_path):
    main(["generate", str(tmp_path), "--first-day", "2024-02-14"])

    days = [lot.data_recebimento for lot in Extract(spark, tmp_path).lots.collect()]
    assert (min(days), max(days)) == (
        parse_date("2024-02-14"),
        parse_date("2024-03-14"),
    )


def test_watch_ingests_landed_files_into_silver_and_alerts(spark, tmp_path):
    data_dir = write_extract(tmp_path / "data", dim_cooperado=[producer()])
    # Both files are synthetic, and the second lot is intentionally malformed.
    lot_lines = [
        ",".join(get_columns(LOTS)),
        "sour,1,2025-01-01,6.1,Rejeitado,Acidez",
        "bad,x,,,,",
    ]
    for name, lines in {
        "pickups": ["warm,1,1,2025-01-01 06:00:00,10,9.5,1"],
        "lots": lot_lines,
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "day.csv").write_text("\n".join(lines))

    main(
        [
            "watch",
            f"{tmp_path}/pickups",
            f"{tmp_path}/lots",
            data_dir,
            f"{tmp_path}/out",
        ]
    )

    store = LoadStore(spark, tmp_path / "out")
    assert collect_sorted_tuples(
        service.service_records(store).select("record_type", "source_id", "reading")
    ) == [
        ("rejection", "sour", 6.1),
        ("silver", "warm", 9.5),
        ("temperature", "warm", 9.5),
    ]
    assert collect_sorted_tuples(store.read(service.MALFORMED_LOTS)) == [
        ("day.csv", "bad,x,,,,")
    ]


def test_list_prints_every_job_with_description(capsys):
    main(["list"])

    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_rejects_unsupported_job_option():
    with pytest.raises(SystemExit, match="does not take seed"):
        main(["run", "silver_pickups", "in", "out", "--seed", "1"])
