"""Tests for CSV round trips and per-line parse status."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from milkrun.plans import queries
from milkrun.schemas import PICKUPS, PRODUCERS, RAW_TABLES, SCHEMAS, VEHICLES
from milkrun.sources import csv_files
from milkrun.sources.csv_lines import parse_lines
from milkrun.sources.extract import Extract
from tests.rows import at, collect_sorted_tuples, vehicle, write_extract

ids = st.integers(-(2**63), 2**63 - 1)
measures = st.floats(allow_nan=False, allow_infinity=False)
texts = st.text(" ,\"\\\n\r\t\x00#a;'é\u0301\ufeff🐄", min_size=1)
times = st.datetimes()
any_pickup = st.tuples(
    *(st.none() | v for v in (texts, ids, ids, times, *[measures] * 3))
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(rows=st.lists(any_pickup, min_size=30, max_size=40))
def test_arbitrary_pickups_round_trip(spark, table, tmp_path_factory, rows):
    csv_dir = tmp_path_factory.mktemp("csv")
    pickups_df = table(PICKUPS, rows)

    csv_files.write_csv_tables(spark, {PICKUPS: pickups_df}, csv_dir)

    assert collect_sorted_tuples(
        csv_files.read_csv_table(spark, csv_dir, PICKUPS)
    ) == collect_sorted_tuples(pickups_df)


def test_export_overwrites_previous_and_preserves_all_but_empty_strings(
    spark, small_dir, odd_dir, tmp_path
):
    queries.raw_csv_export(spark, small_dir, tmp_path)
    result_df = queries.raw_csv_export(spark, odd_dir, tmp_path)

    source = Extract(spark, odd_dir)
    restored = Extract(spark, tmp_path)
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(restored.producers)
    for name in RAW_TABLES:
        assert collect_sorted_tuples(restored.table(name)) == collect_sorted_tuples(
            source.table(name).replace("", None)
        )


def test_export_fails_on_round_trip_mismatch(spark, table, tmp_path, monkeypatch):
    original_write = csv_files.write_csv
    monkeypatch.setattr(
        csv_files, "write_csv", lambda df, *args: original_write(df.fillna(0), *args)
    )

    with pytest.raises(ValueError, match="reads back as"):
        csv_files.export_verified(
            spark, {VEHICLES: table(VEHICLES, [vehicle(None)])}, tmp_path
        )


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("infer", [True, False])
def test_reads_single_file_with_bom_and_crlf(spark, tmp_path, infer, line_breaks):
    text = "\ufeffid_veiculo,placa,capacidade_carga_l,custo_fixo_km\r\n1,AAA1A11,5000,2.5\r\n"
    (tmp_path / "dim_veiculo.csv").write_bytes(text.encode())

    vehicles_df = csv_files.read_csv_table(
        spark, tmp_path, VEHICLES, infer, line_breaks
    )

    assert vehicles_df.schema == SCHEMAS[VEHICLES]
    assert collect_sorted_tuples(vehicles_df) == [vehicle()]


# Both files are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        "capacidade_carga_l,placa,id_veiculo,custo_fixo_km\n5000,AAA1A11,1,2.5\n",
        "id_veiculo,placa,capacidade_carga_l,custo_fixo_km\n1,AAA1A11,large,2.5\n",
    ],
)
def test_read_fails_on_swapped_columns_or_type_mismatch(spark, tmp_path, text):
    (tmp_path / "dim_veiculo.csv").write_text(text)

    with pytest.raises((Py4JJavaError, PySparkException)):
        csv_files.read_csv_table(spark, tmp_path, VEHICLES).collect()


def test_parse_lines_assigns_status_per_line(spark):
    # The malformed lines are synthetic.
    valid_line = '"a,""b""",-1,2,2024-02-29 23:59:59.5,-1.25,,007'
    expected_statuses = {
        valid_line: "ok",
        ",,,,,,": "ok",
        "": "skipped",
        "a,1,2": "field_count",
        "a,1,2,,803,52,3.8,1": "field_count",
        'a,1,2,,"803,52",3.8,1': "bad_value",
        "a,9223372036854775808,2,,1,2,3": "bad_value",
        "a,1,2,2025-02-29 06:00:00,1,2,3": "bad_value",
        "a,1,2,,1e3,2,3": "bad_value",
        "a,1,2,,1,2, 3": "bad_value",
        f"a,1,2,,{'9' * 400},2,3": "bad_value",
    }
    lines_df = spark.createDataFrame(
        [(line,) for line in expected_statuses], "line string"
    )

    parsed = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            parse_lines(lines_df, "line", SCHEMAS[PICKUPS])
        )
    }

    assert {line: row[0] for line, row in parsed.items()} == expected_statuses
    assert parsed.pop(valid_line)[1:] == (
        'a,"b"',
        -1,
        2,
        at("2024-02-29 23:59:59.5"),
        -1.25,
        None,
        7.0,
    )
    assert all(value is None for row in parsed.values() for value in row[1:])


def test_malformed_line_is_quarantined_with_file_name_and_raw_text(spark, tmp_path):
    lines = [(1, "north.csv", "a,1,2,,3,,"), (2, "south.csv", "made-up broken line")]

    queries.raw_load_typed(
        spark, write_extract(tmp_path / "in", coleta_csv=lines), tmp_path
    )

    stored_df = spark.read.parquet(str(tmp_path / "raw_coleta_csv"))
    assert collect_sorted_tuples(
        stored_df.select("disposition", "arquivo", "linha", "volume_coletado_l")
    ) == [
        ("quarantine", "south.csv", "made-up broken line", None),
        ("valid", "north.csv", None, 3.0),
    ]


def test_large_pickup_file_is_split_and_multiline_names_are_preserved(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": 10_000})
    csv_bodies = {
        PICKUPS: "a,1,2,,3,4,5\n" * 10_000,
        PRODUCERS: '1,"two\nlines",Luz,MG,1\n',
    }
    for table_name, body in csv_bodies.items():
        (tmp_path / f"{table_name}.csv").write_text(
            ",".join(SCHEMAS[table_name].names) + "\n" + body
        )

    extract = Extract(spark, tmp_path)

    assert (
        extract.pickups.rdd.getNumPartitions() > 10
        and extract.pickups.count() == 10_000
    )
    assert collect_sorted_tuples(extract.producers.select("nome_fazenda")) == [
        ("two\nlines",)
    ]


def test_count_fails_on_embedded_newline_unless_multiline_is_enabled(
    spark, settings, tmp_path
):
    header = ",".join(SCHEMAS[PICKUPS].names)
    (tmp_path / "fact_coleta.csv").write_text(f'{header}\n"a\nb",1,2,,3,4,5\n')

    with pytest.raises((Py4JJavaError, PySparkException)):
        Extract(spark, tmp_path).pickups.count()
    settings({csv_files.LINE_BREAK_TABLES: PICKUPS})
    assert Extract(spark, tmp_path).pickups.count() == 1
