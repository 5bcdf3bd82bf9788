"""Tests for ingestion, reports and external tables over CSV files on disk."""

import gzip
import random
from pathlib import Path

import pytest

from rainledger.errors import HeaderError
from rainledger.plans import (
    dashboard_sql,
    loading,
    loading_sql,
    reports,
    warehouse,
)
from rainledger.schemas import LOCATIONS
from rainledger.sinks.files import write_raw_files
from rainledger.sources.raw_csv import LineTable, TextFiles
from rainledger.sources.tables import read_table
from rainledger.workspace import get_checkpoint_dir
from tests.building import (
    WEATHER_HEADER,
    make_df,
    lines,
    make_weather_line,
    write_files,
    write_tables,
    read_output_lines,
    read_output_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.odd_tables import (
    DISTRICT_NAMES,
    generate_location_files,
    generate_overview_files,
    generate_weather_files,
)

LOCATION_HEADER = ",".join(LOCATIONS.names)


@pytest.fixture(scope="module")
def inputs(tmp_path_factory) -> Path:
    """Write the same dirty data as text file directories and as line tables under 'tables'."""
    base_dir = tmp_path_factory.mktemp("raw files")
    rng = random.Random(4)
    files = {
        "weather_lines": generate_weather_files(rng),
        "location_lines": generate_location_files(rng),
        "overview_lines": generate_overview_files(rng),
    }
    for name, content in files.items():
        write_files(base_dir / name, content)
    write_tables(
        base_dir / "tables", **{name: lines(content) for name, content in files.items()}
    )
    return base_dir


@pytest.mark.parametrize("split_bytes", [2_000, 1 << 27])
@pytest.mark.parametrize("view", ["headers", "data_lines", "numbered_lines"])
def test_text_files_match_line_table(spark, configure, inputs, view, split_bytes):
    table = LineTable(read_table(spark, str(inputs / "tables"), "weather_lines"))
    expected = getattr(table, view)().collect()
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    assert_same_rows(
        getattr(TextFiles(spark, str(inputs / "weather_lines")), view)().collect(),
        expected,
    )


def test_headers_are_read_without_full_file_scan(spark, tmp_path):
    # Deliberately truncate the gzip file so that reading it to the end fails.
    gzipped = gzip.compress(
        b"id,date\n" + (b"1," + b"x" * 1000 + b"\n") * 100_000, compresslevel=1
    )
    (tmp_path / "long.csv.gz").write_bytes(gzipped[:-1000])
    files = TextFiles(
        spark, write_files(tmp_path, {"short.csv": ["a,b", "1,2"], "empty.csv": []})
    )
    assert_same_rows(
        files.headers().collect(), [("long.csv.gz", "id,date"), ("short.csv", "a,b")]
    )


def test_numbering_checkpoints_no_text_and_survives_split_size_change(
    spark, configure, tmp_path
):
    def list_checkpoint_files():
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).rglob("rdd-*/part-*")
        )

    existing_files = list_checkpoint_files()
    raw_lines = [random.Random(seed).randbytes(100).hex() for seed in range(2000)]
    configure("spark.sql.files.maxPartitionBytes", 100_000)
    numbered_df = TextFiles(
        spark, write_files(tmp_path, {"a.csv": raw_lines})
    ).numbered_lines()
    assert (
        sum(path.stat().st_size for path in list_checkpoint_files() - existing_files)
        < 20_000
    )
    configure("spark.sql.files.maxPartitionBytes", 70_000)
    assert_same_rows(
        numbered_df.select("line_no", "line").collect(), enumerate(raw_lines, start=1)
    )


@pytest.fixture
def small_export(tmp_path):
    # Some of these lines are deliberately malformed.
    weather = [
        WEATHER_HEADER,
        make_weather_line(0, "1/1/2020", temp_mean=26.0, precipitation_hours=4),
        make_weather_line(
            " 00 ", " 01/02/2020 ", temp_mean=" 28.0", precipitation_hours="6 "
        ),
        "",
        make_weather_line(0, "1/3/2020", temp_mean="null", precipitation_hours=5),
        make_weather_line(0, "1/4/2020", temp_mean=27.0, precipitation_hours="abc"),
        make_weather_line("", "1/5/2020", temp_mean=27.0, precipitation_hours=1),
        make_weather_line(0, "1/6/2020", cells=13, temp_mean=27.0),
        make_weather_line(
            99, "2/1/2020", cells=14, temp_mean=30.0, precipitation_hours=16
        ),
        make_weather_line(0, "2/30/2020", temp_mean=25.0, precipitation_hours=3),
    ]
    locations = [LOCATION_HEADER, "0,,,,,,,Old Name", "0,,,,,,,Alder\r", "0,,,,,,, "]
    input_dir = write_files(
        tmp_path / "in", {"weather.csv": weather, "places.csv": locations}
    )
    return f"{input_dir}/weather.csv", f"{input_dir}/places.csv"


def test_district_report_lines(spark, small_export, tmp_path):
    reports.write_district_monthly_report(spark, *small_export, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "Alder - 2020-01\tTotal Precipitation: 10.00 hours, Mean Temperature: 27.00°C",
        "Location_99 - 2020-02\tTotal Precipitation: 16.00 hours, Mean Temperature: 30.00°C",
    ]


def test_wettest_month_report_breaks_ties_by_earliest_month(
    spark, small_export, tmp_path
):
    reports.write_wettest_month_report(spark, small_export[0], str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "Highest Precipitation\tMonth: 01, Year: 2020, Total Precipitation: 16.00 hours"
    ]


def test_wettest_month_report_is_empty_without_precipitation(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {
            "a.csv": [
                WEATHER_HEADER,
                make_weather_line(0, "1/1/2020", precipitation_hours=0),
            ]
        },
    )
    assert reports.write_wettest_month_report(
        spark, input_dir, str(tmp_path / "out")
    ).isEmpty()


def test_text_reports_reject_existing_output_dir(spark, small_export, tmp_path):
    with pytest.raises(FileExistsError):
        reports.write_district_monthly_report(spark, *small_export, str(tmp_path))
    with pytest.raises(FileExistsError):
        reports.write_wettest_month_report(spark, small_export[0], str(tmp_path))


@pytest.mark.parametrize(
    "job", [reports.write_radiation_share, reports.write_hottest_month_weeks]
)
def test_output_dir_containing_input_is_not_overwritten(
    spark, small_export, tmp_path, job
):
    with pytest.raises(FileExistsError):
        job(spark, small_export[0], str(tmp_path))


def test_radiation_share_resolves_column_per_file_and_writes_one_sorted_file(
    spark, tmp_path
):
    files = {
        "a.csv": [
            "id,date,shortwave (MJ)",
            "1,10/1/2020,15.0",
            "1,10/2/2020,15.1",
            "1,10/3/2020,",
        ],
        "b.csv": ["id,date,other,shortwave", "1,2/1/2020,99,1"],
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    (tmp_path / "in" / "c.csv.gz").write_bytes(
        gzip.compress(b"id,date,shortwave\n1,1/1/2021,16")
    )
    for _ in range(2):
        reports.write_radiation_share(spark, input_dir, str(output_dir))
    assert len(list(output_dir.glob("part-*"))) == 1
    assert read_output_lines(output_dir) == [
        "year,month,percentage",
        "2020,2,0.0",
        "2020,10,33.33",
        "2021,1,100.0",
    ]


@pytest.mark.parametrize(
    "header", ["id,date,longwave", "id,date,shortwave_a,shortwave_b"]
)
def test_missing_or_ambiguous_measure_column_raises(spark, tmp_path, header):
    input_dir = write_files(
        tmp_path / "in", {"good.csv": [WEATHER_HEADER], "bad.csv": [header]}
    )
    with pytest.raises(HeaderError, match="bad.csv"):
        reports.write_radiation_share(spark, input_dir, str(tmp_path / "out"))


def test_byte_order_mark_in_header_is_ignored(spark, tmp_path):
    files = {"a.csv": ["\N{BYTE ORDER MARK}district,year,month", "Alder,2020,1"]}
    data_dir = write_tables(tmp_path, overview_lines=lines(files))
    assert loading.overview_csv_load(spark, data_dir).first()[:3] == ("Alder", 2020, 1)


def test_report_export_preserves_district_names(spark, tmp_path):
    names = [name for name in DISTRICT_NAMES if name is not None]
    report_lines = [
        f"{name} - 2020-01\tTotal Precipitation: 1234.50 {unit}, Mean Temperature: -0.25°C"
        for name in names
        for unit in ("hours", "mm")
    ]
    input_dir = write_files(tmp_path / "in", {"part-0": report_lines})
    export_df = reports.export_district_report(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(
        export_df.collect(), [(name, "2020-01", 1234.5, -0.25) for name in names * 2]
    )
    assert sorted(
        row["district"] for row in read_output_rows(tmp_path / "out")
    ) == sorted(names * 2)


def test_report_export_error_includes_malformed_line(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"part-0": ["something else"]})
    with pytest.raises(
        Exception, match="not a district-month report line: something else"
    ):
        reports.export_district_report(spark, input_dir, str(tmp_path / "out"))


def test_validation_parses_valid_lines_and_quarantines_invalid_lines(
    spark, small_export, tmp_path
):
    loading.validate_weather_files(spark, small_export[0], str(tmp_path / "out"))
    valid_df = spark.read.parquet(str(tmp_path / "out" / "lines" / "outcome=valid"))
    assert_same_rows(
        valid_df.select("location_id", "temp_mean").collect(),
        [(0, 26.0), (0, 28.0), (99, 30.0)],
    )

    raw_lines = Path(small_export[0]).read_text().split("\n")
    reasons = {
        5: "bad_temperature",
        6: "bad_precipitation",
        7: "bad_id",
        8: "short",
        10: "bad_date",
    }
    quarantine_df = spark.read.parquet(
        str(tmp_path / "out" / "lines" / "outcome=quarantined")
    )
    assert_same_rows(
        quarantine_df.select("file_name", "line_no", "status", "line").collect(),
        [
            ("weather.csv", line_no, status, raw_lines[line_no - 1])
            for line_no, status in reasons.items()
        ],
    )


def test_schema_inference_registers_typed_view(spark, tmp_path):
    files = {
        "a.csv": [
            "id,date,code,max,min",
            "1,1/1/2020,,3,NaN",
            "id, date,code,max,min",
            "02,x,,3.5",
        ]
    }
    data_dir = write_tables(tmp_path, weather_lines=lines(files))
    loading.weather_csv_schema_inference(spark, data_dir, str(tmp_path), "inferred")
    view_df = spark.table(loading.INFERRED_VIEW)
    new_session_df = spark.newSession().table(f"inferred.{loading.INFERRED_VIEW}")
    assert_same_rows(new_session_df.collect(), view_df.collect())
    assert view_df.schema.simpleString() == (
        "struct<location_id:bigint,date_str:string,weather_code:string,"
        "temp_max:double,temp_min:double>"
    )
    assert_same_rows(
        view_df.collect(), [(1, "1/1/2020", None, 3.0, None), (2, "x", None, 3.5, None)]
    )


def test_reads_arbitrary_csv_with_inferred_schema(spark, tmp_path):
    content = [
        "date,temperature_2m_max (°C),gauge no.",
        "1/1/2020,31,7",
        "1/2/2020,31.5,",
    ]
    df = loading.read_csv_inferred(spark, write_files(tmp_path, {"a.csv": content}))
    assert df.dtypes == [
        ("date_str", "string"),
        ("temp_max", "double"),
        ("gauge no.", "bigint"),
    ]
    assert df.collect() == [("1/1/2020", 31.0, 7), ("1/2/2020", 31.5, None)]


def test_csv_import_writes_tables_to_data_dir(spark, inputs, tmp_path):
    input_dirs = (str(inputs / name) for name in ("weather_lines", "location_lines"))
    data_dir = str(tmp_path / "data")
    weather_df = loading.import_csv_files(spark, *input_dirs, data_dir)
    locations_df = read_table(spark, data_dir, "locations").select(
        "location_id", "city_name"
    )
    summary_df = read_table(spark, data_dir, "district_months")
    assert_matches_sql(
        weather_df, loading_sql.WEATHER_CSV_TYPED_LOAD, str(inputs / "tables")
    )
    assert_matches_sql(
        locations_df, loading_sql.LOCATION_LOOKUP_LOAD, str(inputs / "tables")
    )
    assert_matches_sql(summary_df, dashboard_sql.DISTRICT_MONTH_SUMMARY, data_dir)


def test_external_tables_match_typed_load_and_leave_files_unchanged(
    spark, inputs, tmp_path
):
    before = {path: path.read_bytes() for path in inputs.glob("*_lines/*")}
    input_dirs = [str(inputs / name) for name in ("weather_lines", "location_lines")]
    first_run, second_run = (
        warehouse.declare_csv_tables(spark, *input_dirs, str(tmp_path), "raw").collect()
        for _ in range(2)
    )
    assert first_run == second_run
    assert_matches_sql(
        spark.table("raw.weather_raw"),
        loading_sql.WEATHER_CSV_TYPED_LOAD,
        str(inputs / "tables"),
    )
    assert {path: path.read_bytes() for path in inputs.glob("*_lines/*")} == before


def test_write_raw_files_repeats_header_in_each_chunk(spark, tmp_path):
    lines_df = make_df(
        spark, "weather_lines", lines({"a.csv": ["head", "1", "", "3\r", "4"]})
    )
    write_raw_files(lines_df, str(tmp_path), lines_per_piece=2)
    chunks = [
        read_output_lines(path)
        for path in sorted(tmp_path.glob("file_name=a.csv/piece=*"))
    ]
    assert chunks == [["head", "1"], ["head", "", "3\r"], ["head", "4"]]
