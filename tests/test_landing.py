"""Landing datasets: reruns overwrite previous output, and failures leave it intact."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from rimelake.sources.datasets import SchemaMismatch, create_dataframe, land_dataset
from rimelake.sources.lake import WEATHER
from rimelake.weather.landing import (
    ValidationLimits,
    land_by_year,
    land_validated,
    reload_years,
)
from tests.support import assert_rows_equal, day, list_parquet_files, write_parquet

ROWS = [
    (b"ASM00094998", day("2021-12-31"), -950, 0),
    (b"ASM00094998", day("2021-12-31"), -950, 0),
    (b"ASM00094998", day("2022-01-01"), 601, None),
    (b"\xff\xfe", None, None, -1),
]


@pytest.fixture
def source(spark, tmp_path):
    return write_parquet(tmp_path / "source.parquet", ROWS, WEATHER.schema)


@pytest.fixture
def landed(spark, source, tmp_path):
    destination = tmp_path / "new bucket" / "weather"
    land_dataset(spark, source, str(destination))
    return destination


def test_landing_preserves_schema_and_data(spark, source, landed):
    landed_df = spark.read.parquet(str(landed))
    assert landed_df.schema == spark.read.parquet(source).schema
    assert_rows_equal(landed_df, ROWS)


def test_rerun_overwrites_destination_and_removes_stale_temp_files(
    spark, landed, tmp_path
):
    write_parquet(landed / "_temporary" / "0" / "part-0.parquet", ROWS, WEATHER.schema)
    new_source = write_parquet(tmp_path / "newer.parquet", ROWS[:1], WEATHER.schema)
    assert_rows_equal(land_dataset(spark, new_source, str(landed)), ROWS[:1])
    assert not (landed / "_temporary").exists()
    assert list(landed.parent.iterdir()) == [landed]


def test_missing_source_leaves_destination_intact(spark, landed, tmp_path):
    with pytest.raises(AnalysisException):
        land_dataset(spark, str(tmp_path / "missing"), str(landed))
    assert_rows_equal(spark.read.parquet(str(landed)), ROWS)


def test_corrupt_source_leaves_destination_intact(spark, landed, tmp_path):
    # Simulate corruption by overwriting the first page while keeping the footer readable.
    content = (tmp_path / "source.parquet").read_bytes()
    corrupt_file = tmp_path / "damaged.parquet"
    corrupt_file.write_bytes(content[:4] + b"\xff" * 40 + content[44:])
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        land_dataset(spark, str(corrupt_file), str(landed))
    assert_rows_equal(spark.read.parquet(str(landed)), ROWS)


def test_rejects_destination_containing_unrelated_files(spark, source, landed):
    (landed / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        land_dataset(spark, source, str(landed))


def test_rejects_same_source_and_destination(spark, landed):
    with pytest.raises(FileExistsError, match="holds the input"):
        land_dataset(spark, str(landed), str(landed))
    assert_rows_equal(spark.read.parquet(str(landed)), ROWS)


def test_rerun_with_different_limits_overwrites_both_outputs(spark, source, tmp_path):
    df = spark.read.parquet(source)
    outputs = (str(tmp_path / "good"), str(tmp_path / "bad"))
    first = land_validated(df, *outputs)
    assert_rows_equal(
        first.quarantined, [(*ROWS[2], "bad_temperature"), (*ROWS[3], "bad_station")]
    )
    assert {file.parent.name for file in list_parquet_files(outputs[0])} == {
        "year=2021"
    }

    second = land_validated(
        df, *outputs, ValidationLimits(min_temperature=0, max_temperature=601)
    )
    assert_rows_equal(second.clean, [(*ROWS[2], 2022)])
    assert second.quarantined.count() == 3


@pytest.mark.parametrize(
    "columns", ["tempAvg int", "tempAvg double, precipitation int"]
)
def test_schema_mismatch_fails_before_writing(spark, tmp_path, columns):
    df = create_dataframe(spark, [], f"station_id binary, date date, {columns}")
    with pytest.raises(SchemaMismatch):
        land_validated(df, str(tmp_path / "good"), str(tmp_path / "bad"))
    assert not list(tmp_path.iterdir())


def test_rejects_quarantine_path_inside_clean_dataset(spark, source, tmp_path):
    with pytest.raises(ValueError, match="separate"):
        land_validated(
            spark.read.parquet(source), f"{tmp_path}/good", f"{tmp_path}/good/bad"
        )


def test_reload_overwrites_only_selected_year_partitions(spark, source, tmp_path):
    def get_other_partition_mtimes():
        files = (
            file
            for file in list_parquet_files(archive)
            if file.parent.name not in selected
        )
        return {file: file.stat().st_mtime_ns for file in files}

    archive = str(tmp_path / "archive")
    selected = ("year=2022", "year=2023")
    land_by_year(spark.read.parquet(source), archive)
    mtimes_before = get_other_partition_mtimes()
    new_rows = [(b"A", day(f"{year}-06-01"), 1, 1) for year in (2021, 2022, 2023)]
    for _ in range(2):
        reloaded_df = reload_years(
            create_dataframe(spark, new_rows, WEATHER.schema), archive, [2022, 2023]
        )
        assert_rows_equal(reloaded_df.drop("year"), [*ROWS[:2], ROWS[3], *new_rows[1:]])
    assert get_other_partition_mtimes() == mtimes_before and len(mtimes_before) == 2


def test_reload_rejects_input_missing_a_selected_year(spark, source, tmp_path):
    archive = str(tmp_path / "archive")
    land_by_year(spark.read.parquet(source), archive)
    with pytest.raises(ValueError, match="2022"):
        reload_years(
            create_dataframe(spark, ROWS[:1], WEATHER.schema), archive, [2021, 2022]
        )
    assert_rows_equal(spark.read.parquet(archive).drop("year"), ROWS)
