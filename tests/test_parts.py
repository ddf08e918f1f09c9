"""Tests that part file schemas are detected from Parquet footers in a constant number of jobs."""

import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tipmeter import schemas
from tipmeter.errors import InputError
from tipmeter.sources import parts
from tipmeter.sources.parts import open_parts, read_parquet

SCHEMA = schemas.struct(number=schemas.LONG, code=schemas.INT)


def write_parts(folder, count: int, code_types=(pa.int32(), pa.string())) -> str:
    folder.mkdir(parents=True)
    for number in range(count):
        code = pa.array([number % 7]).cast(code_types[number % len(code_types)])
        pq.write_table(
            pa.table({"number": [number], "code": code}), folder / f"{number}.parquet"
        )
    return str(folder)


def expected_rows(count: int) -> list[tuple]:
    return [(number, number % 7) for number in range(count)]


def test_job_count_is_independent_of_part_file_count(spark, tmp_path):
    sc, job_counts = spark.sparkContext, {}
    for count in (70, 200):
        folder = write_parts(tmp_path / str(count), count)
        job_group = uuid.uuid4().hex
        sc.setJobGroup(job_group, "Open the parts")
        try:
            df = read_parquet(spark, folder, SCHEMA)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert sorted(df.collect()) == expected_rows(count)
        job_counts[count] = len(sc.statusTracker().getJobIdsForGroup(job_group))
    assert 0 < job_counts[70] == job_counts[200] < 15


def test_schema_check_reads_only_footers_and_collects_no_paths_for_uniform_schema(
    spark, tmp_path, monkeypatch
):
    folder = write_parts(tmp_path / "parts", 12, [pa.int32()])
    for part in (tmp_path / "parts").iterdir():
        # Simulate corruption by overwriting everything except the magic bytes and footer.
        content = part.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        part.write_bytes(b"PAR1".ljust(len(content) - len(footer), b"\xff") + footer)
    collected = []
    original_fn = parts._parts_by_layout
    monkeypatch.setattr(
        parts,
        "_parts_by_layout",
        lambda *args: collected.extend(original_fn(*args)) or {},
    )

    assert len(read_parquet(spark, folder, SCHEMA).inputFiles()) == 12
    assert collected == []
    with pytest.raises(InputError, match=r"0.parquet lacks the column\(s\) fare"):
        read_parquet(spark, folder, schemas.struct(*SCHEMA, fare=schemas.DOUBLE))


def test_footers_report_schema_and_row_count_per_part_file(spark, tmp_path):
    folder = write_parts(tmp_path / "odd [name] 100% é+", 3)
    with open_parts(spark, [folder]) as dataset:
        footers = sorted(dataset.footers.collect())
    assert [(row.part[-9:], row.row_count) for row in footers] == [
        (f"{number}.parquet", 1) for number in range(3)
    ]
    assert footers[0].layout == footers[2].layout != footers[1].layout
    assert [layout.scan.count() for layout in dataset.layouts.values()] == [2, 1]


def test_partition_columns_are_preserved_under_schema_drift(spark, tmp_path):
    write_parts(tmp_path / "table/shelf=a", 3)
    write_parts(tmp_path / "table/shelf=b", 2)
    df = read_parquet(
        spark, f"{tmp_path}/table", schemas.struct(*SCHEMA, shelf=schemas.STRING)
    )
    expected = [
        (*row, shelf)
        for shelf, count in zip("ab", (3, 2))
        for row in expected_rows(count)
    ]
    assert sorted(df.collect()) == sorted(expected)


def test_schema_check_falls_back_to_spark_on_hadoop_only_filesystem(
    spark, tmp_path, caplog
):
    write_parts(tmp_path / "parts", 5)
    mount = uuid.uuid4().hex
    link_key = f"fs.viewfs.mounttable.{mount}.link./data"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    df = read_parquet(spark, f"viewfs://{mount}/data/parts", SCHEMA)
    assert sorted(df.collect()) == expected_rows(5)
    assert "Spark reads the parts whole" in caplog.text


def test_invalid_tables_raise_descriptive_errors(spark, tmp_path, monkeypatch):
    with pytest.raises(InputError, match="empty has no Parquet parts"):
        read_parquet(spark, write_parts(tmp_path / "empty", 0), SCHEMA)
    folder = write_parts(tmp_path / "parts", 2)
    monkeypatch.setattr(parts, "MAX_LAYOUTS", 1)
    with pytest.raises(InputError, match="over 1 layouts"):
        read_parquet(spark, folder, SCHEMA)
    (tmp_path / "parts/notes.txt").write_text("no table")
    with pytest.raises(InputError, match="notes.txt is not a readable Parquet file"):
        read_parquet(spark, folder, SCHEMA)
