"""Test versioned tables, load logs, shared scratch storage, CSV folders and the catalog."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillsight.sources import catalog, storage, versioned
from tillsight.sources.csv_folder import read_csv_folder
from tillsight.sources.load_log import LoadLog, deduplicate_lines
from tillsight.sources.versioned import VersionedTable


def ids(df):
    return sorted(row[0] for row in df.collect())


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), partition_by=F.expr("id DIV 10"))


def test_load_log_reads_earlier_rows_with_partition_pruning_even_on_replay(
    spark, tmp_path
):
    def open_log(load_number):
        return LoadLog(
            spark, str(tmp_path), load_number, period=F.expr("id DIV 10"), key="id"
        )

    open_log(0).add(spark.range(8, 12))
    for _ in range(2):
        assert ids(open_log(1).add(spark.range(15, 17))) == [15, 16]
        earlier_df = open_log(1).earlier(spark.range(10, 20), ["id"])
        assert ids(earlier_df) == [10, 11]
        assert not any("part=0" in file for file in earlier_df.inputFiles())
        open_log(2).add(spark.range(18, 19))
        assert ids(open_log(2).history(range(5))) == [8, 9, 10, 11, 15, 16, 18]


def test_load_log_compacts_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_SMALL_FILES", 3)
    for load_number in range(8):
        log = LoadLog(
            spark, str(tmp_path), load_number, period=F.expr("id DIV 10"), key="id"
        )
        assert ids(log.add(spark.range(load_number, load_number + 1))) == [load_number]
        assert len(log.history([0]).inputFiles()) <= 3
    assert ids(log.history([0])) == list(range(8))


def test_revise_rewrites_only_files_with_stale_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FILE_ROWS", 3)
    table = VersionedTable(spark, str(tmp_path / "my data"), keys=["id"])
    table.replace("a", spark.range(9, numPartitions=1))
    files_before = set(table.read().inputFiles())
    table.revise("b", spark.range(20, 21), table.look_up(spark.range(4, 5), ["id"]))
    assert ids(table.read()) == [0, 1, 2, 3, 5, 6, 7, 8, 20]
    assert len(files_before & set(table.read().inputFiles())) == 2


def test_lines_are_deduplicated_within_and_across_loads(spark, tmp_path):
    def load_new_ids(load_number, *line_ids):
        columns = {
            "line_id": line_ids,
            "loaded_at": [datetime(2024, n, 1) for n in line_ids],
        }
        return ids(
            deduplicate_lines(
                spark.createDataFrame(pa.table(columns)), str(tmp_path), load_number
            )
        )

    assert load_new_ids(0, 1, 1, 7) == [1, 7]
    assert load_new_ids(1, 1, 2, 2) == [2]
    assert load_new_ids(2, 2, 7, 12) == [12]


def test_replace_can_empty_partition_without_deleting_files(spark, table):
    table.replace("a", spark.range(8, 12))
    snapshot_df = table.read()
    table.replace("b", spark.range(0), partitions=[1])
    assert ids(table.read()) == [8, 9]
    assert ids(snapshot_df) == [8, 9, 10, 11]
    assert ids(spark.read.parquet(*table.superseded_files())) == [10, 11]


def test_merge_reads_only_affected_partitions_and_is_idempotent(spark, table):
    def get_max_id(df):
        return df.agg(F.max("id").alias("id"))

    table.replace("a", spark.range(8, 22))
    table.merge("b", spark.range(12, 13), get_max_id)
    table.merge("b", spark.range(8, 9), get_max_id)
    assert (ids(table.read()), table.version()) == ([8, 9, 19, 20, 21], 2)


def test_missing_table_and_invalid_load_id_raise_errors(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError):
        table.replace("../elsewhere", spark.range(1))


def test_staged_table_is_removed_after_use(spark):
    with storage.staged(spark.range(3), "test") as staged_df:
        file = Path(urlparse(staged_df.inputFiles()[0]).path)
        assert file.exists() and ids(staged_df) == [0, 1, 2]
    assert not file.parent.exists() and file.parent.parent.exists()


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert storage.new_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(make_cluster_session({}), "job")


def test_csv_outlet_id_uses_folder_name_with_file_name_fallback(spark, tmp_path):
    root = tmp_path / "raw files+ 9"
    for name in [
        "17.csv",
        "north.CSV",
        "south.csv",
        "Shop 5/2023.csv",
        "Shop 5/2024.csv",
        "x.txt",
    ]:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(name)
    outlets = {
        row.csv_text: row.outlet_id
        for row in read_csv_folder(spark, str(root)).collect()
    }
    assert outlets.pop("north.CSV") != outlets.pop("south.csv")
    assert outlets == {"17.csv": 17, "Shop 5/2023.csv": 5, "Shop 5/2024.csv": 5}


@pytest.mark.parametrize("other", ["South 4/a.csv", "4.csv", "east/North 4/a.csv"])
def test_read_csv_folder_rejects_outlet_id_collisions(spark, tmp_path, other):
    for name in ["North 4/a.csv", other]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    with pytest.raises(ValueError, match="would both be outlet 4"):
        read_csv_folder(spark, str(tmp_path))


def test_register_table_does_not_drop_managed_table(spark, tmp_path):
    catalog.create_database(spark, "guarded", str(tmp_path / "database"))
    df = spark.range(2)
    df.write.saveAsTable("guarded.precious")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(
            spark, "guarded.precious", str(tmp_path / "other"), df.schema
        )
    assert ids(spark.table("guarded.precious")) == [0, 1]
