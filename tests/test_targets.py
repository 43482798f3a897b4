from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from rowloom.session import using_settings
from rowloom.sources import targets
from rowloom.sources.exports import write_export
from rowloom.sources.scratch import materialize, scratch_scope, get_scratch_root
from rowloom.sources.targets import LoadId, Target
from tests.support import FORCE_SHUFFLE_SETTINGS, to_multiset, make_df, largest_shuffle

DECLARED_SCHEMA = "id BIGINT NOT NULL COMMENT 'row key', name STRING"


@pytest.fixture
def people(spark):
    return lambda *rows: make_df(spark, rows, "id BIGINT, name STRING")


def test_empty_write_creates_table_with_declared_schema(spark, target):
    assert not target.exists()
    with pytest.raises(FileNotFoundError):
        target.read()
    target.write(spark.range(0), DECLARED_SCHEMA)
    reader = Target(spark, target.path)
    assert (reader.read().count(), reader.read().columns) == (0, ["id", "name"])
    id_field = reader.schema()["id"]
    assert (id_field.nullable, id_field.metadata) == (False, {"comment": "row key"})


def test_overwrite_replaces_rows_and_schema_atomically(spark, target, people):
    target.write(people((1, "a")), DECLARED_SCHEMA)
    snapshot_df = target.read()
    target.write(spark.range(2), "id DOUBLE")
    assert (target.read().dtypes, to_multiset(target.read())) == (
        [("id", "double")],
        to_multiset([(0,), (1,)]),
    )
    assert to_multiset(snapshot_df) == to_multiset([(1, "a")])
    target.write(spark.range(0))
    assert target.read().isEmpty()


def test_append_preserves_rows_and_requires_matching_schema(spark, target, people):
    for _ in range(2):
        target.write(people((1, "a")), overwrite=False)
    assert to_multiset(target.read()) == to_multiset([(1, "a")] * 2)
    with pytest.raises(ValueError, match="holds struct<id:bigint,name:string>"):
        target.write(spark.range(1), overwrite=False)


@pytest.mark.parametrize("bad_id", ["NULL", "1.5", "'x'"])
def test_schema_violation_leaves_existing_data_unchanged(spark, target, people, bad_id):
    target.write(people((1, "a")))
    invalid_df = spark.range(0, 100, 1, 4).selectExpr(
        f"if(id = 99, string({bad_id}), string(id)) AS id"
    )
    with pytest.raises(PySparkException, match="breaks the declared schema"):
        target.write(invalid_df, "id BIGINT NOT NULL")
    assert to_multiset(target.read()) == to_multiset([(1, "a")])


def test_compaction_preserves_schema_and_parquet_column_comments(spark, target, people):
    target.write(people((1, "a")), DECLARED_SCHEMA)
    original_schema = target.schema()
    target.compact()
    assert target.schema() == original_schema
    parquet_df = spark.read.parquet(*target.data_folders())
    assert parquet_df.schema["id"].metadata == {"comment": "row key"}
    assert len(target.unused_folders()) == 1


def test_writes_are_idempotent_per_load_id(target, people):
    for load_id in (
        LoadId("a", 0),
        LoadId("a", 0),
        LoadId("b", 0),
        LoadId("a", 1),
        LoadId("a", 0),
    ):
        target.write(
            people((load_id.number, load_id.writer)), overwrite=False, load=load_id
        )
        target.compact()
    assert to_multiset(target.read()) == to_multiset([(0, "a"), (0, "b"), (1, "a")])


def test_write_fails_on_concurrent_commit(spark, target, people):
    class ConflictingTarget(Target):
        def _stage(self, *args):
            target.write(people((1, "first")))
            return super()._stage(*args)

    with pytest.raises(FileExistsError):
        ConflictingTarget(spark, target.path).write(people((2, "second")))
    assert to_multiset(target.read()) == to_multiset([(1, "first")])


@pytest.mark.parametrize("stored_rows", [2, 5000])
def test_upserts_match_dict_updates_across_compaction(
    target, people, monkeypatch, stored_rows
):
    monkeypatch.setattr(targets, "MERGE_AFTER", 3)
    expected = {}
    for step, keys in enumerate(
        [range(stored_rows), (1, None), (1, -2), (None,), (), (-2, 0)]
    ):
        updates = dict.fromkeys(keys, f"step {step}")
        target.upsert(people(*updates.items()), ["id"])
        expected |= updates
        assert to_multiset(target.read()) == to_multiset(expected.items())


def test_key_lookup_avoids_table_shuffle_after_large_upserts(spark, target):
    for num_rows in (50_000, 20_000, 10_000):
        target.upsert(
            spark.range(num_rows).selectExpr(f"{num_rows} AS written", "id"), ["id"]
        )
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        matched_df = target.read(only=spark.range(5_000, 30_000, 10_000))
        assert to_multiset(matched_df) == to_multiset(
            [(10_000, 5_000), (20_000, 15_000), (50_000, 25_000)]
        )
        assert 0 < largest_shuffle(matched_df) <= 3


def test_small_appends_are_compacted_without_losing_rows_or_load_ids(
    target, people, monkeypatch
):
    monkeypatch.setattr(targets, "MERGE_AFTER", 3)
    for batch_id in [*range(6), 2]:
        target.write(
            people((batch_id, "a")), overwrite=False, load=LoadId("stream", batch_id)
        )
        assert len(target.data_folders()) < 3
    assert to_multiset(target.read()) == to_multiset(
        (batch_id, "a") for batch_id in range(6)
    )


def test_key_lookup_avoids_table_shuffle_with_auto_broadcast_disabled(spark, target):
    for num_rows in (50_000, 20_000):
        target.upsert(
            spark.range(num_rows).selectExpr("id", f"{num_rows} AS written"), ["id"]
        )
    with using_settings(spark, FORCE_SHUFFLE_SETTINGS):
        matched_df = target.read(
            only=spark.range(0, 60_000, 100).selectExpr("int(id) AS id")
        )
        assert to_multiset(matched_df.select("written")) == {
            (20_000,): 200,
            (50_000,): 300,
        }
        assert largest_shuffle(matched_df) <= 600


def test_catalog_entry_is_refreshed_after_every_write(spark, target, people):
    Target(spark, target.path, "published").write(people((1, "a")))
    target.write(people((2, "b")), overwrite=False)
    assert to_multiset(spark.table("published")) == to_multiset([(1, "a"), (2, "b")])
    for name in "cd":
        target.upsert(people((2, name), (None, name)), ["id"])
    with pytest.raises(PySparkException):
        target.write(people((None, "e")), DECLARED_SCHEMA)
    assert to_multiset(spark.newSession().table("published")) == to_multiset(
        [(1, "a"), (2, "d"), (None, "d")]
    )
    target.write(spark.range(1))
    target.clean_up()
    assert to_multiset(spark.table("published")) == to_multiset([(0,)])


def test_clean_up_deletes_only_unused_folders_from_same_writer(spark, target, people):
    Target(spark, target.path).write(people((0, "another run")))
    other_writer_folders = target.data_folders()
    for person_id in (1, 2):
        target.write(people((person_id, "a")))
    with pytest.raises(PySparkException):
        target.write(people((None, "a")), DECLARED_SCHEMA)
    assert len(target.unused_folders()) == 3
    for _ in range(2):
        target.clean_up()
        assert (target.unused_folders(), to_multiset(target.read())) == (
            other_writer_folders,
            to_multiset([(2, "a")]),
        )


def test_export_overwrites_file_or_folder_only_on_success(spark, tmp_path, people):
    (tmp_path / "people.json").write_text("{}")
    assert (
        Path(write_export(people((1, "old")), tmp_path, "people")).read_text() == "{}"
    )
    df = people((2, "two\nlines"), (3, None)).selectExpr(
        "*", "timestamp_micros(1) AS at"
    )
    write_export(df, tmp_path, "people")
    with pytest.raises(PySparkException):
        write_export(
            spark.range(9).selectExpr("int(raise_error('stop')) AS n"),
            tmp_path,
            "people",
        )
    assert to_multiset(spark.read.text(str(tmp_path / "people.json"))) == to_multiset(
        [
            (r'{"id":2,"name":"two\nlines","at":"1970-01-01T00:00:00.000001Z"}',),
            ('{"id":3,"at":"1970-01-01T00:00:00.000001Z"}',),
        ]
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(
            materialize(spark.range(1), "rows").inputFiles()[0].removeprefix("file://")
        )

    outer_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_file = write_scratch_file()
        assert scoped_file.exists() and scoped_file.is_relative_to(
            get_scratch_root(spark).removeprefix("file:")
        )
    assert outer_file.exists() and not scoped_file.exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
