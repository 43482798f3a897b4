import gzip
import json

import pytest
from pyspark.errors import PySparkException

from rowloom import cli
from rowloom.functions.lists import Chunking
from rowloom.jobs import denormalize, persons
from rowloom.jobs.payments import append_to_ledger
from rowloom.jobs.refresh import refresh_pairs
from rowloom.jobs.validate import load_validated
from rowloom.register import Register
from rowloom.session import using_settings
from rowloom.sources.targets import LoadId, Target
from rowloom.sql_checks import get_check_sql
from tests.support import (
    FORCE_SHUFFLE_SETTINGS,
    Crash,
    CrashingTarget,
    assert_same_table,
    to_multiset,
    make_df,
    run_sql,
)

# Synthetic people and document numbers, with some deliberately corrupted lines.
EXPORTS = {
    "pessoa": [
        '{"id":1,"nome":"ana ","doc":"007","score":200,"city":1,"birth_city":9,"occupation":1}',
        '{"id":2,"nome":"rui","doc":"222","score":0,"city":"1"} EOF',
        '{"id":3,"nome":"eva"}',
        "",
    ],
    "score1": [
        '{"id":1,"score1":500,"scored_at":9,"model":"base"}',
        '{"id":1,"score1":0}',
        '{"id":1,"score1":7,"scored_at":3}',
        '{"id":2,"score1":400}',
        '{"id":4,"score1":100}',
        '{"id":1,"sco',
    ],
    "city": ['{"id":1,"name":"Lima","state":"L","population":5}'],
    "occupation": ['{"id":1,"title":"Baker"}'],
}
EXPECTED_PAIRS = [
    *((1, "ana ", "007", 200, score) for score in (500, 0, 7)),
    (2, "rui", "222", 0, 400),
]


@pytest.fixture
def folder(tmp_path):
    for table, lines in EXPORTS.items():
        (tmp_path / f"{table}.json").write_text("\n".join(lines) + "\n")
    return tmp_path


def test_person_scores_overwrites_or_appends_and_reports_line_counts(
    spark, folder, target, caplog
):
    for overwrite, copies in ((True, 1), (True, 1), (False, 2)):
        report = denormalize.person_scores(spark, folder, target, overwrite)
        assert to_multiset(target.read()) == to_multiset(EXPECTED_PAIRS * copies)
    assert {metric: count for metric, count in report["pessoa"].items() if count} == {
        "line_count": 4,
        "blank_lines": 1,
        "valid_lines": 2,
        "salvaged_lines": 1,
        "ok_keys": 3,
        "missing_keys": 1,
    }
    assert "score1: 6 lines, with 1 broken_lines, 1 missing_keys" in caplog.text


def test_reads_export_from_directory_of_compressed_files(spark, tmp_path, target):
    for table in ("pessoa", "score1"):
        (tmp_path / f"{table}.json").mkdir()
        for index, line in enumerate(EXPORTS[table]):
            (tmp_path / f"{table}.json" / f"{index}.gz").write_bytes(
                gzip.compress(line.encode())
            )
    denormalize.person_scores(spark, tmp_path, target)
    assert to_multiset(target.read()) == to_multiset(EXPECTED_PAIRS)


def test_failed_run_leaves_target_unchanged_and_can_be_retried(spark, folder, target):
    denormalize.person_scores(spark, folder, target)
    with (folder / "score1.json").open("a") as export:
        export.write('{"id":3,"score1":1}\n{"id":"3"}\n')
    with pytest.raises(PySparkException, match="score1_id is not a 64-bit integer"):
        denormalize.person_scores(spark, folder, target, strict=True)
    with pytest.raises(Crash):
        denormalize.person_scores(spark, folder, CrashingTarget(target))
    assert to_multiset(target.read()) == to_multiset(EXPECTED_PAIRS)
    denormalize.person_scores(spark, folder, target)
    assert to_multiset(target.read()) == to_multiset(
        [*EXPECTED_PAIRS, (3, "eva", None, None, 1)]
    )


def test_labels_replace_ids_and_strict_mode_rejects_string_ids(spark, folder, target):
    denormalize.labelled_scores(spark, folder, target)
    labels = target.read().select(
        "pessoa_city", "pessoa_birth_city", "pessoa_occupation"
    )
    assert to_multiset(labels) == {("Lima", "9", "Baker"): 3, (None, None, None): 1}
    with pytest.raises(PySparkException, match="pessoa_city is not a 64-bit integer"):
        denormalize.labelled_scores(spark, folder, target, strict=True)


def test_persons_dropped_for_invalid_city_key_are_reported(spark, folder, target):
    assert denormalize.city_scores(spark, folder, target)["pessoa"]["bad_city"] == 1
    assert to_multiset(target.read().select("pessoa_id", "city_name")) == {
        (1, "Lima"): 3
    }


@pytest.mark.parametrize("settings", [{}, FORCE_SHUFFLE_SETTINGS])
def test_reports_and_strict_checks_run_when_join_is_empty(
    spark, folder, target, settings
):
    def write_exports(**exports):
        for table, line in exports.items():
            (folder / f"{table}.json").write_text(line)

    with using_settings(spark, settings):
        write_exports(score1='{"id":"1"}')
        report = denormalize.person_scores(spark, folder, target)
        assert (report["score1"]["bad_keys"], report["pessoa"]["ok_keys"]) == (1, 3)
        write_exports(pessoa='{"id":1,"city":"1"}', score1="junk")
        report = denormalize.city_scores(spark, folder, target)
        assert (report["pessoa"]["bad_city"], report["score1"]["broken_lines"]) == (
            1,
            1,
        )
        target.write(spark.range(1))
        with pytest.raises(
            PySparkException, match="pessoa_city is not a 64-bit integer"
        ):
            denormalize.labelled_scores(spark, folder, target, strict=True)
        write_exports(pessoa='{"id":"7"}')
        with pytest.raises(PySparkException, match="pessoa_id is not a 64-bit integer"):
            denormalize.person_scores(spark, folder, target, strict=True)
    assert to_multiset(target.read()) == to_multiset([(0,)])


def test_many_to_many_hot_key_is_written_by_multiple_tasks(spark, folder, target):
    for table, field, count in (("pessoa", "score", 2000), ("score1", "score1", 5000)):
        lines = (
            json.dumps({"id": 1 if n < count else 2, field: n})
            for n in range(count + 1)
        )
        (folder / f"{table}.json").write_text("\n".join(lines))
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        denormalize.person_scores(spark, folder, target)
    rows_per_file = [
        row["count"]
        for row in target.read().groupBy("_metadata.file_name").count().collect()
    ]
    assert sum(rows_per_file) == 10**7 + 1 and max(rows_per_file) < 10**7 / 2
    hot_key_df = target.read().filter("pessoa_id = 1")
    assert hot_key_df.selectExpr("sum(pessoa_score * 5000 + score1_score1)").first()[
        0
    ] == sum(range(10**7))


def test_scores_are_nested_in_order_and_chunked(spark, folder, target):
    denormalize.nested_scores(spark, folder, target, chunking=Chunking(1))
    assert to_multiset(target.read()) == to_multiset(
        [
            (1, "ana ", 0, [(None, 0), (3, 7)]),
            (1, "ana ", 1, [(9, 500)]),
            (2, "rui", 0, [(None, 400)]),
            (3, "eva", 0, None),
        ]
    )


def test_cli_runs_job_and_maintenance_commands(spark, folder, target, capsys):
    job_args = ["person-scores", "--input", str(folder), "--target", target.path]
    cli.main(job_args, spark)
    assert json.loads(capsys.readouterr().out)["score1"]["line_count"] == 6
    cli.main([*job_args, "--no-overwrite", "--view", "person_scores"], spark)
    assert to_multiset(spark.table("person_scores")) == to_multiset(EXPECTED_PAIRS * 2)
    cli.main(["compact", "--target", target.path], spark)
    capsys.readouterr()
    cli.main(["unused-folders", "--target", target.path], spark)
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_incremental_refresh_matches_full_recompute(spark, awkward_register, target):
    register = Register(spark, awkward_register)
    exports = [register.table("pessoa"), register.table("score1")]
    for batch_no in (1, 2, 3, 4, 7):
        batch_dfs = [export.filter(f"batch_no = {batch_no}") for export in exports]
        if batch_no == 2:
            with pytest.raises(Crash):
                refresh_pairs(CrashingTarget(target), *batch_dfs, batch_no)
        for _ in range(2):
            refresh_pairs(target, *batch_dfs, batch_no)
    expected = run_sql(
        awkward_register, get_check_sql("incremental_join_refresh")
    ).drop("is_new")
    assert_same_table(target.read().select(expected.column_names), expected)


def test_merge_changes_is_order_independent_and_idempotent(
    spark, awkward_register, target, caplog
):
    register = Register(spark, awkward_register)
    changes = register.table("pessoa_changes")
    persons.load_persons(target, register.table("pessoa"))
    initial_rows = to_multiset(target.read())
    with pytest.raises(Crash):
        persons.merge_changes(CrashingTarget(target), changes)
    assert to_multiset(target.read()) == initial_rows
    for predicate in ("line_id > 20", "line_id <= 20", "true"):
        counts = persons.merge_changes(target, changes.filter(predicate))
    expected = run_sql(awkward_register, get_check_sql("upsert_person_changes"))
    assert_same_table(target.read().select(expected.column_names), expected)
    assert f"{counts['missing_keys']} missing_keys" in caplog.text


def test_ledger_append_is_atomic_and_idempotent_per_load_id(spark, target):
    def make_payments(*ids):
        df = make_df(
            spark, [(n, 1) for n in ids], "payment_id BIGINT, account_id BIGINT"
        )
        return df.selectExpr("*", "timestamp_seconds(payment_id) AS booked_at")

    append_to_ledger(target, make_payments(2, 1), Chunking(2))
    with pytest.raises(Crash):
        append_to_ledger(CrashingTarget(target), make_payments(3, 4), Chunking(2))
    assert to_multiset(target.read().select("payments.payment_id")) == to_multiset(
        [([1, 2],)]
    )
    for _ in range(2):
        append_to_ledger(
            target, make_payments(3, 4), Chunking(2), load=LoadId("months", 2)
        )
    chunks = target.read().select("chunk_no", "payments.payment_id")
    assert to_multiset(chunks) == to_multiset([(0, [1, 2, 3]), (1, [4])])


def test_invalid_rows_are_quarantined_with_raw_values_and_fail_strict_load(
    spark, target, tmp_path
):
    quarantine = Target(spark, tmp_path / "quarantine")
    schema = "n BIGINT NOT NULL"
    df = make_df(spark, [("1",), ("1.5",), (None,)], "n STRING")
    assert load_validated(df, schema, target, quarantine) == 2
    with pytest.raises(PySparkException, match="breaks the declared schema"):
        load_validated(df.union(df), schema, target, quarantine, strict=True)
    assert to_multiset(target.read()) == to_multiset([(1,)])
    assert to_multiset(quarantine.read()) == to_multiset(
        [("1.5", "n:invalid", None), (None, "n:missing", "n")]
    )
    assert (
        load_validated(df.filter("n = '1'"), schema, target, quarantine, strict=True)
        == 0
    )
    assert quarantine.read().isEmpty()
    assert load_validated(df.limit(0), schema, target, quarantine) == 0
    assert target.read().isEmpty()


@pytest.mark.parametrize("late", [False, True])
def test_target_and_quarantine_commit_together(spark, target, tmp_path, late):
    quarantine = Target(spark, tmp_path / "quarantine")

    def load(quarantine_target, *values):
        load_validated(
            make_df(spark, zip(values), "n STRING"),
            "n BIGINT",
            target,
            quarantine_target,
        )

    with pytest.raises(Crash):
        load(CrashingTarget(quarantine, late), "1", "a")
    assert not target.exists() and not quarantine.exists()
    load(quarantine, "2", "b")
    with pytest.raises(Crash):
        load(CrashingTarget(quarantine, late), "3", "c")
    assert (to_multiset(target.read()), to_multiset(quarantine.read()[["n"]])) == (
        to_multiset([(2,)]),
        to_multiset([("b",)]),
    )


def test_append_scans_ledger_once_and_skips_existing_payments(spark, target):
    rows_read = spark.sparkContext.accumulator(0)

    class RowCountingTarget(Target):
        def read(self, only=None):
            def count_rows(batches):
                for batch in batches:
                    rows_read.add(len(batch))
                    yield batch

            df = super().read(only)
            return df.mapInArrow(count_rows, df.schema)

    columns = (
        "id AS payment_id",
        "1L AS account_id",
        "timestamp_seconds(id) AS booked_at",
    )
    for count in (4, 6):
        payments = spark.range(count).selectExpr(*columns)
        append_to_ledger(
            RowCountingTarget(spark, target.path), payments, Chunking(2), once=True
        )
    chunks = target.read().select("chunk_no", "payments.payment_id")
    assert (
        to_multiset(chunks) == to_multiset([(0, [0, 1, 2]), (1, [3, 4]), (2, [5])])
        and rows_read.value == 2
    )
