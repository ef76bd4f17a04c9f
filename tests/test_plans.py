"""Tests for the query plan properties that let the jobs scale on a large cluster."""

import contextlib
import io
import random
import re
from collections import Counter
from types import SimpleNamespace

import pytest

from lotline import cli, workspace
from lotline.operators.joins import add_missing_columns, split_by_possible_match
from lotline.operators.ranking import first_per_key
from lotline.plans import cleaning, files, publishing
from lotline.plans.datasets import Datasets
from lotline.publishing import catalog, ingest
from lotline.session import temporarily
from lotline.sinks.roll_store import RollStore
from tests.executions import executions
from tests.support import collect_by_key, key, make_parcel, write_tables


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cleaning.normalize_addresses, 0),
        (files.read_csv_deliveries, 1),
        (files.read_pipe_deliveries, 1),
    ],
)
def test_cleaning_and_text_readers_avoid_python_udfs(spark, tiny_dir, job, shuffles):
    query_plan = plan(job(spark, tiny_dir))
    assert not re.search("Python|InArrow", query_plan)
    assert query_plan.count(") Exchange") == shuffles


def test_read_repartitions_only_when_configured(spark, large_dir):
    assert "Exchange" not in plan(Datasets(spark, large_dir).raw("secured_roll"))
    with temporarily(spark, {"spark.lotline.readPartitions": 3}):
        assert re.search(
            r"hashpartitioning\(row_no#\d+L, 3\)",
            plan(Datasets(spark, large_dir).raw("secured_roll")),
        )


def test_scan_pushes_down_year_filter_and_prunes_columns(spark, tiny_dir):
    query_plan = plan(Datasets(spark, tiny_dir).parcels.select("land_value"))
    assert "EqualTo(roll_year,2026)" in query_plan
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", query_plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "row_no",
        "roll_year",
        "mapb",
        "pg",
        "pcl",
        "psub",
        "land",
    ]


def test_partial_window_limit_reduces_hot_keys_before_shuffle(spark, tiny_dir):
    assert "row_number(), 1, Partial" in plan(cleaning.clean_transfers(spark, tiny_dir))


@pytest.mark.parametrize("source", ["sacramento", "placer"])
def test_no_broadcast_is_forced(spark, tiny_dir, source):
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query_plan = plan(
            catalog.curate(spark, catalog.load_catalog()[source], tiny_dir).rows
        )
    assert not re.search("Broadcast|Cartesian|SinglePartition", query_plan)


def test_publishing_decodes_geometries_once_and_cleans_full_rows_once(spark, tiny_dir):
    with executions(spark) as sql_executions:
        publishing.curate_secured_roll(spark, tiny_dir)
    assert sum("EvalPython" in execution.plan for execution in sql_executions) == 1
    assert (
        sum(
            "care_of" in "".join(re.findall("ReadSchema: .*", execution.plan))
            for execution in sql_executions
        )
        == 1
    )


def test_parcel_key_join_inputs_are_shuffled_once(spark, tiny_dir):
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query_plan = plan(
            catalog.curate(spark, catalog.load_catalog()["sacramento"], tiny_dir).rows
        )
    assert (
        len(
            re.findall(
                r"hashpartitioning\((?:_side_)?(?:apn|apn_normalized|parcel_key)#",
                query_plan,
            )
        )
        == 4
    )


def test_quarantine_shuffles_most_rows_only_once(spark, tmp_path):
    def get_shuffle_write_bytes() -> int:
        context = spark._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    # Use random, incompressible values so that they dominate the shuffle size.
    rng = random.Random(3)
    roll = [
        make_parcel(n % 980, land=str(n - 10), zoning=rng.randbytes(1000).hex())
        for n in range(1000)
    ]
    input_dir = write_tables(tmp_path, secured_roll=roll)
    bytes_before = get_shuffle_write_bytes()
    with temporarily(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts = Counter(
            row.disposition
            for row in publishing.quarantine_bad_rows(spark, input_dir).collect()
        )
    assert counts == {"accepted": 980, "rejected": 10, "duplicate": 10}
    assert (
        0.9
        < (get_shuffle_write_bytes() - bytes_before)
        / sum(len(row["zoning"]) for row in roll)
        < 1.5
    )


@pytest.mark.parametrize(("max_words", "most_doubtful"), [(1000, 110), (1, 5000)])
def test_split_by_possible_match_keeps_all_rows_without_false_negatives(
    spark, max_words, most_doubtful
):
    splits = split_by_possible_match(
        spark.range(5000), spark.range(0, 5000, 50), ["id"], max_words
    )
    unmatched_ids, candidate_ids = (
        [row_id for (row_id,) in split_df.collect()] for split_df in splits
    )
    assert sorted(unmatched_ids + candidate_ids) == list(range(5000))
    assert (
        set(candidate_ids) >= set(range(0, 5000, 50))
        and len(candidate_ids) <= most_doubtful
    )


def test_job_leaves_session_config_unchanged(spark, tiny_dir):
    session = spark.newSession()
    session.conf.unset("spark.sql.adaptive.forceOptimizeSkewedJoin")
    conf_before = session.conf.getAll
    publishing.run_source_catalog(session, tiny_dir)
    assert session.conf.getAll == conf_before


def test_code_lists_are_not_read_when_no_label_is_used(spark, tiny_dir):
    assert "code_lists" not in plan(
        Datasets(spark, tiny_dir).unified.select("net_value")
    )


def test_enrichment_join_splits_skewed_partition(spark):
    roll_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS k", "sha(string(id)) AS payload"
    )
    lookup_df = first_per_key(
        spark.range(90_000).selectExpr("id AS row_no", "string(id) AS k"), "k"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with temporarily(spark, skew_join_conf):
        enriched_df = add_missing_columns(roll_df, lookup_df, ["k"])
        assert len(enriched_df.collect()) == 90_000
        assert "skew=true" in plan(enriched_df)


def test_key_lookup_is_pushed_down_to_stored_roll(spark, tmp_path):
    roll_df = spark.range(9).selectExpr(
        "'c' AS county",
        "2026L AS roll_year",
        "'s' AS source_name",
        "id AS row_no",
        "string(id) AS apn_normalized",
    )
    store = RollStore(spark, str(tmp_path))
    store.write(roll_df)
    query_plan = plan(
        store.read(roll_df.schema).filter("source_name = 's' AND apn_normalized = '7'")
    )
    assert "EqualTo(apn_normalized,7)" in query_plan and re.search(
        "PartitionFilters: .*source_name", query_plan
    )


def test_source_summary_uses_fewer_tasks_than_sources(spark, tmp_path):
    sources_df = spark.range(60).selectExpr(
        "'c' AS county", "2026L AS roll_year", "concat('s', id) AS source_name", "id"
    )
    store = RollStore(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    store.write(
        sources_df.selectExpr(
            "*",
            "id AS row_no",
            "string(id) AS apn_normalized",
            "id AS total_assessed_value",
        )
    )
    store.record(
        sources_df.selectExpr(
            "*", "'written' AS status", "string(NULL) AS reason", "string(NULL) AS path"
        )
    )
    jobs_before = set(tracker.getJobIdsForGroup())
    with temporarily(spark, {"spark.sql.files.maxPartitionBytes": "4m"}), executions(
        spark
    ):
        totals = collect_by_key(
            ingest.summarize_stored_sources(store),
            "source_name",
            "n_rows",
            "total_value",
        )
    assert totals == {f"s{n}": (1, n) for n in range(60)}
    stages = [
        stage
        for job in set(tracker.getJobIdsForGroup()) - jobs_before
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert max(info.numTasks for info in map(tracker.getStageInfo, stages) if info) < 60


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(master, conf):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        workspace.get_shared_dir(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_session("yarn", {}))


def test_cli_lists_and_runs_jobs(spark, tiny_dir, tmp_path, capsys):
    assert cli.main(["jobs"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(cli.get_jobs())
    assert (
        cli.main(["run", "extract_levies", tiny_dir, "--save-to", f"{tmp_path}/levies"])
        == 0
    )
    assert (
        spark.read.parquet(f"{tmp_path}/levies").count()
        == cleaning.extract_levies(spark, tiny_dir).count()
    )


@pytest.mark.parametrize(
    "job", ["merge_roll_years", "predict_sale_prices", "stream_neighborhood_activity"]
)
def test_stateful_job_is_idempotent_with_same_output_root(
    spark, tiny_dir, tmp_path, job
):
    for attempt in "ab":
        output_args = [
            "--output-root",
            f"{tmp_path}/root",
            "--save-to",
            f"{tmp_path}/{attempt}",
        ]
        assert cli.main(["run", job, tiny_dir, *output_args]) == 0
    first, second = (
        sorted(spark.read.parquet(f"{tmp_path}/{attempt}").collect(), key=str)
        for attempt in "ab"
    )
    assert first and first == second and any((tmp_path / "root").iterdir())


def test_cli_sets_year_and_cutoff(spark, tmp_path):
    sale = {"parcel_number": key(1), "tax_code": "FULL"}
    transfers = [
        {**sale, "event_dt": day, "stamp_conv": day} for day in ("240114", "240115")
    ]
    input_dir = write_tables(
        tmp_path / "in",
        secured_roll=[make_parcel(1, roll_year=2024), make_parcel(2)],
        transfer_list=transfers,
    )
    options = ["--year", "2024", "--cutoff", "2024-01-15"]
    cli.main(
        [
            "run",
            "curate_secured_roll",
            input_dir,
            *options,
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert collect_by_key(
        spark.read.parquet(f"{tmp_path}/out"), "apn_normalized", "last_sale_price"
    ) == {key(1): 240114}
    with pytest.raises(SystemExit):
        cli.main(
            ["run", "extract_levies", input_dir, "--output-root", f"{tmp_path}/root"]
        )
