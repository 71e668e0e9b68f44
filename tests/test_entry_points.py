"""Tests for the CLI, input formats, ad hoc SQL, the workspace directory and empty inputs."""

import json
import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import ParseException

from tallydock import cli
from tallydock.commands import commands
from tallydock.plans.ad_hoc import read_supplies_zero_filled, run_read_query
from tallydock.sources.inputs import InputReader
from tallydock.sources.sql import read_query
from tallydock.workspace import materialize, get_shared_folder
from tests.support.ahead import precompute_for_selected_tests
from tests.support.compare import collect_sorted
from tests.support.landing import LandingZone, at


@pytest.fixture(scope="module")
def counts_without_input(request, spark, tmp_path_factory):
    input_dir = LandingZone(tmp_path_factory.mktemp("empty")).path
    yield from precompute_for_selected_tests(
        request, lambda name: commands()[name](spark, input_dir).count()
    )


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(commands()) <= set(capsys.readouterr().out.split())


def test_readme_lists_all_commands():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in commands() if f"`{name}" not in readme] == []


def test_reads_raw_json_responses_from_stock_service(spark, tmp_path):
    reserves = [
        {
            "product_id": "a",
            "delivery_type_data": [{"reserve_type": "ФБС", "current_reserve": 2}],
        },
        {"new": 1},
    ]
    (tmp_path / "stock_reserves.json").write_text(json.dumps(reserves))
    inputs = InputReader(spark, str(tmp_path))
    assert inputs.names() == ["stock_reserves"]
    assert collect_sorted(inputs.read("stock_reserves")) == [
        (None, None),
        ("a", [("ФБС", 2)]),
    ]
    with pytest.raises(FileNotFoundError):
        inputs.read("stock_balances")


def test_read_query_runs_verbatim_and_leaves_no_temp_views(spark, landing):
    landing.add(
        article=[(1, "{a}"), (2, "b"), (3, None)],
        supplies_data=[{"id": "", "done": None}],
    )
    sql = "SELECT nm_id FROM Article WHERE local_vendor_code IN ('{a}', 'b') ORDER BY 1 DESC -- newest first\n;"
    assert run_read_query(spark, landing.path, sql=sql).collect() == [(2,), (1,)]
    assert read_query(spark, "SELECT '{', :number", {}, {"number": 5}).collect() == [
        ("{", 5)
    ]
    filled_df = read_supplies_zero_filled(
        spark, landing.path, sql="SELECT id, name, cargo_type, done FROM supplies_data"
    )
    assert filled_df.collect() == [("", "0", 0, None)]
    assert spark.catalog.listTables() == []


@pytest.mark.parametrize(
    "sql",
    [
        "DROP TABLE article",
        "SELECT 1; SET a = 1",
        "FROM article INSERT INTO other SELECT *",
    ],
)
def test_read_query_rejects_mutating_statements(spark, landing, sql):
    with pytest.raises(ParseException):
        run_read_query(spark, landing.path, sql=sql)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_application_deletes_only_its_own_intermediate_results_on_exit(tmp_path):
    (other_job_file := tmp_path / "of_another_job.txt").write_text("stays")
    script = (
        "import sys; from tallydock.session import build_session; from tallydock.workspace import materialize;"
        "spark = build_session('brief', {'spark.master': 'local[1]', 'spark.checkpoint.dir': sys.argv[1]});"
        "print(materialize(spark.range(3), 'numbers').inputFiles())"
    )
    # The JVM inherits the captured stdout and stderr, so subprocess.run also waits for it to exit.
    command = [sys.executable, "-c", script, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert str(tmp_path) in result.stdout, result.stderr
    assert [path for path in tmp_path.rglob("*") if path.is_file()] == [other_job_file]


def test_local_mode_gets_shared_folder_without_changing_session_conf():
    spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None),
        conf={},
    )
    assert (
        Path(get_shared_folder(spark)).is_dir()
        and get_shared_folder(spark) == get_shared_folder(spark)
        and not spark.conf
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster.invalid"])
def test_cluster_without_checkpoint_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
