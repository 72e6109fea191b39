import shlex
import shutil
from pathlib import Path
from typing import get_args

import pytest

from tallymill import cli
from tallymill.commands import COMMANDS
from tallymill.commands.gdp import StoredReport
from tallymill.commands.trips import TripReport
from tallymill.plans.tweets.export import write_export
from tallymill.sources.tables import read_table, get_table_path

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"

# Each sequence runs in order, because later commands read the output of earlier ones.
COMMAND_SEQUENCES = {
    "trips": [
        "trip-metrics {given}/months {out} --year 2024",
        "trip-validate {given}/months {out} --year 2024",
        "trip-clean {given}/months {out} --year 2024 --checked fare_amount tip_amount",
        "trip-merge {given}/months {out} --year 2024",
        *(
            f"trip-report {{given}}/months {report} --year 2024"
            for report in get_args(TripReport)
        ),
    ],
    "gdp": [
        "gdp-gather {given}/downloads",
        "log-status {given}/logs --as-of 2025-01-15",
        "gdp-import {data} {out}",
        "gdp-archive {out} --as-of 2025-01-15",
        "gdp-refresh {files} {out} --as-of 2025-01-15",
        "gdp-period {files} {out} --period 2023",
        "gdp-etl {files} {out}",
        "gdp-update {files} {out} --as-of 2025-01-15 --period 2021-1",
        *(f"gdp-show {{out}} {report} --top 3" for report in get_args(StoredReport)),
        "gdp-load-extracts {files} {out}",
        "gdp-sql {out} region_top5_average",
        "gdp-compact {out}",
        "superseded {out}/current",
        "gdp-report {files}",
        "gdp-api-report {files} --year 2024",
    ],
    "tweets": [
        "tweet-load {given}/export {out}/table",
        "tweet-terms {given}/export --size 10 --gap count --deviations 1.5",
        "tweet-exclusive-terms {given}/export --stop-words {given}/stop.txt",
        "tweet-weights {given}/export --term :) XD",
        "tweet-cloud {given}/export",
        "tweet-train {given}/export {out}/model",
        "tweet-score {given}/export {out}/model",
    ],
    "texts": [
        "review-terms {data}/app_reviews.parquet {given}/stop.txt --brand one two",
        "word-count {given}/export {out}",
        "frequent-words {given}/export --min-share 0.01",
        "merge-counts {out}/counts",
    ],
    "tables": [
        "csv-profile {given}/cars.csv --first-column model --no-multiline",
        "head-tail {data}/trade_orders.parquet order_id --rows 2 --read parquet",
        "distinct-counts {given}/cars.csv",
        "value-counts {given}/cars.csv --columns mpg",
        "crosstab {data}/taxi_trips.parquet vendorid ratecodeid --width 3 --read parquet",
        "histograms {given}/cars.csv --bins 4",
        "correlations {data}/part.parquet --read parquet",
        "density {data}/part.parquet p_size p_retailprice --y-step 50 --read parquet",
        "check {data} {examples}/rules.toml",
        "change-customers {data} {out}/customers {examples}/customer_changes.toml",
        "sql {data} {examples}/busy_employees.sql --bind country=Veldoria",
        "list-queries",
        "trade-load {data} cli_trade {out}/database",
        "trade-load-products {data} cli_trade {out}/database",
        "sql {data} {given}/script.sql --bind country=Veldoria",
        "query trip_totals {data}",
    ],
    "streams": [
        "follow-trips {given}/taxi_trips {out}/trips --year 2024",
        "follow-tweets {given}/tweets {out}/tweets --stop-words {given}/stop.txt",
        "follow-run-log {given}/run_log {out}/log",
        "follow-gdp {given}/gdp_source_files {out}/gdp",
    ],
}


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)


@pytest.fixture(scope="module")
def given(spark, small_data_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("given")
    january_df = read_table(spark, small_data_dir, "taxi_trips").filter(
        "file_month = '2024-01'"
    )
    january_df.write.partitionBy("file_month").parquet(str(input_dir / "months"))
    write_export(read_table(spark, small_data_dir, "tweets"), str(input_dir / "export"))
    for table in ("taxi_trips", "tweets", "run_log", "gdp_source_files"):
        (input_dir / table).mkdir()
        shutil.copyfile(
            get_table_path(small_data_dir, table), input_dir / table / "first.parquet"
        )
    for name in ("downloads/1/gdp_page/list.html", "logs/1.log"):
        (input_dir / name).parent.mkdir(parents=True)
        (input_dir / name).write_text("text")
    (input_dir / "stop.txt").write_text("the\nand\n")
    (input_dir / "cars.csv").write_text('"",mpg\nAnt,21.5\n')
    (input_dir / "script.sql").write_text(
        "SELECT * FROM trade_customers WHERE country = :country;"
    )
    return input_dir


@pytest.mark.parametrize("session", COMMAND_SEQUENCES)
def test_commands_run_and_save_results(spark, small_data_dir, given, tmp_path, session):
    gdp_files_path = get_table_path(small_data_dir, "gdp_source_files")
    paths = {"given": given, "examples": EXAMPLES_DIR, "out": tmp_path / "out"}
    for i, command in enumerate(COMMAND_SEQUENCES[session]):
        command = command.format(data=small_data_dir, files=gdp_files_path, **paths)
        result_path = str(tmp_path / f"result{i}")
        cli.main([*shlex.split(command), "--save", result_path])
        assert not spark.read.parquet(result_path).isEmpty(), command


def test_sequences_cover_every_command():
    covered = {
        line.split()[0].replace("-", "_")
        for lines in COMMAND_SEQUENCES.values()
        for line in lines
    }
    assert covered == {command.__name__ for command in COMMANDS}


def test_result_is_printed_without_save_option(small_data_dir, capsys):
    cli.main(["query", "trip_totals", small_data_dir])
    assert "avg_distance" in capsys.readouterr().out


def test_unknown_query_error_lists_available_queries(small_data_dir):
    with pytest.raises(SystemExit, match="trip_totals"):
        cli.main(["query", "nothing", small_data_dir])
