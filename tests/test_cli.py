from datetime import date, datetime

import pytest

from readerpulse import cli, streaming
from readerpulse.catalog import JOBS
from tests.support.compare import assert_matches_definition, collect_sorted_rows


def parse_command_line(command: str):
    return cli.build_parser().parse_args(f"{command} --data-dir in".split())


def test_options_match_job_signature():
    report_args = parse_command_line(
        "subscriber_wau_report --run-date 2023-01-02 --target out --exact"
    )
    assert (report_args.run_date, report_args.target, report_args.exact) == (
        date(2023, 1, 2),
        "out",
        True,
    )
    assert parse_command_line(
        "weekly_trends_refresh --run-dates 2023-01-02"
    ).run_dates == [date(2023, 1, 2)]
    upsert_args = parse_command_line("pageviews_upsert --loads 2022-12-01..open")
    assert upsert_args.loads == [(datetime(2022, 12, 1), None)]


@pytest.mark.parametrize("options", ["", "--run-date yesterday"])
def test_missing_or_invalid_date_is_a_usage_error(capsys, options):
    with pytest.raises(SystemExit):
        parse_command_line(f"monthly_scorecard {options}")
    assert "--run-date" in capsys.readouterr().err


def test_help_lists_and_describes_every_job(capsys):
    parser = cli.build_parser()

    def get_help_text(*command: str) -> str:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        return "".join(capsys.readouterr().out.split())

    main_help = get_help_text()
    for name, job in JOBS.items():
        assert name in main_help
        assert "".join(job.__doc__.split()) in get_help_text(name)


def test_save_to_writes_result_as_parquet(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = tables(page_catalog=[{"ga_id": "CL1"}])
    cli.main(
        ["page_prefixes", "--data-dir", data_dir, "--save-to", str(tmp_path / "out")]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("CL1", "CL")
    ]


def test_reads_and_writes_catalog_tables(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    spark.sql("CREATE DATABASE site")
    for name in ("page_earnings", "fiscal_calendar"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.saveAsTable(
            f"site.{name}", "orc"
        )
    cli.main(
        ["kpi_affiliate_epc", "--data-dir", "catalog:site", "--save-as", "site.income"]
    )
    assert_matches_definition(spark.table("site.income"), odd_dir, "kpi_affiliate_epc")
    streamed_df = streaming.stream_fiscal_earnings(spark, "catalog:site")
    assert_matches_definition(streamed_df, odd_dir, "stream_fiscal_earnings")
