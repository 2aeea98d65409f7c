from lintel.cli import main
from lintel.sources.commits import load_table
from tests.helpers import load_saved_reports


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {
        "clean_listings",
        "stream_weekly_drift",
    } <= descriptions.keys() and "new_rows" not in descriptions


def test_job_accepts_arguments_and_saves_result(spark, small_tables, tmp_path):
    assert (
        main(
            ["job", "sample_listings", small_tables, "size=7", "--save", str(tmp_path)]
        )
        == 0
    )
    assert load_table(spark, str(tmp_path)).count() == 7
    assert main(["job", "sample_listings", small_tables, "size=many"]) == 1


def test_failed_validation_returns_nonzero_exit_code(spark, small_tables, tmp_path):
    assert (
        main(["extract", small_tables, f"{tmp_path}/raw", "--table", "recent_listings"])
        == 0
    )
    assert main(["validate", f"{tmp_path}/raw", f"{tmp_path}/reports"]) == 1
    assert not load_saved_reports(tmp_path, "validation_report")[0]["passed"]
    assert main(["evaluate", f"{tmp_path}/reports", f"{tmp_path}/metrics"]) == 1
