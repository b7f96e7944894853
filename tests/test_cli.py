import inspect
import re
from pathlib import Path

import pytest

from medley import cli
from medley.defaults import RUN_AT
from medley.functions.times import HOUR
from medley.plans import JOBS
from tests.made_up import make_minimal_tables


def test_job_runs_with_cli_options(spark, make_tables, out_dir, capsys):
    options = [
        "--cap=1",
        "--run-at=2025-03-31T06:00",
        "--lifetime=2h",
        f"--result={out_dir}",
    ]
    assert (
        cli.main(["run_all_products", make_tables(**make_minimal_tables()), *options])
        == 0
    )
    (row,) = (
        spark.read.parquet(out_dir).filter("store_key = 'out_s1'").toArrow().to_pylist()
    )
    assert (row["candidate_id"], row["expires_at"]) == ("a", RUN_AT + 8 * HOUR)
    assert "out_s3" in capsys.readouterr().out


def test_unknown_product_prints_error_and_returns_nonzero_exit_code(
    spark, messy_dir, capsys
):
    assert cli.main(["run_product_from_store", messy_dir, "--product", "nothing"]) == 1
    assert "unknown product 'nothing'" in capsys.readouterr().err


@pytest.mark.parametrize("name", JOBS)
def test_every_parseable_job_parameter_has_cli_option(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    job_params = set(inspect.getfullargspec(JOBS[name]).kwonlyargs) - {"extra_rules"}
    cli_options = re.findall(r"--([a-z-]+)", capsys.readouterr().out)
    assert job_params <= {option.replace("-", "_") for option in cli_options}


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert set(JOBS) <= set(re.findall(r"`(\w+)`", readme))
