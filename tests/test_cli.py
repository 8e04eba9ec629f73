"""Tests for CLI commands, invoked as an operator would run them."""

import pytest
from tests.support import rows
from viewmart.cli import main
from viewmart.cli.arguments import build_parser
from viewmart.cli.settings import read_options
from viewmart.warehouse.model import USER_AGENT

LOOKUP_ARGS = "--countries @countries.csv --agent-rules @rules.csv"
TOPIC_ARGS = "--folder @topic --checkpoint @checkpoint --drain"


STREAM_RESULT_ROWS = {
    "archive": 7,
    "daily-rankings": 12,
    "store-rankings": 4,
    "product-hours": 4,
    "agent-hours": 5,
    "store-windows": 16,
    "arrival-delays": 1,
    "sessions": 0,
    "dedupe": 6,
    "cart-pairs": 0,
}


def test_run_command_passes_settings_to_job(spark, shop_dir, capsys):
    main(["run", "report_top_products", "--data", shop_dir, "--set", "day=2024-03-14"])
    assert capsys.readouterr().out.count("2024-03-14") == 10


def test_stream_trigger_interval_defaults_to_60_seconds():
    command = "stream-load --kafka k --checkpoint c --warehouse w --countries t"
    assert build_parser().parse_args(command.split()).trigger_seconds == 60


def test_secrets_are_resolved_from_environment_variables(tmp_path, monkeypatch):
    path = tmp_path / "kafka.conf"
    path.write_text(
        '# a comment\n\nsubscribe = views\nlogin=password="${SHOP_SECRET}";\n'
    )
    with pytest.raises(SystemExit, match="SHOP_SECRET"):
        read_options(str(path))
    # Dummy password used only for this test.
    monkeypatch.setenv("SHOP_SECRET", "not-real")
    assert read_options(str(path)) == {
        "subscribe": "views",
        "login": 'password="not-real";',
    }
