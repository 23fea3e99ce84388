"""Test the CLI as an operator or scheduler would invoke it."""

import json

import pytest
from tillhouse.cli import jobs, reports, streams
from tillhouse.cli.main import main

EVENT = {
    "transaction_id": "a",
    "timestamp": "2023-05-06",
    "customer_id": 1,
    "product_id": 9,
}


def test_help_prints_usage_for_commands_and_reports(capsys):
    commands = [
        c.__name__ for c in (*jobs.COMMANDS, *streams.COMMANDS, *reports.COMMANDS)
    ]
    invocations = [[name.replace("_", "-")] for name in commands] + [
        [],
        ["report"],
        ["report", "clv"],
    ]
    for args in invocations:
        with pytest.raises(SystemExit, match="0"):
            main([*args, "--help"])
        assert "usage: tillhouse" in capsys.readouterr().out
