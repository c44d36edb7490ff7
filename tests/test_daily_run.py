"""The daily job as a whole: repeated runs, broken publishes, and options that reach the connectors."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from fleetday.operators.latest import latest_per_key
from fleetday.operators.messages import valid_messages
from fleetday.operators.occupancy import daily_occupancy
from fleetday.operators.upsert import upsert
from tests.conftest import data_dir


def rows(df):
    return sorted(map(repr, df.collect()))


def connector():
    """A stand-in for a reader or writer that remembers its options."""
    double = MagicMock()
    double.format.return_value = double.option.return_value = double
    double.settings = lambda: {c.args[0]: c.args[1] for c in double.option.call_args_list}
    return double


@pytest.mark.parametrize("policy", ["later_batch", "event_time"])
def test_merge_statement_names_the_table(policy):
    from fleetday.operators.upsert import merge_statement
    assert merge_statement("delta.`/s`", "v", policy=policy).startswith("MERGE INTO delta.`/s` AS t USING v AS s")
