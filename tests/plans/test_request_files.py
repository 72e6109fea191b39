from pathlib import Path

import pytest

from tallymill.commands.trade import change_customers, check
from tallymill.plans.trade import duckdb_sql
from tallymill.plans.trade.database import ADVISORY_RULES, PRIMARY_KEYS
from tallymill.plans.trade.request_files import read_changes, read_rules
from tests.support import assert_matches_sql

EXAMPLES_DIR = Path(__file__).parents[2] / "examples"


def test_example_rules_match_database_constraints():
    assert set(read_rules(EXAMPLES_DIR / "rules.toml")) == {
        *PRIMARY_KEYS,
        *ADVISORY_RULES,
    }


def test_example_changes_match_reference_sql(spark, small_data_dir, tmp_path):
    changes_path = EXAMPLES_DIR / "customer_changes.toml"
    updated_df = change_customers(spark, small_data_dir, str(tmp_path), changes_path)
    assert_matches_sql(updated_df, duckdb_sql.CUSTOMERS_AFTER_CHANGES, small_data_dir)


@pytest.mark.parametrize(
    "text",
    [
        "[[change]]\nupdate = { city = 'X' }",
        "[[change]]\nupdate = { city = 'X' }\nwere = 'true'",
        "[[change]]\ndelete = 'true'\nwhere = 'false'",
        "[[changes]]\ndelete = 'true'",
    ],
)
def test_rejects_malformed_change(spark, tmp_path, text):
    (tmp_path / "changes.toml").write_text(text)
    with pytest.raises(ValueError, match="change"):
        read_changes(spark, tmp_path / "changes.toml")


@pytest.mark.parametrize(
    "text, complaint",
    [
        ("[tweets]\nunique = 'tweet_id'", "Not a rule"),
        ("[tweets]\nforeign_keys = { tweet_id = 'users' }", "Not a rule"),
        ("[tweets]\nforeign_keys = { tweet_id = 'users.id' }", "no table users"),
    ],
)
def test_rejects_invalid_rule(spark, small_data_dir, tmp_path, text, complaint):
    (tmp_path / "rules.toml").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        check(spark, small_data_dir, tmp_path / "rules.toml")
