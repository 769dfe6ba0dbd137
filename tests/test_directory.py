"""Employee directory tests. All employee records and malformed files are synthetic."""

import pytest
from tests.compare import assert_same_rows, collect_rows
from tokentrail.operators.directory import (
    EMAIL_COLUMN_RULE,
    ROLE_COLUMN_RULE,
    detect_directory_columns,
)
from tokentrail.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize(
    ("columns", "email", "role"),
    [
        (
            ["practice", "user.email", "position", "user_email"],
            "user_email",
            "position",
        ),
        (["Work EMail", "home_email", "Job Title"], "Work EMail", "Job Title"),
        (["badge"], None, None),
    ],
)
def test_detects_same_email_and_role_columns_in_tables_and_files(
    make, columns, email, role
):
    assert (EMAIL_COLUMN_RULE.find(columns), ROLE_COLUMN_RULE.find(columns)) == (
        email,
        role,
    )
    lines_df = make.lines(staff=[",".join(columns)] * 2)
    assert collect_rows(detect_directory_columns(lines_df)) == [
        (1, "staff", email, role, email, role)
    ]


def test_detects_columns_per_file(make):
    lines_df = make.lines(a=["email,user_email", ",other@x"], b=["email", "a,b"])
    assert_same_rows(
        detect_directory_columns(lines_df), [(1, "a", "email", None, None, None)]
    )
