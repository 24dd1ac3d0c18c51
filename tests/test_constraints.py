import json
from datetime import datetime

import pytest

from hubloom.advertising.feeds import USERS
from hubloom.operators import constraints
from hubloom.operators.constraints import ConstraintError, ForeignKeyRelationship
from hubloom.quality.message_types import check_types
from hubloom.sources.topics import MESSAGE_SCHEMA
from tests.comparison import assert_rows_equal
from tests.frames import create_df


@pytest.fixture
def rows(spark):
    values = [
        (1, "x", None),
        (1, None, "x"),
        *[(2, "", "")] * 2,
        (None, "a", "b"),
        (3, "", ""),
    ]
    return create_df(spark, "id int, a string, b string", values)


def test_not_null_check_counts_nulls_and_raises_when_enforced(rows):
    report = constraints.check_not_null(rows, ["id", "a"])
    assert_rows_equal(report, [("id", 6, 1, False), ("a", 6, 1, False)])
    constraints.check_not_null(rows.filter("id > 1"), ["a"], enforce=True)
    with pytest.raises(ConstraintError, match="nulls"):
        constraints.check_not_null(rows, ["a"], enforce=True)


def test_unique_check_distinguishes_exact_duplicates_from_conflicts(rows):
    assert_rows_equal(constraints.check_unique(rows, ["id"]), [(3, 2, 2, 1, False)])
    assert_rows_equal(
        constraints.check_unique(rows, ["id"], ignore=["a", "b"]), [(3, 2, 2, 0, False)]
    )
    with pytest.raises(ConstraintError, match="repeats"):
        constraints.check_unique(rows, ["id"], enforce=True)


def test_null_key_passes_foreign_key_check_but_counts_as_orphan(rows):
    relationship = ForeignKeyRelationship(
        rows, rows.filter("id = 1 OR id IS NULL"), "id"
    )
    assert_rows_equal(constraints.check_foreign_key(relationship), [(2, 2), (3, 1)])
    with pytest.raises(ConstraintError, match="no parent"):
        constraints.check_foreign_key(relationship, enforce=True)

    relationships = {
        "some": relationship,
        "none": relationship._replace(child=rows.limit(0)),
    }
    orphan_counts = constraints.count_orphans(relationships)
    assert_rows_equal(
        orphan_counts, [("some", 6, 4, 2, True), ("none", 0, 0, 0, False)]
    )


@pytest.mark.parametrize("fields", [{"User_id": "one"}, {"segment": "я" * 21}])
def test_rejects_values_that_violate_declared_type(spark, fields):
    def create_messages_df(**payload):
        value = json.dumps({"_source": USERS.stem, **payload})
        return create_df(
            spark, MESSAGE_SCHEMA, [(0, 0, datetime(2025, 1, 1), None, value)]
        )

    check_types(
        create_messages_df(User_id="1", segment="🙂" * 20), [USERS], enforce=True
    )
    with pytest.raises(ConstraintError, match="do not fit"):
        check_types(create_messages_df(**fields), [USERS], enforce=True)
