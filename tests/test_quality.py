from __future__ import annotations

from dealflow.jobs.quality import check_and_set_aside, duplicate_keys, duplicate_rows
from tests.support import DEFAULT_UPDATED_AT, assert_same_rows, create_df

SCHEMA = "id int, name string, unused date"


def test_logs_findings_and_quarantines_invalid_rows_until_fixed(spark, out, caplog):
    rows = [
        (1, "a", None),
        (1, "a", None),
        (1, "b", None),
        (2, "b", None),
        (None, "a", None),
        (None, "b", None),
    ]
    findings_df = check_and_set_aside({"deals": create_df(spark, SCHEMA, rows)}, out)
    assert findings_df.first().asDict() == {
        "table_name": "deals",
        "row_count": 6,
        "distinct_rows": 5,
        "empty_columns": ["unused"],
        "surplus_rows": 1,
        "likely_key": "id",
        "key_values": 2,
        "key_is_unique": False,
        "shared_key_rows": 5,
    }
    assert all(
        text in caplog.text
        for text in ("no values in unused", "1 surplus", "id, the likely key of deals")
    )
    assert_same_rows(
        out.read("deals_repeated_rows").select("id", "name", "unused"), rows[:2]
    )
    assert_same_rows(
        out.read("deals_shared_key_rows").select("id", "name", "unused"),
        rows[:3] + rows[4:],
    )

    assert (
        check_and_set_aside({"deals": create_df(spark, SCHEMA, rows[2:4])}, out)
        .first()
        .key_is_unique
    )
    assert (
        out.read("deals_repeated_rows").isEmpty()
        and out.read("deals_shared_key_rows").isEmpty()
    )


def test_exact_duplicate_rows_do_not_violate_key_uniqueness(spark, deliver, caplog):
    row = {"round_uuid": "r", "updated_at": DEFAULT_UPDATED_AT}
    data_dir = deliver(funding_rounds=[row] * 2, investments=[row] * 3)
    assert duplicate_keys(spark, data_dir).isEmpty() and "not unique" not in caplog.text
    assert_same_rows(
        duplicate_rows(spark, data_dir), [("r", None, None, DEFAULT_UPDATED_AT, 3)] * 3
    )
    assert "investments has 2 surplus copies" in caplog.text
