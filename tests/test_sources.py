"""Form posts delivered as CSV or JSON files read with the logs' all-text schemas."""

from __future__ import annotations

import datetime as dt
import json

from gradebook.sources.tables import read_change_files


def test_csv_posts_keep_text_and_missing_fields_are_null(spark, scratch):
    # Made-up posts for the test; the second lacks its last two mark fields.
    with open(f"{scratch}/posts.csv", "w") as f:
        f.write("seq,submitted_at,adm_no,sub_code,assignment_marks,attendance_marks,"
                "series_one,series_two,redirect_url\n")
        f.write('1,2024-09-01T10:00:00Z, adm9 ,cs101, 7 ,+5,007,"7,5",/m?x=1\n')
        f.write("2,2024-09-02T10:00:00Z,ADM9,CS101,8.5,4\n")
    rows = sorted(read_change_files(spark, f"{scratch}/posts.csv", "mark_edits", "csv").collect())
    first, second = rows
    assert (first["adm_no"], first["assignment_marks"], first["attendance_marks"],
            first["series_one"], first["series_two"]) == (" adm9 ", " 7 ", "+5", "007", "7,5")
    assert second["series_one"] is None and second["series_two"] is None
    assert first["submitted_at"] == dt.datetime(2024, 9, 1, 10, 0)


def test_json_posts_read_by_field_name(spark, scratch):
    # Made-up delete requests for the test.
    with open(f"{scratch}/removals.json", "w") as f:
        f.write(json.dumps({"seq": 3, "submitted_at": "2024-09-03T08:00:00Z",
                            "kind": "student", "target": "ADM1"}) + "\n")
        f.write(json.dumps({"seq": 4, "kind": "professor"}) + "\n")
    rows = {r["seq"]: r for r in read_change_files(
        spark, f"{scratch}/removals.json", "removals", "json").collect()}
    assert rows[3]["target"] == "ADM1" and rows[4]["target"] is None
