"""The history of the database equals what applying every post singly, one after the other, gives."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from gradebook import schemas
from gradebook.operators import history
from gradebook.operators.validation import DESIGNATIONS, GENDERS, PROFESSOR_STATUSES, STUDENT_STATUSES
from gradebook.scheme import DEFAULT
from gradebook.sources.tables import Database, read_changes, read_tables
from gradebook.streaming import replay

SPACE = " \t\n\r\x0b\x0c"
DETAILS, PLACEMENT = schemas.STUDENT_DETAILS.names, schemas.STUDENT_CLASS.names


def _given(text):
    return (text or "").strip(SPACE) or None


def _code(text):
    return text.strip(SPACE).upper() if text is not None else None


def _whole(text, bits=32):
    text = _given(text)
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def _date(text):
    try:
        return dt.date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
    except ValueError:
        return None


def _email(text):
    return text is not None and re.fullmatch(r"[^@]+@[^@]+", text) is not None


def _dicts(table):
    # By-name access to collected rows is slow.
    return [r.asDict() for r in table.collect()]


class Portal:
    """The seven tables as dictionaries, changed by one post at a time."""

    def __init__(self, tables):
        by_code = lambda name: {_code(next(iter(r.values()))): r for r in tables[name]}
        self.details, self.placed, self.subjects = map(by_code, ("student_details", "student_class", "subject"))
        self.professors = {r["p_id"]: r for r in tables["professor"]}
        self.assignments = {r["t_id"]: r for r in tables["t_assignment"]}
        self.marks, self.totals = (
            {(_code(r["adm_no"]), _code(r["subject_code"])): r for r in tables[n]} for n in ("component_marks", "total_marks")
        )
        self.last_p, self.last_t = max(self.professors, default=0), max(self.assignments, default=0)

    def course_changes(self, p):
        kind, subject = _given(p["kind"]), _code(_given(p["subject_code"]))
        if (kind or "").lower() == "subject":
            name = _given(p["subject_name"])
            if subject and name and subject not in self.subjects:
                self.subjects[subject] = {"subject_code": subject, "subject_name": name}
        elif (kind or "").lower() == "assignment":
            row = {"p_id": _whole(p["p_id"], 64), "subject_code": subject, "academic_year": _given(p["academic_year"]),
                   "branch_id": _code(_given(p["branch_id"])), "sem_number": _whole(p["sem_number"])}
            if (row["p_id"] in self.professors and subject in self.subjects and row["academic_year"] and row["branch_id"]
                    and (row["sem_number"] or 0) in range(1, 9)):
                self.last_t += 1
                self.assignments[self.last_t] = {"t_id": self.last_t, **row}

    def staff_changes(self, p):
        row = {c: _given(p[c]) for c in schemas.PROFESSOR.names if c != "p_id"}
        action, p_id = _given(p["action"]).lower(), _whole(p["p_id"], 64)
        if action == "add" and row["name"] and _email(row["email"]) and row["password_hash"]:
            if row["designation"] in (None, *DESIGNATIONS) and row["status"] in (None, *PROFESSOR_STATUSES):
                self.last_p += 1
                self.professors[self.last_p] = {"p_id": self.last_p, **row}
        elif action == "edit" and row["name"] and p_id in self.professors:
            row["password_hash"] = row["password_hash"] or self.professors[p_id]["password_hash"]
            self.professors[p_id] = {"p_id": p_id, **row}

    def roster_changes(self, p):
        row = {c: _given(p[c]) for c in {*DETAILS, *PLACEMENT}}
        adm, sem, roll, dob = _code(row["adm_no"]), row["sem_number"], row["roll_number"], row["dob"]
        row.update(adm_no=adm, branch_id=_code(row["branch_id"]), dob=_date(dob),
                   **{c: _whole(row[c]) for c in ("admission_year", "sem_number", "roll_number")})
        sound = row["name"] and adm and not (roll and row["roll_number"] is None) and not (dob and row["dob"] is None)
        action = _given(p["action"]).lower()
        if action == "add" and sound and adm not in self.details:
            if (row["admission_year"] is not None and row["branch_id"] and (row["sem_number"] or 0) in range(1, 9)
                    and (row["email_id"] is None or _email(row["email_id"])) and row["gender"] in (None, *GENDERS)
                    and row["status"] in (None, *STUDENT_STATUSES)):
                self.details[adm] = {c: row[c] for c in DETAILS}
                self.placed[adm] = {c: row[c] for c in PLACEMENT}
        elif action == "edit" and sound and adm in self.details and not (sem and row["sem_number"] is None):
            self.details[adm] = {**{c: row[c] for c in DETAILS}, "adm_no": self.details[adm]["adm_no"]}
            if adm in self.placed:
                self.placed[adm] = {**{c: row[c] for c in PLACEMENT}, "adm_no": self.placed[adm]["adm_no"]}

    def mark_edits(self, p):
        key, new = (_code(p["adm_no"]), _code(p["sub_code"])), {}
        for name, most in DEFAULT.maxima:
            text = _given(p[name])
            if text and not (re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) and 0 <= float(text) <= most and float(text) * 2 % 1 == 0):
                return
            new[name] = abs(float(text)) if text else None
        if key in self.marks:
            names = {c: self.marks[key][c] for c in ("adm_no", "subject_code")}
            self.marks[key] = {**names, **new}
            old = self.totals.get(key, names)
            some = [v for v in new.values() if v is not None]
            self.totals[key] = {**{c: old[c] for c in names}, "total_mark": sum(some) if some else None}

    def removals(self, p):
        kind, target, gone = (_given(p["kind"]) or "").lower(), _code(p["target"]), []
        if kind == "student" and target in self.details:
            del self.details[target]
            self.placed.pop(target, None)
            self._drop_marks(lambda key: key[0] == target)
        elif kind == "professor" and self.professors.pop(_whole(target, 64), None):
            gone = [t for t, a in self.assignments.items() if a["p_id"] == _whole(target, 64)]
        elif kind == "assignment" and _whole(target, 64) in self.assignments:
            gone = [_whole(target, 64)]
        of_class = lambda a: (_code(a["subject_code"]), _code(a["branch_id"]), a["sem_number"])
        ended = {of_class(self.assignments.pop(t)) for t in gone} - {of_class(a) for a in self.assignments.values()}
        for subject, branch, sem in ended:
            students = {a for a, r in self.placed.items() if sem is not None and (_code(r["branch_id"]), r["sem_number"]) == (branch, sem)}
            self._drop_marks(lambda key: key[1] == subject and key[0] in students)

    def _drop_marks(self, ends):
        for table in (self.marks, self.totals):
            for key in [k for k in table if ends(k)]:
                del table[key]

    def look(self):
        """Every row by table and key."""
        tables = dict(zip(schemas.DATABASE, (
            self.details, self.placed, self.professors, self.subjects, self.assignments, self.marks, self.totals)))
        for name, rows in tables.items():
            columns = schemas.DATABASE[name].names
            n = 2 if name in ("component_marks", "total_marks") else 1
            for row in rows.values():
                values = tuple(row[c] for c in columns)
                yield (name, "|".join(map(str, values[:n]))), values


def one_after_the_other(db, logs):
    """Versions from looks at the outset and after each day: (table, key, version, from, to, values)."""
    posts = {(r["submitted_at"], history.LOG_ORDER.index(log), r["seq"]): r for log, df in logs.items() for r in _dicts(df)}
    portal = Portal({name: _dicts(table) for name, table in db.tables().items()})
    standing = {key: (None, values) for key, values in portal.look()}
    done = []
    order = sorted(posts)
    for i, at in enumerate(order):
        getattr(portal, history.LOG_ORDER[at[1]])(posts[at])
        day = at[0].date()
        if i + 1 < len(order) and order[i + 1][0].date() == day:
            continue
        now = dict(portal.look())
        for key in [k for k, (_, values) in standing.items() if now.get(k) != values]:
            done.append((key, standing[key][0], day, standing.pop(key)[1]))
        for key in now.keys() - standing.keys():
            standing[key] = (day, now[key])
    done += [(key, since, None, values) for key, (since, values) in standing.items()]
    out, count = set(), {}
    for key, since, until, values in sorted(done, key=lambda v: (v[0], v[1] or dt.date.min)):
        count[key] = count.get(key, 0) + 1
        out.add((*key, count[key], since, until, values))
    return out


def _versions(tables):
    return {
        (name, r["row_key"], r["version"], r["valid_from"], r["valid_to"], tuple(r[c] for c in schemas.DATABASE[name].names))
        for name, table in tables.items() for r in _dicts(table)
    }


def _made_up(spark):
    """Rows made up for the test: each rule about what stands at a post's moment, at least once."""
    t = lambda day, hour=9: dt.datetime(2024, 9, day, hour)
    student = lambda seq, at, action, adm, name, branch="CSE", sem="3": (
        seq, at, action, adm, "2024", name, None, None, None, None, None, None, branch, sem, None, None)
    rows = {
        "student_details": [(a, 2024, a, *[None] * 6) for a in ("A1", "b2 ", "C3")],
        "student_class": [("A1", "CSE", 3, 1, None), ("b2 ", "cse", 3, 2, None), ("Z9", "CSE", 3, 3, None)],
        "professor": [(1, "One", "one@x.test", None, None, None, "h1")],
        "subject": [("CS1", "Data")],
        "t_assignment": [(5, 1, "CS1", "2024", "CSE", 3), (6, 1, "cs1", "2024", "CSE ", 3)],
        "component_marks": [(a, "CS1", 1.0, None, None, None) for a in ("A1", "b2 ", "Z9", "C3")],
        "total_marks": [("A1", "CS1", 1.0), ("Z9", "CS1", 1.0), ("Q0", "CS1", 2.0)],
        "course_changes": [
            (1, t(1), "assignment", "CS1", None, "2", "ECE", "1", "2024"),  # professor 2 comes an hour later
            (2, t(1, 11), "Assignment", "cs1 ", None, "2", "ece", "1", "2024"),
            (3, t(2), "subject", "PH1", "Physics", None, None, None, None),
            (4, t(2, 8), "subject", "ph1", "Posted first", None, None, None, None),
        ],
        "staff_changes": [
            (1, t(1, 10), "add", None, "Two", "two@x.test", None, None, None, "h2"),
            (2, t(1, 12), "edit", "2", "Two B", None, None, None, None, "h3"),
            (3, t(3), "edit", "2", "Two C", None, None, None, None, None),
            (4, t(6), "edit", "1", "Removed by then", None, None, None, None, None),
        ],
        "roster_changes": [
            student(1, t(2), "edit", "B2", "Ben", "ECE", "1"),
            student(2, t(2, 10), "edit", "B2", "b2", "cse"),
            student(3, t(3), "edit", "C3", "Never placed"),
            student(4, t(4, 8), "add", "A1", "Exists until nine"),
            student(5, t(4, 10), "add", "A1", "Back"),
            student(6, t(4, 11), "add", "D4", "Seen by no look"),
        ],
        "mark_edits": [
            (1, t(1), "a1", "CS1", "2", "", None, " ", None), (1, t(1), "a1", "CS1", "2", "", None, " ", None),
            (3, t(1, 8), "a1", "CS1", "3", "", "", "", None), (4, t(2), "B2", "cs1", "", "", "", "", None),
            (5, t(2), "C3", "CS1", "15.5", "", "", "", None), (6, t(5), "A1", "CS1", "9", "", "", "", None),
            (7, t(6), "C3", "CS1", "9.5", "", "", "", None),
        ],
        "removals": [
            (1, t(4), "student", "a1"), (2, t(4, 12), "student", "D4"), (3, t(4), "student", "Z9"), (4, t(3), "assignment", "6"),
            (5, t(5), "Professor", "1"), (6, t(5), "assignment", "x"), (7, t(5), None, None),
        ],
    }
    return {name: spark.createDataFrame(r, schemas.ALL_TABLES[name]) for name, r in rows.items()}


def test_made_up_posts(spark):
    tables = _made_up(spark)
    logs = {log: tables.pop(log) for log in schemas.CHANGE_LOGS}
    db = Database(**tables)
    got = _versions(history.database_versions(db, logs))
    assert got == one_after_the_other(db, logs)
    assert {k for n, k, _, _, until, _ in got if n == "component_marks" and until is None} == {"C3|CS1"}


def test_mark_versions_follow_from_stored_rows_alone(spark):
    tables = _made_up(spark)
    # Made up for the test: one mark row's codes written in two ways.
    tables["component_marks"] = tables["component_marks"].union(tables["component_marks"].where("adm_no = 'C3'").replace("C3", "c3 "))
    logs = {log: tables.pop(log) for log in schemas.CHANGE_LOGS}
    versions = history.database_versions(Database(**tables), logs)
    for name, count in (("component_marks", 2), ("total_marks", 1)):
        # No version needs another row: nothing is sorted or moved once marks, totals and posts have met.
        plan = versions[name]._jdf.queryExecution().executedPlan().toString()
        assert not [step for step in ("Exchange", "Sort ", "Window", "Join") if step in plan]
        rows = sorted((r["row_key"], r["version"]) for r in versions[name].collect() if r["row_key"].upper().startswith("C3"))
        assert rows == [(key, n + 1) for key in ("C3|CS1", "c3 |CS1") for n in range(count)]


def test_final_tables_need_no_versions_of_marks(spark):
    tables = _made_up(spark)
    logs = {log: tables.pop(log) for log in schemas.CHANGE_LOGS}
    db = Database(**tables)
    got = {(name, tuple(r)) for name, table in history.final_tables(db, logs).items() for r in table.collect()}
    assert got == {(name, values) for name, _, _, _, until, values in one_after_the_other(db, logs) if until is None}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_whole_logs(spark, request, folder):
    source = request.getfixturevalue(folder)
    db, logs = read_tables(spark, source), {log: read_changes(spark, source, log) for log in schemas.CHANGE_LOGS}
    got, wanted = _versions(history.database_versions(db, logs)), one_after_the_other(db, logs)
    assert len(got) == len(wanted)
    assert got == wanted


def test_final_state_is_what_stands_at_the_end(spark, sf0001):
    ended = replay.database_history(spark, sf0001).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    final = replay.final_database_state(spark, sf0001)
    assert final.columns == ended.columns
    assert sorted(map(repr, final.collect())) == sorted(map(repr, ended.collect()))
