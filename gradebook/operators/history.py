"""Every version of every database row, from the seven tables and the five change logs.

Posts apply singly in posting order: by ``submitted_at``, then log, then ``seq``.
Replaying them one after the other is not needed, because what decides over a post
never runs in a circle:

1. subjects depend on subject adds only, and each student on posts about that student;
2. professors are added, edited and removed by their own posts;
3. assignments need a professor and a subject that stand at that moment;
4. mark rows are never created, end with their student or their class, and until then
   take every valid mark post.

So each step is one join or window over all posts. A *moment* (time, log, seq) says
when something happens; rows that stand from the outset begin at the first moment of all.
Between steps, what several of them read is stored once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradebook import schemas
from gradebook.functions.codes import as_long, code, strip
from gradebook.functions.marks import total_of
from gradebook.operators import validation
from gradebook.operators.ranking import rank_rows
from gradebook.sources.sinks import checkpointed
from gradebook.sources.tables import Database

# Posts of the same time apply in this order.
LOG_ORDER = ("course_changes", "staff_changes", "roster_changes", "mark_edits", "removals")
# All columns of the seven tables, each once.
ALL_COLUMNS = {f.name: f.dataType for schema in schemas.DATABASE.values() for f in schema.fields}
_DAY_MICROS = 86_400_000_000


def _moment(log: str) -> Column:
    return F.struct(
        F.unix_micros("submitted_at").alias("micros"), F.lit(LOG_ORDER.index(log)).alias("log"), F.col("seq").alias("seq")
    )


def _outset() -> Column:
    return F.struct(F.lit(-(2**63)).cast("long").alias("micros"), F.lit(-1).alias("log"), F.lit(0).cast("long").alias("seq"))


def _day(at: str) -> Column:
    """UTC day of a moment; NULL for the outset."""
    day = F.date_from_unix_date(F.floor(F.col(f"{at}.micros") / F.lit(_DAY_MICROS)).cast("int"))
    return F.when(F.col(f"{at}.log") >= 0, day)


def _row(table: str) -> Column:
    """The table's columns as one struct with its declared types."""
    return F.struct(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.DATABASE[table].fields))


def _gone(table: str) -> Column:
    return F.lit(None).cast(schemas.DATABASE[table])


def _sound(posts: DataFrame, *of_the_moment: str) -> DataFrame:
    """Posts that break no rule, leaving out rules about what stands when they are posted."""
    return posts.where(F.size(F.array_except("reasons", F.array(*map(F.lit, of_the_moment)))) == 0)


def _stands(born: str = "born", died: str = "died", at: str = "at") -> Column:
    return (F.col(born) < F.col(at)) & (F.col(died).isNull() | (F.col(at) < F.col(died)))


def _requests(removals: DataFrame) -> DataFrame:
    return validation.one_per_seq(removals).select(
        _moment("removals").alias("at"), F.lower(strip("kind")).alias("kind"), F.upper(strip("target")).alias("target")
    )


def _first_request(requests: DataFrame, kind: str, lives: DataFrame, key: str) -> DataFrame:
    """``key`` and ``asked``: the first request to remove each row after it came to be."""
    wanted = requests.where(F.col("kind") == kind).select(as_long("target").alias(key), "at")
    return wanted.join(lives.select(key, "born"), key).where("at > born").groupBy(key).agg(F.min("at").alias("asked"))


def _subjects(db: Database, courses: DataFrame) -> DataFrame:
    """``subject``, ``born`` and ``row`` of every subject: stored ones and the first sound add of each other code."""
    stored = db.subject.select(code("subject_code").alias("subject"), _outset().alias("born"), _row("subject").alias("row"))
    adds = (
        _sound(courses.where(F.col("kind") == "subject"), "duplicate_code")
        .select(F.col("subject_code").alias("subject"), _moment("course_changes").alias("born"), _row("subject").alias("row"))
        .groupBy("subject").agg(F.min("born").alias("born"), F.min_by("row", "born").alias("row"))
    )
    return stored.unionByName(adds.join(stored, "subject", "left_anti"))


def _professors(db: Database, staff: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The life of each professor (``p_id``, ``born``, ``died``, ``row``), and the rows they had."""
    top = db.professor.agg(F.coalesce(F.max("p_id"), F.lit(0))).scalar()
    adds = rank_rows(
        _sound(staff.where(F.col("action") == "add")).drop("p_id"), [F.col("submitted_at").asc(), F.col("seq").asc()], name="_rank"
    ).withColumn("p_id", top + F.col("_rank"))
    born = db.professor.select("p_id", _outset().alias("born"), _row("professor").alias("row")).unionByName(
        adds.select("p_id", _moment("staff_changes").alias("born"), _row("professor").alias("row"))
    )
    lives = checkpointed(
        born.join(_first_request(requests, "professor", born, "p_id"), "p_id", "left").withColumnRenamed("asked", "died")
    )
    # Only a day's last edit is ever seen, and the last password of that day.
    edits = (
        _sound(staff.where(F.col("action") == "edit"), "unknown_p_id")
        .select("p_id", _moment("staff_changes").alias("at"), _row("professor").alias("row"))
        .join(lives.select("p_id", "born", "died"), "p_id").where(_stands())
        .groupBy("p_id", _day("at").alias("day"))
        .agg(
            F.max("at").alias("at"), F.max_by("row", "at").alias("row"),
            F.max_by("row.password_hash", F.when(F.col("row.password_hash").isNotNull(), F.col("at"))).alias("password"),
        )
    )
    rows = lives.select("p_id", F.col("born").alias("at"), "row", F.col("row.password_hash").alias("password")).unionByName(
        edits.drop("day")
    )
    so_far = Window.partitionBy("p_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    kept = F.last("password", ignorenulls=True).over(so_far)
    states = rows.select("p_id", "at", F.col("row").withField("password_hash", kept).alias("row")).unionByName(
        lives.where("died IS NOT NULL").select("p_id", F.col("died").alias("at"), _gone("professor").alias("row"))
    )
    return lives, states.select(F.col("p_id").cast("string").alias("row_key"), "at", "row")


def _assignments(
    db: Database, courses: DataFrame, requests: DataFrame, subjects: DataFrame, professors: DataFrame
) -> DataFrame:
    """The life of each assignment: ``t_id``, ``born``, ``died``, ``row``. It ends with its professor's at the latest."""
    top = db.t_assignment.agg(F.coalesce(F.max("t_id"), F.lit(0))).scalar()
    posts = _sound(
        courses.where(F.col("kind") == "assignment"), "unknown_professor", "unknown_subject"
    ).withColumn("at", _moment("course_changes"))
    taught = subjects.select(F.col("subject").alias("subject_code"), F.col("born").alias("subject_born"))
    accepted = (
        posts.join(professors.select("p_id", "born", "died"), "p_id").where(_stands()).drop("born", "died")
        .join(taught, "subject_code").where("subject_born < at")
    )
    adds = rank_rows(accepted, [F.col("submitted_at").asc(), F.col("seq").asc()], name="_rank").withColumn(
        "t_id", (top + F.col("_rank")).cast("long")
    )
    born = db.t_assignment.select("t_id", "p_id", _outset().alias("born"), _row("t_assignment").alias("row")).unionByName(
        adds.select("t_id", "p_id", F.col("at").alias("born"), _row("t_assignment").alias("row"))
    )
    return checkpointed(
        born.join(_first_request(requests, "assignment", born, "t_id"), "t_id", "left")
        .join(professors.select("p_id", "died"), "p_id", "left")
        .select("t_id", "born", F.least("asked", "died").alias("died"), "row")
    )


def _students(db: Database, roster: DataFrame, requests: DataFrame) -> DataFrame:
    """What happened to each student: ``adm``, ``at``, ``what``, and the details and placement it left.

    ``what`` is start, add, edit or remove; posts that changed nothing are left out.
    ``placed`` says whether an edit met a placement; ``details_key`` and
    ``placement_key`` are the admission numbers as stored.
    """
    details, placement = _row("student_details").alias("details"), _row("student_class").alias("placement")
    start = db.student_details.select(code("adm_no").alias("adm"), details).join(
        db.student_class.select(code("adm_no").alias("adm"), placement), "adm", "full"
    ).select("adm", _outset().alias("at"), F.lit("start").alias("what"), "details", "placement")
    posts = _sound(roster, "duplicate_adm_no", "unknown_adm_no").where("adm_no IS NOT NULL").select(
        F.col("adm_no").alias("adm"), _moment("roster_changes").alias("at"), F.col("action").alias("what"), details, placement
    )
    removals = requests.where(F.col("kind") == "student").select(
        F.col("target").alias("adm"), "at", F.lit("remove").alias("what"),
        _gone("student_details").alias("details"), _gone("student_class").alias("placement"),
    )
    in_order = Window.partitionBy("adm").orderBy("at")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    what = F.col("what")

    def left_by(start_column: str) -> Column:
        """Whether the row stands after this event, NULL where the event does not decide it."""
        return F.when(what == "start", F.col(start_column).isNotNull()).when(what == "add", True).when(what == "remove", False)

    def stored(column: str) -> Column:
        return F.last(F.when(what.isin("start", "add"), F.col(f"{column}.adm_no")), ignorenulls=True).over(so_far)

    known = F.coalesce(F.last(left_by("details"), ignorenulls=True).over(before), F.lit(False))
    events = start.unionByName(posts).unionByName(removals).withColumn("known", known)
    events = events.where((what == "start") | (F.col("known") == (what != "add"))).drop("known")
    return checkpointed(events.select(
        "*", F.coalesce(F.last(left_by("placement"), ignorenulls=True).over(before), F.lit(False)).alias("placed"),
        stored("details").alias("details_key"), stored("placement").alias("placement_key"),
    ))


def _student_rows(students: DataFrame, column: str) -> DataFrame:
    key = F.col(f"{column}_key")
    return students.where(key.isNotNull()).select(
        key.alias("row_key"), "at", F.when(F.col(column).isNotNull(), F.col(column).withField("adm_no", key)).alias("row")
    )


def _with_placement(students: DataFrame) -> DataFrame:
    return students.where("what <> 'edit' OR placed")


def _lost_marks(students: DataFrame, assignments: DataFrame) -> DataFrame:
    """``adm``, ``subject``, ``lost``: when placed students first lose a subject with the last assignment of their class."""
    classes = ["subject", "branch", "sem"]
    of_class = assignments.select(
        code("row.subject_code").alias("subject"), code("row.branch_id").alias("branch"), F.col("row.sem_number").alias("sem"),
        "born", "died",
    )
    changes = of_class.select(*classes, F.col("born").alias("at"), F.lit(1).alias("more")).unionByName(
        of_class.where("died IS NOT NULL").select(*classes, F.col("died").alias("at"), F.lit(-1).alias("more"))
    ).groupBy(*classes, "at").agg(F.sum("more").alias("more"))
    so_far = Window.partitionBy(*classes).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    ends = changes.withColumn("left", F.sum("more").over(so_far)).where(F.col("left") == 0).select(*classes, F.col("at").alias("lost"))
    placements = _with_placement(students).select(
        "adm", F.col("at").alias("since"), F.lead("at").over(Window.partitionBy("adm").orderBy("at")).alias("until"),
        code("placement.branch_id").alias("branch"), F.col("placement.sem_number").alias("sem"),
    )
    return placements.join(ends, ["branch", "sem"]).where(_stands("since", "until", "lost")).groupBy("adm", "subject").agg(
        F.min("lost").alias("lost")
    )


def _marks(db: Database, edits: DataFrame, students: DataFrame, assignments: DataFrame) -> dict[str, DataFrame]:
    """The versions in both mark tables.

    Marks, totals and posts meet once, by student and subject. As a mark row never comes back, the
    last post of each day and the day of its end say all about it, and its versions follow from its own line.
    """
    key, names = ["adm", "subject"], ["adm_no", "subject_code"]
    removed = checkpointed(students.where("what = 'remove'").groupBy("adm").agg(F.min(_day("at")).alias("removed")))
    lost = checkpointed(_lost_marks(students, assignments).select(*key, _day("lost").alias("lost")))

    def stored(table: str, values: list[str]) -> DataFrame:
        """Rows with the day of their end; ``nth`` counts those whose codes differ only in how they are written."""
        rows = getattr(db, table).select(
            code("adm_no").alias("adm"), code("subject_code").alias("subject"), F.struct(*names).alias("names"), F.struct(*values).alias("row")
        )
        nth = F.row_number().over(Window.partitionBy(*key).orderBy("names"))
        rows = rows.join(removed, "adm", "left").withColumn("nth", nth).join(lost, key, "left")
        return rows.select(*key, F.struct("names", "row", "nth", F.least("removed", "lost").alias("died")).alias(table))

    # Only a day's last post is ever seen, so a mark row posted very often is combined before rows move.
    posted = F.struct(*(F.col(f"new_{c}").alias(c) for c in schemas.MARK_COLUMNS))
    posts = validation.mark_posts(edits, dedupe=False).where("accepted").withColumn("at", _moment("mark_edits")).groupBy(*key, _day("at").alias("day")).agg(
        F.max(F.struct("at", posted.alias("row"))).alias("last")
    )
    # At most one post a day: bounded by the calendar.
    posts = posts.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("day", "last.row"))).alias("posts"))
    both = checkpointed(
        stored("component_marks", list(schemas.MARK_COLUMNS)).join(posts, key, "left").join(stored("total_marks", ["total_mark"]), key, "full")
        .select("component_marks", "total_marks", F.coalesce("posts", F.array()).alias("posts"))
    )
    mark, total = F.col("component_marks"), F.col("total_marks")
    at_outset = lambda row: F.array(F.struct(F.lit(None).cast("date").alias("day"), row["row"].alias("row")))
    refreshed = F.transform("posts", lambda post: F.struct(
        post["day"].alias("day"), F.struct(total_of(*(post["row"][c] for c in schemas.MARK_COLUMNS)).alias("total_mark")).alias("row")
    ))
    died = F.coalesce(mark["died"], total["died"]).alias("died")
    marks = both.where(mark.isNotNull() & (total.isNull() | (total["nth"] == 1))).select(
        mark["names"].alias("names"), died, F.concat(at_outset(mark), "posts").alias("states")
    )
    # A post adds the total that a mark row lacks.
    totals = both.where(total.isNull() | mark.isNull() | (mark["nth"] == 1)).select(
        F.coalesce(total["names"], mark["names"]).alias("names"), died,
        F.when(total.isNull(), refreshed).otherwise(F.concat(at_outset(total), refreshed)).alias("states"),
    )
    return {"component_marks": _versions_by_day(marks), "total_marks": _versions_by_day(totals)}


def _versions_by_day(rows: DataFrame) -> DataFrame:
    """Versions of mark rows from their ``states``: what each day left (``day``, ``row``), in order, until they ``died``."""
    def changed(state: Column, i: Column) -> Column:
        return (i == 0) | ~state["row"].eqNullSafe(F.get("states", i - 1)["row"])

    def version(state: Column, i: Column) -> Column:
        until = F.coalesce(F.get("changes", i + 1)["day"], F.col("died"))
        return F.struct((i + 1).alias("version"), state["day"].alias("valid_from"), until.alias("valid_to"), state["row"].alias("row"))

    stood = F.filter("states", lambda state: state["day"].isNull() | (state["day"] < F.col("died")))
    rows = rows.withColumn("states", F.when(F.col("died").isNull(), F.col("states")).otherwise(stood))
    rows = rows.withColumn("changes", F.when(F.size("states") < 2, F.col("states")).otherwise(F.filter("states", changed)))
    return rows.select("names", F.inline(F.transform("changes", version))).select(
        F.concat_ws("|", "names.adm_no", "names.subject_code").alias("row_key"), "version", "valid_from", "valid_to", "names.*", "row.*"
    )


def _last_marks(db: Database, edits: DataFrame, students: DataFrame, assignments: DataFrame) -> dict[str, DataFrame]:
    """Both mark tables after all posts.

    Rows that ended are left out first. The others took every valid post, so the last one alone counts.
    """
    key, values = ["adm", "subject"], schemas.MARK_COLUMNS
    removed = checkpointed(students.where("what = 'remove'").select("adm").distinct())
    lost = checkpointed(_lost_marks(students, assignments).select(*key))

    def standing(table: str) -> DataFrame:
        rows = getattr(db, table).select(code("adm_no").alias("adm"), code("subject_code").alias("subject"), *schemas.DATABASE[table].names)
        return rows.join(removed, "adm", "left_anti").join(lost, key, "left_anti")

    posts = validation.mark_posts(edits, dedupe=False).where("accepted").groupBy(*key).agg(
        F.max(F.struct(_moment("mark_edits").alias("at"), *(f"new_{c}" for c in values))).alias("post")
    )
    posted = F.col("post").isNotNull()
    marks = checkpointed(standing("component_marks").join(posts, key, "left").select(
        *key, "adm_no", "subject_code", posted.alias("posted"), *(F.when(posted, F.col(f"post.new_{c}")).otherwise(F.col(c)).alias(c) for c in values)
    ))
    refreshed = marks.where("posted").select(*key, "adm_no", "subject_code", total_of(*values).alias("total_mark"))
    totals = standing("total_marks")
    new = refreshed.groupBy(*key).agg(F.max("total_mark").alias("new"), F.count(F.lit(1)).alias("posts"))
    kept = totals.join(new, key, "left").withColumn("total_mark", F.when(F.col("posts") > 0, F.col("new")).otherwise(F.col("total_mark")))
    added = refreshed.join(totals, key, "left_anti")
    tables = {"component_marks": marks, "total_marks": kept.select(*refreshed.columns).unionByName(added)}
    return {name: table.select(*schemas.DATABASE[name].names) for name, table in tables.items()}


def _versions(states: DataFrame) -> DataFrame:
    """Versions of rows as seen at the outset and at the end of each day.

    ``states`` has ``row_key``, ``at`` and the ``row`` from then on, NULL once it is gone.
    """
    in_order = Window.partitionBy("row_key").orderBy("at")
    seen = states.withColumn("day", _day("at")).withColumn("next", F.lead(F.struct("day")).over(in_order))
    seen = seen.where("next IS NULL OR NOT next.day <=> day").withColumn("before", F.lag("row").over(in_order))
    spans = seen.where("NOT row <=> before").withColumn("valid_to", F.lead("day").over(in_order)).where("row IS NOT NULL")
    return spans.select(
        "row_key", F.row_number().over(in_order).alias("version"), F.col("day").alias("valid_from"), "valid_to", "row.*"
    )


def _replayed(db: Database, logs: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """The versions in every table but the mark tables, and the lives of students and assignments that marks depend on."""
    requests = _requests(logs["removals"])
    courses = validation.course_posts(db, logs["course_changes"])
    subjects = checkpointed(_subjects(db, courses))
    professors, professor_rows = _professors(db, validation.staff_posts(db, logs["staff_changes"]), requests)
    assignments = _assignments(db, courses, requests, subjects, professors)
    students = _students(db, validation.roster_posts(db, logs["roster_changes"]), requests)
    assignment_key = F.col("t_id").cast("string").alias("row_key")
    states = {
        "student_details": _student_rows(students, "details"),
        "student_class": _student_rows(_with_placement(students), "placement"),
        "professor": professor_rows,
        "subject": subjects.select(F.col("row.subject_code").alias("row_key"), F.col("born").alias("at"), "row"),
        "t_assignment": assignments.select(assignment_key, F.col("born").alias("at"), "row").unionByName(
            assignments.where("died IS NOT NULL").select(assignment_key, F.col("died").alias("at"), _gone("t_assignment").alias("row"))
        ),
    }
    return {name: _versions(rows) for name, rows in states.items()}, students, assignments


def database_versions(db: Database, logs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each of the seven tables, every version of every row with the days it stood.

    ``logs`` has the five change logs by name. Each result has ``row_key`` (the stored
    key as text; for marks both parts joined by ``|``), ``version`` (from 1),
    ``valid_from`` (the day whose end first shows it, NULL from the outset),
    ``valid_to`` (the day whose end first shows it changed or gone, NULL if it still
    stands) and the table's columns. Repeated deliveries of a post count once.
    """
    versions, students, assignments = _replayed(db, logs)
    return {**versions, **_marks(db, logs["mark_edits"], students, assignments)}


def final_tables(db: Database, logs: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables after the last post: what :func:`as_of` finds among all versions, without making those of marks."""
    versions, students, assignments = _replayed(db, logs)
    final = {name: as_of(table).select(*schemas.DATABASE[name].names) for name, table in versions.items()}
    return {**final, **_last_marks(db, logs["mark_edits"], students, assignments)}


def as_of(versions: DataFrame, day: str | None = None) -> DataFrame:
    """The versions that stood at the end of ``day`` (yyyy-mm-dd), or after the last post."""
    if day is None:
        return versions.where("valid_to IS NULL")
    at = F.lit(day).cast("date")
    return versions.where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    )


def in_one_table(tables: dict[str, DataFrame], *more: str) -> DataFrame:
    """Rows of all tables under one another: ``table_name``, ``row_key``, ``more``, then every column, NULL where a table lacks it."""
    out = None
    for name, table in tables.items():
        columns = [
            (F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in ALL_COLUMNS.items()
        ]
        part = table.select(F.lit(name).alias("table_name"), "row_key", *more, *columns)
        out = part if out is None else out.unionByName(part)
    return out
