"""Downloads loaded into a lasting table, and editors whose names look alike."""

import os

from rill import schemas
from rill.operators.editors import look, lookalike_editors
from rill.plans import edits, traffic
from rill.session import run_dir
from tests.helpers import lines, log_line, ts


def test_loading_again_adds_only_new_downloads(spark):
    folder = run_dir(spark, "load-test")
    table, day = f"{folder}/downloads", 86_400_000
    # Made-up lines; number 1 is delivered twice, 3 is a reject and 4 joins an earlier day late.
    first = [(1, 0, log_line()), (1, 0, log_line()), (2, day, log_line(target="/x/App-1.2.APK?ch=x")), (3, day, log_line(status="-"))]
    for n, part in enumerate((first, first, [(4, 5, log_line(status="404", tail=' - "-" "agent"'))])):
        traffic.load_downloads(lines(spark, part), table, f"{folder}/load-{n}")
    rows = spark.read.parquet(table).orderBy("seq").collect()
    assert [(r.seq, r.file, r.bytes, r.success) for r in rows] == [
        (1, "app-1.0", 1024, 1), (2, "app-1.2", 1024, 1), (4, "app-1.0", None, 0)]
    report = spark.read.json(f"{folder}/load-0/report").orderBy("day").collect()
    assert [(r.read, r.loaded, r.repeated, r.sentinel, r.rejected) for r in report] == [(2, 1, 1, 0, 0), (2, 1, 0, 0, 1)]


def test_look_folds_case_forms_and_white_space():
    assert look("  Straße  X ") == look("STRASSE x") == "strasse x"
    assert look("é") == look("É")
    assert look("a\x1cb") != look("a b")
    assert look("а") != look("a")  # Cyrillic


def test_lookalike_editors_counts_each_edit_once(spark):
    # Made-up edits; edit 1 is delivered twice.
    made = [(1, "Ann", 5), (1, "Ann", 5), (2, "ANN", None), (3, "bob", 7), (4, None, 1), (5, "Ann", -2)]
    rows = [(e, ts(e), "#en.wiki", "T", "d", user, diff, None, False, False, False, False, False, False)
            for e, user, diff in made]
    found = lookalike_editors(spark.createDataFrame(rows, schemas.EDIT)).orderBy("user").collect()
    assert [(r.look, r.user, r.edits, r.byte_diff) for r in found] == [("ann", "ANN", 1, 0), ("ann", "Ann", 2, 3)]


def test_lookalikes_of_stored_edits_differ_as_text(spark, data_root):
    found = edits.lookalike_editors(spark, os.path.join(data_root, "odd")).collect()
    looks = {}
    for row in found:
        looks.setdefault(row.look, set()).add(row.user)
    assert all(len(names) > 1 and {look(n) for n in names} == {of} for of, names in looks.items())
