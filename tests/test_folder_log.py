"""A followed folder: after any changes and failed runs, the log holds what a fresh reading finds."""

import os

from newsclass.sources.files import read_files
from newsclass.sources.folder_log import documents_at, follow_folder, logged


def changes(spark, log, version):
    return {(os.path.basename(r["path"]), r["change"], r["text"]) for r in logged(spark, log).where(f"version = {version}").collect()}


def test_a_followed_folder_equals_a_fresh_reading(spark, tmp_path):
    folder, log = tmp_path / "texts", str(tmp_path / "log")
    (folder / "sub").mkdir(parents=True)
    assert follow_folder(spark, str(folder), log) == 0 and documents_at(spark, log).isEmpty()
    for name, text in {"a.txt": "one\n", "b.txt": "bee", "empty.txt": "", "sub/c é.txt": "drei ü", "d.txt": "four"}.items():
        (folder / name).write_text(text)
    (folder / "e.txt").write_bytes(b"x\xffy")
    assert follow_folder(spark, str(folder), log) == 1
    assert changes(spark, log, 1) == {("a.txt", "added", "one\n"), ("b.txt", "added", "bee"), ("c é.txt", "added", "drei ü"), ("d.txt", "added", "four"), ("e.txt", "added", "x�y")}
    assert {os.path.basename(r["doc_id"]): r["text"] for r in documents_at(spark, log).collect()}["e.txt"] == "x�y"

    (folder / "a.txt").write_text("two\n")
    (folder / "b.txt").unlink()
    (folder / "f.txt").write_text("new")
    os.utime(folder / "f.txt", (1, 1))  # older than all others, as a copied file may be
    follow_folder(spark, str(folder), log)
    for path in (tmp_path / "log/batch=2").glob("*/_SUCCESS"):
        path.unlink()  # as if the run had failed at its end
    assert follow_folder(spark, str(folder), log) == 2
    assert changes(spark, log, 2) == {("a.txt", "changed", "two\n"), ("b.txt", "deleted", None), ("f.txt", "added", "new")}
    assert follow_folder(spark, str(folder), log) == 3 and changes(spark, log, 3) == set()

    (folder / "b.txt").write_text("back")
    (folder / "d.txt").write_text("")
    follow_folder(spark, str(folder), log)
    assert changes(spark, log, 4) == {("b.txt", "added", "back"), ("d.txt", "deleted", None)}
    now = {os.path.basename(r["doc_id"]): r["text"] for r in documents_at(spark, log).collect()}
    assert now == {"a.txt": "two\n", "b.txt": "back", "c é.txt": "drei ü", "e.txt": "x�y", "f.txt": "new"}
    assert {r["text"] for r in documents_at(spark, log, 1).collect()} == {"one\n", "bee", "drei ü", "four", "x�y"}


def test_a_task_reads_many_small_files(spark, tmp_path):
    for n in range(1000):
        (tmp_path / f"{n}.txt").write_text("x")
    files = read_files(spark, str(tmp_path))
    assert files.count() == 1000 and files.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
