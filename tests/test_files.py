"""Text-file sources and sinks: round trips through the files they write."""

import gzip
import os
import tempfile

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from newsclass.functions.libsvm import parse_lines
from newsclass.operators.corpus import resolved_corpus
from newsclass.operators.naive_bayes import fit_naive_bayes
from newsclass.operators.vectors import dense_counts, dense_libsvm_line, sparse_libsvm_line
from newsclass.plans import pipeline_jobs
from newsclass.sources.files import (read_documents, read_libsvm, read_lines, read_vocabulary_file, write_text,
                                     write_vocabulary_file)
from tests.compare import rows_of_spark


def test_vocabulary_file_round_trip(spark):
    out = tempfile.mkdtemp(prefix="vocab-")
    vocab = spark.createDataFrame([("market", 2), ("company", 1), ("vote", 3)], "term string, feature_index int")
    write_vocabulary_file(vocab, f"{out}/features")
    parts = [f for f in os.listdir(f"{out}/features") if f.startswith("part-")]
    assert len(parts) == 1
    back = read_vocabulary_file(spark, f"{out}/features").collect()
    assert sorted((r["line_no"], r["term"]) for r in back) == [(1, "company"), (2, "market"), (3, "vote")]


def test_libsvm_text_reads_back_with_spark_reader(spark):
    out = tempfile.mkdtemp(prefix="libsvm-")
    rows = spark.createDataFrame([(0, [1, 3], [2, 1]), (1, [], []), (3, [2, 5], [1, 4])],
                                 "label int, indices array<int>, counts array<bigint>")
    lines = rows.select(sparse_libsvm_line(F.col("label"), F.col("indices"), F.col("counts")).alias("line"))
    assert sorted(r["line"] for r in lines.collect()) == ["0 1:2 3:1", "1", "3 2:1 5:4"]
    write_text(lines, f"{out}/train")
    back = read_libsvm(spark, f"{out}/train", 5).collect()
    got = sorted((int(r["label"]), [int(i) + 1 for i in r["features"].indices], list(r["features"].values))
                 for r in back)
    assert got == [(0, [1, 3], [2.0, 1.0]), (1, [], []), (3, [2, 5], [1.0, 4.0])]
    assert all(r["features"].size == 5 for r in back)
    # Dense lines with explicit zeros read back to the same vectors.
    dense = rows.select(dense_libsvm_line("1", dense_counts(F.col("indices"), F.col("counts"), 5)).alias("line"))
    write_text(dense, f"{out}/dense")
    vecs = sorted(tuple(r["features"].toArray()) for r in read_libsvm(spark, f"{out}/dense", 5).collect())
    assert vecs == sorted([(2.0, 0.0, 1.0, 0.0, 0.0), (0.0,) * 5, (0.0, 1.0, 0.0, 0.0, 4.0)])


def test_documents_and_lines_from_files(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # Made-up article files for the test.
    texts = {"a.txt": "First line\nsecond line\n", "b.txt": "one line, no newline", "c.txt": "x\r\ny"}
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    with open(os.path.join(folder, "empty.txt"), "w") as f:
        f.write("")
    docs = {os.path.basename(r["doc_id"]): r["text"] for r in read_documents(spark, folder).collect()}
    assert docs == texts | {"empty.txt": ""}
    lines = sorted(r["line"] for r in read_lines(spark, folder).collect())
    assert lines == sorted(["First line", "second line", "one line, no newline", "x", "y"])


def test_documents_of_nested_folders_with_any_names(spark, tmp_path):
    folder = tmp_path / "é +%41 x"
    files = {"a+b %20.txt": b"x\xffy", "é.txt": b"", "s b/q.txt": b"q", "s b/z#?.txt": b"", "s b/deep/w.gz": gzip.compress(b"packed"), "_hidden.txt": b"h"}
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    want = {"a+b %20.txt": "x\ufffdy", "é.txt": "", "s b/q.txt": "q", "s b/z#?.txt": "", "s b/deep/w.gz": "packed"}
    assert {tuple(r) for r in read_documents(spark, str(folder)).collect()} == {(f"file:{folder}/{name}", text) for name, text in want.items()}


def test_text_folders_are_classified_like_the_tables_they_come_from(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.01"
    w = pipeline_jobs.Workload(spark, tables)
    folder_of = dict(zip(w.classes.labels, w.classes.dirs))
    files = [(f"corpus/{folder_of[r['label']]}", r) for r in resolved_corpus(w.tables.articles, w.classes).collect()]
    files += [("unseen", r) for r in w.tables.incoming_documents.collect()]
    for folder, r in files:
        (tmp_path / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / folder / f"{r['doc_id']}.txt").write_bytes((r["text"] or "").encode())
    got = pipeline_jobs.classify_text_folders(spark, str(tmp_path / "corpus"), str(tmp_path / "unseen"), tables)
    expected = pipeline_jobs.classify_incoming_naive_bayes(spark, tables)
    assert rows_of_spark(got.withColumn("doc_id", F.col("doc_id").cast("long"))) == rows_of_spark(expected)


def test_naive_bayes_matches_mllib(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/libsvm_lines.parquet").where(
        F.col("path").startswith("classify_input/"))
    parsed = parse_lines(lines, "line", [0, 1, 2, 3], 120).where(F.col("error").isNull())
    mine = fit_naive_bayes(parsed, 120)
    out = tempfile.mkdtemp(prefix="nb-")
    write_text(parsed.select(sparse_libsvm_line(F.col("label"), F.col("indices"), F.col("vals")).alias("line")),
               f"{out}/train")
    train = read_libsvm(spark, f"{out}/train", 120)
    # MLlib needs labels 0..C-1 and non-negative values; the small tables have both.
    assert list(mine.labels) == list(range(len(mine.labels)))
    assert parsed.where(F.exists("vals", lambda v: v < 0)).count() == 0
    theirs = NaiveBayes(smoothing=1.0, modelType="multinomial").fit(train)
    assert [round(x, 9) for x in theirs.pi.toArray()] == [round(x, 9) for x in mine.log_prior]
    theta = theirs.theta.toArray()
    for c in range(len(mine.labels)):
        assert [round(x, 9) for x in theta[c]] == [round(x, 9) for x in mine.log_likelihood[c]]
