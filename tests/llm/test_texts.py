"""Fingerprints, the quality classifier, the web archive and the pipeline."""

import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from chillgrid.llm import imatch, quality, warc_archive
from tests import support


def test_edited_texts_of_any_length_are_nearer_than_other_texts(spark):
    """Of every length from some twenty words on, nine in ten texts are nearer to their edited version than to the next text."""
    found = imatch.edit_report(spark.read.parquet(f"{support.data_root()}/sf0.01/documents.parquet").repartition(4)).where("n_chars >= 128")
    nearer = found.groupBy(F.least(F.floor(F.log2("n_chars")), F.lit(12)).alias("length")).agg(
        F.count("*").alias("n"), F.avg((F.col("near_edited") > F.col("near_next")).cast("int")).alias("share"))
    rows = nearer.where("n >= 30").collect()
    assert len(rows) >= 4 and all(r["share"] >= 0.9 for r in rows), rows


def test_quality_on_held_out_rows(spark):
    folder = f"{support.data_root()}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = quality.score_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", "quality", "score").collect()
    right = sum(r["predicted"] == r["quality"] for r in rows) / len(rows)
    assert right > 0.93
    assert abs(sum(r["score"] for r in rows) / len(rows) - sum(r["quality"] for r in rows) / len(rows)) < 0.05


#: Pages made up for the test.
PAGES = [(1, "http://a/1", "<p>é</p>"), (5, "http://a/5", "<p>é</p>"), (3, None, "<p>é</p>"), (5, "http://a/5", "<p>é</p>"),
         (2, "http://b\r\nX: y", None), (9, "http://b/9", ""), (4, "http://c", "line\r\n\r\nWARC-Type: revisit"), (None, "http://d", "alone")]


def test_archive_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int").repartition(3)
    warc_archive.write_archive(pages, f"{tmp_path}/archive")
    found = warc_archive.archive_report(spark, f"{tmp_path}/archive").collect()
    sha1 = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    assert sorted((str(r["page_id"]), r["payload_bytes"], r["payload_digest"]) for r in found) == sorted(
        (str(i), len((h or "").encode()), sha1(h)) for i, _, h in PAGES)
    kinds = sorted(((str(r["page_id"]), r["record_type"], r["refers_to"]) for r in found), key=str)
    assert kinds == sorted([("1", "revisit", 5), ("3", "revisit", 5), ("5", "response", None), ("5", "revisit", 5), ("2", "revisit", 9),
                            ("9", "response", None), ("4", "response", None), ("None", "response", None)], key=str)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc_archive.write_archive(pages, f"{tmp_path}/archive", least_revisit_bytes=5)
    rows = warc_archive.archive_report(spark, f"{tmp_path}/archive").where("payload_bytes < 5").collect()
    assert [r["record_type"] for r in rows] == ["response", "response"]


def test_exported_files_are_records_of_the_stated_length(spark, tmp_path):
    warc_archive.write_archive(spark.createDataFrame(PAGES, "page_id long, url string, html string"), f"{tmp_path}/archive")
    warc_archive.export_warc(spark, f"{tmp_path}/archive", f"{tmp_path}/warc")
    records = 0
    for path in Path(f"{tmp_path}/warc").glob("part-*"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            assert head.startswith(b"WARC/1.1\r\n")
            size = int(head.rpartition(b"Content-Length: ")[2])
            assert rest[size : size + 4] == b"\r\n\r\n"
            data, records = rest[size + 4 :], records + 1
    assert records == len(PAGES)


def test_pipeline(spark):
    folder = f"{support.data_root()}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, folder)
        assert kept.columns == docs.columns, name
        assert 0.5 * before.count() <= kept.count() <= before.count(), name
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()
