"""A web archive that stores each payload once.

Of the tables in an archive's folder, ``payloads`` holds every distinct payload
under its SHA-256 digest, ``records`` the exact header text of every record with
the digest of its payload. Joining the two gives back the original WARC records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chillgrid.llm.common import let, written

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"


def sha1_base32(data: Column) -> Column:
    """SHA-1 of text or bytes in upper-case base32, as archives write it."""
    letter = lambda bits, shift: F.substr(F.lit(BASE32), F.shiftright(bits, shift).bitwiseAND(31) + 1, F.lit(1))
    four = lambda digest, i: let(  # five hex digits are four base32 letters
        F.conv(F.substr(digest, i * 5 + 1, F.lit(5)), 16, 10).cast("int"), lambda bits: F.concat(*(letter(bits, s) for s in (15, 10, 5, 0)))
    )
    return let(F.sha1(data), lambda digest: F.array_join(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda i: four(digest, i)), ""))


def _record_id(page: Column, row: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row.cast("string"), F.lit(">"))


def _head(fetched_at: str) -> Column:
    """WARC and HTTP headers of a record up to the payload."""
    revisit = F.col("page_row") != F.col("response_row")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes"), F.lit(CRLF * 2))
    block = F.length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")
    lines = [
        F.lit("WARC/1.1"),
        F.when(revisit, "WARC-Type: revisit").otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"), F.col("page_row"))),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_id(F.col("response_id"), F.col("response_row")))),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.lit(f"WARC-Date: {fetched_at}"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), block),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), http)


def write_archive(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, fetched_at: str = "1970-01-01T00:00:00Z") -> None:
    """Store one record per row of ``pages`` (page_id, url, html) in a new archive at ``folder``.

    A null html is an empty payload. Of records with equal payloads of at least
    ``least_revisit_bytes`` bytes, the one with the largest page_id is the
    response (of repeated rows with that id, the first) and the others revisit
    it; records with smaller payloads are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    sha = F.sha2(html, 256)
    pages.select(sha.alias("digest"), html.alias("payload")).distinct().write.option("compression", "zstd").parquet(f"{folder}/payloads")
    rows = written(pages.select(
        "page_id", F.monotonically_increasing_id().alias("page_row"), "url", sha.alias("digest"),
        F.octet_length(html).alias("bytes"), sha1_base32(html).alias("sha1"),
    ), f"{folder}/pages")
    response = rows.groupBy("digest").agg(F.max(F.struct(F.coalesce("page_id", F.lit(-(2**63))), -F.col("page_row"), "page_id")).alias("r"))
    response = written(response, f"{folder}/responses")  # a stored side lets Spark split the pages of a very common payload
    alone = F.col("bytes") < least_revisit_bytes
    records = rows.join(response, "digest").select(
        *rows.columns,
        F.when(alone, F.col("page_id")).otherwise(F.col("r.page_id")).alias("response_id"),
        F.when(alone, F.col("page_row")).otherwise(-F.col("r.col2")).alias("response_row"),
    )
    records.select("digest", _head(fetched_at).alias("head")).write.option("compression", "zstd").parquet(f"{folder}/records")


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct payload; the job stops if one does not have the digest it is stored under."""
    intact = F.assert_true(F.sha2("payload", 256) == F.col("digest"), F.concat(F.lit("damaged payload "), "digest"))
    return spark.read.schema("digest string, payload string").parquet(f"{folder}/payloads").where(intact.isNull())


def rebuilt_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archive in full, as column ``record``: its head and, unless it is a revisit, its payload.

    Only responses look their payload up, so one that very many pages revisit is
    fetched once. An empty archive gives no rows.
    """
    records = spark.read.schema("digest string, head string").parquet(f"{folder}/records")
    revisit = F.col("head").contains(f"{CRLF}WARC-Type: revisit{CRLF}")
    responses = records.where(~revisit).join(read_payloads(spark, folder), "digest").select(F.concat("head", "payload").alias("record"))
    return responses.union(records.where(revisit).select("head"))


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rebuilt record: page_id, record_type, refers_to, and size and digest of the full payload.

    A response is measured by the payload it carries; a revisit carries none and
    names size and digest in its head.
    """
    head = F.substring_index("record", CRLF * 2, 2)  # the headers of WARC and HTTP
    parsed = rebuilt_records(spark, folder).select(head.alias("head"), F.substr("record", F.length(head) + 2 * len(CRLF) + 1).alias("payload"))
    field = lambda pattern: F.regexp_extract("head", pattern, 1)
    number = lambda text: F.when(text != "", text.cast("long"))
    revisit = F.col("record_type") == "revisit"
    return parsed.withColumn("record_type", field(r"\r\nWARC-Type: (\w+)")).select(
        number(field(r"\r\nWARC-Record-ID: <urn:page:(-?\d*):")).alias("page_id"),
        F.when(revisit, number(field(r"\r\nContent-Length: (\d+)$"))).otherwise(F.octet_length("payload").cast("long")).alias("payload_bytes"),
        F.when(revisit, field(r"\r\nWARC-Payload-Digest: sha1:(\w+)")).otherwise(sha1_base32(F.col("payload"))).alias("payload_digest"),
        "record_type",
        number(field(r"\r\nWARC-Refers-To: <urn:page:(-?\d*):")).alias("refers_to"),
    )


def export_warc(spark: SparkSession, folder: str, to: str) -> None:
    """Write the archive as gzip-compressed WARC files that other tools read."""
    # Two line ends close each record, so they serve as the separator of a text file.
    rebuilt_records(spark, folder).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(to)
