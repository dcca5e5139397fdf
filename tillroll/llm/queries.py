"""Full-table ``query(spark, data_dir)`` entry points for each operator. Long outputs are hashed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    bpe,
    decontamination,
    extraction,
    pii,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from tillroll.llm.tables import read_table
from tillroll.workspace import scratch_path

SHARDS = 40
# Storage size per row, excluding the text.
ROW_OVERHEAD_BYTES = 16


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and list the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("bigint").alias("n_leaks"),
        "leaks",
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and text CRC-32, treating null text as empty.

    Shards are balanced by row count. Changing the shard count recomputes all shard boundaries, so
    ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    manifest = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenizer = bpe.Tokenizer.from_file()
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer)
    return bpe.decode(encoded, tokenizer).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(formatted, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, look up each URL in the index, and summarise the records read."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = scratch_path(spark, "archives")
    warc.write_archives(pages, archive_dir)
    return warc.read_captures(
        warc.find_captures(pages, archive_dir), archive_dir
    ).select(
        "page_id",
        F.length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND rank() OVER copies > 1, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', min(page_id) OVER copies, NULL) AS refers_to
FROM payloads
WINDOW copies AS (PARTITION BY payload_digest ORDER BY page_id NULLS LAST, url NULLS FIRST)"""


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity on a scale of harmless (0), mild (1) and severe (2)."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.score_toxicity(docs, toxicity.fit_severity(docs, labels)).select(
        "doc_id", "toxic", "expected_severity", "toxic_probability", "grade"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances to the nearest language and pass/fail flags."""
    assessed = quality.assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.drop("text", "lang", "source", "n_chars")
