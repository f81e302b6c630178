"""Queries that run the operators on whole tables, as functions of ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.language import identify_language, train_identifier
from tillbook.llm.licenses import scan_licenses, train_license_classifier
from tillbook.llm.main_text import extract_main_text, train_block_classifier
from tillbook.llm.near_dedup import find_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.pii import PII_KINDS, find_pii
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.warc import read_warc, write_warc
from tillbook.sources.scratch import make_scratch_path

# One in this many documents is held out of training to measure accuracy.
HELD_OUT_STRIDE = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using models trained on those that are not ``held_out``.

    Documents with a null id belong to neither the training set nor the held-out set.
    """
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_STRIDE == 0
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, train_identifier(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the canonical document."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk in the packed training sequences."""
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the PII detected in each document.

    The per-kind counts and ``base_sha256`` cover only unobfuscated matches. ``spans`` also includes
    obfuscated matches, which are counted in ``n_disguised``.
    """

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_plain_spans(kind: str) -> Column:
        return F.size(F.filter(plain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    spans = F.col("pii_spans")
    plain_spans = F.filter(spans, lambda span: ~span["disguised"])
    return find_pii(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_plain_spans(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with boilerplate removed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, train_block_classifier(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_content_blocks"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files in shared scratch storage and summarize each record.

    Size and digest are computed from the payload for response records. Revisit records have no
    payload, so their header values are used.
    """
    archive_dir = make_scratch_path(spark, "archive")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    fields = F.col("fields")
    is_response = fields["warc-type"] == "response"
    size = F.when(is_response, F.length("payload")).otherwise(
        fields["payload-length"].cast("long")
    )
    header_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return read_warc(spark, archive_dir).select(
        fields["page-id"].cast("long").alias("page_id"),
        size.alias("payload_bytes"),
        F.when(is_response, F.sha1("payload"))
        .otherwise(header_digest)
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with previously seen passages removed, plus removal counts."""
    cleaned = remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "text", "n_sentences", "n_removed_sentences", "n_removed_chars"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return duplicates.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license, confirmed license families and supporting findings."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_confirmed = F.size(
        F.filter("license_findings", lambda finding: finding["confirmed"])
    )
    return scan_licenses(docs, train_license_classifier(docs)).select(
        "doc_id",
        "license",
        "license_probability",
        F.array_join("licenses", ",").alias("licenses"),
        n_confirmed.cast("long").alias("n_confirmed"),
        (F.size("license_findings") - n_confirmed).cast("long").alias("n_unconfirmed"),
        F.to_json("license_findings").alias("findings"),
    )
