"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
first four filter documents without changing their columns; the last returns sequence segments.
See the underlying operators for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.language import filter_known_languages, train_identifier
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.packing import pack_documents
from tillbook.llm.queries import read_corpus_table
from tillbook.sources.folders import Folder
from tillbook.sources.scratch import make_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the language labels and drop documents in unknown languages or without letters.

    Unlabelled documents are classified too. With no labels, every document with a letter is kept.
    """
    return filter_known_languages(docs, train_identifier(docs))


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences, returning one row per segment with its ids."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor
    never recomputes an earlier stage. Intermediate output is deleted once the next stage completes.
    """
    folder = Folder(spark, make_scratch_path(spark, "corpus"))
    previous_dir = None
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        output_dir = folder.claim(name)
        stage_df.write.parquet(folder.path(output_dir), compression="zstd")
        if previous_dir:
            folder.remove_if_own(previous_dir)
        docs = spark.read.schema(stage_df.schema).parquet(folder.path(output_dir))
        previous_dir = output_dir
    return docs
