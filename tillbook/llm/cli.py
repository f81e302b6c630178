"""Apply one corpus operator to a folder, and write the result to a new one.

Tables are Parquet. Commands that keep or change documents write all their columns, so one's output
is the next one's input. An output that exists is refused before any work is done.
"""

import argparse
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.decontamination import (
    WINDOW_WORDS,
    drop_contaminated,
    remove_benchmark_spans,
)
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.language import MIN_CONFIDENCE, identify_language, train_identifier
from tillbook.llm.licenses import scan_licenses, train_license_classifier
from tillbook.llm.main_text import extract_main_text, train_block_classifier
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.packing import SEQUENCE_LENGTH, assemble_sequences, pack_documents
from tillbook.llm.pii import mask_pii
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.verification import Likeness
from tillbook.llm.warc import read_warc, restore_pages, write_warc
from tillbook.session import build_session
from tillbook.sources.folders import Folder

Step = Callable[[DataFrame, Namespace], DataFrame]


def _archive(pages: DataFrame, args: Namespace) -> DataFrame:
    """Write pages as gzipped WARC files."""
    return pages.select("page_id", "url", "html")


def _unarchive(records: DataFrame, args: Namespace) -> DataFrame:
    """Read the pages of a folder of WARC files."""
    return restore_pages(records)


def _extract(pages: DataFrame, args: Namespace) -> DataFrame:
    """Turn pages into documents that hold their main text."""
    extracted = extract_main_text(pages, train_block_classifier(pages))
    return extracted.selectExpr("page_id AS doc_id", "url", "text")


def _languages(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep the documents that are in a learned language, and name it."""
    labelled = (
        docs.sparkSession.read.parquet(args.learn_from) if args.learn_from else docs
    )
    named = identify_language(
        docs, train_identifier(labelled), min_confidence=args.min_confidence
    )
    return named.filter(~named["rejected"]).drop("rejected")


def _exact_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def _near_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Keep one of each class of near copies."""
    return drop_near_duplicates(docs, Likeness(threshold=args.threshold))


def _substring_dedup(docs: DataFrame, args: Namespace) -> DataFrame:
    """Cut the later copies of repeated passages."""
    return remove_repeated_passages(docs)


def _decontaminate(docs: DataFrame, args: Namespace) -> DataFrame:
    """Drop the documents that quote a benchmark, or cut the quotes."""
    operator = remove_benchmark_spans if args.cut else drop_contaminated
    benchmark = docs.sparkSession.read.parquet(args.benchmark)
    return operator(
        docs,
        benchmark,
        window_words=args.window_words,
        split_ideographs=args.split_ideographs,
    )


def _mask_pii(docs: DataFrame, args: Namespace) -> DataFrame:
    """Replace personal data by tags."""
    return mask_pii(docs)


def _licenses(docs: DataFrame, args: Namespace) -> DataFrame:
    """Name the licences that each document states."""
    return scan_licenses(docs, train_license_classifier(docs))


def _pack(docs: DataFrame, args: Namespace) -> DataFrame:
    """Tokenise the documents into training sequences."""
    pieces = pack_documents(docs, args.vocabulary, args.length, args.end_id)
    return assemble_sequences(pieces, args.length, args.end_id)


def _read_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)


def _write_table(rows: DataFrame, folder: str) -> None:
    rows.write.parquet(folder, compression="zstd")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        step: Step, read=_read_table, write=_write_table
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            step.__name__.strip("_").replace("_", "-"), help=step.__doc__
        )
        own.add_argument("input")
        own.add_argument("output")
        own.set_defaults(step=step, read=read, write=write)
        return own

    command(_archive, write=write_warc)
    command(_unarchive, read=read_warc)
    command(_extract)
    languages = command(_languages)
    languages.add_argument(
        "--learn-from", help="a table of text and lang; by default the input"
    )
    languages.add_argument("--min-confidence", type=float, default=MIN_CONFIDENCE)
    command(_exact_dedup)
    command(_near_dedup).add_argument(
        "--threshold", type=float, default=Likeness.threshold
    )
    command(_substring_dedup)
    decontaminate = command(_decontaminate)
    decontaminate.add_argument(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    decontaminate.add_argument("--window-words", type=int, default=WINDOW_WORDS)
    decontaminate.add_argument("--split-ideographs", action="store_true")
    decontaminate.add_argument("--cut", action="store_true")
    command(_mask_pii)
    command(_licenses)
    pack = command(_pack)
    pack.add_argument(
        "--vocabulary", help="a vocabulary file for the tokenizers library"
    )
    pack.add_argument("--length", type=int, default=SEQUENCE_LENGTH)
    pack.add_argument(
        "--end-id", type=int, default=0, help="ends each document, and pads"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    args = _parser().parse_args(argv)
    spark = spark or build_session()
    if Folder(spark, args.output).exists(""):
        print(f"tillbook.llm: {args.output} exists already", file=sys.stderr)
        return 1
    args.write(args.step(args.read(spark, args.input), args), args.output)
    return 0
