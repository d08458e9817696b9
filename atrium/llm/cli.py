"""Command-line interface for the text operators. Each reads a Parquet table and writes to a new directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from atrium.llm.chat.events import reconstruct_messages
from atrium.llm.chat.template import render_parts
from atrium.llm.html.extraction import extract_main_text
from atrium.llm.leaks.decontaminate import drop_contaminated
from atrium.llm.leaks.matching import MatchTolerance
from atrium.llm.minhash.dedup import drop_near_duplicates
from atrium.llm.minhash.shingles import JaccardThreshold
from atrium.llm.periodic.collapse import collapse_runs
from atrium.llm.pii.model import SpanModel
from atrium.llm.pii.redaction import train_default_model, redact
from atrium.llm.quality.classifier import filter_by_quality
from atrium.llm.quality.rules import apply_rules
from atrium.llm.spelling.variants import (
    LATIN_LETTERS,
    count_words,
    group_variants,
    extract_words,
)
from atrium.llm.substrings.dedup import remove_duplicate_substrings
from atrium.llm.suffixes.dedup import remove_duplicate_bytes
from atrium.llm.tokens import bpe
from atrium.llm.tokens.store import write_token_store
from atrium.session import build_session
from atrium.sources import files


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="atrium.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, summary: str, columns: str = "doc_id, text"
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument("input", help=f"a Parquet table with {columns}")
        subparser.add_argument("output", help="a folder that does not exist yet")
        return subparser

    add_command(
        "extract",
        "turn web pages into documents that hold their articles",
        "page_id, url, html",
    )

    rules_parser = add_command(
        "judge-hosts", "give each document's rule counts and its host's verdict"
    )
    rules_parser.add_argument(
        "--host", default="source", help="the column that names the host"
    )

    quality_parser = add_command(
        "keep-good", "keep the documents that a quality classifier accepts"
    )
    quality_parser.add_argument(
        "--labels",
        required=True,
        help="a table with doc_id and quality, 1 for good and 0 for bad",
    )
    quality_parser.add_argument(
        "--threshold", type=float, default=0.5, help="least probability of being good"
    )

    near_dedup_parser = add_command(
        "drop-copies", "keep one of each group of near duplicates"
    )
    near_dedup_parser.add_argument(
        "--words", type=int, default=JaccardThreshold.words, help="words in a shingle"
    )
    near_dedup_parser.add_argument(
        "--percent",
        type=int,
        default=JaccardThreshold.percent,
        help="least Jaccard index of a link",
    )

    substring_dedup_parser = add_command(
        "cut-repeats", "cut passages that a document with a smaller id also has"
    )
    substring_dedup_parser.add_argument(
        "--min-words", type=int, default=13, help="words in the shortest passage"
    )

    byte_dedup_parser = add_command(
        "cut-bytes",
        "cut byte strings that a document with a smaller id also has, in any script",
    )
    byte_dedup_parser.add_argument(
        "--min-bytes", type=int, default=50, help="bytes in the shortest string"
    )

    collapse_parser = add_command(
        "collapse-loops", "cut stretches that repeat on the spot down to one period"
    )
    collapse_parser.add_argument(
        "--min-words", type=int, default=12, help="words in the shortest stretch"
    )

    spelling_parser = add_command(
        "group-spellings",
        "list each word with the usual spelling that it is a variant of",
    )
    spelling_parser.add_argument(
        "--letters",
        default=LATIN_LETTERS,
        help="what words are made of, as in a regex class",
    )
    spelling_parser.add_argument(
        "--min-length", type=int, default=6, help="letters in the shortest word"
    )
    spelling_parser.add_argument(
        "--min-count", type=int, default=5, help="occurrences of the rarest word"
    )
    spelling_parser.add_argument(
        "--ratio",
        type=float,
        default=5,
        help="how many times as frequent a usual spelling is",
    )

    decontaminate_parser = add_command(
        "decontaminate", "drop the documents that quote a benchmark"
    )
    decontaminate_parser.add_argument(
        "--benchmark", required=True, help="a table with item_id and text"
    )
    decontaminate_parser.add_argument(
        "--window",
        type=int,
        default=MatchTolerance.window,
        help="characters in the shortest quotation",
    )
    decontaminate_parser.add_argument(
        "--max-edits",
        type=int,
        default=MatchTolerance.max_edits,
        help="edits allowed in a window",
    )

    redact_parser = add_command("redact", "replace personal data by markers")
    redact_parser.add_argument(
        "--annotated",
        help="a table with text and true spans, to learn from instead of templates",
    )
    redact_parser.add_argument(
        "--model",
        help="a file with the span model, which is fitted and saved if it is not there",
    )

    event_columns = "conv_id, turn, message_id, seq, kind, role, text"
    chat_parser = add_command(
        "format-chats", "replay a chat log and render it with loss masks", event_columns
    )
    chat_parser.add_argument(
        "--trained-role",
        default="assistant",
        help="the role whose texts lie under the mask",
    )

    encode_parser = add_command("encode", "give each document's byte-level BPE ids")
    encode_parser.add_argument("--ranks", required=True, help="a .tiktoken file")

    store_parser = add_command(
        "store", "write all documents as one entropy-coded stream of token ids"
    )
    store_parser.add_argument(
        "--tokenizer", required=True, help="a .json file of the tokenizers library"
    )
    store_parser.add_argument(
        "--end-id", type=int, required=True, help="the id that ends each document"
    )
    return parser


def _load_or_train_span_model(
    spark: SparkSession, model_path: str | None, annotated_path: str | None
) -> SpanModel:
    if model_path and files.exists(spark, model_path):
        return SpanModel.load(spark, model_path)
    model = (
        SpanModel.fit(spark.read.parquet(annotated_path))
        if annotated_path
        else train_default_model(spark)
    )
    if model_path:
        model.save(spark, model_path)
    return model


def _apply_command(df: DataFrame, args: argparse.Namespace) -> DataFrame:
    read_parquet = df.sparkSession.read.parquet
    match args.command:
        case "extract":
            return extract_main_text(df).withColumnRenamed("page_id", "doc_id")
        case "judge-hosts":
            return apply_rules(df, args.host)
        case "keep-good":
            return filter_by_quality(df, read_parquet(args.labels), args.threshold)
        case "drop-copies":
            return drop_near_duplicates(df, JaccardThreshold(args.words, args.percent))
        case "cut-repeats":
            return remove_duplicate_substrings(df, args.min_words)
        case "cut-bytes":
            deduplicated = remove_duplicate_bytes(df, args.min_bytes)
            return deduplicated.selectExpr(
                "* EXCEPT (kept)", "make_valid_utf8(string(kept)) AS text"
            )
        case "collapse-loops":
            return collapse_runs(df, args.min_words)
        case "group-spellings":
            vocabulary = count_words(
                extract_words(df, args.letters), args.min_length, args.min_count
            )
            return group_variants(vocabulary, args.ratio)
        case "decontaminate":
            return drop_contaminated(
                df,
                read_parquet(args.benchmark),
                MatchTolerance(args.window, max_edits=args.max_edits),
            )
        case "redact":
            return redact(
                df,
                _load_or_train_span_model(df.sparkSession, args.model, args.annotated),
            )
        case "format-chats":
            return render_parts(reconstruct_messages(df), args.trained_role)
        case "encode":
            return bpe.encode(df, bpe.read_ranks(args.ranks))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    df = (SparkSession.getActiveSession() or build_session()).read.parquet(args.input)
    if args.command == "store":
        write_token_store(df, args.output, args.tokenizer, args.end_id)
    else:
        _apply_command(df, args).write.parquet(args.output)
