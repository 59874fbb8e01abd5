"""One command per operator. Each reads a folder of tables and writes a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chainloom.llm import queries
from chainloom.llm.bpe import BytePairCodec
from chainloom.llm.chat import ChatFormat
from chainloom.llm.documents import keep_documents, read_table
from chainloom.llm.exact_dedup import DigestIndex, find_exact_duplicates
from chainloom.llm.licenses import scan_licenses
from chainloom.llm.packing import assemble_sequences, pack_documents
from chainloom.llm.quality_rules import POLICIES, STANDARD_POLICY, QualityLedger
from chainloom.llm.simhash import find_near_duplicates
from chainloom.llm.substring_dedup import remove_repeated_passages, apply_cleaned_text
from chainloom.llm.token_files import write_token_files
from chainloom.llm.tokenizer import vocabulary_file
from chainloom.operators.scratch import scratch_scope
from chainloom.session import open_session
from chainloom.sources import files
from chainloom.sources.warehouse import Warehouse


def _read_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.data, "documents")


def near_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    docs = _read_documents(spark, args)
    groups = find_near_duplicates(docs, args.shingle_words, args.max_bits)
    return keep_documents(docs, groups.where("kept"))


def exact_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents whose text is new to an index, and add them to it."""
    docs = _read_documents(spark, args)
    index = DigestIndex(Warehouse(spark, args.warehouse))
    return keep_documents(docs, find_exact_duplicates(docs, index).where("kept"))


def licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the licence statements of each document."""
    return scan_licenses(_read_documents(spark, args))


def quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that a policy accepts, by their ledger. A missing one is recorded."""
    docs = _read_documents(spark, args)
    if not files.exists(spark, args.ledger):
        QualityLedger.record(docs, args.ledger)
    verdicts = QualityLedger(spark, args.ledger).verdicts(POLICIES[args.policy])
    return keep_documents(docs, verdicts.where("kept"))


def substring_dedup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut out the passages that occur earlier in the corpus."""
    return apply_cleaned_text(
        remove_repeated_passages(_read_documents(spark, args), args.min_words)
    )


def token_files(spark: SparkSession, args: Namespace) -> None:
    """Write the ids of all documents as compressed token files."""
    tokenizer_file = vocabulary_file(args.vocabulary)
    write_token_files(
        _read_documents(spark, args), args.output, tokenizer_file, args.end_id
    )


def bpe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Encode the documents by a file of merge ranks."""
    return BytePairCodec(spark, vocabulary_file(args.vocabulary)).encode(
        _read_documents(spark, args)
    )


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack related documents into sequences, padded with the end id."""
    tokenizer_file = vocabulary_file(args.vocabulary)
    pieces = pack_documents(
        _read_documents(spark, args), tokenizer_file, args.end_id, args.window
    )
    return assemble_sequences(pieces, args.end_id, args.window)


def toxicity(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep the documents that a model of the table `labels` scores below a threshold."""
    docs = _read_documents(spark, args)
    return docs.where(
        queries.train_toxicity_model(spark, docs, args.data).score("text")
        < args.threshold
    )


def chat(spark: SparkSession, args: Namespace) -> DataFrame:
    """Format the table `conversations` as ids with loss masks."""
    turns = read_table(spark, args.data, "conversations")
    return ChatFormat(spark, vocabulary_file(args.vocabulary)).encode(turns)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chainloom.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(action: Callable, *folders: str, **defaults: object) -> None:
        name = action.__name__.replace("_", "-")
        options = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        options.set_defaults(action=action)
        for folder in ("data", "output", *folders):
            options.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        for option, default in defaults.items():
            details = dict(
                type=type(default), default=default, help="default: %(default)s"
            )
            options.add_argument(f"--{option.replace('_', '-')}", **details)

    command(near_dedup, shingle_words=3, max_bits=2)
    command(exact_dedup, "warehouse")
    command(licenses)
    command(quality, "ledger", policy=STANDARD_POLICY.version)
    command(substring_dedup, min_words=20)
    command(token_files, vocabulary=queries.TOKENIZER, end_id=queries.FILE_END_ID)
    command(bpe, vocabulary=queries.MULTILINGUAL_RANKS)
    command(
        pack, vocabulary=queries.TOKENIZER, end_id=queries.SEQUENCE_END_ID, window=1024
    )
    command(toxicity, threshold=queries.TOXICITY_THRESHOLD)
    command(chat, vocabulary=queries.TOKENIZER)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and remove its intermediate tables."""
    args = _build_parser().parse_args(argv)
    spark = open_session(f"chainloom.llm {args.command}", {})
    with scratch_scope():
        if (rows := args.action(spark, args)) is not None:
            rows.write.parquet(args.output)
