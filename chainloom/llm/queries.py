"""Queries that run each operator with default settings on a dataset's full `documents` table.

Reports contain digests instead of texts and token ids, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.llm.bpe import BytePairCodec
from chainloom.llm.documents import doc_id, read_table
from chainloom.llm.exact_dedup import (
    DigestIndex,
    find_exact_duplicates,
    collapse_whitespace,
)
from chainloom.llm.license_templates import FAMILY_NAMES
from chainloom.llm.licenses import scan_licenses
from chainloom.llm.packing import pack_documents
from chainloom.llm.quality_rules import BASE_POLICY, QualityLedger
from chainloom.llm.simhash import find_near_duplicates
from chainloom.llm.substring_dedup import remove_repeated_passages
from chainloom.llm.token_files import read_token_files, write_token_files
from chainloom.llm.tokenizer import vocabulary_file
from chainloom.llm.toxicity import ToxicityModel
from chainloom.operators.scratch import new_folder
from chainloom.sources.inputs import Data
from chainloom.sources.warehouse import Warehouse

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
# End-of-document token ids for token files and packed sequences.
FILE_END_ID, SEQUENCE_END_ID = 2, 0
TOXICITY_THRESHOLD = 0.5


def near_duplicate_groups(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def exact_duplicate_groups(
    spark: SparkSession, data: Data, warehouse: Warehouse | None = None
) -> DataFrame:
    """Group exact duplicates using the digest index in `warehouse`, or a new scratch index."""
    index = DigestIndex(warehouse or Warehouse.scratch(spark))
    return find_exact_duplicates(read_table(spark, data, "documents"), index).drop(
        "text_key"
    )


def license_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report where each document mentions a main license family, and all its license labels."""
    base_matches = F.filter("matches", lambda match: match.template < len(FAMILY_NAMES))
    scanned = scan_licenses(read_table(spark, data, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _create_ledger(spark: SparkSession, data: Data) -> QualityLedger:
    return QualityLedger.record(
        read_table(spark, data, "documents"), new_folder(spark, "ledger")
    )


def quality_verdicts(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's main metrics and its results under the base and standard policies."""
    base_failed = ~BASE_POLICY.keeps(F.col("failures"))
    metrics = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    results = (
        base_failed.alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
        "policy_version",
    )
    return _create_ledger(spark, data).verdicts().select("doc_id", *metrics, *results)


def quality_rule_ablation(spark: SparkSession, data: Data) -> DataFrame:
    """For each quality rule, count the documents and words recovered by disabling it."""
    return _create_ledger(spark, data).ablation()


def repeated_passage_report(spark: SparkSession, data: Data) -> DataFrame:
    """Report the number of duplicate words removed per document and a digest of the rest."""
    cleaned = remove_repeated_passages(read_table(spark, data, "documents"))
    kept_text = F.col("kept")
    n_spaces = F.octet_length(kept_text) - F.octet_length(
        F.replace(kept_text, F.lit(" "))
    )
    n_kept = F.when(kept_text == "", 0).otherwise(n_spaces + 1)
    normalized_text = F.trim(collapse_whitespace(F.coalesce("kept_text", F.lit(""))))
    return cleaned.withColumn("kept", normalized_text).select(
        "document.doc_id",
        (F.col("n_removed") + n_kept).alias("n_words"),
        "n_removed",
        F.sha2(kept_text, 256).alias("kept_sha256"),
    )


def token_file_contents(spark: SparkSession, data: Data) -> DataFrame:
    """Write the corpus to token files, then read them back and summarize each document."""
    output_dir = new_folder(spark, "tokens")
    docs = read_table(spark, data, "documents")
    write_token_files(docs, output_dir, vocabulary_file(TOKENIZER), FILE_END_ID)
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(spark: SparkSession, data: Data) -> DataFrame:
    """Return digests of each document's BPE token ids and of the bytes they decode to."""
    codec = BytePairCodec(spark, vocabulary_file(MULTILINGUAL_RANKS))
    return codec.encode(read_table(spark, data, "documents")).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read_table(spark, data, "documents")
    pieces = pack_documents(docs, vocabulary_file(TOKENIZER), SEQUENCE_END_ID)
    piece_cols = "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32")
    return pieces.select(*piece_cols, "doc_tokens", "sequence_id", "offset", "score")


def held_out() -> Column:
    """Return a predicate for the 20% of document ids whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(doc_id().cast("string")) % 5 == 0, F.lit(False))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data: Data
) -> ToxicityModel:
    """Train a model on `docs` using the dataset's labels, excluding the held-out split."""
    return ToxicityModel.fit(docs, read_table(spark, data, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data, "documents")
    score = train_toxicity_model(spark, docs, data).score("text")
    scored = docs.select(doc_id(), held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )
