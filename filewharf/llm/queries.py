"""Jobs that run each operator on its full input table and return a result that can be validated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filewharf.llm import chat, filter_audit, records, secret_scan, warc
from filewharf.llm.decontamination import find_leaks
from filewharf.llm.divergence import SourceProfiles
from filewharf.llm.jaccard import JaccardJoin
from filewharf.llm.licenses import detect_licenses, summarise_licenses
from filewharf.llm.packing import explode_chunks, pack_sequences
from filewharf.llm.quality import evaluate_quality, learn_quality_rules
from filewharf.llm.sharding import shuffle_into_shards
from filewharf.llm.tables import read_corpus_table, select_texts
from filewharf.llm.token_counts import count_word_pieces, read_word_pieces
from filewharf.llm.tokenizing import tokenizer_path
from filewharf.operators.common import broadcast_if_small
from filewharf.session import new_scratch_folder
from filewharf.sources.output import Output


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, tables_dir, "benchmark"))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into training sequences of 4,096 tokens and return the location of each chunk."""
    tokenizer_file = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    return explode_chunks(pack_sequences(docs, tokenizer_file, end_id=2, capacity=4096))


def pack_documents(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences with little padding and return one row per chunk."""
    return packed_pieces(
        read_corpus_table(spark, tables_dir, "documents"), tokenizer_dir
    )


def archive_pages(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC archives with deduplicated payloads, then read the records back."""
    out_dir = out_dir or new_scratch_folder(spark, "warc")
    stream_archives = warc.write_archives(
        read_corpus_table(spark, tables_dir, "pages"), f"{out_dir}/streams"
    )
    seekable_archives = warc.normalise_archives(stream_archives, f"{out_dir}/seekable")
    archive = F.when(F.col("error").isNull(), F.col("archive")).otherwise(
        F.raise_error(F.col("error"))
    )
    digest = F.coalesce(
        F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)
    )
    return warc.fetch_records(
        warc.read_index(seekable_archives.select(archive.alias("archive")))
    ).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def judge_document_quality(
    spark: SparkSession, tables_dir: str, max_examples: int = 20_000
) -> DataFrame:
    """Learn quality rules from at most ``max_examples`` labels and return each document's statistics and filter result."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    rules = learn_quality_rules(
        docs, read_corpus_table(spark, tables_dir, "labels"), max_examples
    )
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluate_quality(docs, rules).select(
        "doc_id", *stat_columns, "base_failed", "kept", "rejected_by"
    )


def shard_documents(
    spark: SparkSession, tables_dir: str, n_shards: int = 8, seed: int = 0
) -> DataFrame:
    """Shuffle all documents into shards of equal row count and return each document's location, size and checksum."""
    docs = select_texts(read_corpus_table(spark, tables_dir, "documents"))
    return shuffle_into_shards(docs, n_shards, seed=seed).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with a confidence score."""
    return summarise_licenses(
        detect_licenses(read_corpus_table(spark, tables_dir, "documents"))
    )


def count_document_tokens(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy word-piece matching against a public 32,000-piece vocabulary."""
    vocabulary = read_word_pieces(tokenizer_path("piece_bpe_32k.model", tokenizer_dir))
    return count_word_pieces(
        read_corpus_table(spark, tables_dir, "documents"), vocabulary
    )


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents into connected components linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    return JaccardJoin(
        read_corpus_table(spark, tables_dir, "documents"), n_words=4, threshold=0.85
    ).components()


def export_token_records(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the token ids of all documents to indexed record files, then read the records back."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    manifest = records.write_token_records(
        docs, out_dir or new_scratch_folder(spark, "records"), tokenizer_file, end_id=0
    )
    stored_records = records.fetch_records(records.read_index(manifest))
    return stored_records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _format_text_turns(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    turns_with_parts = turns.select(
        "conv_id", "turn", "role", chat.text_parts("text").alias("parts")
    )
    return chat.format_conversations(turns_with_parts, tokenizer_file)


def format_chats(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format all conversations for fine-tuning, with their loss spans and token counts."""
    turns = read_corpus_table(spark, tables_dir, "conversations")
    return _format_text_turns(turns, tokenizer_path("byte_bpe_50k.json", tokenizer_dir))


def formatted_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format plain-text ``turns`` (conv_id, turn, role, text) and compute a digest of each conversation as read back."""
    tokenizer_file = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    split_ids = broadcast_if_small(chat.find_split_conversations(turns))
    join_condition = turns["conv_id"].eqNullSafe(split_ids["conv_id"])
    unsplit_df, split_df = (
        _format_text_turns(turns.join(split_ids, join_condition, how), tokenizer_file)
        for how in ("left_anti", "left_semi")
    )
    return chat.compute_conversation_digests(
        unsplit_df, tokenizer_file, gather=False
    ).union(chat.compute_conversation_digests(split_df, tokenizer_file))


def scan_secrets(
    spark: SparkSession, tables_dir: str, min_bits: float = 24.0
) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    findings = secret_scan.find_secrets(
        read_corpus_table(spark, tables_dir, "documents"), min_bits=min_bits
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(secret_scan.CREDENTIAL),
        F.array_max("spans.bits").alias("max_guess_bits"),
    )


def audit_filter_orders(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count removals, redundant matches and lost labelled documents per source for every ordering of five common filters."""
    filters = {
        "A": filter_audit.too_short(min_words=50),
        "B": filter_audit.too_repetitive(min_distinct_percent=65),
        "C": filter_audit.too_many_capitals(max_percent=5),
        "D": filter_audit.matches_pattern("[#$%&*|]"),
        "E": filter_audit.duplicate_text(),
    }
    docs, labels = (
        read_corpus_table(spark, tables_dir, name) for name in ("documents", "labels")
    )
    return (
        filter_audit.FilterAudit(docs, filters, labels, output=Output(spark, out_dir))
        .steps()
        .drop("filter")
    )


def audit_source_divergence(
    spark: SparkSession, tables_dir: str, min_docs: int = 30, top_terms: int = 50
) -> DataFrame:
    """For each language and source, rank the other sources by distance and list the most overrepresented terms."""
    profiles = SourceProfiles(
        read_corpus_table(spark, tables_dir, "documents"), min_docs
    )
    pairs = profiles.distances().selectExpr(
        "lang", "source", "'pair' AS part", "peer AS item", "distance AS value", "rank"
    )
    terms = profiles.distinctive_terms(top_terms).selectExpr(
        "lang", "source", "'term'", "term", "excess", "rank"
    )
    return pairs.union(terms)
