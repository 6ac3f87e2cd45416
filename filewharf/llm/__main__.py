"""Run a corpus job from the command line."""

from filewharf.cli import main
from filewharf.llm import queries

JOBS = [
    queries.judge_document_quality,
    queries.group_similar_documents,
    queries.find_benchmark_leaks,
    queries.scan_licenses,
    queries.count_document_tokens,
    queries.shard_documents,
    queries.pack_documents,
    queries.export_token_records,
    queries.archive_pages,
    queries.format_chats,
    queries.scan_secrets,
    queries.audit_filter_orders,
    queries.audit_source_divergence,
]

if __name__ == "__main__":
    main(jobs=JOBS)
