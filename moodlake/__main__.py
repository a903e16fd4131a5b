"""Command-line runner: ``python -m moodlake JOB TABLES_DIR OUTPUT_DIR``.

Runs one batch job over a folder of input tables and writes its result as
Parquet.  ``python -m moodlake --list`` prints the job names.

A stream is started in the same way: ``python -m moodlake publish_tracked
TABLES_DIR COLLECTIONS_DIR --project demo``.  It writes the collections below
COLLECTIONS_DIR, goes on where it stopped when it is started again, and reads
Kafka in place of the messages table with ``--brokers``.
"""

from __future__ import annotations

import argparse
import sys

from moodlake.plans import documents, lexicon, live, merged, scored, store, topics, tracking, uploads
from moodlake.plans.common import Inputs
from moodlake.streaming import live as live_streams
from moodlake.streaming.jobs import JOBS as STREAMS
from moodlake.streaming.jobs import Workspace, run_jobs

JOBS = {
    "english_document_emotions": documents.english_document_emotions,
    "classify_messages": scored.classify_messages,
    "emotion_record": scored.emotion_record,
    "zero_fill": scored.zero_fill,
    "tokenize": scored.tokenize,
    "remove_stop_words": scored.remove_stop_words_job,
    "stem_corpus": scored.stem_corpus,
    "lemmatize_corpus": scored.lemmatize_corpus,
    "normalize_text": scored.normalize_text,
    "lexicon_lookup": scored.lexicon_lookup,
    "author_emotion_totals": scored.author_emotion_totals,
    "hashtag_emotions": scored.hashtag_emotions,
    "language_emotion_totals": scored.language_emotion_totals,
    "hourly_project_emotions": scored.hourly_project_emotions,
    "approx_score_quantiles": scored.approx_score_quantiles,
    "heavy_hitter_words": scored.heavy_hitter_words,
    "top_emotion_words": scored.top_emotion_words,
    "unmatched_vocabulary": scored.unmatched_vocabulary,
    "lexicon_coverage_by_project": scored.lexicon_coverage_by_project,
    "decode_payload": live.decode_payload,
    "json_to_map": live.json_to_map,
    "extract_id_text": live.extract_id_text,
    "require_id": live.require_id,
    "message_rejects": live.message_rejects,
    "latest_per_id": live.latest_per_id,
    "redelivery_report": live.redelivery_report,
    "late_message_report": live.late_message_report,
    "approx_distinct_authors": live.approx_distinct_authors,
    "json_schema_infer": live.json_schema_infer,
    "store_scan": store.store_scan,
    "tag_source": store.tag_source,
    "language_filter": store.language_filter,
    "union_online_offline": store.union_online_offline,
    "backfill_emotions": store.backfill_emotions,
    "split_matched": store.split_matched,
    "project_track_terms": tracking.project_track_terms,
    "track_filter": tracking.track_filter,
    "track_term_hits": tracking.track_term_hits,
    "launch_project_jobs": tracking.launch_project_jobs,
    "project_routing": tracking.project_routing,
    "message_publish": live_streams.message_publish,
    "merged_emotion_table": merged.merged_emotion_table,
    "reconcile_raw_and_scores": merged.reconcile_raw_and_scores,
    "lexicon_clean": lexicon.lexicon_clean,
    "lexicon_pivot": lexicon.lexicon_pivot,
    "lexicon_repeated_pairs": lexicon.lexicon_repeated_pairs,
    "csv_scan_strings": uploads.csv_scan_strings,
    "csv_scan_inferred": uploads.csv_scan_inferred,
    "csv_scan_drop_index": uploads.csv_scan_drop_index,
    "csv_schema_drift": uploads.csv_schema_drift,
    "field_mapping": uploads.field_mapping,
    "head_rows": uploads.head_rows,
    "emotion_scores": uploads.emotion_scores,
    "insert_if_absent": uploads.insert_if_absent,
    "bulk_insert_rejects": uploads.bulk_insert_rejects,
    "load_raw_batch": uploads.load_raw_batch,
    "load_topic_batch": uploads.load_topic_batch,
    "topic_emotion_join": uploads.topic_emotion_join,
    "topic_model_posts": topics.topic_model_posts,
} | STREAMS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to, as Parquet")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--project", action="append", help="run a stream for this project only; may be repeated")
    parser.add_argument("--brokers", help="Kafka servers that a stream reads messages from")
    parser.add_argument("--master", default=None, help="Spark master; the deployment's by default")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if not (args.job and args.tables and args.output) or args.job not in JOBS:
        parser.print_usage(sys.stderr)
        return 2
    from moodlake.session import build_session

    spark = build_session(args.master, app=f"moodlake-{args.job}")
    if args.job in STREAMS:
        work = Workspace(Inputs(spark, args.tables), args.output, args.brokers)
        run_jobs(work, {args.job: sorted(args.project) if args.project else None})
        for project, _, error in work.failures:
            print(f"{project}: {error}", file=sys.stderr)
        return 1 if work.failures else 0
    JOBS[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
