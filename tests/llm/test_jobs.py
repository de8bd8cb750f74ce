"""Tests for the built-in jobs on the sample corpus."""

import pytest

from meterloom.llm import jobs, jobs_sql
from meterloom.llm.inputs import read_corpus_table
from tests.compare import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "job",
    [
        jobs.nearest_vectors,
        jobs.repeated_passages,
        jobs.similar_document_groups,
        jobs.spelling_variants,
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job):
    expected = run_sql(getattr(jobs_sql, job.__name__.upper()), sample_dir)
    assert_same_rows(job(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "job, rule",
    [
        (jobs.secret_findings, "(n_secrets = 0) = (masked_text = text)"),
        (jobs.piece_ids, "round_trips AND n_tokens = size(ids)"),
        (jobs.packed_pieces, "start = 4096 * piece AND offset + length <= 4096"),
        (jobs.toxicity_grades, "severity BETWEEN 0 AND 3"),
        (jobs.quality_verdicts, "NOT (base_failed AND kept)"),
        (
            jobs.token_counts,
            "n_bytes = octet_length(text) AND over_limit = (n_tokens > 512)",
        ),
        (
            jobs.shard_slots,
            "size = octet_length(text) + 16 AND text_crc32 = crc32(text)",
        ),
        (jobs.shard_slots, "shard BETWEEN 0 AND 39 AND grown_shard IN (shard, 40)"),
    ],
)
def test_job_output_satisfies_rule_for_every_document(spark, sample_dir, job, rule):
    docs_df = read_corpus_table(spark, sample_dir, "documents")
    joined_df = docs_df.join(job(spark, sample_dir), "doc_id", "full")
    assert joined_df.filter(f"({rule}) IS NOT TRUE").isEmpty()
