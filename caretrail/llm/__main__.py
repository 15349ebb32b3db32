"""Command-line entry point for the corpus jobs: ``python -m caretrail.llm JOB --data-dir FOLDER``."""

from caretrail.cli import main
from caretrail.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.filter_urls,
        jobs.identify_languages,
        jobs.judge_quality,
        jobs.find_personal_data,
        jobs.dedup_lines,
        jobs.near_duplicates,
        jobs.decontaminate,
        jobs.score_documents,
        jobs.store_tokens,
        jobs.pack_documents,
        jobs.write_sequences,
        jobs.compress_vectors,
        jobs.cluster_vectors,
        jobs.store_vector_codes,
        jobs.restore_vectors,
        jobs.store_clusters,
        jobs.archive_pages,
        jobs.index_crawl,
        jobs.fetch_domain,
    )
}

if __name__ == "__main__":
    main(jobs=JOBS, program="caretrail.llm")
