"""Run a corpus job from the command line: ``python -m medley.llm JOB DATA_DIR``."""

import sys

from medley.cli import main
from medley.llm import queries

JOBS = (
    queries.benchmark_leaks,
    queries.simhash_groups,
    queries.repeated_lines,
    queries.url_verdicts,
    queries.embedding_neighbours,
    queries.quality_scores,
    queries.packed_pieces,
    queries.shard_manifest,
    queries.document_languages,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
