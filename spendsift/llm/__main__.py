"""Command-line entry point for the corpus jobs: ``python -m spendsift.llm JOB DATA_DIR``."""

from spendsift.cli import main
from spendsift.llm import reports

JOBS = (
    reports.language_predictions,
    reports.near_duplicate_groups,
    reports.contamination_report,
    reports.secret_findings,
    reports.quality_scores,
    reports.toxicity_scores,
    reports.language_model_scores,
    reports.nearest_embeddings,
    reports.token_round_trip,
)

if __name__ == "__main__":
    main(jobs=JOBS)
