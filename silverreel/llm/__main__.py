"""Command-line entry point for the corpus reports: ``python -m silverreel.llm``."""

from silverreel.cli import build_parser, main
from silverreel.llm import reports

JOBS = (
    reports.page_texts,
    reports.perplexity_verdicts,
    reports.rule_verdicts,
    reports.exact_duplicates,
    reports.near_duplicates,
    reports.repeated_passages,
    reports.secret_findings,
    reports.token_round_trip,
    reports.packed_pieces,
    reports.shard_manifest,
)

if __name__ == "__main__":
    main(
        parser=build_parser(
            {job.__name__: job for job in JOBS}, "python -m silverreel.llm"
        )
    )
