"""``python -m cadre.llm``: run one text operator over a folder of input tables."""

import argparse
from collections.abc import Sequence

from cadre.llm import queries
from cadre.session import create_session
from cadre.sources.tables import write_table

_QUERIES = (
    queries.url_verdicts,
    queries.quality_rules,
    queries.quality_resampling,
    queries.cross_entropy_scores,
    queries.near_duplicates,
    queries.substring_dedup,
    queries.document_fingerprints,
    queries.source_mix,
    queries.token_counts,
    queries.bpe_round_trip,
    queries.shard_assignment,
    queries.source_divergence,
    queries.hard_negatives,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Write the selected query's result to a table of the same name in the output folder."""
    query_map = {query.__name__: query for query in _QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m cadre.llm",
        description="\n".join(
            f"{name}\n    {query.__doc__}" for name, query in query_map.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=query_map, metavar="query", help="one of those above"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder of Parquet input tables"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets the result's table"
    )
    args = parser.parse_args(argv)
    result = query_map[args.query](create_session(f"cadre-{args.query}"), args.data_dir)
    write_table(result, args.output, args.query)


if __name__ == "__main__":
    main()
