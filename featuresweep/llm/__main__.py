"""Run one corpus operator on a directory of Parquet tables: ``python -m featuresweep.llm NAME DATA_DIR``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from featuresweep.llm import queries
from featuresweep.session import build_session

QUERIES = (
    queries.token_counts,
    queries.source_mix,
    queries.deduplicated_lines,
    queries.benchmark_leaks,
    queries.toxicity_scores,
    queries.personal_data,
    queries.chat_texts,
    queries.near_duplicate_groups,
    queries.quality_verdicts,
    queries.shard_places,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and show or save its result."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="featuresweep.llm", description="Corpus operators on Spark."
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir", help="folder of <table>.parquet")
    parser.add_argument(
        "--save", help="new folder to write the result to, instead of showing it"
    )
    parser.add_argument(
        "--cache", help="for token_counts: the folder of counts that runs share"
    )
    arguments = parser.parse_args(argv)

    queries_by_name["token_counts"] = partial(
        queries.token_counts, cache=arguments.cache
    )
    result_df = queries_by_name[arguments.name](build_session(), arguments.data_dir)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
