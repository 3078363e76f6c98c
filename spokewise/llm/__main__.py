"""Command-line interface. See ``python -m spokewise.llm --help``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from spokewise.cli import BAD_INPUT
from spokewise.errors import InputError
from spokewise.llm import queries
from spokewise.session import build_session
from spokewise.sources.files import join_path
from spokewise.sources.outputs import publishing

_FILE_WRITING_QUERIES = (
    queries.stored_token_ids,
    queries.exact_duplicates,
    queries.archived_pages,
)
_QUERIES = {
    query.__name__: query
    for query in (
        queries.document_quality,
        queries.deduplicated_lines,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.source_mix,
        queries.document_shards,
        queries.sentence_piece_ids,
        *_FILE_WRITING_QUERIES,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one operator on its input table, publish the result as Parquet and print its path."""
    parser = argparse.ArgumentParser("spokewise.llm", description=main.__doc__)
    parser.add_argument("name", choices=_QUERIES)
    parser.add_argument(
        "--input", required=True, help="the folder of documents and pages"
    )
    parser.add_argument("--output", required=True)
    parser.add_argument(
        "--master", help="such as 'local[8]'; leave it out under spark-submit"
    )
    options = parser.parse_args(arguments)

    spark = build_session(options.master)
    query = _QUERIES[options.name]
    extra_args = (
        [join_path(options.output, "files")] if query in _FILE_WRITING_QUERIES else []
    )
    try:
        with publishing(spark, options.output) as outputs:
            outputs.write_parquet(
                options.name, query(spark, options.input, *extra_args)
            )
    except InputError as error:
        print(error, file=sys.stderr)
        return BAD_INPUT
    print(outputs.path(options.name))
    return 0


if __name__ == "__main__":
    sys.exit(main())
