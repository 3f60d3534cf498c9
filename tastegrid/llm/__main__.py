"""Apply a corpus operator to a directory of standard tables and write the result as Parquet."""

import argparse
import logging

from tastegrid.llm import queries
from tastegrid.session import build_session

JOBS = {
    "language-id": queries.identify_languages,
    "lm-scores": queries.score_documents,
    "near-duplicates": queries.group_near_duplicates,
    "line-dedup": queries.deduplicate_lines,
    "exact-neighbours": queries.exact_neighbours,
    "approximate-neighbours": queries.approximate_neighbours,
    "bpe-digests": queries.encode_and_decode,
    "extract-pages": queries.extract_pages,
    "mix": queries.mix_sources,
}


def main() -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tastegrid.llm", description=__doc__
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, embeddings.parquet or pages.parquet",
    )
    parser.add_argument("out", help="path of the result, which must not exist yet")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tastegrid").setLevel(logging.INFO)
    JOBS[args.job](build_session(), args.data_dir).write.parquet(
        args.out, compression="zstd"
    )


if __name__ == "__main__":
    main()
