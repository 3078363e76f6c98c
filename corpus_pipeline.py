"""Pipeline that turns raw documents into a mixed, tokenized training corpus.

Each stage consumes the output of the previous one. All stages but the last preserve the schema,
so they can be skipped or inspected independently.

In every stage, null text is treated as having no words, null ids sort last, extra columns pass
through regardless of name or type, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import quality
from spokewise.llm.line_dedup import remove_repeated_lines
from spokewise.llm.mixing import mix_sources
from spokewise.llm.queries import LINE_EDITS, MIX, PIECE_MODEL, SIMHASH, read_documents
from spokewise.llm.sentence_pieces import encode_pieces
from spokewise.llm.simhash import find_near_duplicates
from spokewise.llm.vocabularies import resolve_tokenizer_path
from spokewise.scaling.scratch import releasing_shuffles
from spokewise.session import build_session
from spokewise.sources.files import join_path, compute_listing_digest
from spokewise.sources.outputs import (
    get_current_outputs,
    find_outputs,
    resolve_output_dir,
    publishing,
)
from spokewise.sources.tables import locate_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and blank ones.

    Each row is evaluated on its own text, so duplicate rows are either all kept or all dropped.
    """
    return quality.assess_quality(docs).kept_documents()


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and recompute ``n_chars``.

    A duplicate document loses all its lines. The resulting empty texts later form a single
    near-duplicate group, whose remaining row has no words and is never sampled. Rows with the same
    id and text keep the same lines. Null text stays null and has a null count.
    """
    deduplicated_df = remove_repeated_lines(docs, LINE_EDITS, count_as=None)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each group of SimHash near duplicates.

    Ties are broken by text hash. Duplicate rows are grouped together, as are all blank texts.
    """
    return find_near_duplicates(docs, **SIMHASH).kept_documents()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources according to their target weights. A document sampled twice appears twice.

    Null is treated as a regular source. Duplicate rows count once, and blank texts are not sampled.
    """
    return mix_sources(docs, **MIX).documents()


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether they decode to the original.

    Every row is encoded, and null text produces no ids. Input columns named ids, n_tokens,
    round_trip or decoded are overwritten or dropped.
    """
    encoded_df = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), decode_again=True
    )
    check_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trip": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    return encoded_df.withColumns(check_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_to_weights),
    ("sentencepiece", encode_documents),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    *,
    resume: bool = False,
) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``. Each publishes ``documents`` to its own directory.

    Each stage reads the previous stage's persisted output, so executor loss never recomputes
    earlier stages. With ``resume``, stages that already completed on the same input files are
    skipped. Parameter changes are not detected, so run without ``resume`` after changing any.
    """
    output_root = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_documents(spark, sf_dir)
    input_version = compute_listing_digest(
        spark, [locate_table(spark, sf_dir, "documents")]
    )
    for name, stage in STAGES:
        stage_dir = join_path(output_root, name)
        outputs = find_outputs(spark, stage_dir) if resume else None
        if outputs is None or outputs.details["basis"] != input_version:
            with publishing(
                spark, stage_dir, basis=input_version
            ) as outputs, releasing_shuffles(spark):
                outputs.write_parquet("documents", stage(spark, docs, sf_dir))
        docs = outputs.read("documents")
        input_version = outputs.folder.address()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("input", help="the folder of documents.parquet")
    parser.add_argument("output", help="where to publish the result of every stage")
    parser.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    options = parser.parse_args()
    spark = build_session()
    run(spark, options.input, options.output, resume=options.resume)
    for name, _ in STAGES:
        outputs = get_current_outputs(spark, join_path(options.output, name))
        print(
            f"{name}: {outputs.read('documents').count():,} rows in {outputs.path('documents')}"
        )


if __name__ == "__main__":
    main()
