"""Five-stage pipeline from raw documents to training sequences. Each stage is materialized before the next reads it.

A stage takes the session, the remaining documents, and the directory with the ``labels`` and ``benchmark`` tables. All
stages but the last preserve their input columns, whatever their names. No stage truncates long texts, and empty input
produces empty output.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelmill.errors import log, reported, enable_progress_logging
from panelmill.llm.decontamination import drop_contaminated
from panelmill.llm.kept_stages import CheckpointedStages
from panelmill.llm.near_duplicates import drop_near_duplicates
from panelmill.llm.packing import pack_by_powers_of_two, write_buckets
from panelmill.llm.reports import PACKING_VOCABULARY, load_encoder, training_labels
from panelmill.llm.suffix_dedup import remove_repeated_passages
from panelmill.llm.tasks import releasing_shuffles
from panelmill.llm.toxicity import drop_toxic, fit_toxicity
from panelmill.session import get_application_session
from panelmill.sources.lake import load
from panelmill.sources.scratch import interim_tables, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over the labelled examples.

    Scores depend only on the text, so duplicate rows get the same result. Null and empty texts are kept unless the
    labels imply that texts with no informative terms are likely toxic. If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group.

    Ties and duplicate rows are reduced to one row, and null ids sort last. Null and empty texts never match.
    """
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes, drop documents left empty, and recompute ``n_chars``.

    Ids are ignored, so duplicate rows count as repeats. Texts that were already null or empty are kept.
    """
    return remove_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full.

    Rows are checked independently. Null and empty texts are kept. If the benchmark is empty, all rows are kept.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences with power-of-two lengths, up to 4,096.

    Every row is packed, regardless of its id. A null or empty text produces only the end-of-document token.
    """
    return pack_by_powers_of_two(docs, load_encoder(PACKING_VOCABULARY))


STAGES = [
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    docs = load(spark, sf_dir, "documents")
    with interim_tables(spark) as store_interim, releasing_shuffles(spark):
        for name, stage in STAGES:
            with reported(name):
                store = materialize if stage is pack else store_interim
                docs = store(stage(spark, docs, sf_dir))
            log.info("%s gave %d rows", name, docs.count())
    return docs


def run_resumable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage in ``work_dir`` and skip stages that have already completed."""
    docs = load(spark, sf_dir, "documents")
    checkpoints = CheckpointedStages(
        spark,
        work_dir,
        [docs, load(spark, sf_dir, "labels"), load(spark, sf_dir, "benchmark")],
    )
    with releasing_shuffles(spark):
        for name, stage in STAGES:
            with reported(name):
                docs = checkpoints.advance(name, partial(stage, spark, docs, sf_dir))
            log.info("%s gave %d rows", name, docs.count())
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the sequences partitioned by length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="new location for the sequences"
    )
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's table, so that a stopped run can be resumed",
    )
    args = parser.parse_args(argv)
    enable_progress_logging()
    spark = get_application_session("corpus pipeline")
    write_buckets(
        (
            run_resumable(spark, args.tables, args.work)
            if args.work
            else run(spark, args.tables)
        ),
        args.output,
    )


if __name__ == "__main__":
    main()
