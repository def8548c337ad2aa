"""Build a training mix from raw documents: filter, deduplicate, decontaminate, redact and resample by source.

Each stage takes the previous stage's output and the directory containing the ``labels`` and ``benchmark`` tables.
All columns pass through regardless of name, except that the last stage sets ``copy_no`` and ``mix_source``.
Empty input produces empty output.

    python corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER --weights '{"web": 3, "books": 1}'
"""

import argparse
import json
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from storetally import SPARK_SETTINGS
from storetally.llm.decontamination import drop_contaminated
from storetally.llm.mixing import (
    WEIGHT_CYCLE,
    Weights,
    apply_mix,
    plan_mix,
    cycle_weights,
)
from storetally.llm.near_duplicates import drop_near_duplicates
from storetally.llm.quality import drop_rejected
from storetally.llm.secret_scan import bootstrap_secret_model, redact_secrets
from storetally.storage import create_scratch_dir

DEFAULT_WEIGHTS = cycle_weights(*WEIGHT_CYCLE)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty and rule- or forest-rejected texts. Long texts and duplicate rows may be kept."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_rejected(docs, labels)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id per near-duplicate cluster.

    All null and empty texts form one cluster. Long texts are compared without truncation.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that quote the benchmark anywhere in their text. Null and empty texts and duplicate rows are kept."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return drop_contaminated(docs, benchmark)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets anywhere in the text without dropping rows. Null, empty and clean texts are unchanged."""
    return redact_secrets(docs, bootstrap_secret_model(docs))


def mix_to_weights(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Downsample or upsample documents to match the source weights, treating null as its own source.

    Texts without words are dropped, long texts are never truncated, and duplicate rows count as one document.
    Ties are broken with a fixed seed.
    """
    return apply_mix(docs, plan_mix(docs, weights))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", remove_benchmark_leaks),
    ("secret_scan", remove_secrets),
    ("source_mix", mix_to_weights),
]


def run(
    spark: SparkSession, sf_dir: str, steps: Iterable[tuple[str, Callable]] = STAGES
) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in steps:
        path = f"{create_scratch_dir(spark, name)}/documents"
        stage_output = stage(spark, docs, sf_dir)
        stage_output.write.parquet(path)
        docs = spark.read.schema(stage_output.schema).parquet(path)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mix, as Parquet")
    parser.add_argument(
        "--weights",
        type=json.loads,
        default=DEFAULT_WEIGHTS,
        help="JSON of source: weight",
    )
    args = parser.parse_args()

    spark = (
        SparkSession.builder.appName("corpus_pipeline")
        .config(map=SPARK_SETTINGS)
        .getOrCreate()
    )
    steps = dict(STAGES, source_mix=partial(mix_to_weights, weights=args.weights))
    run(spark, args.input, steps.items()).write.parquet(args.output)


if __name__ == "__main__":
    main()
