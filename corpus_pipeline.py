"""From raw documents to packed training sequences.

    python corpus_pipeline.py <folder with documents, labels and benchmark> <output folder>

See `saldo/llm/stages.py` for how each stage handles edge cases.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from saldo.llm import stages
from saldo.session import build_session
from saldo.sources.scratch import Scratch, released_scratch

STAGES = [
    ("quality", stages.filter_quality),
    ("near_duplicates", stages.deduplicate),
    ("decontamination", stages.remove_benchmark_leaks),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the output of the final stage.

    Each result is checkpointed to shared storage, so losing an executor recomputes at most one
    stage. The stage's input checkpoint and temporary data are deleted once its output is written.
    """
    docs = stages.read_documents(spark, sf_dir)
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = Scratch(spark)
        with released_scratch():
            docs = checkpoint.keep(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.remove()
        previous_checkpoint = checkpoint
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="holds documents.parquet, labels.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    with released_scratch():
        run(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
