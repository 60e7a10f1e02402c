"""Remove toxic, near-duplicate and benchmark-contaminated documents, then pack the rest into training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder with the `labels` and `benchmark` tables. Its
result is written as Parquet under `spark.checkpoint.dir` and read back as the next stage's `docs`.

When run as a script, the pipeline writes one row of token ids per training sequence.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from candlehouse.llm.decontamination import drop_contaminated
from candlehouse.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from candlehouse.llm.queries import fit_toxicity, read_corpus_table
from candlehouse.llm.scratch import materialize
from candlehouse.llm.simhash import drop_near_duplicates
from candlehouse.llm.subwords import SubwordEncoder
from candlehouse.llm.toxicity import drop_toxic
from candlehouse.runtime import build_session, ensure_parallelism


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier from the confirmed toxic documents, and drop every document it flags."""
    docs = ensure_parallelism(docs)
    return drop_toxic(docs, fit_toxicity(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4096-token sequence."""
    return pack_chunks(chunk_documents(docs, SubwordEncoder()))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`, and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the sequences")
    options = parser.parse_args()
    assemble_sequences(run(build_session(), options.tables)).write.parquet(
        options.output
    )
