"""Corpus operators exposed as `(spark, data_dir)` queries over the full `<table>.parquet` files in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlehouse.llm.decontamination import contamination_report
from candlehouse.llm.language_model import score_documents
from candlehouse.llm.packing import chunk_documents, pack_chunks
from candlehouse.llm.simhash import simhash_groups
from candlehouse.llm.subwords import SubwordEncoder
from candlehouse.llm.token_files import read_token_files, write_token_files
from candlehouse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from candlehouse.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls
from candlehouse.runtime import new_run_folder, ensure_parallelism

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
# The id of <|endoftext|> in the default tokenizer. A language model needs an EOS token never found in ordinary text.
END_OF_TEXT_ID = 49407


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return simhash_groups(_read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and token id checksum."""
    return pack_chunks(
        _with_checksum(
            chunk_documents(_read_documents(spark, data_dir), SubwordEncoder())
        )
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files, read them back, and return each document's offset, length and checksum."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, SubwordEncoder()
    )
    return _with_checksum(read_token_files(spark, folder))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest match in `URL_RULES`, falling back to the character models."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage and, if so, which one."""
    return contamination_report(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on six of seven folds and score all documents with the self-attention and word-count models."""
    return score_documents(
        _read_documents(spark, data_dir),
        _assign_fold(7) != 2,
        SubwordEncoder(end_id=END_OF_TEXT_ID),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    documents = _read_documents(spark, data_dir)
    scores = score_toxicity(documents, fit_toxicity(spark, documents, data_dir))
    return scores.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def fit_toxicity(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on four of five folds of labeled documents, holding out the rest for evaluation."""
    is_train = _assign_fold(5) != 0
    return train_toxicity_model(
        documents.filter(is_train),
        read_corpus_table(spark, data_dir, "labels").filter(is_train),
    )


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a corpus table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold that other tools can reproduce: the CRC-32 of `doc_id` as a string, modulo `num_folds`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
