"""Train a text classifier on company descriptions to predict the sectors missing from the provider's data."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlehouse.functions.json_text import evaluate_once, get_typed_value
from candlehouse.models.artifacts import write_metrics, save_and_reload
from candlehouse.operators.dedupe import first_per_key
from candlehouse.plans.screening import is_readable, screen_overviews
from candlehouse.runtime import checkpoint

_NUM_HASH_FEATURES = 2**15
# Additive smoothing per hash bucket. With this many buckets, the default of 1 would dominate small sectors' counts.
_SMOOTHING = 0.01


def predict_sectors(overviews: DataFrame, output_dir: str) -> DataFrame:
    """Assign a `predicted_sector` to each company with a description, using bag-of-words naive Bayes.

    `usage` marks each company as 'train', 'test' or 'unlabelled'. The train/test split is based on a hash of the
    symbol, so it stays stable as the data grows.
    """
    companies = checkpoint(_build_examples(overviews))
    train_df = companies.filter("usage = 'train'")
    label_indexer = StringIndexer(inputCol="sector", outputCol="label").fit(train_df)
    sectors_by_size = list(label_indexer.labels)
    if sectors_by_size:
        scored = save_and_reload(
            _fit_classifier(label_indexer.transform(train_df), sectors_by_size),
            output_dir,
        ).transform(companies)
    else:
        scored = companies.withColumn("predicted_sector", F.lit(None).cast("string"))
    accuracy = scored.filter("usage = 'test'").agg(
        F.lit("accuracy").alias("metric"),
        F.expr("avg(double(predicted_sector = sector)) AS model"),
        F.avg(F.col("sector").isin(sectors_by_size[:1]).cast("double")).alias(
            "baseline"
        ),
        F.count("*").alias("examples"),
    )
    write_metrics(accuracy, output_dir)
    return scored.select("symbol", "sector", "usage", "predicted_sector")


def _build_examples(overviews: DataFrame) -> DataFrame:
    description_variant = evaluate_once(
        F.from_json("raw_json", "Description variant")["Description"]
    )
    parsed = (
        screen_overviews(overviews)
        .filter(is_readable())
        .withColumn("member", description_variant)
    )
    description = get_typed_value(F.col("member"), "string").alias("description")
    descriptions = parsed.select("symbol", "response_id", "sector", description).filter(
        "description != ''"
    )
    deduplicated = first_per_key(descriptions, ["symbol"], ["response_id"])
    split_sql = """CASE WHEN sector IS NULL THEN 'unlabelled'
                    WHEN left(sha2(symbol, 256), 1) IN ('0', '1', '2') THEN 'test'
                    ELSE 'train' END"""
    normalised = deduplicated.withColumn(
        "sector", F.expr("nullif(nullif(upper(trim(sector)), ''), 'NONE')")
    )
    return normalised.withColumn("usage", F.expr(split_sql))


def _fit_classifier(train_df: DataFrame, sectors: list[str]) -> PipelineModel:
    stages = [
        RegexTokenizer(
            inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}]+"
        ),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=_NUM_HASH_FEATURES
        ),
        NaiveBayes(smoothing=_SMOOTHING),
        IndexToString(
            inputCol="prediction", outputCol="predicted_sector", labels=sectors
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)
