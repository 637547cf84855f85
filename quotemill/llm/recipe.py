"""Configuration and models shared by the predefined queries and the corpus pipeline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.compression_quality import QualityModel, train_quality_model
from quotemill.llm.frames import read_corpus_table
from quotemill.llm.mixing import Mix, round_robin_weights, mix_sources
from quotemill.llm.tokenizing import Vocabulary
from quotemill.llm.toxicity import ToxicityModel, train_toxicity_model
from quotemill.llm.url_filter import ALLOW, BLOCK, UrlRule


@dataclass(frozen=True)
class ClassificationTask:
    """A classifier's column in the ``labels`` table, held-out fold and decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def is_held_out(self) -> Column:
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_out_fold
        )

    def is_predicted(self) -> Column:
        return F.col("score") >= self.threshold

    def training_data(
        self, spark: SparkSession, data_dir: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return all documents, and the labels outside the held-out fold."""
        labels = read_corpus_table(spark, data_dir, "labels").where(~self.is_held_out())
        documents = read_corpus_table(spark, data_dir, "documents")
        return documents, labels.select("doc_id", F.col(self.label).alias("label"))


QUALITY = ClassificationTask("quality", folds=5, held_out_fold=0, threshold=0.3)
TOXICITY = ClassificationTask("toxic", folds=3, held_out_fold=1, threshold=0.7)
VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=0, drops_white_space=True)
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return train_quality_model(*QUALITY.training_data(spark, data_dir))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_toxicity_model(*TOXICITY.training_data(spark, data_dir))


def build_source_mix(docs: DataFrame) -> Mix:
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))
