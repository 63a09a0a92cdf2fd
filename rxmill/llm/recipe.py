"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.llm.mixing import DomainModel, train_domain_model
from rxmill.llm.shingles import Similarity
from rxmill.llm.tables import sample_labelled_documents
from rxmill.llm.url_filter import UrlRule

NEAR_DUPLICATE_SIMILARITY = Similarity(words=4, percent=85)
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}
MAX_LANGUAGE_EXAMPLES = 20_000
NUM_SHARDS = 24

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def train_language_classifier(
    documents: DataFrame, labels: DataFrame, max_examples: int = MAX_LANGUAGE_EXAMPLES
) -> DomainModel:
    """Train a ``lang`` classifier on up to ``max_examples`` documents labelled high quality."""
    examples = sample_labelled_documents(
        documents, labels.filter("quality = 1"), max_examples
    )
    training_data = examples.select("text", F.col("lang").alias("domain"))
    return train_domain_model(training_data, list(LANGUAGE_WEIGHTS))
