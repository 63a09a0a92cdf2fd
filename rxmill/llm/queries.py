"""Named queries that each run one operator on a corpus folder with its production settings.

The folder contains the ``documents`` table and, as needed, ``pages``, ``benchmark`` and ``labels``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmill.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    mixing,
    personal_data,
    quality,
    recipe,
    secret_scan,
    sharding,
    spans,
    toxicity,
    url_filter,
)
from rxmill.llm.columns import text_or_empty
from rxmill.llm.tables import (
    sample_labelled_documents,
    read_documents,
    read_pages,
    read_table,
)
from rxmill.llm.words import count_words


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL, tokenized with a vocabulary built from the page text."""
    pages = read_pages(spark, folder)
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    urls = url_filter.tokenize_urls_by_counts(
        pages.select("page_id", "url"), count_words(page_texts)
    )
    model = url_filter.train_url_model(url_filter.label_by_blocklist(urls))
    classified = url_filter.classify_urls(urls, model, recipe.URL_RULES)
    host_words = F.array_join("host_words", " ").alias("host_words")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "score", host_words
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the personal data (PII) in each document."""
    findings = personal_data.find_personal_data(read_documents(spark, folder))
    kinds = [recognizer.kind for recognizer in personal_data.RECOGNIZERS]
    return _build_span_report(
        findings, kinds, ["email", "ip", "card", "phone"], by_kind=True
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    deduplicated = line_dedup.deduplicate_lines(read_documents(spark, folder))
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_exact_lines", "n_near_lines"
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the credentials in each document, treating corpus words as guessable."""
    findings = secret_scan.find_secrets_with_corpus_dictionary(
        read_documents(spark, folder)
    )
    kinds = [rule.kind for rule in secret_scan.CREDENTIAL_PATTERNS]
    certain_kinds = [
        rule.kind for rule in secret_scan.CREDENTIAL_PATTERNS if rule.certain
    ]
    max_guess_bits = F.array_max("spans.guess_bits").alias("max_guess_bits")
    return _build_span_report(
        findings, kinds, certain_kinds, max_guess_bits, by_kind=False
    )


def shard_layout(
    spark: SparkSession, folder: str, shards: int = recipe.NUM_SHARDS
) -> DataFrame:
    """Return the shard, slot and text checksum of each document.

    Shards are balanced by bytes. Changing the shard count moves every boundary, so ``grown_shard``
    is always null.
    """
    # Compute the checksum first so the text column can be pruned before the shuffle.
    checksum = F.crc32(text_or_empty().cast("binary"))
    documents = read_documents(spark, folder).withColumn("text_crc32", checksum)
    return sharding.assign_shards(documents, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "shard_offset",
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with the benchmark and a digest of the matched item ids."""
    benchmark = read_table(spark, folder, "benchmark")
    contamination = decontamination.find_contamination(
        read_documents(spark, folder), benchmark
    )
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(item_ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similarity links."""
    return jaccard_join.cluster_near_duplicates(
        read_documents(spark, folder), recipe.NEAR_DUPLICATE_SIMILARITY
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quality results per document; ``base_failed`` flags short or repetitive ones."""
    evaluated = quality.evaluate_quality(read_documents(spark, folder))
    base_rules = F.lit(["n_words", "repeat_word_ratio"])
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def mixture_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-document sampling rates that bring the language mix to its target weights."""
    documents = read_documents(spark, folder)
    model = recipe.train_language_classifier(
        documents, read_table(spark, folder, "labels")
    )
    rates = mixing.fit_sampling_rates(documents, model, recipe.LANGUAGE_WEIGHTS)
    language_probs = [
        F.zeroifnull(F.try_element_at("posterior", F.lit(language))).alias(
            f"p_{language}"
        )
        for language in recipe.LANGUAGE_WEIGHTS
    ]
    return rates.select(
        "doc_id", "source", "n_tokens", *language_probs, "rate", "copies"
    )


def toxicity_scores(
    spark: SparkSession, folder: str, max_positives: int = toxicity.MAX_POSITIVES
) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels for evaluation.

    The remaining labels provide the class prior and up to ``max_positives`` toxic examples.
    """
    documents = read_documents(spark, folder)
    held_out = F.crc32(text_or_empty("doc_id").cast("binary")) % 3 == 1
    labels = (
        read_table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    )
    prior = (
        labels.dropna()
        .distinct()
        .agg(F.avg((F.col("toxic") == 1).cast("int")))
        .first()[0]
    )
    positives = sample_labelled_documents(
        documents, labels.filter("toxic = 1"), max_positives
    )
    model = toxicity.train_toxicity_model(
        positives, documents, prior or 0.0, max_positives
    )
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _build_span_report(
    findings: DataFrame,
    kinds: list[str],
    base_kinds: list[str],
    *extra_cols: Column,
    by_kind: bool,
) -> DataFrame:
    """Report counts and a digest of the unambiguous ``base_kinds`` spans, and list all spans."""
    all_spans = F.col("spans")
    base_listing = spans.listing(
        spans.filter_spans_by_kind(all_spans, *base_kinds), kinds, by_kind
    )
    counts = {
        kind: F.size(spans.filter_spans_by_kind(all_spans, kind)) for kind in base_kinds
    }
    return findings.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        F.sha2(base_listing, 256).alias("base_sha256"),
        spans.listing(all_spans, kinds, by_kind).alias("spans"),
        *extra_cols,
    )
