"""Queries that run each corpus operator with production settings on a table in a data directory."""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from minutebook.llm import (
    bpe,
    line_templates,
    ngram_model,
    packing,
    pseudonyms,
    quality_classifier,
    quality_rules,
    simhash,
    site_templates,
    unigram_baseline,
)
from minutebook.llm.joins import salted_join
from minutebook.sinks.scratch import materialize

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
QUALITY_SCORE_THRESHOLD = 0.3
# Spark redacts a config value from its logs when the key contains "secret".
PSEUDONYM_KEY_SETTING = "spark.minutebook.pseudonym.secret"

_log = logging.getLogger(__name__)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with the k-NN classifier, holding out a fifth from training."""
    documents = table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    labels = table(spark, data_dir, "labels").select(
        "doc_id", col("quality").alias("label")
    )
    model = quality_classifier.fit(documents, labels.where(~held_out))
    predicted = (col("score") >= QUALITY_SCORE_THRESHOLD).cast("int")
    return quality_classifier.score(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    components_df = simhash.find_connected_components(
        table(spark, data_dir, "documents")
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    cleaned_df = line_templates.drop_recurring_lines(
        table(spark, data_dir, "documents")
    )
    return with_current_length(cleaned_df)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    return bpe.encode(
        table(spark, data_dir, "documents"), get_vocabulary_path(), decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules and whether it passes the current policy."""
    results_df = materialize(quality_rules.ledger(table(spark, data_dir, "documents")))
    bitmask = col("failure_bits")
    version = quality_rules.CURRENT_VERSION
    return results_df.select(
        *results_df.columns[:6],
        (~quality_rules.Policy(quality_rules.BASE_RULES).keeps(bitmask)).alias(
            "base_failed"
        ),
        quality_rules.POLICIES[version].keeps(bitmask).alias("kept"),
        lit(version).alias("policy_version"),
        *results_df.columns[6:],
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per policy, the documents that fail each rule and those rejected only by that rule."""
    return quality_rules.compute_ablations(
        quality_rules.ledger(table(spark, data_dir, "documents"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return site_templates.extract_main_text(table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's bigram and unigram log probabilities, holding out a seventh."""
    documents = table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = ngram_model.fit(documents.where(~held_out))
    baseline_df = materialize(unigram_baseline.score(documents, model))
    scores_df = materialize(ngram_model.score(documents, model))
    return salted_join(scores_df, baseline_df, "text_hash", spread_by="doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and add their spans."""
    documents = table(spark, data_dir, "documents")
    return with_current_length(
        pseudonyms.pseudonymize(documents, get_pseudonym_key(spark))
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def with_current_length(documents: DataFrame) -> DataFrame:
    return documents.withColumn("n_chars", length("text").cast("long"))


def packing_manifest(documents: DataFrame) -> DataFrame:
    """Return packed chunks with a checksum instead of token ids, to reduce shuffle size."""
    chunks = packing.cut(documents, get_vocabulary_path(), END_OF_DOCUMENT)
    return packing.place_tightly(chunks, with_ids=False)


def get_vocabulary_path(tokenizer_dir: str | None = None) -> str:
    """Return the production vocabulary path in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Read the key from the session config, or log a warning and return a public example key."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key.encode()
    _log.warning(
        "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
    )
    return b"example key, for trials only"


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
