"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from minutebook.llm import line_templates, pseudonyms, quality_rules, queries, simhash
from minutebook.sinks.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts."""
    return quality_rules.filter_by_policy(docs)


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate recurring lines and drop any documents left empty as a result.

    The first document containing a line keeps it. Otherwise near duplicates would lose all their
    shared content before the next stage could retain one of them. Null text passes through.
    """
    cleaned = line_templates.drop_recurring_lines(
        _nest_as_struct(docs), keep_first=True
    )
    became_empty = (col("n_dropped_lines") > 0) & ~col("text").rlike(r"\S")
    return _unnest_with_updated_text(cleaned.where(~became_empty))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Documents with no words form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms. All rows are preserved, and null text stays null."""
    return _unnest_with_updated_text(
        pseudonyms.pseudonymize(_nest_as_struct(docs), queries.get_pseudonym_key(spark))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position. Null text is treated as empty."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_recurring_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", pseudonymize),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _nest_as_struct(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct so an operator's output columns cannot overwrite them."""
    input_struct = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", input_struct.alias("others"))


def _unnest_with_updated_text(df: DataFrame) -> DataFrame:
    document = col("others").withField("text", col("text"))
    if "n_chars" in df.schema["others"].dataType.names:
        document = document.withField("n_chars", length("text").cast("long"))
    return df.select(document.alias("document")).select("document.*")
