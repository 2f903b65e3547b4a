"""Corpus jobs: each applies one operator, with its production settings, to a whole table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.llm import recipe
from curbstone.llm.documents import in_fold
from curbstone.llm.fingerprints import MultisetHash
from curbstone.llm.language import LanguageProfiles
from curbstone.llm.passages import deduplicate_passages
from curbstone.llm.quality import score_quality
from curbstone.llm.secret_scan import BASE_RULES, SecretScanner
from curbstone.llm.simhash import find_near_duplicates
from curbstone.llm.tables import CONVERSATIONS, DOCUMENTS


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with weak supervision and flag the documents to keep."""
    scored_docs, _ = score_quality(DOCUMENTS.read(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_docs.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def hilbert_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack similar documents into full-length sequences and return the metadata of each piece."""
    return recipe.build_packed_pieces(
        DOCUMENTS.read(spark, data_dir), tokenizer_dir
    ).drop("ids")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in each document, without exposing their values in the output."""
    spans = SecretScanner().spans("text").alias("spans")
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    scanned_docs = DOCUMENTS.read(spark, data_dir).select("doc_id", spans)
    return scanned_docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def chat_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Convert each conversation to token ids and a mask over the assistant's messages."""
    return recipe.build_chat_formatter(tokenizer_dir).format(
        CONVERSATIONS.read(spark, data_dir)
    )


def fair_queue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return recipe.build_training_mix(DOCUMENTS.read(spark, data_dir)).allocation()


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        DOCUMENTS.read(spark, data_dir), recipe.SHINGLE_WORDS, recipe.MAX_DIFFERING_BITS
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def multiset_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint for each document that is independent of paragraph order."""
    hasher = MultisetHash()
    fingerprint = hasher.to_hex(hasher.of("text")).alias("fingerprint")
    return DOCUMENTS.read(spark, data_dir).select("doc_id", fingerprint)


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document."""
    return deduplicate_passages(DOCUMENTS.read(spark, data_dir))


def rank_order_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third is held out from training for evaluation."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_holdout = in_fold(3, 1)
    prediction = LanguageProfiles.learn(docs.where(~is_holdout)).identify("text")
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        is_holdout.alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def compression_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. A quarter is held out from training."""
    scored_docs = DOCUMENTS.read(spark, data_dir).select(
        "doc_id",
        recipe.is_toxicity_holdout().alias("held_out"),
        recipe.fit_toxicity_model(spark, data_dir).score("text").alias("score"),
    )
    return scored_docs.withColumn(
        "predicted", (F.col("score") >= recipe.TOXICITY_THRESHOLD).cast("int")
    )
