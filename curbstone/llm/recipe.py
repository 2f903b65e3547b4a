"""Production settings shared by the standalone corpus jobs and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.llm.chat import ChatFormatter
from curbstone.llm.documents import in_fold
from curbstone.llm.mixing import MixResult, mix_sources
from curbstone.llm.packing import pack_documents
from curbstone.llm.tables import DOCUMENTS, LABELS
from curbstone.llm.tokenizing import vocabulary_path
from curbstone.llm.toxicity import ToxicityModel

TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_LENGTH = 2048
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"


def is_toxicity_holdout() -> Column:
    """Return whether a document is in the holdout set used to evaluate the toxicity model."""
    return in_fold(4, 2)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the holdout set."""
    train_labels = LABELS.read(spark, data_dir).where(~is_toxicity_holdout())
    return ToxicityModel.fit(DOCUMENTS.read(spark, data_dir), train_labels)


def build_training_mix(docs: DataFrame) -> MixResult:
    """Build the training mix from `docs` with the production weights, budget and epoch limit."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS)


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack `docs` into training sequences and return each piece with a CRC32 of its token ids."""
    vocab_path = vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    pieces = pack_documents(
        docs, vocab_path, END_OF_DOCUMENT, SEQUENCE_LENGTH, separate_repeats=True
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(*pieces.columns[:3], checksum, *pieces.columns[3:])


def build_chat_formatter(tokenizer_dir: str | None = None) -> ChatFormatter:
    """Build a `ChatFormatter` with the production chat vocabulary."""
    return ChatFormatter(vocabulary_path(CHAT_VOCABULARY, tokenizer_dir))
