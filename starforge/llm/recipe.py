"""Operator configuration shared by the queries and the corpus pipeline."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.documents import in_fold, text_or_empty
from starforge.llm.mixing import CorpusTokenCounts, Mixture
from starforge.llm.packing import pack_documents
from starforge.llm.tokenization import Vocabulary
from starforge.llm.toxicity import ToxicityModel
from starforge.llm.toxicity_training import fit_on_documents

END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
STORE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 4096
SAMPLE_FRACTION = 0.6

# Phrases used to classify documents by topic. The first topic with a match takes precedence.
TOPIC_PHRASES = {
    "tables": (" | ",),
    "legal": ("Licensed under", "License", "Copyright", "rights reserved"),
    "technical": ("=", "://", "@"),
}
DEFAULT_TOPIC = "prose"


def is_held_out_for_toxicity() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the toxicity model."""
    return in_fold(2, 4)


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train the toxicity model on the labels outside the held-out set."""
    return fit_on_documents(docs, labels.filter(~is_held_out_for_toxicity()))


def topic() -> Column:
    """Infer a coarse topic from the text, for corpora without topic labels."""
    matches = [
        F.when(reduce(or_, map(text_or_empty().contains, phrases)), name)
        for name, phrases in TOPIC_PHRASES.items()
    ]
    return F.coalesce(*matches, F.lit(DEFAULT_TOPIC))


def word_count() -> Column:
    """Return the token count used for mixing: whitespace-delimited words plus one end token."""
    return F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long") + 1


def build_tempered_mixture(
    docs: DataFrame, fraction: float = SAMPLE_FRACTION
) -> Mixture:
    """Build a mixture that upweights rare sources, languages and topics.

    ``fraction`` is the share of the corpus's tokens to sample.
    """
    dimensions = {"source": F.col("source"), "lang": F.col("lang"), "topic": topic()}
    token_counts = CorpusTokenCounts(docs, dimensions, word_count())
    return token_counts.calibrate(token_counts.tempered_targets(), fraction)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents and return one row per piece, with its token ids and their checksum."""
    vocabulary = Vocabulary.from_file(PACKING_TOKENIZER, END_ID, tokenizer_dir)
    return pack_documents(docs, vocabulary, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )
