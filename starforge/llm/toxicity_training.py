"""Training the toxic-span tagger on a bounded sample of labelled documents.

The tagger trains on token-level labels. When only document-level labels are available, token labels
are first inferred from the words and stems that distinguish toxic documents from clean ones.
"""

import pickle
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.crf import fit_chain
from starforge.llm.documents import materialize, with_text_hash
from starforge.llm.tasks import Batches, map_batches, slice_texts_by_bytes
from starforge.llm.toxicity import ToxicityModel, compute_calibration_features
from starforge.llm.word_features import STEM_LENGTHS, extract_word_features
from starforge.operators.frames import to_arrow_table
from starforge.operators.joins import lookup

# Thresholds for a feature to indicate toxicity: its odds ratio, its log-likelihood ratio against
# the base rate, and the number of distinct toxic texts that contain it.
_MIN_ODDS_RATIO = 16
_MIN_EVIDENCE = 9
_MIN_TEXTS = 3


class SampleLimit(NamedTuple):
    """Maximum number of documents and bytes of text to sample per class (toxic and clean)."""

    documents: int = 3000
    text_bytes: int = 6 << 20


class _Tokens(NamedTuple):
    """A tokenized sample: features per distinct word, and each token's word index and position."""

    lexicon: np.ndarray
    word: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def _sample_documents(
    docs: DataFrame, labels: DataFrame, is_toxic: Column, limit: SampleLimit
) -> DataFrame:
    """Sample distinct, untruncated texts by hash, taking the maximum ``label`` among duplicates."""
    hashed = with_text_hash(docs)
    sizes = hashed.select("doc_id", "text_hash", F.octet_length("text").alias("bytes"))
    texts = (
        lookup(
            sizes.filter(F.col("bytes") <= limit.text_bytes),
            labels.dropna(),
            "doc_id",
            "inner",
        )
        .groupBy("text_hash", "bytes")
        .agg(F.max("label").alias("label"))
    )
    texts = materialize(texts.withColumn("is_toxic", is_toxic), "labelled-texts")
    counts = dict(texts.groupBy("is_toxic").count().collect())
    # Hashes are uniformly distributed, so only texts at the low end of the range need ranking.
    class_size = F.when(F.col("is_toxic"), counts.get(True, 0)).otherwise(
        counts.get(False, 0)
    )
    expected_rank = (F.col("text_hash") / 2.0**64 + 0.5) * class_size
    class_window = Window.partitionBy("is_toxic").orderBy("text_hash")
    sampled_hashes = (
        texts.filter(expected_rank <= 1.1 * limit.documents + 20)
        .withColumn("number", F.row_number().over(class_window))
        .filter(F.col("number") <= limit.documents)
        .withColumn("bytes", F.sum("bytes").over(class_window))
        .filter(F.col("bytes") <= limit.text_bytes)
    )
    sample = hashed.join(F.broadcast(sampled_hashes), "text_hash").select(
        "text_hash", "text", "label"
    )
    return sample.distinct()


def _train_on_executor(
    sample: DataFrame, train_fn: Callable[[pa.Table], ToxicityModel]
) -> ToxicityModel:
    """Train in one task and collect only the model. Training uses many times the sample's size."""

    def train_partition(batches: Batches) -> Batches:
        if batch_list := list(batches):
            model = train_fn(pa.Table.from_batches(batch_list).sort_by("text_hash"))
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    models = map_batches(
        sample.repartition(1), train_partition, "model binary"
    ).collect()
    return (
        pickle.loads(models[0].model)
        if models
        else train_fn(to_arrow_table([], sample.schema))
    )


def _tokenize_sample(sample: pa.Table) -> _Tokens:
    texts = sample["text"].combine_chunks()
    lexicons, hashes, positions = [], [], []
    for chunk in [*slice_texts_by_bytes(texts, 1 << 19)] or [slice(0, 0)]:
        words = extract_word_features(texts[chunk].to_pylist())
        hashes.append(words.features[:, 0].copy())
        lexicons.append(words.features[np.unique(hashes[-1], return_index=True)[1]])
        positions.append(
            np.array([words.text + chunk.start, words.start, words.end], np.int32)
        )
    lexicon = np.concatenate(lexicons)
    unique_hashes, first_indices = np.unique(lexicon[:, 0], return_index=True)
    word_indices = np.concatenate(
        [np.searchsorted(unique_hashes, chunk) for chunk in hashes]
    )
    return _Tokens(
        lexicon[first_indices], word_indices, *np.concatenate(positions, axis=1)
    )


def _near_duplicate_weights(tokens: _Tokens, num_texts: int) -> np.ndarray:
    """Weight each text by 1 / its near-duplicate count, estimated as its median trigram count."""
    trigrams = (
        tokens.word << 42 ^ np.roll(tokens.word, 1) << 21 ^ np.roll(tokens.word, 2)
    )
    unique_trigrams, counts = np.unique(trigrams, return_counts=True)
    trigram_freqs = counts[np.searchsorted(unique_trigrams, trigrams)]
    freqs_by_text = np.split(
        trigram_freqs, np.searchsorted(tokens.text, np.arange(1, num_texts))
    )
    return np.array(
        [1 / np.median(freqs) if len(freqs) else 1 for freqs in freqs_by_text]
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left.astype(np.int64) << 32 | right)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.int32)


def _find_toxic_words(tokens: _Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the lexicon words that have a feature strongly associated with toxic texts.

    A word is counted once per text, and near-duplicates share the weight of a single text.
    """
    is_toxic_word = np.zeros(len(tokens.lexicon), bool)
    if len(np.unique(is_toxic[tokens.text])) < 2:
        return is_toxic_word
    words, texts = _distinct_pairs(tokens.word, tokens.text)
    text_weights = _near_duplicate_weights(tokens, len(is_toxic))
    weights = text_weights[texts]
    in_toxic = is_toxic[texts]
    base_rate = weights[in_toxic].sum() / weights.sum()
    for feature in tokens.lexicon.T:
        feature_ids = np.unique(feature, return_inverse=True)[1]
        support = np.bincount(feature_ids[words], weights)
        toxic_rate = (
            np.bincount(feature_ids[words], weights * in_toxic) / support
        ).clip(1e-9, 1 - 1e-9)
        kl_divergence = toxic_rate * np.log(toxic_rate / base_rate) + (
            1 - toxic_rate
        ) * np.log((1 - toxic_rate) / (1 - base_rate))
        pair_features, pair_texts = _distinct_pairs(
            feature_ids[words[in_toxic]], texts[in_toxic]
        )
        is_toxic_feature = (
            (
                toxic_rate / (1 - toxic_rate)
                >= _MIN_ODDS_RATIO * base_rate / (1 - base_rate)
            )
            & (support * kl_divergence >= _MIN_EVIDENCE)
            & (
                np.bincount(pair_features, text_weights[pair_texts], len(support))
                >= _MIN_TEXTS
            )
        )
        is_toxic_word |= is_toxic_feature[feature_ids]
    return is_toxic_word


def _fit_calibration(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit logistic regression weights with light L2 regularization, using Newton's method."""
    weights = np.zeros(len(features))
    for _ in range(25):
        probs = 1 / (1 + np.exp(-weights @ features))
        hessian = (
            features * probs * (1 - probs) @ features.T + np.eye(len(features)) / 4
        )
        weights += np.linalg.solve(hessian, features @ (is_toxic - probs) - weights / 4)
    return weights


def _select_features(lexicon: np.ndarray, toxic_words: np.ndarray) -> np.ndarray:
    """Select the features of words that share a feature with ``toxic_words``, to limit model size.

    Stem-plus-length features are kept only for stems seen with multiple lengths, so that the stem
    itself generalizes to unseen words.
    """
    related = lexicon[np.isin(lexicon, lexicon[np.unique(toxic_words)]).any(axis=1)]
    words, stems, stems_with_length = np.split(
        related, [1, 1 + len(STEM_LENGTHS)], axis=1
    )
    stems_with_length, first_indices = np.unique(stems_with_length, return_index=True)
    _, stem_indices, length_counts = np.unique(
        stems.ravel()[first_indices], return_inverse=True, return_counts=True
    )
    return np.unique(
        np.r_[
            words.ravel(),
            stems.ravel(),
            stems_with_length[length_counts[stem_indices] > 1],
        ]
    )


def _fit_model(
    tokens: _Tokens, tags: np.ndarray, is_toxic: np.ndarray
) -> ToxicityModel:
    is_first = np.diff(tokens.text, prepend=-1) != 0
    features = _select_features(tokens.lexicon, tokens.word[tags])
    crf = fit_chain(features, tokens.lexicon, tokens.word, is_first, tags)
    marginals = crf.marginals(crf.scores(tokens.lexicon)[tokens.word], is_first)
    calibration_features = compute_calibration_features(
        marginals, tokens.text, len(is_toxic)
    )
    return ToxicityModel(crf, _fit_calibration(calibration_features, is_toxic))


def _train_from_document_labels(sample: pa.Table) -> ToxicityModel:
    tokens = _tokenize_sample(sample)
    is_toxic = sample["label"].to_numpy()
    tags = _find_toxic_words(tokens, is_toxic)[tokens.word] & is_toxic[tokens.text]
    return _fit_model(tokens, tags, is_toxic)


def _train_from_span_labels(sample: pa.Table) -> ToxicityModel:
    tokens = _tokenize_sample(sample)
    tags = np.zeros(len(tokens.word), bool)
    for text_index, spans in enumerate(sample["label"].to_pylist()):
        token_slice = slice(
            *np.searchsorted(
                tokens.text, np.array([text_index, text_index + 1], np.int32)
            )
        )
        for start, end in spans:
            tags[token_slice] |= (tokens.start[token_slice] < end) & (
                tokens.end[token_slice] > start
            )
    return _fit_model(
        tokens, tags, np.bincount(tokens.text[tags], minlength=len(sample)) > 0
    )


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train on document-level ``labels`` with columns ``doc_id`` and ``toxic`` (1 or 0).

    Null ids and labels are ignored, texts are deduplicated, and a text with conflicting labels is
    treated as toxic. Unless both classes are present, the model flags nothing as toxic.
    """
    labels = labels.select("doc_id", (F.col("toxic").cast("int") == 1).alias("label"))
    return _train_on_executor(
        _sample_documents(docs, labels, F.col("label"), limit),
        _train_from_document_labels,
    )


def fit_on_spans(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = SampleLimit()
) -> ToxicityModel:
    """Train on span-level ``labels`` with columns ``doc_id`` and ``spans`` (empty if clean).

    A span has ``start`` and ``end`` code point offsets. Every word it overlaps is labelled toxic.
    """
    spans = F.transform("spans", lambda span: F.array(span["start"], span["end"]))
    labels = labels.select("doc_id", spans.alias("label"))
    return _train_on_executor(
        _sample_documents(docs, labels, F.size("label") > 0, limit),
        _train_from_span_labels,
    )
