"""Score toxicity by k-nearest-neighbour voting, and return the nearest labelled examples as evidence.

Abuse is often just a few words in a long text, so matching on all words would only find examples on the same topic. As
is usual for k-NN text classifiers, each example's TF-IDF vector therefore keeps only *discriminative* words, selected
using the labels (Yang and Pedersen, "A Comparative Study on Feature Selection in Text Categorization", 1997). A query
document keeps its full vector, so one isolated word in a long text does not make it similar to any example.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, desc, xxhash64

from panelmill.llm.arrays import (
    run_start_mask,
    parent_indices,
    concat_ranges,
    find_runs,
)
from panelmill.llm.block_max import BlockMaxIndex, Neighbours, Vectors
from panelmill.llm.tasks import (
    Batches,
    Columns,
    PassthroughColumns,
    iter_chunks,
    extend_chunks,
    map_batches,
    map_chunks,
    repartition_small_input,
)
from panelmill.llm.texts import LETTERS_AND_DIGITS, Words, to_list_array
from panelmill.sources.scratch import interim_tables

THRESHOLD = 0.3
# A word is discriminative if its toxic-to-clean frequency ratio exceeds MIN_LIFT and the G-test gives p < 0.001.
MIN_LIFT = 4
MIN_G_STATISTIC = 10.83
NUM_FOLDS = 10
RIDGE_PENALTY = 0.01

_EVIDENCE_TYPE = "array<struct<doc_id: bigint, toxic: boolean, similarity: double>>"


@dataclass(frozen=True)
class ModelLimits:
    """Size limits that keep a model safe to broadcast: under 100 MB with these defaults.

    The ``examples`` are sampled at random and the ``vocabulary`` holds their most frequent words. Only the most
    significant discriminative words are kept, overall (``telling_words``) and per example (``words_per_example``).
    """

    examples: int = 30_000
    vocabulary: int = 2**18
    telling_words: int = 2**12
    words_per_example: int = 128


@dataclass(frozen=True)
class Vocabulary:
    """Word hashes and their inverse document frequencies."""

    words: np.ndarray
    idf: np.ndarray

    @cached_property
    def _lookup(self) -> pd.Index:
        return pd.Index(self.words)

    def vectors(self, texts: pa.Array) -> Vectors:
        """Return L2-normalised TF-IDF vectors for the texts, using sublinear (log) term frequency."""
        words = Words.of(texts, LETTERS_AND_DIGITS)
        terms = self._lookup.get_indexer(words.hashes().view(np.int64))
        row_term_keys = np.sort(
            (parent_indices(words.counts) << 32 | terms)[terms >= 0]
        )
        starts, counts = find_runs(run_start_mask(row_term_keys))
        rows = row_term_keys[starts] >> 32
        terms = row_term_keys[starts] & 0xFFFFFFFF
        return Vectors(
            rows, terms, (1 + np.log(counts)) * self.idf[terms], len(texts)
        ).normalised()


def _vote_features(matches: Neighbours, toxic: np.ndarray) -> np.ndarray:
    """Return intercept, toxic-vote and clean-vote features per query. Votes are weighted by cosine similarity."""
    is_toxic = np.append(toxic, False)[matches.examples]
    mean_votes = [
        (matches.scores * class_mask).mean(axis=1)
        for class_mask in (is_toxic, ~is_toxic)
    ]
    return np.column_stack([np.ones(len(is_toxic)), *10 * np.sqrt(mean_votes)])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples with their ids and labels, and the coefficients that map votes to probabilities."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic: np.ndarray
    neighbours: int
    coefficients: np.ndarray

    def judge(self, texts: pa.Array, evidence: int) -> Columns:
        """Return each text's toxicity ``score``, with its nearest examples as ``evidence``."""
        matches = self.index.search(self.vocabulary.vectors(texts), self.neighbours)
        top_idx = np.nonzero(matches.scores[:, :evidence])
        fields = (
            self.doc_ids[matches.examples[top_idx]],
            self.toxic[matches.examples[top_idx]],
            matches.scores[top_idx],
        )
        nearest = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "similarity"])
        scores = _logistic(_vote_features(matches, self.toxic) @ self.coefficients)
        return {
            "score": scores,
            "evidence": to_list_array(top_idx[0], nearest, len(texts)),
        }


def _g_statistic(word_counts: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Compute each word's G statistic from clean and toxic example counts; 0 unless its lift exceeds `MIN_LIFT`."""
    observed = np.stack([word_counts, class_counts - word_counts]).astype(float)
    expected = (
        observed.sum(axis=2, keepdims=True) * class_counts / max(class_counts.sum(), 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    exceeds_min_lift = (
        word_counts[:, 1] * class_counts[0]
        > MIN_LIFT * word_counts[:, 0] * class_counts[1]
    )
    return 2 * (observed * np.log(ratios)).sum(axis=(0, 2)) * exceeds_min_lift


def _build_index(
    vectors: Vectors, toxic: np.ndarray, train_mask: np.ndarray
) -> BlockMaxIndex:
    """Index the examples in ``train_mask``, selecting discriminative words from those examples only."""
    vectors = vectors.where(train_mask[vectors.rows])
    words, terms = np.unique(vectors.terms, return_inverse=True)
    word_counts = np.bincount(
        2 * terms + toxic[vectors.rows], minlength=2 * len(words)
    ).reshape(-1, 2)
    is_discriminative = (
        _g_statistic(word_counts, np.bincount(toxic[train_mask], minlength=2))
        >= MIN_G_STATISTIC
    )
    return BlockMaxIndex(vectors.where(is_discriminative[terms]).normalised())


def _calibrate(vectors: Vectors, toxic: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Fit Platt scaling on out-of-fold votes. Feature selection also excludes the held-out fold."""
    folds = np.arange(len(toxic)) % NUM_FOLDS
    votes = np.zeros((len(toxic), 3))
    for fold in range(NUM_FOLDS):
        held_out = folds == fold
        matches = _build_index(vectors, toxic, ~held_out).search(
            vectors.where(held_out[vectors.rows]), num_neighbours
        )
        votes[held_out] = _vote_features(matches, toxic)[held_out]

    # Add a pseudo-example with no votes and a target of 0.1 as a prior, so a model without training data scores low.
    votes = np.vstack([votes, [1, 0, 0]])
    targets = np.append(toxic, 0.1)
    coefficients = np.zeros(3)
    for _ in range(50):
        probabilities = _logistic(votes @ coefficients)
        hessian = (
            votes.T * probabilities * (1 - probabilities)
        ) @ votes + RIDGE_PENALTY * np.eye(3)
        coefficients -= np.linalg.solve(
            hessian, votes.T @ (probabilities - targets) + RIDGE_PENALTY * coefficients
        )
    return coefficients


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic random sample of the labelled documents, deduplicated by id and by text."""
    valid_labels = labels.dropna(subset=["doc_id", "toxic"])
    doc_labels = valid_labels.groupBy("doc_id").agg(
        bool_or(col("toxic").cast("boolean")).alias("toxic")
    )
    matched_labels = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts = (
        docs.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return texts.groupBy("text").agg(
        F.min("doc_id").cast("bigint").alias("doc_id"), bool_or("toxic").alias("toxic")
    )


def _count_words_by_label(examples: pa.RecordBatch) -> Columns:
    words = Words.of(examples["text"], LETTERS_AND_DIGITS)
    terms, hashes = pd.factorize(words.hashes().view(np.int64))
    row_term_keys = np.sort(parent_indices(words.counts) << 32 | terms)
    rows, terms = np.divmod(row_term_keys[run_start_mask(row_term_keys)], 2**32)
    is_toxic = examples["toxic"].to_numpy(zero_copy_only=False)[rows]
    clean_counts, toxic_counts = (
        np.bincount(2 * terms + is_toxic, minlength=2 * len(hashes)).reshape(-1, 2).T
    )
    return {"word": hashes, "clean": clean_counts, "toxic": toxic_counts}


def _select_vocabulary(
    examples: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent words found in at least two examples, with their clean and toxic example counts."""
    partial_counts = map_chunks(
        examples, _count_words_by_label, "word bigint, clean bigint, toxic bigint"
    )
    counts = partial_counts.groupBy("word").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    total = col("clean") + col("toxic")
    words = (
        counts.where(total > 1)
        .orderBy(total.desc(), desc("toxic"), "word")
        .limit(limit)
        .toArrow()
    )
    return words["word"].to_numpy(), np.column_stack(
        [words["clean"].to_numpy(), words["toxic"].to_numpy()]
    )


def _count_document_frequencies(
    batches: Batches, vocabulary: Broadcast
) -> Iterator[Columns]:
    """Count each term's document frequency within a task. A final sentinel term holds the total document count."""
    counts = np.zeros(len(vocabulary.value.words) + 1, np.int64)
    for docs in iter_chunks(batches):
        counts += np.bincount(
            vocabulary.value.vectors(docs["text"]).terms, minlength=len(counts)
        )
        counts[-1] += len(docs)
    yield {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}


def _fit_idf(words: np.ndarray, docs: DataFrame) -> Vocabulary:
    """Compute the smoothed inverse document frequency of each word over all documents."""
    unweighted_vocabulary = docs.sparkSession.sparkContext.broadcast(
        Vocabulary(words, np.ones(len(words)))
    )
    count_fn = partial(_count_document_frequencies, vocabulary=unweighted_vocabulary)
    partial_counts = map_batches(
        repartition_small_input(docs.select("text")),
        count_fn,
        "term int, documents bigint",
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(len(words) + 1)
    frequencies[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    return Vocabulary(words, 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1])))


def _example_entries(
    examples: pa.RecordBatch, vocabulary: Broadcast, candidates: np.ndarray, limit: int
) -> Columns:
    vectors = vocabulary.value.vectors(examples["text"])
    ranks = pd.Index(candidates).get_indexer(vectors.terms)
    vectors = vectors.where(ranks >= 0)
    ranks = ranks[ranks >= 0]
    starts, sizes = find_runs(run_start_mask(vectors.rows))
    vectors = vectors.where(
        np.lexsort((ranks, vectors.rows))[concat_ranges(starts, sizes.clip(max=limit))]
    )
    return {
        "doc_id": examples["doc_id"].take(vectors.rows),
        "term": vectors.terms,
        "weight": vectors.weights,
    }


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limits: ModelLimits = ModelLimits(),
    num_neighbours: int = 15,
) -> ToxicityModel:
    """Index labelled examples, and calibrate the votes of the ``num_neighbours`` nearest by cross-validation.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). At most ``limits.examples`` labelled documents are used,
    but document frequencies come from all documents, labelled or not.

    Null labels and labels with no matching document are ignored. Examples are deduplicated by id (keeping the maximum
    text) and then by text, and are toxic if any of their labels is. Without toxic examples every score is low.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    with interim_tables(spark) as store:
        examples = repartition_small_input(
            store(_sample_examples(docs, labels, limits.examples))
        )
        example_labels = examples.select("doc_id", "toxic").toArrow().sort_by("doc_id")
        doc_ids = example_labels["doc_id"].to_numpy()
        toxic = example_labels["toxic"].to_numpy()
        words, word_counts = _select_vocabulary(examples, limits.vocabulary)
        vocabulary = _fit_idf(words, docs)

        # Candidates include words below the significance threshold, so each fold can run its own feature selection.
        g_statistics = _g_statistic(word_counts, np.bincount(toxic, minlength=2))
        candidates = np.argsort(-g_statistics, kind="stable")[
            : np.count_nonzero(g_statistics)
        ][: limits.telling_words]
        vocab_bc = spark.sparkContext.broadcast(vocabulary)
        entry_fn = partial(
            _example_entries,
            vocabulary=vocab_bc,
            candidates=candidates,
            limit=limits.words_per_example,
        )
        entries = map_chunks(
            examples, entry_fn, "doc_id bigint, term bigint, weight double"
        ).toArrow()

    entries = entries.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    entry_doc_ids, terms, weights = (column.to_numpy() for column in entries.columns)
    vectors = Vectors(
        np.searchsorted(doc_ids, entry_doc_ids), terms, weights, len(doc_ids)
    )
    index = _build_index(vectors, toxic, np.ones(len(toxic), bool))
    return ToxicityModel(
        vocabulary,
        index,
        doc_ids,
        toxic,
        num_neighbours,
        _calibrate(vectors, toxic, num_neighbours),
    )


def _score_chunk(docs: pa.RecordBatch, model: Broadcast, evidence: int) -> Columns:
    return model.value.judge(docs["text"], evidence)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, evidence: int = 3
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and an array of up to ``evidence`` nearest examples.

    The score depends only on the full text, so identical texts get identical scores and scoring needs no shuffle. Ties
    between examples are broken by id. A text with no discriminative words, such as a null or empty one, has no
    neighbours and gets the calibrated baseline score. Empty input produces empty output.
    """
    passthrough = PassthroughColumns(docs, "text")
    score_fn = partial(
        _score_chunk,
        model=docs.sparkSession.sparkContext.broadcast(model),
        evidence=evidence,
    )
    scored = extend_chunks(
        repartition_small_input(passthrough.rows),
        score_fn,
        f"score double, evidence {_EVIDENCE_TYPE}",
    )
    return passthrough.restore(scored, "score", "evidence")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    passthrough = PassthroughColumns(docs, "text")
    return passthrough.restore(
        score_toxicity(passthrough.rows, model, evidence=0).where(
            col("score") < threshold
        )
    )
