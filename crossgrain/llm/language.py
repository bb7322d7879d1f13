"""Language identification using a byte-level convolutional network over full texts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossgrain.functions.names import unique_column_name
from crossgrain.llm.byte_network import ByteNetwork
from crossgrain.llm.texts import Reader, annotate, encode_utf8
from crossgrain.operators.lookup import Lookup
from crossgrain.operators.ranking import top_k

UNDETERMINED = "und"

_OVERSAMPLING = 3


@dataclass(frozen=True)
class LanguageModel:
    """A classifier and its languages in class order; ``network`` is None if there are none."""

    languages: list[str]
    network: ByteNetwork | None


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 1000,
    max_texts: int = 100_000,
    excerpt_bytes: int = 1024,
    steps_per_language: int = 150,
    seed: int = 0,
) -> LanguageModel:
    """Train on a bounded sample of ``text`` and ``lang``, skipping rows with no label or letters.

    Samples up to ``texts_per_language`` distinct texts per language and ``max_texts`` in total,
    taking one excerpt of ``excerpt_bytes`` at a pseudorandom offset in each. Sampling is by text
    hash, so the model is independent of ids, row order and partitioning.
    """
    is_usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = labelled.select("lang", "text").filter(is_usable)
    counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("count")
    )
    text = encode_utf8(F.col("text"))
    text_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "text"), 1)
    start = (text_hash % F.greatest(F.length(text) - excerpt_bytes + 1, F.lit(1))).cast(
        "int"
    ) + 1
    # Downsample during the scan so that the shuffle size does not grow with the corpus.
    is_sampled = (
        text_hash / 2.0**63 * F.col("count") < _OVERSAMPLING * texts_per_language
    )
    excerpts = (
        Lookup(counts, ["lang"])
        .attach(labelled)
        .filter(is_sampled)
        .select(
            "lang",
            text_hash.alias("lot"),
            F.substring(text, start, excerpt_bytes).alias("excerpt"),
        )
    )
    sample = top_k(excerpts.distinct(), texts_per_language, ["lot"], by=["lang"])
    rows = (
        sample.orderBy("position", "lang")
        .limit(max_texts)
        .select("lang", "excerpt")
        .collect()
    )
    languages = sorted({row.lang for row in rows})
    if not languages:
        return LanguageModel([], None)
    language_to_index = {language: index for index, language in enumerate(languages)}
    examples = sorted(
        {(bytes(row.excerpt), language_to_index[row.lang]) for row in rows}
    )
    texts, labels = zip(*examples, strict=True)
    steps = steps_per_language * len(languages)
    return LanguageModel(
        languages, ByteNetwork.fit(texts, labels, len(languages), steps, seed)
    )


def identify_language(
    documents: DataFrame,
    model: LanguageModel,
    columns: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add each text's predicted language and its probability as ``lang_pred`` and ``score``.

    Every window of a text contributes to the prediction, regardless of text length, and no shuffle
    is needed. Ties go to the first language in code point order. The result is ``und`` with score 0
    if the text is null or has no letters, or if the model has no languages.
    """
    languages = model.languages
    weights = documents.sparkSession.sparkContext.broadcast(
        model.network and vars(model.network)
    )

    def make_predictor() -> Reader:
        if not languages:
            return lambda texts: [(UNDETERMINED, 0.0)] * len(texts)
        network = ByteNetwork(**weights.value)
        return lambda texts: [
            (
                (languages[probs.argmax()], probs.max())
                if _has_letter(text)
                else (UNDETERMINED, 0.0)
            )
            for text, probs in zip(
                texts, network.text_probabilities(texts).round(9), strict=True
            )
        ]

    return annotate(documents, make_predictor, "{} string, {} double".format(*columns))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a known language."""
    language_col = unique_column_name(documents, "language")
    score_col = unique_column_name(documents, "score")
    predictions = identify_language(documents, model, (language_col, score_col))
    is_accepted = (F.col(language_col) != UNDETERMINED) & (
        F.col(score_col) >= min_score
    )
    return predictions.filter(is_accepted).drop(language_col, score_col)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))
