"""Language identification by Bayesian fusion of text and metadata.

    P(language | evidence) ~ P(text | language) P(declared | language) P(language | host)

The text likelihood dominates for long documents. For short ones the other terms matter, and both
are estimated from the corpus itself: each text contributes its posterior as soft votes, which are
summed by declared language, host, domain and top-level domain (TLD). Priors are smoothed
hierarchically: host toward domain, domain toward TLD, and TLD toward the corpus. Each level
excludes the votes of the level below, so no vote is double-counted and no text contributes to its
own prior.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    element_at,
    exp,
    expr,
    get,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    substring_index,
    transform,
    when,
    zip_with,
)

from seismark.llm.batches import select_with_id, in_small_batches, utf8
from seismark.llm.language_model import UNDETERMINED, LanguageModel, language_code
from seismark.llm.main_text import extract_main_text
from seismark.llm.selection import exclude_ids
from seismark.operators.materialize import prepare_join_side, materialize

log = logging.getLogger(__name__)

MIN_CONFIDENCE = 0.65
# Prior strength, as a pseudo-count of documents at the level below.
PRIOR_DOCUMENTS = 5.0
# Prior assumptions, updated by corpus evidence: the accuracy of a declared language, and the
# weight that a country-code TLD gives to its dominant language.
DECLARED_ACCURACY = 0.8
SUFFIX_WEIGHT = 0.6

# Country-code TLDs with a single dominant language, keyed by that language.
COUNTRY_TLDS = {
    "ar": "ae eg sa",
    "cs": "cz",
    "da": "dk",
    "de": "at de",
    "el": "gr",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fi": "fi",
    "fr": "fr",
    "hu": "hu",
    "it": "it",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ro": "ro",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "uk": "ua",
    "vi": "vn",
    "zh": "cn tw",
}

# Votes are stored as integer thousandths so that sums do not depend on aggregation order.
_VOTE_SCALE = 1000
_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))$"
)


@in_small_batches
def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    id_col: str,
    host: Column,
    declared: Column | None = None,
) -> DataFrame:
    """Predict the most probable language of each row's ``text``.

    Args:
        id_col: Name of the id column.
        host: Host name or any other source identifier. Null values are ignored as evidence.
        declared: Language tag declared in the markup. Null values are ignored as evidence.

    Returns:
        For each row: ``id_col``, ``language``, its posterior ``confidence``, and the
        ``text_language`` predicted from the text alone. For a text without letters,
        ``text_language`` is null and ``language`` is inferred from the other evidence. Ties are
        broken alphabetically. Duplicate rows each contribute votes and appear in the output.
    """
    languages = lit(list(model.languages))
    n_languages = len(model.languages)
    declared_code = language_code(lit(None) if declared is None else declared)
    declared_pos = array_position(languages, declared_code)
    texts = select_with_id(
        df,
        id_col,
        host=nullif(lower(btrim(host.cast("string"), lit(" ."))), lit("")),
        declared=when(declared_pos == 0, n_languages)
        .otherwise(declared_pos)
        .cast("int")
        - 1,
        text=utf8(col("text")),
    )
    weight = when(col("letters") > 0, _VOTE_SCALE).otherwise(0)
    scored = materialize(
        model.likelihoods(texts)
        .withColumn("votes", _softmax(col("log_likelihoods")))
        .withColumn(
            "votes", transform("votes", lambda p: F.round(p * weight).cast("long"))
        )
    )

    # Row d sums the votes of texts declaring language d; the last row covers undeclared texts.
    vote_counts = np.zeros((n_languages + 1, n_languages))
    for row in (
        scored.groupBy("declared").agg(_elementwise_sum("votes", n_languages)).collect()
    ):
        vote_counts[n_languages if row.declared is None else row.declared] = row.votes
    corpus_votes = vote_counts.sum(axis=0)

    host_priors = _compute_host_priors(scored, model.languages, corpus_votes)
    leave_one_out_votes = _subtract_arrays(col("host_votes"), col("votes"))
    prior = coalesce(
        _posterior_mean(col("prior"), leave_one_out_votes),
        _posterior_mean(
            lit([1 / n_languages] * n_languages),
            _subtract_arrays(lit(corpus_votes.tolist()), col("votes")),
        ),
    )
    declared_likelihood = get(
        array(*map(lit, _estimate_declared_likelihoods(vote_counts[:-1]))), "declared"
    )
    evidence = zip_with(
        prior,
        coalesce(declared_likelihood, lit([1.0] * n_languages)),
        lambda a, b: a * b,
    )
    posterior = _softmax(
        zip_with("log_likelihoods", evidence, lambda a, b: a + F.log(b))
    )

    def argmax_language(scores_col: str) -> Column:
        return element_at(
            languages, array_position(scores_col, array_max(scores_col)).cast("int")
        )

    return (
        scored.join(host_priors, "host", "left")
        .withColumn("posterior", posterior)
        .select(
            id_col,
            argmax_language("posterior").alias("language"),
            array_max("posterior").alias("confidence"),
            when(col("letters") > 0, argmax_language("log_likelihoods")).alias(
                "text_language"
            ),
        )
    )


def detect_page_languages(pages: DataFrame, model: LanguageModel) -> DataFrame:
    """Detect the language of each web page from its main text, markup and ``url``."""
    host = regexp_extract(
        "url", r"^\s*(?:[a-zA-Z][\w+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:]*)", 1
    )
    return identify_languages(
        extract_main_text(pages), model, "page_id", host, col("declared")
    )


def detect_document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Detect the language of each document from its text and ``source``.

    ``lang`` is the model's training label, so it is not also used as evidence.
    """
    return identify_languages(docs, model, "doc_id", col("source"))


def is_accepted_language(
    wanted: Collection[str] | None = None, min_confidence: float = MIN_CONFIDENCE
) -> Column:
    """Check that a row has letters and is confidently classified as a ``wanted`` language.

    By default, any language the model was trained on is accepted.
    """
    language = col("language")
    is_wanted = (
        language != UNDETERMINED if wanted is None else language.isin(list(wanted))
    )
    return (
        is_wanted
        & (col("confidence") >= min_confidence)
        & col("text_language").isNotNull()
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Collection[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows of ``docs`` that satisfy :func:`is_accepted_language`, unchanged.

    A model trained on no languages cannot classify text. In that case, unless ``wanted`` is set,
    only texts without letters are dropped, so an unlabelled corpus is not filtered out entirely.
    """
    if wanted is None and model.languages == (UNDETERMINED,):
        log.warning("No language was learnt, so every text with letters is kept")
        wanted = model.languages
    is_accepted = is_accepted_language(wanted, min_confidence)
    return exclude_ids(
        docs, detect_document_languages(docs, model).filter(~is_accepted)
    )


def _compute_host_priors(
    scored: DataFrame, languages: tuple[str, ...], corpus_votes: np.ndarray
) -> DataFrame:
    """Return each ``host`` with its ``host_votes`` and a ``prior`` based on all other hosts."""
    n_languages = len(languages)

    def sum_votes_by(df: DataFrame, level: str) -> DataFrame:
        totals = df.groupBy(level).agg(
            _elementwise_sum("host_votes", n_languages).alias(f"{level}_votes")
        )
        return prepare_join_side(totals, octet_length(level) + 8 * n_languages + 64)

    hosts = materialize(
        scored.dropna(subset="host")
        .groupBy("host")
        .agg(_elementwise_sum("votes", n_languages).alias("host_votes"))
        .withColumn("domain", regexp_extract("host", _DOMAIN_PATTERN, 1))
        .withColumn("domain", expr("IF(domain = '', host, domain)"))
        .withColumn("suffix", substring_index("host", ".", -1))
    )
    tld_matches = [
        col("suffix").isin(COUNTRY_TLDS.get(language, "").split()).cast("int")
        for language in languages
    ]
    other_tld_votes = _subtract_arrays(lit(corpus_votes.tolist()), col("suffix_votes"))
    prior = _posterior_mean(lit([1 / n_languages] * n_languages), other_tld_votes)
    odds = SUFFIX_WEIGHT / (1 - SUFFIX_WEIGHT)
    prior = _normalise(
        zip_with(prior, array(*tld_matches), lambda p, is_match: p + odds * is_match)
    )
    for level, child_level in (("suffix", "domain"), ("domain", "host")):
        prior = _posterior_mean(
            prior, _subtract_arrays(col(f"{level}_votes"), col(f"{child_level}_votes"))
        )

    hosts_with_totals = hosts.join(sum_votes_by(hosts, "domain"), "domain").join(
        sum_votes_by(hosts, "suffix"), "suffix"
    )
    priors = hosts_with_totals.select("host", "host_votes", prior.alias("prior"))
    return prepare_join_side(priors, octet_length("host") + 16 * n_languages + 96)


def _estimate_declared_likelihoods(vote_counts: np.ndarray) -> np.ndarray:
    """Estimate P(declared | language), with declared languages as rows and true ones as columns."""
    n_languages = len(vote_counts)
    prior = (
        DECLARED_ACCURACY * np.eye(n_languages) + (1 - DECLARED_ACCURACY) / n_languages
    )
    smoothed_counts = vote_counts / _VOTE_SCALE + PRIOR_DOCUMENTS * prior
    return smoothed_counts / smoothed_counts.sum(axis=0)


def _posterior_mean(prior: Column, votes: Column) -> Column:
    """Return the Dirichlet posterior mean given the prior and the observed votes."""
    return _normalise(
        zip_with(prior, votes, lambda p, n: PRIOR_DOCUMENTS * p + n / _VOTE_SCALE)
    )


def _elementwise_sum(column: str, size: int) -> Column:
    return array(*(F.sum(col(column)[i]) for i in range(size))).alias(column)


def _subtract_arrays(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a - b)


def _softmax(logits: Column) -> Column:
    def shifted_exp(values: Column) -> Column:
        return _bind_once(
            array_max(values),
            lambda max_logit: transform(values, lambda v: exp(v - max_logit)),
        )

    return _normalise(_bind_once(logits, shifted_exp))


def _normalise(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return _bind_once(
            total,
            lambda denominator: transform(values, lambda value: value / denominator),
        )

    return _bind_once(weights, divide_by_sum)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]
