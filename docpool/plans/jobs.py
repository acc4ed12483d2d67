"""End-to-end embedding and weighting jobs.

Each job reads its inputs, runs the operators, and, when given a result
folder, replaces that folder with the rows it returns (the returned frame is
read back from the folder, so callers see exactly what was written).
Training tokens keep stop words and numbers; scoring tokens drop the stop
words of the configured language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpool.config import EmbedConfig
from docpool.functions.text import remove_stop_words
from docpool.operators import languages as L
from docpool.operators import pooling as P
from docpool.operators import preprocess as PP
from docpool.operators import terms as TM
from docpool.operators.comparison import own_and_other_similarity, text_parts
from docpool.operators.counts import fit_term_index, tfidf_of_counts
from docpool.operators.phrases import find_phrases, join_phrases
from docpool.operators.versions import latest_ad_versions
from docpool.operators.word2vec import fit_word_vectors
from docpool.runtime import cut_lineage
from docpool.sources.corpus import require_new_column, select_corpus, write_result
from docpool.sources.models import load_word_vectors, save_word_vectors


def train_dictionary(corpus: DataFrame, cfg: EmbedConfig = EmbedConfig()) -> P.Dictionary:
    """Train word vectors on the corpus and return them as a checked dictionary."""
    training = PP.training_words(corpus, cfg.id_col, cfg.doc_col)
    vectors = cut_lineage(fit_word_vectors(training, "words", cfg.word2vec))
    return P.load_dictionary(vectors)


def embed_corpus(
    corpus: DataFrame, dictionary: P.Dictionary, cfg: EmbedConfig = EmbedConfig()
) -> DataFrame:
    """``(id, words, vec)`` for every row, weighted as ``cfg.weighting`` says."""
    corpus = select_corpus(corpus, cfg.id_col, cfg.doc_col)
    words = PP.scoring_words(corpus, cfg.id_col, cfg.doc_col, cfg.language)
    if cfg.weighting is None:
        return P.embed_mean(words, dictionary, cfg.id_col, "words", carry=("words",))
    if cfg.weighting == "hashed":
        idf = TM.fit_hashed_idf(words, "words", cfg.num_features)
        return P.embed_tfidf_hashed(words, dictionary, idf, cfg.id_col, "words", carry=("words",))
    if cfg.weighting == "vocab":
        vocab = TM.fit_vocabulary(words, "words", cfg.vocab_size)
        return P.embed_tfidf_vocab(words, dictionary, vocab, cfg.id_col, "words", carry=("words",))
    raise ValueError(f"unknown weighting {cfg.weighting!r}; use None, 'vocab' or 'hashed'")


def embed_corpus_job(
    corpus: DataFrame, result_path: str | None = None, cfg: EmbedConfig = EmbedConfig()
) -> DataFrame:
    """Train word vectors on the corpus, then embed every row of it; optionally write the result."""
    corpus = select_corpus(corpus, cfg.id_col, cfg.doc_col)
    dictionary = train_dictionary(corpus, cfg)
    return write_result(embed_corpus(corpus, dictionary, cfg), result_path)


def embed_with_dictionary_job(
    corpus: DataFrame, dictionary: P.Dictionary, result_path: str | None, cfg: EmbedConfig = EmbedConfig()
) -> DataFrame:
    """Score the corpus with a fixed dictionary: ``(id, vec)`` per row, written to ``result_path``."""
    corpus = select_corpus(corpus, cfg.id_col, cfg.doc_col)
    words = PP.scoring_words(corpus, cfg.id_col, cfg.doc_col, cfg.language)
    return write_result(P.embed_mean(words, dictionary, cfg.id_col), result_path)


def embed_given_weights_job(
    weighted: DataFrame, dictionary: P.Dictionary, result_path: str | None, id_col: str = "ad_id"
) -> DataFrame:
    """Pool fixed word vectors with stored per-row weights; ``(id, vec)`` per row."""
    return write_result(P.embed_with_weights(weighted, dictionary, id_col), result_path)


def tfidf_job(
    corpus: DataFrame,
    result_path: str | None,
    mode: str = "hashed",
    words_col: str = "words",
    output_col: str = "tfidf",
    cfg: EmbedConfig = EmbedConfig(),
) -> DataFrame:
    """Clean, tokenize and weight every row; ``(id, words, weights)`` written to ``result_path``.

    Output column names are parameters and must not clash with the input's.
    """
    corpus = select_corpus(corpus, cfg.id_col, cfg.doc_col)
    for name in (words_col, output_col):
        require_new_column(corpus, name)
    if words_col == output_col:
        raise ValueError("the words and weights columns need different names")
    words = PP.scoring_words(corpus, cfg.id_col, cfg.doc_col, cfg.language).withColumnRenamed("words", words_col)
    if mode == "hashed":
        out = TM.tfidf_hashed(words, TM.fit_hashed_idf(words, words_col, cfg.num_features), cfg.id_col, words_col, output_col)
    elif mode == "vocab":
        out = TM.tfidf_vocab(words, TM.fit_vocabulary(words, words_col, cfg.vocab_size), cfg.id_col, words_col, output_col)
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'vocab' or 'hashed'")
    return write_result(out, result_path)


def embed_latest_tfidf_hashed_job(
    posts: DataFrame, dictionary: P.Dictionary, result_path: str | None, cfg: EmbedConfig = EmbedConfig()
) -> DataFrame:
    """Keep the latest crawl of each ad, fit hashed IDF on those rows, and embed them.

    Returns ``(ad_id, crawled_at, vec)``, one row per ad.
    """
    current = latest_ad_versions(posts.select("ad_id", "crawled_at", cfg.doc_col))
    words = PP.scoring_words(current, "ad_id", cfg.doc_col, cfg.language, keep=("crawled_at",))
    idf = TM.fit_hashed_idf(words, "words", cfg.num_features)
    out = P.embed_tfidf_hashed(words, dictionary, idf, "ad_id", "words", carry=("crawled_at",))
    return write_result(out, result_path)


# How often a word of each text column counts when headlines should outweigh the body.
TITLE_BOOSTS = {"title": 3.0, "body": 1.0}


def tfidf_boosted(posts: DataFrame, boosts: dict[str, float] = TITLE_BOOSTS, cfg: EmbedConfig = EmbedConfig()) -> DataFrame:
    """``(id, tfidf)`` from counts in which each column's words weigh as ``boosts`` says; no term is cut."""
    counted = PP.boosted_counts(posts, boosts, cfg.id_col, cfg.language)
    return tfidf_of_counts(counted, fit_term_index(counted), "term", cfg.id_col)


def embed_boosted_job(
    posts: DataFrame,
    dictionary: P.Dictionary,
    index_path: str,
    weights_path: str,
    result_path: str | None,
    boosts: dict[str, float] = TITLE_BOOSTS,
    cfg: EmbedConfig = EmbedConfig(),
) -> DataFrame:
    """Store a word index and boosted term weights, then pool word vectors from those two tables.

    The index ``(term, idx)`` and the weights ``(id, words, tfidf)`` can be used again
    by jobs that score with the same numbering. Returns ``(id, vec)``.
    """
    counted = PP.boosted_counts(posts, boosts, cfg.id_col, cfg.language)
    fitted = fit_term_index(counted)
    index = write_result(fitted.table.select("term", "idx"), index_path)
    weights = write_result(tfidf_of_counts(counted, fitted, "idx", cfg.id_col, carry=("words",)), weights_path)
    return write_result(P.embed_with_index(weights, dictionary, index, cfg.id_col), result_path)


def train_and_save_job(corpus: DataFrame, model_path: str, cfg: EmbedConfig = EmbedConfig()) -> None:
    """Train word vectors on the corpus and publish them in ``model_path``."""
    training = PP.training_words(corpus, cfg.id_col, cfg.doc_col)
    save_word_vectors(fit_word_vectors(training, "words", cfg.word2vec), model_path)


def score_with_saved_job(
    ads: DataFrame, model_path: str, result_path: str | None, cfg: EmbedConfig = EmbedConfig()
) -> DataFrame:
    """``(id, words, vec)`` of new ads with the word vectors last saved in ``model_path``; trains nothing."""
    return write_result(embed_corpus(ads, load_word_vectors(ads.sparkSession, model_path), cfg), result_path)


def tfidf_by_language(posts: DataFrame, cfg: EmbedConfig = EmbedConfig()) -> DataFrame:
    """``(id, language, words, tfidf)``: exact-vocabulary weights fitted on each language's rows alone."""
    words = L.scoring_words_by_language(posts, cfg.id_col, cfg.doc_col)
    vocab = TM.fit_vocabulary(words, vocab_size=cfg.vocab_size, by=(L.GROUP,))
    return L.named(TM.tfidf_vocab(words, vocab, cfg.id_col, by=(L.GROUP,)))


def embed_by_language_job(posts: DataFrame, result_path: str | None, cfg: EmbedConfig = EmbedConfig()) -> DataFrame:
    """``(id, language, words, vec)``: own stop words, word vectors and TF-IDF weights for each declared language.

    A language too small to train gives zero vectors.
    """
    words = L.scoring_words_by_language(posts, cfg.id_col, cfg.doc_col)
    vocab = TM.fit_vocabulary(words, vocab_size=cfg.vocab_size, by=(L.GROUP,))
    dictionary = L.fit_word_vectors_by_language(L.training_words_by_language(posts, cfg.doc_col), cfg.word2vec)
    vecs = P.embed_tfidf_vocab(words, dictionary, vocab, cfg.id_col, carry=("words",), by=(L.GROUP,))
    return write_result(L.named(vecs), result_path)


def embed_phrases_job(posts: DataFrame, result_path: str | None, cfg: EmbedConfig = EmbedConfig()) -> DataFrame:
    """``(id, tokens, words, vec)``: phrases are found over all rows and joined before word vectors are trained."""
    tokens = PP.training_words(posts, cfg.id_col, cfg.doc_col)
    joined = cut_lineage(join_phrases(tokens, find_phrases(tokens), cfg.id_col))
    dictionary = P.load_dictionary(cut_lineage(fit_word_vectors(joined, "words", cfg.word2vec)))
    words = joined.select(cfg.id_col, F.col("words").alias("tokens"), remove_stop_words(F.col("words"), cfg.language).alias("words"))
    return write_result(P.embed_mean(words, dictionary, cfg.id_col, carry=("tokens", "words")), result_path)


def compare_embeddings(posts: DataFrame, dictionary: P.Dictionary, cfg: EmbedConfig = EmbedConfig()) -> DataFrame:
    """``(method, n_ads, own_cosine, other_cosine)`` for plain, hashed and exact TF-IDF vectors of titles and bodies.

    The latest version of each ad gives two documents; weights are fitted on all of them together.
    """
    parts = text_parts(latest_ad_versions(posts.select(cfg.id_col, "crawled_at", "title", "body")), cfg.id_col)
    words = cut_lineage(PP.scoring_words(parts, cfg.id_col, "text", cfg.language, keep=("part",)))
    keep = {"id_col": cfg.id_col, "carry": ("part",)}
    vectors = {
        "mean": P.embed_mean(words, dictionary, **keep),
        "tfidf_hashed": P.embed_tfidf_hashed(words, dictionary, TM.fit_hashed_idf(words, "words", cfg.num_features), **keep),
        "tfidf_vocab": P.embed_tfidf_vocab(words, dictionary, TM.fit_vocabulary(words, "words", cfg.vocab_size), **keep),
    }
    rows = [own_and_other_similarity(v, dictionary.dim, cfg.id_col).select(F.lit(m).alias("method"), "*") for m, v in vectors.items()]
    return rows[0].unionByName(rows[1]).unionByName(rows[2])
