"""Named queries over a folder of Parquet tables.

Each function takes a Spark session and the folder holding ``ad_posts``,
``raw_ad_lines``, ``ad_weights``, ``ad_vectors``, ``word_vectors`` and
``embeddings`` (as ``<name>.parquet``) and returns a DataFrame. Queries that
write results put them in a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpool.config import DEFAULT_VOCAB_SIZE
from docpool.functions.hashing import DEFAULT_NUM_FEATURES, term_bucket
from docpool.operators import pooling as P
from docpool.operators import preprocess as PP
from docpool.operators import terms as TM
from docpool.runtime import fresh_path
from docpool.sources import corpus as C
from docpool.sources import json_dump as J
from docpool.sources.tables import read_table


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_posts")


def _scoring(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return PP.scoring_words(_posts(spark, data_dir), keep=keep)


def _dictionary(spark: SparkSession, data_dir: str) -> P.Dictionary:
    return P.load_dictionary(read_table(spark, data_dir, "word_vectors"))


# --- text cleaning ---------------------------------------------------------


def strip_punctuation(spark, data_dir):
    return PP.strip_punctuation(_posts(spark, data_dir))


def tokenize(spark, data_dir):
    return PP.tokenize(_posts(spark, data_dir))


def remove_stop_words(spark, data_dir):
    return PP.remove_stop_words(_posts(spark, data_dir))


def mask_numbers(spark, data_dir):
    return PP.mask_numbers(_posts(spark, data_dir))


def preprocess_keep_stop_words(spark, data_dir):
    return PP.preprocess(_posts(spark, data_dir), remove_stop_words=False)


def preprocess_remove_stop_words(spark, data_dir):
    return PP.preprocess(_posts(spark, data_dir), remove_stop_words=True)


def preprocess_mask_numbers(spark, data_dir):
    return PP.preprocess(_posts(spark, data_dir), remove_stop_words=True, replace_numbers=True)


def preprocess_mask_numbers_keep_stop_words(spark, data_dir):
    return PP.preprocess(_posts(spark, data_dir), remove_stop_words=False, replace_numbers=True)


def preprocess_by_language(spark, data_dir):
    return PP.preprocess_by_language(_posts(spark, data_dir))


def document_token_stats(spark, data_dir):
    return PP.document_token_stats(_posts(spark, data_dir))


# --- sources and sinks -----------------------------------------------------


def read_json_corpus(spark, data_dir):
    return J.read_json_corpus(read_table(spark, data_dir, "raw_ad_lines"))


def parse_ad_dump(spark, data_dir):
    lines = read_table(spark, data_dir, "raw_ad_lines")
    C.write_result(J.bad_json_lines(lines), fresh_path(spark, "bad-lines"))
    return J.parse_ad_dump(lines)


def bad_json_lines(spark, data_dir):
    return J.bad_json_lines(read_table(spark, data_dir, "raw_ad_lines"))


def convert_json_corpus(spark, data_dir):
    return J.convert_json_corpus(
        read_table(spark, data_dir, "raw_ad_lines"),
        fresh_path(spark, "corpus"),
        fresh_path(spark, "bad-lines"),
    )


def read_parquet_corpus(spark, data_dir):
    return C.read_parquet_corpus(spark, f"{data_dir.rstrip('/')}/ad_posts.parquet", "ad_id", "body")


def write_embeddings(spark, data_dir):
    vecs = P.embed_mean(_scoring(spark, data_dir), _dictionary(spark, data_dir))
    return C.write_result(vecs, fresh_path(spark, "embeddings"))


# --- term statistics -------------------------------------------------------


def build_vocabulary(spark, data_dir):
    vocab = TM.fit_vocabulary(_scoring(spark, data_dir))
    return vocab.table.select("term", "idx", "total")


def vocabulary_cut_terms(spark, data_dir):
    ranked = TM.ranked_terms(_scoring(spark, data_dir))
    return ranked.where(F.col("position") >= 5000).select("term", "total", "position")


def term_counts_vocab(spark, data_dir):
    words = _scoring(spark, data_dir)
    vocab = TM.fit_vocabulary(words)
    out = TM.vocab_term_counts(words, vocab)
    counts = F.transform("entries", lambda e: F.struct(e["idx"].alias("idx"), e["term"].alias("term"), e["count"].alias("count")))
    return out.select("ad_id", counts.alias("counts"))


def normalize_tf_vocab(spark, data_dir):
    words = _scoring(spark, data_dir)
    vocab = TM.fit_vocabulary(words)
    out = TM.vocab_term_counts(words, vocab)
    tf = F.transform("entries", lambda e: F.struct(e["idx"].alias("idx"), (e["count"] / F.col("vocab_total")).alias("tf")))
    return out.select("ad_id", tf.alias("tf"))


def inverse_doc_freq_vocab(spark, data_dir):
    vocab = TM.fit_vocabulary(_scoring(spark, data_dir))
    return vocab.table.select("idx", "term", "df", "idf")


def tfidf_vocab(spark, data_dir):
    words = _scoring(spark, data_dir)
    return TM.tfidf_vocab(words, TM.fit_vocabulary(words))


def tfidf_vocab_small_cap(spark, data_dir):
    words = _scoring(spark, data_dir)
    return TM.tfidf_vocab(words, TM.fit_vocabulary(words, vocab_size=5000), keep_words=False)


def tfidf_title_boosted(spark, data_dir):
    from docpool.plans.jobs import tfidf_boosted

    return tfidf_boosted(_posts(spark, data_dir))


def per_language_tfidf(spark, data_dir):
    from docpool.plans.jobs import tfidf_by_language

    return tfidf_by_language(_posts(spark, data_dir))


def hashed_term_index(spark, data_dir):
    return TM.hashed_term_index(_scoring(spark, data_dir))


def hashed_bucket_collisions(spark, data_dir):
    return TM.hashed_bucket_collisions(TM.hashed_term_index(_scoring(spark, data_dir)))


def term_counts_hashed(spark, data_dir):
    return TM.term_counts_hashed(_scoring(spark, data_dir))


def normalize_tf_hashed(spark, data_dir):
    out = TM.term_counts_hashed(_scoring(spark, data_dir), keep_words=True)
    n = F.size("words")
    tf = F.transform("counts", lambda e: F.struct(e["idx"].alias("idx"), (e["count"] / n).alias("tf")))
    return out.select("ad_id", tf.alias("tf"))


def inverse_doc_freq_hashed(spark, data_dir):
    return TM.fit_hashed_idf(_scoring(spark, data_dir)).table.select("idx", "df", "idf")


def tfidf_hashed(spark, data_dir):
    words = _scoring(spark, data_dir)
    return TM.tfidf_hashed(words, TM.fit_hashed_idf(words))


def tfidf_hashed_small_space(spark, data_dir):
    words = _scoring(spark, data_dir)
    return TM.tfidf_hashed(words, TM.fit_hashed_idf(words, num_features=1024), keep_words=False)


def tfidf_hashed_fixed_idf(spark, data_dir):
    idf = TM.fit_hashed_idf(_scoring(spark, data_dir))
    scored = read_table(spark, data_dir, "ad_weights").select("ad_id", "words")
    return TM.tfidf_hashed(scored, idf, keep_words=False)


# --- embeddings -----------------------------------------------------------


def index_word_vectors_vocab(spark, data_dir):
    vocab = TM.fit_vocabulary(_scoring(spark, data_dir))
    d = _dictionary(spark, data_dir)
    v = vocab.table.select(F.col("term").alias("word"), "idx")
    from docpool.runtime import join_lookup

    return join_lookup(d.table, v, "word", "inner", vocab.size_bytes).select("word", "idx", "vector")


def index_word_vectors_hashed(spark, data_dir):
    d = read_table(spark, data_dir, "word_vectors")
    return d.select("word", term_bucket(F.col("word"), DEFAULT_NUM_FEATURES).alias("idx"), "vector")


def embed_mean(spark, data_dir):
    return P.embed_mean(_scoring(spark, data_dir), _dictionary(spark, data_dir))


def embed_tfidf_hashed(spark, data_dir):
    words = _scoring(spark, data_dir)
    return P.embed_tfidf_hashed(words, _dictionary(spark, data_dir), TM.fit_hashed_idf(words))


def embed_tfidf_vocab(spark, data_dir):
    words = _scoring(spark, data_dir)
    return P.embed_tfidf_vocab(words, _dictionary(spark, data_dir), TM.fit_vocabulary(words))


def embed_with_weights(spark, data_dir):
    return P.embed_with_weights(read_table(spark, data_dir, "ad_weights"), _dictionary(spark, data_dir))


def weighted_vector_sum_dense(spark, data_dir):
    v = read_table(spark, data_dir, "ad_vectors")
    return P.weighted_vector_sum(v, ["advertiser_id", "model_version"], "vec", F.col("weight"))


def weighted_vector_sum_sparse(spark, data_dir):
    return P.sparse_vector_sum(read_table(spark, data_dir, "ad_weights"), ["advertiser_id"], "tfidf")


def label_vector_sums(spark, data_dir):
    e = read_table(spark, data_dir, "embeddings")
    return P.weighted_vector_sum(e, ["label"], "embedding", None, count_name="n")


def dictionary_coverage(spark, data_dir):
    words = _scoring(spark, data_dir, keep=("lang",))
    d = _dictionary(spark, data_dir)
    from docpool.operators.reports import dictionary_coverage as cov

    return cov(words, d)


# --- current versions and keyed tables -----------------------------------


def latest_ad_versions(spark, data_dir):
    from docpool.operators.versions import latest_ad_versions as latest

    return latest(_posts(spark, data_dir))


_EMBEDDINGS_SCHEMA = "ad_id bigint, crawled_at timestamp, vec array<double>"


def _embeddings_table(spark, path):
    from pyspark.sql.types import _parse_datatype_string

    from docpool.operators.versions import VersionedTable

    return VersionedTable(spark, path, "ad_id", "crawled_at", _parse_datatype_string(_EMBEDDINGS_SCHEMA))


def upsert_ad_embeddings(spark, data_dir):
    """Merge the crawl into a new embeddings table, one batch per crawl month, oldest last."""
    from docpool.functions.time import in_utc_month, utc_month
    from docpool.streaming.jobs import merge_ad_embeddings

    posts = _posts(spark, data_dir)
    table = _embeddings_table(spark, fresh_path(spark, "ad-embeddings"))
    d = _dictionary(spark, data_dir)
    months = [r[0] for r in posts.select(utc_month(F.col("crawled_at")).alias("m")).distinct().orderBy(F.desc("m")).collect()]
    for i, m in enumerate(months):
        merge_ad_embeddings(table, posts.where(in_utc_month(F.col("crawled_at"), m)), d, i)
    return table.read()


# --- reports ---------------------------------------------------------------


def crawl_daily_stats(spark, data_dir):
    from docpool.operators.reports import crawl_daily_stats as stats

    return stats(_posts(spark, data_dir))


def lang_mismatch_report(spark, data_dir):
    from docpool.operators.reports import lang_mismatch_report as report

    return C.write_result(report(_posts(spark, data_dir)), fresh_path(spark, "lang-mismatch"))


def advertiser_posting_profile(spark, data_dir):
    from docpool.operators.reports import advertiser_posting_profile as profile

    return profile(_posts(spark, data_dir))


def invalid_vectors(spark, data_dir):
    from docpool.operators.reports import invalid_vectors as check

    return C.write_result(check(read_table(spark, data_dir, "ad_vectors")), fresh_path(spark, "invalid-vectors"))


def advertiser_weighted_centroids(spark, data_dir):
    from docpool.operators.reports import advertiser_weighted_centroids as centroids

    return centroids(read_table(spark, data_dir, "ad_vectors"))


def advertiser_centroids(spark, data_dir):
    from docpool.operators.reports import group_mean_vectors

    d = _dictionary(spark, data_dir)
    vecs = P.embed_mean(_scoring(spark, data_dir, keep=("advertiser_id",)), d, carry=("advertiser_id",))
    return group_mean_vectors(vecs, "advertiser_id", "vec", d.dim)


# --- similarity, clustering, grouping -------------------------------------


def _candidate_vectors(spark, data_dir):
    from docpool.operators.similarity import latest_vectors

    v = read_table(spark, data_dir, "ad_vectors")
    # A later row without a usable vector does not hide an earlier one.
    v = v.where(F.col("vec").isNotNull() & F.exists("vec", lambda x: x != 0.0))
    return latest_vectors(v, ["ad_id", "model_version"])


def nearest_ads(spark, data_dir):
    from docpool.operators.similarity import exact_top_k

    return exact_top_k(_candidate_vectors(spark, data_dir), ["model_version"], "ad_id", "vec", 5, neighbour_col="neighbour_ad_id")


def approx_nearest_ads(spark, data_dir):
    from docpool.operators.similarity import approx_top_k

    return approx_top_k(_candidate_vectors(spark, data_dir), ["model_version"], "ad_id", "vec", 5, neighbour_col="neighbour_ad_id")


def similar_ad_pairs(spark, data_dir, threshold: float = 0.95):
    from docpool.operators.similarity import pairs_above

    cands = _candidate_vectors(spark, data_dir).where("ad_id IS NOT NULL AND model_version IS NOT NULL")
    pairs = pairs_above(cands, ["model_version"], "ad_id", "vec", threshold, owner_col="advertiser_id")
    return pairs.withColumnRenamed("same_owner", "same_advertiser")


def similar_advertisers(spark, data_dir):
    from docpool.operators.reports import advertiser_weighted_centroids as centroids
    from docpool.operators.similarity import exact_top_k

    profiles = centroids(read_table(spark, data_dir, "ad_vectors"))
    return exact_top_k(profiles, ["model_version"], "advertiser_id", "vec", 5, neighbour_col="neighbour_id").select(
        "advertiser_id", "model_version", "rank", "neighbour_id", "cosine"
    )


# Free-text query used by the catalog entry of the text search.
DEFAULT_SEARCH_TEXT = "lunoso dotibi zamö papro dorga sula quan tana"


def search_ads_by_text(spark, data_dir, q: str = DEFAULT_SEARCH_TEXT, k: int = 10):
    from docpool.operators.search import search_by_text
    from docpool.operators.versions import latest_ad_versions as latest

    return search_by_text(latest(_posts(spark, data_dir)), _dictionary(spark, data_dir), q, k)


def cluster_ad_vectors(spark, data_dir, k: int = 20):
    from docpool.operators.grouping import kmeans_fixed_point
    from docpool.operators.similarity import latest_vectors

    v = read_table(spark, data_dir, "ad_vectors").where(F.col("model_version") == "w2v-32-2025")
    v = v.where(F.col("vec").isNotNull() & (F.size("vec") > 0) & ~F.forall("vec", lambda x: x == 0.0))
    return kmeans_fixed_point(latest_vectors(v, ["ad_id"]), "ad_id", "vec", k)


def _current_word_sets(spark, data_dir):
    from docpool.operators.versions import latest_ad_versions as latest

    return PP.scoring_words(latest(_posts(spark, data_dir)))


def near_duplicate_groups(spark, data_dir):
    from docpool.operators.grouping import near_duplicate_groups as groups

    return groups(_current_word_sets(spark, data_dir))


def approx_near_duplicate_groups(spark, data_dir):
    from docpool.operators.grouping import approx_near_duplicate_groups as groups

    return groups(_current_word_sets(spark, data_dir))


# --- trends and keywords ---------------------------------------------------


def embedding_drift_by_month(spark, data_dir):
    from docpool.operators.trends import embedding_drift_by_month as drift
    from docpool.operators.versions import latest_ad_versions as latest

    d = _dictionary(spark, data_dir)
    words = PP.scoring_words(latest(_posts(spark, data_dir)), keep=("posted_at",))
    return drift(P.embed_mean(words, d, carry=("posted_at",)), d.dim)


def category_keywords(spark, data_dir):
    from docpool.operators.trends import category_keywords as keywords
    from docpool.operators.versions import latest_ad_versions as latest

    return keywords(PP.scoring_words(latest(_posts(spark, data_dir)), keep=("category",)))


def rising_terms(spark, data_dir):
    from docpool.operators.trends import rising_terms as rising
    from docpool.operators.versions import latest_ad_versions as latest

    return rising(PP.scoring_words(latest(_posts(spark, data_dir)), keep=("posted_at",)))


def top_terms_per_ad(spark, data_dir):
    from docpool.operators.trends import top_terms_per_row

    words = _scoring(spark, data_dir)
    return top_terms_per_row(TM.tfidf_vocab(words, TM.fit_vocabulary(words), keep_words=False))


def top_corpus_terms(spark, data_dir):
    from docpool.operators.trends import top_corpus_terms as top

    return top(_scoring(spark, data_dir))


def stale_weight_indices(spark, data_dir):
    return TM.stale_weight_indices(read_table(spark, data_dir, "ad_weights"))


def approx_distinct_terms(spark, data_dir):
    from docpool.operators.trends import approx_distinct_terms as approx

    return approx(_scoring(spark, data_dir, keep=("category",)))


def approx_top_terms(spark, data_dir):
    from docpool.operators.trends import approx_top_terms as approx

    return approx(_scoring(spark, data_dir))


# --- training and end-to-end jobs -----------------------------------------


def fit_word_vectors(spark, data_dir):
    from docpool.operators.word2vec import fit_word_vectors as fit

    return fit(PP.training_words(_posts(spark, data_dir)))


def embed_corpus_job(spark, data_dir):
    from docpool.plans.jobs import embed_corpus_job as job

    corpus = C.read_parquet_corpus(spark, f"{data_dir.rstrip('/')}/ad_posts.parquet")
    return job(corpus, fresh_path(spark, "embed-corpus"))


def ingest_and_embed_job(spark, data_dir):
    from docpool.plans.jobs import embed_corpus_job as job

    corpus = J.convert_json_corpus(
        read_table(spark, data_dir, "raw_ad_lines"), fresh_path(spark, "corpus"), fresh_path(spark, "bad-lines")
    )
    return job(corpus, fresh_path(spark, "ingest-embed"))


def train_and_embed_tfidf_hashed_job(spark, data_dir):
    from docpool.config import EmbedConfig
    from docpool.plans.jobs import embed_corpus_job as job

    return job(_posts(spark, data_dir), fresh_path(spark, "embed-hashed"), EmbedConfig(weighting="hashed"))


def train_and_embed_tfidf_vocab_job(spark, data_dir):
    from docpool.config import EmbedConfig
    from docpool.plans.jobs import embed_corpus_job as job

    return job(_posts(spark, data_dir), fresh_path(spark, "embed-vocab"), EmbedConfig(weighting="vocab"))


def tfidf_hashed_job(spark, data_dir):
    from docpool.plans.jobs import tfidf_job

    return tfidf_job(_posts(spark, data_dir), fresh_path(spark, "tfidf-hashed"), "hashed")


def tfidf_vocab_job(spark, data_dir):
    from docpool.plans.jobs import tfidf_job

    return tfidf_job(_posts(spark, data_dir), fresh_path(spark, "tfidf-vocab"), "vocab")


def embed_given_vectors_job(spark, data_dir):
    from docpool.plans.jobs import embed_with_dictionary_job

    return embed_with_dictionary_job(_posts(spark, data_dir), _dictionary(spark, data_dir), fresh_path(spark, "embed-given"))


def embed_given_weights_job(spark, data_dir):
    from docpool.plans.jobs import embed_given_weights_job as job

    return job(read_table(spark, data_dir, "ad_weights"), _dictionary(spark, data_dir), fresh_path(spark, "embed-weights"))


def embed_latest_tfidf_hashed_job(spark, data_dir):
    from docpool.plans.jobs import embed_latest_tfidf_hashed_job as job

    return job(_posts(spark, data_dir), _dictionary(spark, data_dir), fresh_path(spark, "embed-latest"))


def embed_title_boosted_job(spark, data_dir):
    from docpool.plans.jobs import embed_boosted_job as job

    return job(_posts(spark, data_dir), _dictionary(spark, data_dir), fresh_path(spark, "word-index"),
               fresh_path(spark, "term-weights"), fresh_path(spark, "embed-boosted"))


def train_save_and_score_job(spark, data_dir):
    """Train on the stored ads, then score the raw dump with nothing but the saved vectors."""
    from docpool.plans.jobs import score_with_saved_job, train_and_save_job

    model = fresh_path(spark, "word-vectors")
    train_and_save_job(_posts(spark, data_dir), model)
    return score_with_saved_job(read_json_corpus(spark, data_dir), model, fresh_path(spark, "scored"))


def embed_per_language_job(spark, data_dir):
    from docpool.plans.jobs import embed_by_language_job as job

    return job(_posts(spark, data_dir), fresh_path(spark, "embed-languages"))


def compare_ad_embeddings(spark, data_dir):
    from docpool.plans.jobs import compare_embeddings

    return compare_embeddings(_posts(spark, data_dir), _dictionary(spark, data_dir))


def embed_sif_job(spark, data_dir):
    """Vectors with smooth inverse frequency weights, so that ads without common ground don't look alike."""
    from docpool.operators.smooth_weights import embed_smoothed

    vecs = embed_smoothed(_scoring(spark, data_dir), _dictionary(spark, data_dir))
    return C.write_result(vecs, fresh_path(spark, "embed-smoothed"))


def embed_phrases_job(spark, data_dir):
    """Vectors of ads in which names and other fixed phrases are words of their own."""
    from docpool.plans.jobs import embed_phrases_job as job

    return job(_posts(spark, data_dir), fresh_path(spark, "embed-phrases"))


# --- filing, previews and profiles of current ads ----------------------------


def _current(spark, data_dir, *columns):
    """The latest version of each ad; only the columns that are asked for are read."""
    from docpool.operators.versions import latest_ad_versions as latest

    return latest(_posts(spark, data_dir).select("ad_id", "crawled_at", *columns))


def suggest_ad_category(spark, data_dir):
    """For each ad without a site section, the section whose ads are closest to it."""
    from docpool.operators.sections import suggest_sections

    d = _dictionary(spark, data_dir)
    words = PP.scoring_words(_current(spark, data_dir, "category", "body"), keep=("category",))
    return suggest_sections(P.embed_mean(words, d, carry=("category",)), d.dim)


def advertiser_term_drift(spark, data_dir):
    """How much each advertiser's choice of words changed from one posting month to the next."""
    from docpool.operators.profiles import term_drift

    ads = _current(spark, data_dir, "advertiser_id", "posted_at", "body")
    return term_drift(PP.scoring_words(ads, keep=("advertiser_id", "posted_at")))


def evaluate_ad_vectors_job(spark, data_dir):
    """How well mean vectors tell the site section of ads from advertisers that the model never saw."""
    from docpool.operators.evaluation import predict_labels
    from docpool.operators.sections import section

    ads = _current(spark, data_dir, "advertiser_id", "category", "body").withColumn("section", section(F.col("category")))
    words = PP.scoring_words(ads.where("section IS NOT NULL"), keep=("advertiser_id", "section"))
    vecs = P.embed_mean(words, _dictionary(spark, data_dir), carry=("advertiser_id", "section"))
    return predict_labels(vecs, "section", "advertiser_id")


def ad_key_sentences(spark, data_dir):
    """One sentence of each ad as its preview in search results."""
    from docpool.operators.key_sentences import key_sentences

    return key_sentences(_current(spark, data_dir, "body"), _dictionary(spark, data_dir))


def match_wanted_ads(spark, data_dir):
    """For each ad of the section "wanted", the ten ads of other advertisers whose words fit it best."""
    from docpool.operators.matching import match_offers
    from docpool.operators.sections import section

    ads = _current(spark, data_dir, "advertiser_id", "category", "title", "body").withColumn(
        "text", F.concat_ws("\n", "title", "body"))
    words = PP.scoring_words(ads, doc_col="text", keep=("advertiser_id", "category"))
    return match_offers(words, section(F.col("category")) == "wanted")


def word_vector_neighbors(spark, data_dir):
    """The ten nearest words of each dictionary word, to audit word vectors before they are pooled."""
    from docpool.operators.word2vec import word_neighbours

    return word_neighbours(read_table(spark, data_dir, "word_vectors"))


# --- streams ---------------------------------------------------------------


def _stream_of(spark, data_dir, name):
    from docpool.streaming.jobs import read_stream

    # A table is one file or a folder of files; the pattern finds the rows of both.
    return read_stream(spark, f"{data_dir.rstrip('/')}/{name}*.parquet", spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet").schema)


def _stream_result(spark, fn, name, schema_ddl, *args):
    from pyspark.sql.types import _parse_datatype_string

    from docpool.streaming.jobs import read_output

    out, ckpt = fresh_path(spark, f"{name}-out"), fresh_path(spark, f"{name}-ckpt")
    fn(*args, out, ckpt)
    return read_output(spark, out, _parse_datatype_string(schema_ddl))


def stream_preprocess(spark, data_dir):
    from docpool.streaming import jobs as S

    return _stream_result(spark, S.stream_preprocess, "stream-preprocess",
                          "ad_id bigint, tokens array<string>, words array<string>", _stream_of(spark, data_dir, "ad_posts"))


def stream_term_counts_hashed(spark, data_dir):
    from docpool.streaming import jobs as S

    return _stream_result(spark, S.stream_term_counts_hashed, "stream-counts",
                          "ad_id bigint, counts array<struct<idx:int,count:bigint>>", _stream_of(spark, data_dir, "ad_posts"))


def stream_embed_mean(spark, data_dir):
    from docpool.streaming import jobs as S

    return _stream_result(spark, S.stream_embed_mean, "stream-embed", "ad_id bigint, vec array<double>",
                          _stream_of(spark, data_dir, "ad_posts"), _dictionary(spark, data_dir))


def stream_embed_with_weights(spark, data_dir):
    from docpool.streaming import jobs as S

    return _stream_result(spark, S.stream_embed_with_weights, "stream-weights", "ad_id bigint, vec array<double>",
                          _stream_of(spark, data_dir, "ad_weights"), _dictionary(spark, data_dir))


def stream_tfidf_hashed_fixed_idf(spark, data_dir):
    from docpool.runtime import cut_lineage
    from docpool.streaming import jobs as S

    idf = TM.fit_hashed_idf(_scoring(spark, data_dir))
    idf.table = cut_lineage(idf.table)
    return _stream_result(spark, S.stream_tfidf_hashed_fixed_idf, "stream-tfidf",
                          "ad_id bigint, tfidf array<struct<idx:int,weight:double>>",
                          _stream_of(spark, data_dir, "ad_weights"), idf)


def embed_tfidf_vocab_streaming(spark, data_dir):
    """Vectors of the dump's ads as they arrive, weighted by a vocabulary fitted once on the stored ads."""
    from docpool.sources.models import frozen_vocabulary
    from docpool.streaming import jobs as S

    vocab = frozen_vocabulary(spark, fresh_path(spark, "vocabulary"), lambda: TM.fit_vocabulary(_scoring(spark, data_dir)))
    return _stream_result(spark, S.stream_embed_vocab, "stream-vocab", "ad_id string, vec array<double>",
                          _stream_of(spark, data_dir, "raw_ad_lines"), _dictionary(spark, data_dir), vocab)


def stream_convert_json_corpus(spark, data_dir):
    from pyspark.sql.types import _parse_datatype_string

    from docpool.streaming import jobs as S

    corpus, bad, ckpt = fresh_path(spark, "stream-corpus"), fresh_path(spark, "stream-bad"), fresh_path(spark, "stream-convert-ckpt")
    S.stream_convert_json_corpus(_stream_of(spark, data_dir, "raw_ad_lines"), corpus, bad, ckpt)
    return S.read_output(spark, corpus, _parse_datatype_string("ad_id string, body string"))


def stream_term_totals(spark, data_dir):
    from docpool.streaming import jobs as S

    out, ckpt = fresh_path(spark, "stream-totals-out"), fresh_path(spark, "stream-totals-ckpt")
    S.stream_term_totals(_stream_of(spark, data_dir, "ad_posts"), out, ckpt)
    return S.read_term_totals(spark, out)


def stream_daily_posting_counts(spark, data_dir):
    from docpool.streaming import jobs as S

    out, ckpt = fresh_path(spark, "stream-daily-out"), fresh_path(spark, "stream-daily-ckpt")
    S.stream_daily_posting_counts(_stream_of(spark, data_dir, "ad_posts"), out, ckpt)
    return S.read_daily_posting_counts(spark, out)


def stream_upsert_ad_embeddings(spark, data_dir):
    from docpool.streaming import jobs as S

    table = _embeddings_table(spark, fresh_path(spark, "stream-ad-embeddings"))
    S.stream_upsert_ad_embeddings(_stream_of(spark, data_dir, "ad_posts"), table, _dictionary(spark, data_dir),
                                  fresh_path(spark, "stream-upsert-ckpt"))
    return table.read()


def stream_current_idf(spark, data_dir):
    """The IDF of current ads, kept by a stream in which new versions take back the terms of old ones."""
    from docpool.streaming import current_terms as S

    folder = fresh_path(spark, "stream-current-terms")
    S.stream_document_frequencies(_stream_of(spark, data_dir, "ad_posts"), folder, fresh_path(spark, "stream-current-ckpt"))
    return S.current_idf(spark, folder)
