"""Predefined jobs, each applying one operator to a full table in the ``sf_dir`` directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    size,
    sort_array,
)

from martworks.llm import (
    language,
    licenses,
    main_text,
    minhash,
    mixing,
    pieces,
    top_k,
    url_filter,
)
from martworks.llm.chat import format_chats
from martworks.llm.piece_model import PieceModel
from martworks.llm.spot_signatures import cluster_by_fingerprint
from martworks.llm.url_filter import ALLOW, BLOCK, pattern_rule, site_rule
from martworks.sources.raw import source_path

SITE_RULES = (
    site_rule(ALLOW, "com/"),
    site_rule(BLOCK, "example.com/en/"),
    site_rule(ALLOW, "www.example.com/en/"),
    site_rule(BLOCK, "net/es/"),
    site_rule(BLOCK, "net/fr/"),
)
# Blocklist for gambling, pharmacy spam, adult sites, trackers, account pages and executables.
UNWANTED_URLS = (
    "^casino^",
    "^free-bets^",
    "^cheap-pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "^ads-track^",
    "^adserver^",
    "/wp-admin/",
    "/login?*redirect",
    "/checkout^",
    ".exe^",
)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# One of this many folds is held out of training to evaluate language identification.
FOLDS = 5
# Vectors whose id is a multiple of this are used as nearest-neighbour queries.
QUERY_STEP = 50


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(sf_dir, name))


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load the tokenizer from ``path``, by default ``PIECE_MODEL_FILE`` in ``$TOKENIZER_DIR``."""
    return PieceModel.load(
        path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def training_mix(docs: DataFrame) -> mixing.Mix:
    """Build a mix of 150% of the corpus, cycling weights 5, 2, 1, with up to 2 epochs per source."""
    return mixing.mix_sources(docs, weights=(5, 2, 1), share=1.5, max_epochs=2)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every page's URL by the site rules, falling back to the blocklist patterns."""
    rules = [*SITE_RULES, *(pattern_rule(BLOCK, pattern) for pattern in UNWANTED_URLS)]
    classified = url_filter.classify_urls(read_table(spark, sf_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def document_tokens(
    spark: SparkSession, sf_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document and check that decoding restores the original text."""
    encoded = pieces.encode(
        read_table(spark, sf_dir, "documents"), load_piece_model(model_path)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on all but the held-out documents."""
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    docs = read_table(spark, sf_dir, "documents").withColumn("held_out", held_out)
    model = language.train_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_language(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "mean_match")


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Find each query vector's top ``k`` neighbours by quantized inner product, excluding itself."""
    vectors = top_k.quantize(
        read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
    )
    queries = vectors.filter(col("id") % QUERY_STEP == 0)
    return top_k.top_k(queries, vectors, k, exclude_own_id=True).withColumnRenamed(
        "id", "vec_id"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan every document for licenses and locate mentions of the three most common ones."""
    scanned = licenses.scan_licenses(read_table(spark, sf_dir, "documents"))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*licenses.BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "terms",
    )


def chat_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format every conversation as training windows with loss masks."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = main_text.extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents with similar prose, ignoring boilerplate such as menus and lists."""
    return cluster_by_fingerprint(read_table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents that share 85% of their three-word shingles, directly or transitively."""
    docs = read_table(spark, sf_dir, "documents")
    return minhash.cluster_near_duplicates(docs, shingle_words=3, similarity=0.85)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    allocations = training_mix(read_table(spark, sf_dir, "documents")).allotments()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
