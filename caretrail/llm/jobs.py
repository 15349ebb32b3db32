"""Jobs that run each operator on the full tables of a data directory, using the production settings."""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    try_sum,
)

from caretrail.llm import (
    centroids,
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    near_dedup,
    packing,
    pii,
    quality,
    token_store,
    url_examples,
    url_filter,
    vector_codes,
)
from caretrail.llm.documents import document_key, checkpoint_to_table
from caretrail.llm.pii_candidates import BASE_KINDS
from caretrail.llm.tokens import Vocabulary
from caretrail.llm.url_filter import ALLOW, BLOCK, Rule
from caretrail.llm.vector_store import VectorStore
from caretrail.llm.vectors import QuantizationGrid
from caretrail.llm.warc import WebArchive
from caretrail.operators.joins import join_lookup, join_split
from caretrail.sources.tables import table_path
from caretrail.sources.versions import VersionedOutput, publish_table

SEQUENCE_LENGTH = 1024
PACKING_VOCABULARY = "byte_bpe_50k.json"
PACKING_END_ID = 2
STORE_VOCABULARY = "word_bpe_49k.json"
STORE_END_ID = 1
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def filter_urls(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to a classifier on the URL text.

    ``labelled_urls`` is the path of a Parquet training table with ``url`` and ``blocked`` columns. If omitted, the
    classifier is trained on the seed dataset in :mod:`caretrail.llm.url_examples`.
    """
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    if labelled_urls:
        training_urls = spark.read.parquet(labelled_urls)
    else:
        training_urls = url_examples.generate_labelled_urls(spark)
    return url_filter.filter_urls(
        pages, URL_RULES, url_filter.fit_url_model(training_urls)
    ).drop("url")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return near_dedup.find_near_duplicate_classes(read(spark, data_dir))


def decontaminate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, even with some words replaced."""
    docs = read(spark, data_dir).select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read(spark, data_dir, "benchmark")
    ).drop("text")


def store_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str = STORE_VOCABULARY,
    end_id: int = STORE_END_ID,
) -> DataFrame:
    """Write the corpus as entropy-coded token ids, read it back and return each document's location and checksum."""
    with VersionedOutput(spark, output_dir, "tokens").publish() as version_dir:
        token_store.write_token_store(
            read(spark, data_dir), version_dir, Vocabulary(vocabulary), end_id
        )
    return _with_checksum(token_store.read_token_store(spark, version_dir))


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = PACKING_VOCABULARY,
    end_id: int = PACKING_END_ID,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Return the sequence packing layout: the position of each document piece and the checksum of its token ids."""
    return build_packing_layout(read(spark, data_dir), vocabulary, end_id, capacity)


def write_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str = PACKING_VOCABULARY,
    end_id: int = PACKING_END_ID,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write the packed training sequences with their token ids and document boundaries."""
    pieces = packing.split_into_pieces(
        read(spark, data_dir), Vocabulary(vocabulary), end_id, capacity
    )
    return publish_table(
        packing.assemble_sequences(packing.pack_pieces(pieces, capacity)),
        output_dir,
        "sequences",
    )


def dedup_lines(
    spark: SparkSession, data_dir: str, min_chars: int = 12, min_words: int = 8
) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within one word or character edit.

    Character-level matching requires at least ``min_chars`` characters, and word-level matching ``min_words`` words.
    """
    docs = read(spark, data_dir).select("doc_id", "text")
    return line_dedup.dedup_lines(docs, min_chars=min_chars, min_words=min_words)


def identify_languages(
    spark: SparkSession,
    data_dir: str,
    vocabulary: str = MULTILINGUAL_VOCABULARY,
    max_languages: int = language_id.MAX_LANGUAGES,
) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training to measure accuracy."""
    docs = read(spark, data_dir).select(
        "doc_id", _in_fold(3, 1).alias("held_out"), "text", "lang"
    )
    training_docs = docs.filter(~col("held_out"))
    models = language_id.fit_language_models(
        training_docs, Vocabulary(vocabulary), max_languages=max_languages
    )
    return language_id.identify_languages(docs, models).drop("text", "lang")


def score_documents(
    spark: SparkSession, data_dir: str, vocabulary: str = MULTILINGUAL_VOCABULARY
) -> DataFrame:
    """Score each document with an attention model and a unigram baseline, both trained on 6/7 of the documents."""
    docs = read(spark, data_dir).select(
        "doc_id", _in_fold(7, 2).alias("held_out"), "text"
    )
    is_training = ~col("held_out")
    baseline = lm_scoring.unigram_baseline(docs, is_training)
    tokenized = lm_scoring.tokenize(
        docs.select("*", document_key()), Vocabulary(vocabulary)
    )
    model = lm_scoring.train_language_model(
        tokenized.filter(is_training), Vocabulary(vocabulary)
    )
    scored = join_split(
        lm_scoring.score_texts(tokenized, model), baseline, ["doc"], "inner"
    )
    return scored.select(
        "doc_id", "held_out", *baseline.columns[1:], "score", "n_subwords"
    )


def judge_quality(
    spark: SparkSession, data_dir: str, max_languages: int = quality.MAX_LANGUAGES
) -> DataFrame:
    """Classify each document by whether it resembles natural text in one of the corpus's languages."""
    docs = read(spark, data_dir)
    references = quality.fit_references(docs, max_languages=max_languages)
    return quality.judge_quality(docs.select("doc_id", "text"), references).drop("text")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in each document, with counts and a digest of the spans in strict formats."""

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span.is_base)
    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    detections = pii.find_personal_data(read(spark, data_dir))
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def compress_vectors(
    spark: SparkSession, data_dir: str, n_parts: int = 16, iterations: int = 2
) -> DataFrame:
    """Quantize embeddings to one byte per subvector, reporting per-vector and per-label error and a codebook digest."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    quantizer = vector_codes.fit_quantizer(vectors, n_parts, iterations=iterations)
    encoded = checkpoint_to_table(
        vector_codes.encode_vectors(vectors, quantizer).drop("embedding")
    )
    # Wrap the label in a struct to make the join key null-safe.
    encoded = encoded.withColumn("label", struct("label"))
    label_errors = checkpoint_to_table(
        encoded.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, quantizer.codebooks.ravel())).encode()
    ).hexdigest()
    hex_code = lower(F.hex("code")).alias("code")
    digest_col = lit(digest).alias("codebooks_sha256")
    enriched = join_lookup(encoded, label_errors, "label", "inner")
    return enriched.select(
        "vec_id", hex_code, "error", "label_error", digest_col, "n_measured"
    )


def cluster_vectors(
    spark: SparkSession,
    data_dir: str,
    k: int = 16,
    iterations: int = 3,
    dimensions: int = 64,
    scale: int = 64,
) -> DataFrame:
    """Assign embeddings to ``k`` clusters, reporting distance, cluster and total inertia, and a centroid digest."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "embedding")
    clustering = centroids.fit_centroids(
        vectors, QuantizationGrid(dimensions, scale), k, iterations
    )
    assignments = checkpoint_to_table(
        centroids.assign_clusters(vectors, clustering).drop("embedding")
    )
    cluster_stats = centroids.describe_clusters(assignments, clustering).select(
        "cluster",
        col("inertia").alias("cluster_inertia"),
        assignments.agg(try_sum("distance")).scalar().alias("inertia"),
        sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    enriched = assignments.join(broadcast(cluster_stats), "cluster")
    return enriched.select(
        "vec_id", "cluster", "distance", *cluster_stats.columns[1:], "n_measured"
    )


def store_vector_codes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_parts: int = 16,
    refit: bool = False,
) -> DataFrame:
    """Encode new embeddings with the store's codebooks, append the codes and return the mean error per batch."""
    store = VectorStore(spark, output_dir, "vector_codes", vector_codes.Quantizer)
    fit = partial(vector_codes.fit_quantizer, n_parts=n_parts)
    store.add(
        read(spark, data_dir, "embeddings"), fit, vector_codes.encode_vectors, refit
    )
    return store.drift("error")


def restore_vectors(spark: SparkSession, codes_dir: str) -> DataFrame:
    """Decode the ``output_dir`` of :func:`store_vector_codes` into approximate embeddings."""
    store = VectorStore(spark, codes_dir, "vector_codes", vector_codes.Quantizer)
    quantizer = store.model()
    embedding = (
        vector_codes.decode_vector("code", quantizer)
        if quantizer
        else array().cast("array<double>")
    )
    return store.rows().select("vec_id", "version", embedding.alias("embedding"))


def store_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k: int = 16,
    dimensions: int = 64,
    scale: int = 64,
    refit: bool = False,
) -> DataFrame:
    """Add new embeddings to the stored clusters, keeping centroids fixed, and return the mean distance per batch."""
    store = VectorStore(spark, output_dir, "clusters", centroids.Clustering)
    fit = partial(
        centroids.fit_centroids, grid=QuantizationGrid(dimensions, scale), k=k
    )
    store.add(
        read(spark, data_dir, "embeddings"), fit, centroids.assign_clusters, refit
    )
    return store.drift("distance")


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to indexed WARC archives, then fetch each through the index and summarize its record."""
    pages = read(spark, data_dir, "pages")
    with VersionedOutput(spark, output_dir, "web_archive").publish() as version_dir:
        archive = WebArchive(spark, version_dir)
        archive.write(pages)
    payload_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = archive.fetch(archive.index.of_urls(pages), payload_cols)
    return records.select("page_id", *payload_cols, "record_type", "refers_to")


def fetch_domain(spark: SparkSession, archive_dir: str, domain: str) -> DataFrame:
    """Fetch the pages of a domain and its subdomains from the ``output_dir`` of :func:`archive_pages`."""
    archive = WebArchive(
        spark, VersionedOutput(spark, archive_dir, "web_archive").latest()
    )
    return archive.fetch(
        archive.index.of_domain(domain), {"html": col("payload").cast("string")}
    )


def index_crawl(spark: SparkSession, crawl_dir: str) -> DataFrame:
    """Build the capture index for the WARC files in ``<crawl_dir>/archives`` and return all captures."""
    archive = WebArchive(spark, crawl_dir)
    archive.index_archives()
    return archive.index.everything()


def build_packing_layout(
    docs: DataFrame,
    vocabulary: str = PACKING_VOCABULARY,
    end_id: int = PACKING_END_ID,
    capacity: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Split ``docs`` into pieces and pack them, replacing token ids with a checksum to avoid shuffling the ids."""
    pieces = packing.split_into_pieces(docs, Vocabulary(vocabulary), end_id, capacity)
    return packing.pack_pieces(_with_checksum(pieces), capacity)


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _in_fold(n_folds: int, fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
