"""The operators applied to a folder of stored tables, with their results as narrow columns and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlog.llm import byte_bpe, chunk_fingerprints, language_id, packing, page_text, perplexity, secret_scan, simhash
from chainlog.llm.hard_negatives import mine_hard_negatives
from chainlog.llm.license_notices import find_licenses
from chainlog.llm.line_dedup import drop_repeated_lines
from chainlog.llm.url_filter import judge_urls
from chainlog.llm.vector_clusters import cluster_vectors
from chainlog.llm.whole_vectors import whole_components
from chainlog.session import materialize, ship_package

HELD_OUT_FOLDS = 5
# (host, path, verdict) of the address rules.
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
BASE_SECRETS = ("assign", "access", "hex")


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select(*columns)


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, those dropped as repeats of earlier documents, and the digest of the rest."""
    kept = drop_repeated_lines(_documents(spark, folder, "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the predicted language, learned from four fifths of the documents."""
    documents = _documents(spark, folder, "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0
    model = language_id.train_language_model(documents.where(~held_out))
    found = language_id.identify_language(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens' checksum and its place in a training sequence."""
    return pack_documents(_documents(spark, folder, "doc_id", "text"), known_words=600_000)


def pack_documents(documents: DataFrame, known_words: int = packing.KNOWN_WORDS) -> DataFrame:
    pieces = packing.tokenize(documents, tokenizer_file("word_bpe_49k.json"), known_words=known_words)
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return packing.pack(materialize(narrow, "pieces"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: numbers and places of the secrets in its text."""
    found = secret_scan.find_secrets(_documents(spark, folder, "doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in BASE_SECRETS),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its fingerprint, that of a half-replaced copy, and how much of it that copy and the next document hold."""
    ship_package(spark)
    documents = _documents(spark, folder, "doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    rows = chunk_fingerprints.with_next(documents, "doc_id", ["text"])
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next.text", F.lit(1), half))
    # Fingerprints are made after rows have met their next ones, so that only texts are shuffled.
    marked = rows.select("*", edited.alias("edited")).select(
        "doc_id",
        n_chars.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        chunk_fingerprints.text_fingerprint("text").alias("fingerprint"),
        chunk_fingerprints.text_fingerprint("edited").alias("edited_fingerprint"),
        chunk_fingerprints.text_fingerprint("next.text").alias("next_fingerprint"),
    )
    return marked.select(
        *marked.columns[:-1],
        chunk_fingerprints.containment("fingerprint", "edited_fingerprint").alias("near_edited"),
        chunk_fingerprints.containment("fingerprint", "next_fingerprint").alias("near_next"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its host, path, the address rule that decides and the verdict."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of its text, its perplexity and whether it is kept."""
    return perplexity.judge_quality(_documents(spark, folder, "doc_id", "text", "lang"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: digests of its byte-level token ids and of the bytes decoded from them."""
    ship_package(spark)
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    trips = _documents(spark, folder, "doc_id", "text").select("doc_id", byte_bpe.round_trip("text", ranks).alias("trip"))
    return trips.select(
        "doc_id",
        F.expr("CAST(octet_length(trip.ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the least document of its group of near-duplicates."""
    return simhash.near_duplicates(_documents(spark, folder, "doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: its main text."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    found = page_text.extract_text(pages)
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its cluster, the squared distance to its centroid, and the inertia and digest of the cluster."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    vectors = embeddings.select("vec_id", whole_components("embedding", 64).alias("vector"))
    assigned, clusters = cluster_vectors(vectors)
    described = clusters.select(
        "cluster",
        F.col("inertia").cast("bigint").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).cast("bigint").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    # One row per cluster.
    return assigned.join(F.broadcast(described), "cluster").select("vec_id", "cluster", "distance", *described.columns[1:])


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Per anchor and similar vector of its label: the vectors of other labels that come nearest below it.

    Every hundredth vector is an anchor, and every seventh goes by the next label, as if mislabelled.
    """
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = embeddings.select("vec_id", label.alias("label"), whole_components("embedding", 256).alias("vector"))
    return mine_hard_negatives(vectors, F.col("vec_id") % 100 == 0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the places of license names, and the labels of these and of notices that may have errors."""
    found = find_licenses(_documents(spark, folder, "doc_id", "text"))
    names = F.filter("licenses", lambda x: x["is_phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")
    words = F.transform(names, lambda x: x["first_word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("bigint").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["likeness"])), F.lit(0.0)).alias("score"),
        F.transform("licenses", lambda x: F.concat_ws(":", x["label"], x["start"].cast("string"), x["end"].cast("string"))).alias("places"),
    )
