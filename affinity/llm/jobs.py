"""Runnable corpus jobs: each takes a session and the folder with the corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import (
    decontaminate, language, mixing, nearest, personal_data, quality, secrets, sharding, simhash, spans, toxicity, vector_codes, vectors, warc, whitening,
)
from affinity.session import materialize, new_run_folder

GOOD_SCORE = 0.3
TOXIC_PROBABILITY = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all web pages as WARC files and list the records read back from them."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    uri = lambda key: F.concat(F.lit("urn:page:"), F.coalesce(key.cast("string"), F.lit("none")))
    records = warc.mark_revisits(pages, "page_id", "html").select(
        uri(F.col("page_id")).alias("record_id"), F.col("url").alias("target_uri"), F.col("html").alias("payload"),
        F.when(F.col("first_key").isNotNull(), uri(F.col("first_key"))).alias("refers_to"),
    )
    path = new_run_folder(spark, "archives")
    warc.write_archives(records, path)
    page = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return warc.read_archives(spark, path, payloads=False).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", page(F.col("refers_to")).alias("refers_to")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how well it is covered."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _span_report(docs: DataFrame, found: Column, kinds: tuple[str, ...]) -> DataFrame:
    """Per document: base spans by kind, a digest of them, and all spans."""
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id",
        *[spans.count_of(F.col("found"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans.joined(spans.base_only(F.col("found"))), 256).alias("base_sha256"),
        spans.joined(F.col("found")).alias("spans"),
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    docs = _table(spark, folder, "documents")
    weights = personal_data.fit_field(docs)
    return _span_report(docs, personal_data.find_personal_data("text", weights), personal_data.KINDS)


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Likely passwords, keys and tokens in every document, by kind and place."""
    return _span_report(_table(spark, folder, "documents"), secrets.find_secrets("text"), ("assign", "access", "hex"))


def _held_out(key: str) -> Column:
    """A fifth of the documents, by a checksum of their id, whose labels no model sees."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 5 == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from labels that are not held out."""
    docs = _table(spark, folder, "documents")
    votes = quality.fit_votes(docs, _table(spark, folder, "labels").where(~_held_out("doc_id")))
    scored = docs.select("doc_id", _held_out("doc_id").alias("held_out"), quality.quality_score("text", votes, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of sources by weight."""
    docs = _table(spark, folder, "documents")
    sized = docs.select(F.col("doc_id").alias("row_key"), F.col("doc_id").alias("draw"), "source", mixing.word_count("text").alias("size"))
    taken = mixing.copies(materialize(sized, "sizes"))
    return taken.select(F.col("row_key").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of the toxicity categories for every document, and whether it counts as toxic."""
    docs = _table(spark, folder, "documents")
    chain = toxicity.learn_toxicity(docs, _table(spark, folder, "labels"))
    scored = docs.select("doc_id", toxicity.toxicity("text", chain, spark).alias("p"))
    return scored.select("doc_id", (F.col("p.toxic") >= TOXIC_PROBABILITY).alias("toxic"), *[F.col(f"p.{c}").alias(f"p_{c}") for c in chain.categories])


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and the smallest id among its near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=4, budget=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes over all documents; equal texts share a shard."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("item")
    )
    placed = sharding.assign_shards(docs, shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product, for every vector whose id is divisible by 20."""
    rows = _table(spark, folder, "embeddings").where(vectors.is_finite(F.col("embedding")))
    found = nearest.top_k(rows.select("vec_id", vectors.whole(F.col("embedding"), 64).alias("vector")), F.col("vec_id") % 20 == 0, k=20)
    return found.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from documents that are not held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    languages = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language("text", languages, spark).alias("found"))
    return found.select("doc_id", "held_out", F.coalesce("found.lang", F.lit("und")).alias("lang_pred"), "found.score", "found.certain")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings as codes of four bytes, with the error of each and of all that share its label."""
    rows = _table(spark, folder, "embeddings").where(vectors.is_finite(F.col("embedding")))
    codes, books = vector_codes.compress(rows.select("vec_id", "label", vectors.whole(F.col("embedding"), 1024).alias("vector")))
    codes = materialize(codes, "codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along their eight leading principal components, in standard deviations."""
    rows = _table(spark, folder, "embeddings").where(vectors.is_finite(F.col("embedding")))
    model, rows = whitening.fit_whitening(rows.select("vec_id", vectors.whole(F.col("embedding"), 1024, shift=100_000).alias("vector")))
    error = whitening.identity_error(rows, model)
    placed = rows.select("vec_id", whitening.whitened("vector", model, spark).alias("found"))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variances]).cast("array<double>")
    return placed.select("vec_id", "found.deviation", F.posexplode("found.places").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), "deviation", "whitened",
        shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
