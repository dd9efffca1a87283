"""Table-level queries: each applies one operator to the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import contamination, language_model, minhash, mixing, quality, repeats, secrets, sharding, toxicity, whitening
from clickflow.sources.tables import read_table


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, on four-word shingles at 80% similarity."""
    return minhash.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=80)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the counts its quality is judged by, and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = quality.judged(docs).drop("text")
    failed = quality.RULES["few_words"](F.col) | quality.RULES["repeated_passages"](F.col)
    return counted.withColumn("base_failed", failed).withColumn("kept", F.col("rejected_by").isNull()).drop("rejected_by")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of secrets in it by kind, and where they lie."""
    found = secrets.secret_spans(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words in it that repeat ten-word passages of benchmark items."""
    found = contamination.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", contamination.words_covered(F.col("spans")).cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the words a mixture of all sources at weights 5, 2, 1 takes from it."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mixture(docs).select("doc_id", "size", "source_size", "target", "taken")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its probability of being toxic; every fifth document or so is never learned from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", "toxic")
    model = toxicity.fit(docs, labels)
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with what is left of it once all strings of 400 bytes that occur twice are removed."""
    return repeats.without_repeats(read_table(spark, data_dir, "documents"), 400).drop("kept_bytes")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its log-probability under a word pair model; a tenth is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = language_model.language_scores(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one of 40 shards of nearly equal bytes that it goes into, and its place there."""
    placed = sharding.sharded(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in its first 16 principal components, each scaled to unit variance."""
    rows = whitening.whole_numbers(read_table(spark, data_dir, "embeddings"))
    model = whitening.fit(rows.select(F.col("whitening").alias("x")))
    explained = F.array(*(F.lit(float(v / model.trace)) for v in model.variances)).cast("array<double>")
    found = rows.select("vec_id", model.apply(F.col("whitening")).alias("w"))
    return found.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).cast("double").alias("identity_error"))
