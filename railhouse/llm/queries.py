"""Corpus operators with their production settings, each applied to a folder of tables.

The folder contains the tables a query needs, each stored as ``NAME.parquet``: ``documents``,
``labels``, ``benchmark``, ``pages``, ``embeddings`` or ``conversations``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railhouse.llm.additive_model import AdditiveModel
from railhouse.llm.chat import ChatTemplate, expand_replies, loss_text
from railhouse.llm.decontamination import find_leaks
from railhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from railhouse.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from railhouse.llm.quality import fit_quality_model, score_quality
from railhouse.llm.secret_scan import SECRET_KINDS, find_secrets
from railhouse.llm.sharding import assign_shards
from railhouse.llm.token_files import read_token_files, write_token_files
from railhouse.llm.tokenizing import tokenize, get_tokenizer_path
from railhouse.llm.top_k import quantize, top_inner_products
from railhouse.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from railhouse.operators.skew import lookup_join, spread
from railhouse.scratch import materialize_as_table, create_scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 16
URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """Fit the quality model on the labelled documents, holding out 20% for testing."""
    train_labels = read_table(spark, folder, "labels").where(~_is_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), train_labels)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and holdout flag."""
    scored = score_quality(_read_documents(spark, folder), quality_model(spark, folder))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def huffman_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip documents through token files and return their offsets, counts and checksums."""
    docs = read_table(spark, folder, "documents")
    path = create_scratch_folder(spark).path
    tokens = tokenize(
        docs, get_tokenizer_path("word_bpe_49k.json"), end_id=1, by_word=True
    )
    write_token_files(tokens, path)
    decoded = read_token_files(spark, path)
    return decoded.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of pattern matches, and all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    pattern_kinds = [kind for kind in SECRET_KINDS if kind != "random"]
    scanned = find_secrets(
        _read_documents(spark, folder), get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    docs = read_table(spark, folder, "documents")
    plan = materialize_as_table(
        plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    copy_counts = apply_mix(docs, plan).groupBy("doc_id", "source").count()
    sampled_words = (F.zeroifnull("count") * F.col("size")).alias("taken")
    joined = lookup_join(plan, copy_counts, ["doc_id", "source"], "left")
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(read_table(spark, folder, "documents"), SHARDS).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and flag which ones to keep."""
    return group_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(shingle_words=4)
    )


def url_verdicts(
    spark: SparkSession, folder: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked, by its own rule or one inherited from an alias."""
    classified = classify_urls(
        read_table(spark, folder, "pages"),
        build_rule_table(spark, URL_RULES),
        redirects,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "inherited_from"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner-product neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return top_inner_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-coverage item."""
    leaks = find_leaks(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    best_match = F.max(
        F.struct("coverage", "consistency", "verbatim", "item_id")
    ).alias("fullest")
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.count("*").alias("n_items"), best_match
    )
    doc_ids = read_table(spark, folder, "documents").select("doc_id")
    return lookup_join(doc_ids, leaks_by_doc, ["doc_id"], "left").select(
        "doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        "fullest.*",
    )


def _compute_example_digests(examples: DataFrame) -> DataFrame:
    template = ChatTemplate()
    newline, parsed = F.lit("\n"), F.col("parsed")
    lines = F.transform(
        parsed, lambda turn: F.concat(turn.role, newline, turn.text, newline)
    )
    full_conversation = template.parse(F.when(F.col("is_whole"), F.col("text")))
    parsed_examples = examples.withColumn("parsed", full_conversation).select(
        "conv_id",
        "n_turns",
        F.array_size(parsed).cast("bigint").alias("parsed_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        loss_text(template).alias("loss"),
        F.length("text").alias("chars"),
    )
    loss_texts = F.sort_array(F.collect_list(F.struct("n_turns", "loss")))
    conversations = parsed_examples.groupBy("conv_id").agg(
        F.max("parsed_turns").alias("n_turns"),
        F.max("turns_sha256").alias("turns_sha256"),
        F.array_join(loss_texts.loss, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Expand conversations into examples and compute digests of their turns and trainable text."""
    return expand_replies(
        turns, keep_unanswered=True, per_conversation=_compute_example_digests
    )
