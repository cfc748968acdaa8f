"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, runs one operator over the whole of
its table and derives the columns that a report or a comparison needs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepgate.llm.conversation_repair import AUDIT_COUNTS, repair_conversations
from stepgate.llm.decontamination import benchmark_overlap
from stepgate.llm.language import fit_tagger, language_of
from stepgate.llm.near_duplicates import near_duplicate_groups
from stepgate.llm.nearest import highest_products, whole_vectors
from stepgate.llm.ordered import in_order, joined_digests
from stepgate.llm.packing import pack_documents
from stepgate.llm.page_text import extract_pages
from stepgate.llm.personal_data import KINDS, personal_spans, span_lists
from stepgate.llm.prefix_trie import PIECE, conversation_trie
from stepgate.llm.repeated_text import remove_repeats
from stepgate.llm.rows import row_key
from stepgate.llm.toxicity import fit_scorer, toxicity_of
from stepgate.session import table_path


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, on sets of four-word shingles."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    groups = near_duplicate_groups(docs, shingle_words=4, percent=80)
    return groups.select(
        F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("doc") == F.col("component")).alias("kept")
    )


#: A document is contaminated if one in so many of its words is hit.
CONTAMINATED_SHARE = 20


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in a 13-word run of a benchmark item."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark"))
    found = benchmark_overlap(docs, benchmark)
    return found.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        F.expr(f"n_hit > 0 and {CONTAMINATED_SHARE} * n_hit >= n_words").alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document; counts and digest are of the base spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = span_lists(personal_spans(docs))
    return (
        docs.select("doc_id", row_key().alias("key"))
        .join(found, "key", "left")
        .select(
            "doc_id", *[F.coalesce(f"n_{k}", F.lit(0).cast("long")).alias(f"n_{k}") for k in KINDS],
            F.sha2(F.coalesce(F.concat_ws(",", "base_spans"), F.lit("")), 256).alias("base_sha256"),
            F.coalesce(F.concat_ws(",", "spans"), F.lit("")).alias("spans"),
        )
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out of the fit."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language_of(F.col("text"), fit_tagger(docs.where(~held_out))).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.runs")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens.

    ``tokenizer`` is a tokenizer file, by default the byte-level one in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    pieces = pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
    return pieces.select(F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    table = spark.read.parquet(table_path(data_dir, "embeddings"))
    vectors = table.select("vec_id", whole_vectors(F.col("embedding")).alias("vector"))
    found = highest_products(vectors, F.col("id") % 50 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("item").alias("vec_id"), "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_pages(spark.read.parquet(table_path(data_dir, "pages")))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once."""
    found = remove_repeats(spark.read.parquet(table_path(data_dir, "documents")), length=200)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"])
    return found.select(
        F.col("doc").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def prefix_nodes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations, with a digest of the ids that end at each node.

    Ids of large groups are joined in pieces first, so the digest reads few rows.
    """
    nodes, ends = conversation_trie(turns, conversations)
    ids = F.transform(F.sort_array(F.collect_list("ended")), lambda c: c.cast("string"))
    pieces = ends.groupBy("conv", "depth", F.expr(f"ended div {PIECE}").alias("piece")).agg(F.concat_ws(",", ids).alias("ids"))
    digests = joined_digests(in_order(pieces, ["conv", "depth"], ["piece"]), ["conv", "depth"], "ids", ",")
    own = F.sha2(F.when(F.col("n_ends") == 1, F.col("conv").cast("string")).otherwise(""), 256)
    shared = nodes.where("n_convs > 1").join(digests, ["conv", "depth"], "left").select(*nodes.columns, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return nodes.where("n_convs = 1").withColumn("ends_sha256", own).union(shared).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent_conv").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), "ends_sha256",
    )


def conversation_audits(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired turns of every listed conversation."""
    audits, repaired = repair_conversations(turns)
    lines = repaired.select("conv", F.concat_ws(":", "role", "text").alias("line"))
    found = audits.join(joined_digests(lines, ["conv"], "line", "\n"), "conv", "left")
    return conversations.join(found.withColumnRenamed("conv", "conv_id"), "conv_id", "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in AUDIT_COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of the fit."""
    docs, labels = (spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    learned = labels.where(~held_out).select("doc_id", "toxic").hint("shuffle_hash")  # texts are not sorted, which would spill them to disk
    scorer = fit_scorer(docs.where(~held_out).select("doc_id", "text").join(learned, "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_of(F.col("text"), scorer).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
