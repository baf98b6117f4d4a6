"""Jobs over a folder of tables: each applies one operator to its whole table and reports its full result.

Long outputs (texts, token ids, conversations) are reported as SHA-256 digests, so that runs can be compared cheaply;
call the operators themselves for the outputs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rally.llm.chat import format_conversations, read_conversations
from rally.llm.contamination import remove_benchmark_passages
from rally.llm.lines import remove_repeated_lines
from rally.llm.manifest import build_manifest
from rally.llm.near_duplicates import near_duplicate_groups
from rally.llm.packing import pack_documents
from rally.llm.pages import extract_pages
from rally.llm.passages import remove_repeated_passages
from rally.llm.pieces import encode_pieces
from rally.llm.quality import judge_quality
from rally.llm.ranking import rank_documents
from rally.llm.search import top_products
from rally.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.7


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def digest(text) -> F.Column:
    return F.sha2(text.cast("binary"), 256)


def held_out():
    """A third of all documents, by a checksum of their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def toxicity(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labels of documents that are not held out."""
    docs = read(spark, data_dir, "documents") if docs is None else docs
    labels = read(spark, data_dir, "labels").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicate_groups(read(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (
        read(spark, data_dir, "embeddings").where(F.col("embedding").isNotNull() & finite)
        .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("terms"))
    )
    return top_products(vectors.where("vec_id % 50 = 0"), vectors, 5)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether to keep it."""
    found = judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"]
    return found.select(*columns)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    found = encode_pieces(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest(ids).alias("ids_sha256"), digest(F.col("decoded")).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = extract_pages(read(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated")


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages that an earlier document holds, and a digest of the others."""
    found = remove_repeated_passages(read(spark, data_dir, "documents"), size=50, layout=False)
    return found.select("doc_id", "n_words", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every tokenized document lies in training sequences of 1,024 tokens."""
    return pack_documents(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def chat_strings(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what reading the strings back gives."""
    found = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(F.concat_ws("", lines)).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), digest(F.col("learned")).alias("loss_sha256"), "formatted_chars",
    )


def line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document belong to runs that occurred before, and a digest of what is left."""
    found = remove_repeated_lines(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", digest(F.col("text")).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and which items these are."""
    found = remove_benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def manifest_check(docs: DataFrame, later: dict[str, str]) -> DataFrame:
    """Proof and verdict of every document; ``later`` names the columns that hold what was read again."""
    found = build_manifest(docs, later=later)
    return found.select(
        "doc_id", "leaf", F.col("group_root").alias("subroot"), "root", digest(F.array_join("others", "")).alias("proof_sha256"), "folded_root", "verified"
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), 50)
