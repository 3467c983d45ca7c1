"""The document jobs: each takes a session and a folder of tables and covers a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import collocations, languages, mixing, near_copies, packing, pieces, quality_rules, repeats, token_counts, token_files
from tripflow.llm.frames import stored
from tripflow.llm.tokens import default_model_path, default_tokenizer_path
from tripflow.session import fresh_dir

CONTEXT_TOKENS = 512
PHRASES_PER_LANGUAGE = 2000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements of each document, the rules it fails and whether the current policy keeps it."""
    rows = quality_rules.ledger(documents(spark, data_dir).select("doc_id", "text"))
    base = quality_rules.fails("base")
    return rows.select("doc_id", "measured.*", F.col("failed").alias("failed_rules"), base.alias("base_failed"), (~base & ~quality_rules.fails(quality_rules.CURRENT_POLICY)).alias("kept"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over a context of 512 tokens."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    counts = token_counts.token_counts(docs, tokenizer_path or default_tokenizer_path())
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur elsewhere too."""
    cut = repeats.cut_repeats(documents(spark, data_dir).select("doc_id", "text"))
    n_bytes = (F.octet_length("cut.kept") + F.col("cut.n_removed")).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files, and report each one's place and checksum as read back."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, tokenizer_path or default_tokenizer_path())
    read = token_files.read_token_files(spark, path)
    return read.select(F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    pieces = packing.packed(documents(spark, data_dir), tokenizer_path or default_tokenizer_path())
    return pieces.select(F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    groups = near_copies.near_copy_groups(documents(spark, data_dir), words=3, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of one and a half times all words, with sources weighted 3, 1 and 2 in turn."""
    docs = documents(spark, data_dir).select("doc_id", "text", "source")
    mix = mixing.mixed(docs, mixing.in_turn(3, 1, 2))
    taken = (F.col("mix.size") * F.col("mix.copies")).alias("taken")
    return mix.select("doc_id", "mix.size", "mix.source_size", "mix.target", taken, "source", "mix.copies")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    dictionaries = languages.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages.identified(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best collocations of two or three words in each language."""
    return collocations.collocations(documents(spark, data_dir), PHRASES_PER_LANGUAGE)


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """How many sentencepiece ids each document has, and digests of the ids and of the text they give back."""
    path = model_path or default_model_path()
    ids = documents(spark, data_dir).select("doc_id", pieces.encoded(F.col("text"), path).alias("ids"))
    told = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256")
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), told, F.sha2(pieces.decoded(F.col("ids"), path), 256).alias("decoded_sha256"))
