"""Jobs over a folder of corpus tables: each applies one operator to a whole table."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Scratch, read_table, shared_dir
from .alignment import align_tokens, piece_count, score_links
from .byte_bpe import encode_and_decode, read_ranks
from .dialogue import rotate_perspectives
from .encoding import tokenizer_file
from .line_rules import MEASURES, apply_line_rules
from .near_duplicates import near_duplicates
from .packing import pack, token_pieces
from .repeats import remove_repeats
from .token_files import read_tokens, write_tokens
from .unigram import count_tokens, rank_scores
from .url_rules import SiteRule, judge_urls
from .vector_search import top_inner_products

#: Tokens in a training sequence, and the id that ends a document in it.
SEQUENCE, SEQUENCE_END = 4096, 1
#: The id that ends a document in token files.
FILE_END = 2

SITE_RULES = [
    SiteRule("com", "/", "allow"), SiteRule("example.com", "/en/", "block"), SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("net", "/es/", "block"), SiteRule("net", "/fr/", "block")]


def definition(name: str) -> str:
    """A tokenizer's JSON definition, read where the job is started."""
    with open(tokenizer_file(name), encoding="utf-8") as file:
        return file.read()


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files in id order and read them back, with a checksum for each document."""
    path = f"{shared_dir(spark)}/kaartlaag/token-files/{uuid.uuid4().hex}"
    write_tokens(read_table(spark, folder, "documents"), path, definition("byte_bpe_50k.json"), FILE_END)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products of every twentieth embedding with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_inner_products(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def run_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and which to keep once lines that its source repeats are out."""
    return apply_line_rules(read_table(spark, folder, "documents")).select("doc_id", *MEASURES, "base_failed", "kept")


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text by a rank file and decode it again, with checksums of ids, their places in the text, and bytes."""
    tokens = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    found = encode_and_decode(read_table(spark, folder, "documents").select("doc_id", "text"), tokens)

    def digest(numbers: str) -> Column:
        return F.sha2(F.array_join(F.col(numbers).cast("array<string>"), " ").cast("binary"), 256).alias(f"{numbers}_sha256")

    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest("ids"),
                        F.sha2("bytes", 256).alias("decoded_sha256"), digest("ids_at"))


def run_rotated_dialogues(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))


def run_url_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every crawled page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, SITE_RULES).select("page_id", "host", "path", "rule", "verdict")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier one has."""
    left = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    spaced = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(spaced.cast("binary"), 256).alias("kept_sha256"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    pieces = token_pieces(read_table(spark, folder, "documents"), definition("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE)


def run_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary, scored by rank; ``fit_scores`` would fit the scores to the corpus."""
    from sentencepiece import SentencePieceProcessor
    model = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    ids = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    scores = rank_scores([model.id_to_piece(i) for i in ids])
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), scores).drop("text")


def run_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document, and how common their links are."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    aligned = align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), definition("byte_bpe_50k.json"), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = Scratch(spark, "alignment").table(aligned.withColumn("groups_sha256", digest).drop("text", "groups"), "aligned")
    return score_links(aligned, piece_count(pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
