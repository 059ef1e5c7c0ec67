"""Turn raw documents into packed training sequences.

Each stage takes (spark, docs, folder of tables) and works on all documents
that the one before kept; between stages the documents are written as Parquet.
All stages but the last return the columns that they are given, whatever their
names; only ``text`` and ``n_chars`` change.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kaartlaag.llm.line_rules import apply_line_rules
from kaartlaag.llm.near_duplicates import near_duplicates
from kaartlaag.llm.packing import pack, token_pieces
from kaartlaag.llm.queries import SEQUENCE, SEQUENCE_END, definition
from kaartlaag.llm.repeats import remove_repeats
from kaartlaag.session import Scratch, read_table

#: Documents without an id get one from here on, so they come after all others.
LATE = 1 << 62


def _apart(docs: DataFrame) -> DataFrame:
    """The documents under column names that no operator adds."""
    return docs.toDF(*[f"own_{c}" for c in docs.columns])


def _back(found: DataFrame, docs: DataFrame, text: str = "own_text") -> DataFrame:
    """The columns of documents under their own names, with a new text and its length."""
    new = {"text": F.col(text), "n_chars": F.length(text).cast("long")} if text != "own_text" else {}
    return found.select(*[new.get(c, F.col(f"own_{c}")).alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and lines that a source repeats.

    Null, empty and very short texts go.  Very long texts are judged whole.
    Repeated rows are judged alike, and those without an id or source like others.
    """
    judged = apply_line_rules(_apart(docs), id_col="own_doc_id", host_col="own_source", text_col="own_text")
    return _back(judged.where("kept"), docs, "cleaned")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies: texts that have four fifths of their shingles in common.

    The smallest id of a group stays; documents without an id come after all
    others.  Of rows that repeat both id and text one stays.  Different
    texts under one id count as one document.  A null text or one without words
    has no near copies and stays.
    """
    late = F.pmod(F.xxhash64("own_text"), F.lit(LATE)) + LATE
    keyed = _apart(docs).withColumns({"id": F.coalesce(F.col("own_doc_id").cast("long"), late), "copy": F.xxhash64("own_text")})
    found = near_duplicates(keyed.select("id", "own_text"), percent=80, id_col="id", text_col="own_text")
    scratch = Scratch(spark, "copies")
    # Far fewer documents go than stay, so their ids are the side that may be small enough to broadcast.
    gone = found.groupBy(F.col("doc_id").alias("id")).agg(F.max("kept").alias("stays")).where("not stays").select("id")
    left = keyed.join(scratch.table(gone, "gone"), "id", "left_anti")
    again = scratch.table(keyed.groupBy("id", "copy").count().where("count > 1").select("id", "copy"), "again")
    if again.limit(1).count():  # rows repeat, and only these are compared whole
        once = left.join(again, ["id", "copy"], "left_semi").dropDuplicates(["id", "copy"])
        left = left.join(again, ["id", "copy"], "left_anti").unionByName(once)
    return _back(left, docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has.

    A text that an earlier one holds whole becomes empty.  Null texts stay
    null.  Documents under one id, or without one, aren't compared with each other.
    """
    left = remove_repeats(_apart(docs), id_col="own_doc_id", text_col="own_text")
    return _back(left.withColumn("left", F.col("own_text")), docs, "left")


def fill_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in training sequences, token ids included.

    Returns a row for each piece: ``doc_id, piece, start, length, ids,
    sequence_id, offset``.  Null and empty texts are an end mark alone, long ones
    several pieces; repeated rows and those without an id are packed as often as they occur.
    """
    pieces = token_pieces(docs, definition("word_bpe_49k.json"), SEQUENCE_END, SEQUENCE)
    # Ids can be null or repeated, so each piece gets a key of its own, which is settled once the table is written.
    pieces = Scratch(spark, "sequences").table(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("_row", "length"), SEQUENCE).drop("length")
    return pieces.join(places, "_row").drop("_row")


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_copies),
          ("repeated passages", cut_repeats), ("packing", fill_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, folder, "documents")
    written = Scratch(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = written.table(stage(spark, docs, folder), f"stage{i}")
    return docs
