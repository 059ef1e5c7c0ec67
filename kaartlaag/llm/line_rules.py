"""Quality rules on documents and on lines that many documents of a host share.

Built of Spark's own functions only.  Two passes over the texts: one counts
the documents that hold each normalised line, the other measures each
document; texts are shuffled only if the cleaned text is asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition inside a text is measured.
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows that occur twice or more in the text.

    Only texts in which a window's hash recurs are looked at further: hash and
    place share one long there, so that sorting longs brings equal windows
    together.  The place takes as many bits as the text needs from the hash, so
    neighbours are compared by their whole hashes, which their places lead to.
    """
    place = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1

    def later(k: int) -> Column:
        return F.slice("_words", F.lit(k + 1), F.greatest(F.size("_words") - k, F.lit(0))).alias(f"later{k}")

    def marked(own, i):
        return F.call_function("shiftleft", own, F.col("_bits")).bitwiseOR(i.cast("long"))

    def apart(k):
        return F.call_function("shiftright", k, F.col("_bits"))

    def whole(k):
        return F.get("_windows", k.bitwiseAND(place).cast("int"))

    def same(k, j):
        before, after = F.get("_marked", j - 1), F.get("_marked", j + 1)
        return (((apart(k) == apart(before)) & (whole(k) == whole(before)))
                | ((apart(k) == apart(after)) & (whole(k) == whole(after))))

    def reach(p, j):
        return F.least(F.lit(WINDOW), F.coalesce(F.get("_places", j + 1) - p, F.lit(WINDOW)))

    n = F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))
    windows = F.transform(F.arrays_zip("_words", *map(later, range(1, WINDOW))), lambda w: F.xxhash64(w))
    return (df.withColumn("_windows", F.slice(windows, F.lit(1), n))
            .withColumn("_windows", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.col("_windows")))
            .withColumn("_bits", F.length(F.bin(F.size("_windows"))))
            .withColumn("_marked", F.sort_array(F.transform("_windows", marked)))
            .withColumn("_places", F.sort_array(F.transform(F.filter("_marked", same), lambda k: k.bitwiseAND(place))))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                F.transform("_places", reach), F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long")))
            .drop("_windows", "_bits", "_marked", "_places"))


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts named in ``MEASURES`` to each document; a null text has none of anything."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    solid = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    counted = (docs.drop(*MEASURES).withColumn("_words", _words(text)).withColumn("_lines", solid)
               .withColumn("n_words", F.size("_words").cast("long"))
               .withColumn("word_chars", F.length(F.translate(text, SPACES, "")).cast("long"))
               .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
               .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")))
    # Spark moves filters below plain columns and would work out all of these again for each filter, but not below a generator.
    return _repeated_words(counted).select(*docs.drop(*MEASURES).columns, F.inline(F.array(F.struct(*MEASURES))))


def common_lines(docs: DataFrame, host_col: str, text_col: str, least_documents: int, share: float) -> tuple[DataFrame, DataFrame]:
    """Each document's lines, and the (host, line) pairs that pass the limit."""
    hashed = F.transform(
        F.split(F.coalesce(F.col(text_col).cast("string"), F.lit("")), "\n"),
        lambda x, i: F.struct(
            F.xxhash64(F.lower(F.translate(x, "0123456789" + SPACES, "0" * 10))).alias("line"), i.alias("at"),
            F.size(_words(x)).alias("words")))
    lines = docs.select(F.col(host_col).alias("_host"), "_id", F.xxhash64(F.col(text_col).cast("string")).alias("_document"),
                        F.filter(hashed, lambda x: x["words"] > 0).alias("_lines"))
    exploded = lines.select("_host", "_document", F.explode(F.transform("_lines", lambda x: x["line"])).alias("line"))
    documents = docs.groupBy(F.col(host_col).alias("_of")).agg(F.count(F.lit(1)).alias("documents"))
    counts = (exploded.groupBy("_host", "line").agg(F.count_distinct("_document").alias("n"))
              .where(F.col("n") > least_documents))
    common = (counts.join(documents, F.col("_host").eqNullSafe(F.col("_of")))
              .where(F.col("n") > share * F.col("documents")).select(F.col("_host").alias("_of"), F.col("line").alias("_line")))
    return lines.select("_host", "_id", "_document", F.inline("_lines")), common


def apply_line_rules(docs: DataFrame, least_documents: int = 10, share: float = 0.01, least_words: int = 10,
                     id_col: str = "doc_id", host_col: str = "source", text_col: str = "text") -> DataFrame:
    """Measure every document, take out the lines that its host repeats, and judge what is left.

    Lines are compared in lower case, without white space and with every digit
    as 0.  A line goes if, of the documents of its host, more than
    ``least_documents`` and more than ``share`` of all hold it; documents with
    the same text count once, so a text doesn't become boilerplate by being
    copied, and different texts count one each.  Adds the counts of ``MEASURES`` and

    - ``base_failed``: fewer than ``least_words`` words, or over a fifth of them in repeated windows;
    - ``words_left``: words outside the lines taken out;
    - ``kept``: not ``base_failed``, and at least ``least_words`` words left;
    - ``cleaned``: the text without those lines (null for a null text).

    A null host is a host of its own.  Rows that repeat an id, or have
    none, keep a row each and lose only lines of their own text.
    Existing columns of these names are replaced; all others stay, whatever their names.
    """
    added = [*MEASURES, "base_failed", "words_left", "kept", "cleaned"]
    own = docs.drop(*added)
    names = {c: f"own{i}" for i, c in enumerate(own.columns)}
    result = _judged(own.toDF(*names.values()), least_documents, share, least_words, *(names[c] for c in (id_col, host_col, text_col)))
    return result.select(*[F.col(new).alias(old) for old, new in names.items()], *added)


def _judged(docs: DataFrame, least_documents: int, share: float, least_words: int, id_col: str, host_col: str,
            text_col: str) -> DataFrame:
    # Ids can be null or repeated; the hash keeps different texts apart, and as a column it spares the join the texts.
    hashed = docs.withColumn("_text", F.xxhash64(F.col(text_col).cast("string")))
    measured = measure(hashed, text_col)
    lines, common = common_lines(docs.withColumn("_id", F.col(id_col)), host_col, text_col, least_documents, share)
    gone = (lines.join(common, F.col("_host").eqNullSafe(F.col("_of")) & (F.col("line") == F.col("_line")), "left_semi")
            .groupBy("_host", "_id", "_document").agg(F.collect_set(F.struct("at", "words")).alias("_gone")))
    joined = measured.join(gone, F.col(id_col).eqNullSafe(F.col("_id")) & F.col(host_col).eqNullSafe(F.col("_host"))
                           & (F.col("_text") == F.col("_document")), "left")
    places = F.coalesce(F.transform("_gone", lambda x: x["at"]), F.array().cast("array<int>"))
    lost = F.coalesce(F.aggregate("_gone", F.lit(0).cast("long"), lambda a, x: a + x["words"]), F.lit(0).cast("long"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    cleaned = F.when(F.col("_gone").isNull(), F.col(text_col)).otherwise(
        F.array_join(F.filter(F.split(text_col, "\n"), lambda x, i: ~F.array_contains(places, i)), "\n"))
    return (joined.withColumn("base_failed", failed).withColumn("words_left", F.col("n_words") - lost)
            .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= least_words))
            .withColumn("cleaned", cleaned).drop("_gone", "_id", "_host", "_document", "_text"))
