"""Finding benchmark passages in documents by a prefix-filtered join.

An item is cut into windows of ten consecutive words (a shorter item is one
window).  A document holds a window only if it holds each of the window's
words, so one word is enough to look for: the one that is rarest in all
documents.  Each window is joined on that word alone, placed so that the word
falls on its own position, dropped where it would reach past either end of the
document, and then compared word by word.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z lower-cased.  Texts that are null or have no words hold nothing and
are held by nothing.  Repeated documents are judged each; benchmark rows that
share an item id are one item, and items without an id mark words but are not
counted or named.  Extra columns are ignored.  Either table may be empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formshift.llm.tables import ROW, keep, read, text_or_empty

WINDOW_WORDS = 10
#: Windows are sent to all executors in blocks of about this many bytes; a large benchmark takes several passes.
BLOCK_BYTES = 16 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def spaced_words(text: Column) -> Column:
    """The words of a text, with one space between; empty if it has none."""
    return F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def words(spaced: str) -> Column:
    return F.split(F.col(spaced), " ")


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows as arrays of words, each with the ids of its items."""
    items = (benchmark.select("item_id", spaced_words(text_or_empty()).alias("spaced")).where("spaced != ''")
             .select("item_id", words("spaced").alias("words")))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (width - 1)))
    return (items.select("item_id", "words", F.explode(starts).alias("at"))
            .groupBy(F.slice("words", F.col("at"), width).alias("window"))
            .agg(F.collect_set("item_id").alias("items")))


def with_rarest_word(windows: DataFrame, spaced_docs: DataFrame) -> DataFrame:
    """Add each window's rarest word and its 0-based place; windows with a word that no document has are dropped."""
    counts = spaced_docs.select(F.explode(words("spaced")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n"))
    places = windows.select("window", F.posexplode("window").alias("place", "word"))
    rarest = (places.join(counts, "word", "left").groupBy("window")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("rarest")))
    return (windows.join(rarest, "window").where("rarest.n > 0")
            .select("window", "items", F.col("rarest.word").alias("key"), F.col("rarest.place").alias("place")))


def occurrences(spaced_docs: DataFrame, keyed: DataFrame) -> DataFrame:
    """Where the windows occur: __row, start (0-based word), length and items."""
    size = F.octet_length(F.array_join("window", " ")) + 8 * F.size("items") + 64
    blocks = 1 + (keyed.agg(F.sum(size)).first()[0] or 0) // BLOCK_BYTES
    # The words stay with each exploded word only until the join has thrown out nearly all of them.
    tokens = (spaced_docs.select(ROW, words("spaced").alias("words"))
              .select(ROW, "words", F.posexplode("words").alias("at", "word")))
    start = F.col("at") - F.col("place")
    fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
    found = []
    for block in range(blocks):
        part = keyed.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        found.append(tokens.join(F.broadcast(part), F.col("word") == F.col("key"))
                     .where(fits & (F.slice("words", F.greatest(start + 1, F.lit(1)), F.size("window"))
                                    == F.col("window")))
                     .select(ROW, start.alias("start"), F.size("window").alias("length"), "items"))
    return reduce(DataFrame.union, found)


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Judge each row of ``docs`` (__row, text and any others) against ``benchmark`` (item_id, text).

    Returns the other columns and n_words, n_hit (words inside any window that
    occurs), items (sorted ids, as strings, of the items with such windows) and
    contaminated.
    """
    spaced = keep(docs.withColumn("spaced", spaced_words(text_or_empty())).drop("text"), "spaced-documents")
    some = spaced.where("spaced != ''")
    keyed = keep(with_rarest_word(benchmark_windows(benchmark, width), some), "benchmark-windows")
    by_doc = (occurrences(some, keyed).groupBy(F.col(ROW).alias("__hit"))
              .agg(F.collect_set(F.struct("start", "length")).alias("spans"),
                   F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))))
    hits = by_doc.select("__hit", covered.cast("bigint").alias("n_hit"),
                         F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"))
    n_words = F.when(F.col("spaced") == "", 0).otherwise(
        F.length("spaced") - F.length(F.replace("spaced", F.lit(" "))) + 1).cast("bigint")
    return (spaced.withColumn("n_words", n_words).drop("spaced")
            .join(hits, F.col(ROW) == F.col("__hit"), "left").drop("__hit")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0).cast("bigint")),
                          "items": F.coalesce("items", F.array().cast("array<string>")),
                          "contaminated": F.col("n_hit").isNotNull()}))


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no window occurs, with all their columns."""
    digest = F.sha2(text_or_empty(), 256)  # equal texts share their fate, so a text stands for its rows
    spaced = docs.select(digest.alias(ROW), spaced_words(text_or_empty()).alias("spaced")).where("spaced != ''")
    keyed = keep(with_rarest_word(benchmark_windows(benchmark), spaced), "benchmark-windows")
    found = keep(occurrences(spaced, keyed).select(F.col(ROW).alias("__found")).distinct(), "contaminated-texts")
    # The texts found grow with the corpus, so they are merged with it however few they are.
    return docs.hint("merge").join(found, digest == F.col("__found"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents judged against the benchmark table, with a digest of the items found in each."""
    docs = read(spark, folder, "documents").select("doc_id", "text").withColumn(ROW, F.monotonically_increasing_id())
    found = find_contamination(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
