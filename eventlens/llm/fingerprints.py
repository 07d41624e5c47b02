"""Document fingerprints by consistent weighted sampling, in built-in functions only.

A document is the set of its words, each weighted by how often it occurs there. A
hash of the word picks one of the fingerprint's bins, so that a word is drawn once
and not once per sample. In its bin the word gets a value from its weight and from
gamma and uniform variates that depend on the word alone; the word of the smallest
value is the bin's sample. Two documents agree in a bin with a probability equal to
the generalised Jaccard similarity of the bin's words: the sum of each word's
smaller count over the sum of its larger count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.shared import stored, table, text_or_empty

BINS = 64
BITS = 21
BLANKS = " \t\n\r\f\v"
EMPTY = "----"


def _draw(word: Column, log_weight: Column) -> Column:
    """A hashed word's draw: the value in the upper bits, the sample's identity in the lower.

    ``r`` and ``c`` follow a gamma distribution of shape 2. The value is the
    logarithm of ``c / exp(r * (step - u + 1))``; its smallest wins.
    """
    u = [(F.shiftrightunsigned(F.xxhash64(word, F.lit(seed)), shift).bitwiseAND((1 << BITS) - 1) + 0.5)
         / float(1 << BITS) for seed in (1, 2) for shift in (0, BITS, 2 * BITS)]
    r, c = -F.log(u[0] * u[1]), -F.log(u[2] * u[3])
    step = F.floor(log_weight / r + u[4])
    value = F.log(c) - r * (step - u[4] + 1)
    scaled = (F.greatest(value + 64, F.lit(0.0)) * float(1 << 24)).cast("long")
    return F.shiftleft(scaled, 32).bitwiseOR(F.xxhash64(word, step).bitwiseAND((1 << 32) - 1))


def fingerprint(texts: DataFrame, keys: list[str], bins: int = BINS) -> DataFrame:
    """``keys`` and the ``samples`` of each ``text``: four hexadecimal digits a bin, or dashes.

    Words are separated by white space and compared in lower case. A null or
    blank text counts as one empty word, so blank texts are alike. Rows with
    equal keys count as one text.
    """
    words = texts.select(*keys, F.explode(F.split(F.btrim(F.lower(text_or_empty()), F.lit(BLANKS)), r"\s+")).alias("word"))
    counted = words.select(*keys, F.xxhash64("word").alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("n"))
    drawn = counted.select(*keys, F.pmod("word", F.lit(bins)).cast("int").alias("bin"),
                          _draw(F.col("word"), F.log("n")).alias("draw"))
    # A column for each bin keeps one row per text in memory, not one per text and bin.
    least = drawn.groupBy(*keys).agg(*(
        F.min(F.when(F.col("bin") == b, F.col("draw"))).alias(f"_bin_{b}") for b in range(bins)))
    digits = (F.lpad(F.hex(F.col(f"_bin_{b}").bitwiseAND(0xFFFF)), 4, "0") for b in range(bins))
    return least.select(*keys, F.array(*(F.coalesce(x, F.lit(EMPTY)) for x in digits)).alias("samples"))


def likeness(left: str, right: str) -> Column:
    """Share of bins in which two fingerprints agree, among those that either fills."""
    both = F.zip_with(left, right, lambda a, b: F.when((a != EMPTY) | (b != EMPTY), (a == b).cast("double")))
    known = F.filter(both, lambda x: x.isNotNull())
    return F.aggregate(known, F.lit(0.0), lambda total, x: total + x) / F.size(known)


def successors(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` and ``next_id``: the next lower id, and after the lowest the highest.

    Ids are sorted in ranges; only the highest id of each range meets the
    others, so no task sees more than its range.
    """
    ids = stored(documents.select("doc_id", F.length(text_or_empty()).alias("n_chars"))
                 .repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()), "document-order")
    lower = Window.orderBy("part")
    tops = ids.groupBy("part").agg(F.max("doc_id").alias("top"))
    highest = tops.agg(F.max("top")).first()[0]
    below = tops.select("part", F.lag("top").over(lower).alias("below"))
    within = Window.partitionBy("part").orderBy("doc_id")
    return (ids.withColumn("within", F.lag("doc_id").over(within)).join(F.broadcast(below), "part")
            .select("doc_id", "n_chars", F.coalesce("within", "below", F.lit(highest)).alias("next_id")))


def splice_next(documents: DataFrame, order: DataFrame) -> DataFrame:
    """``text`` and ``edited``: the text whose last half is replaced by the next document's beginning.

    Both joins use one shuffle of the texts by id; besides it only the
    beginnings move.
    """
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    tails = (order.select(F.col("doc_id").alias("to_id"), half.alias("half"), F.col("next_id").alias("doc_id"))
             .join(texts, "doc_id")
             .select(F.col("to_id").alias("doc_id"), F.substring("text", F.lit(1), F.col("half")).alias("tail")))
    n = F.length("text")
    return texts.join(tails, "doc_id").select("doc_id", "text", F.concat(
        F.substring("text", F.lit(1), n - F.floor(n / 2).cast("int")), "tail").alias("edited"))


def compare_documents(documents: DataFrame, bins: int = BINS) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they are.

    ``doc_id`` must be unique.
    """
    order = stored(successors(documents), "successors")
    spliced = splice_next(documents, order)
    versions = spliced.select("doc_id", F.explode(F.array(
        F.struct(F.lit(False).alias("is_edited"), "text"),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))).alias("v")).select("doc_id", "v.*")
    digests = spliced.select("doc_id", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    # One query writes both, so that they use the same shuffles of the texts.
    made = stored(fingerprint(versions, ["doc_id", "is_edited"], bins).unionByName(digests, allowMissingColumns=True),
                  "fingerprints")
    own = made.where(~F.col("is_edited")).select("doc_id", F.col("samples").alias("own"))
    edited = made.where("is_edited").select("doc_id", F.col("samples").alias("edited"))
    digests = made.where("edited_sha256 is not null").select("doc_id", "edited_sha256")
    # The next document's samples come first: they alone are moved from one id to another.
    following = order.join(own.alias("next"), F.col("next_id") == F.col("next.doc_id")).select(
        order["doc_id"], "n_chars", F.col("own").alias("following"))
    return (following.join(digests, "doc_id").join(own, "doc_id").join(edited, "doc_id")
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
                    F.array_join("own", "").alias("fingerprint"), F.array_join("edited", "").alias("edited_fingerprint"),
                    likeness("own", "edited").alias("near_edited"), likeness("own", "following").alias("near_next")))


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited copy and the next document."""
    return compare_documents(table(spark, folder, "documents"))
